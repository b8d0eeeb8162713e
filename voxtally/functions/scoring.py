"""Scoring expressions: saturating metrics and half-life decay."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from voxtally.functions.visibility import ts_lit

# Votes (or likes, tags, comments) at which a metric reaches its maximum of 1.0.
DEFAULT_SATURATION = 10
# Half-life of the top-poll score, in days of poll age.
DEFAULT_HALF_LIFE_DAYS = 10.0


def saturating(n: Column, saturation: float = DEFAULT_SATURATION) -> Column:
    """min(1.0, n / saturation) in double precision."""
    return F.least(F.lit(1.0), n.cast("double") / F.lit(float(saturation)))


def age_days(created: Column, as_of) -> Column:
    """Age in days as a real number, never negative."""
    micros = F.unix_micros(ts_lit(as_of)) - F.unix_micros(created)
    return F.greatest(F.lit(0.0), micros.cast("double") / F.lit(86_400_000_000.0))


def decay_order(units: Column, created: Column, as_of, half_life_days: float = DEFAULT_HALF_LIFE_DAYS) -> Column:
    """Orders polls as their decayed scores do; scores that are equal in exact arithmetic are equal here.

    ``units`` is the undecayed score in whole units.  Twice the units one
    half-life older is the same score, so factors of two become time.
    """
    low = units.bitwiseAND(-units)
    half_life = F.lit(half_life_days * 86_400_000_000.0)
    age = F.greatest(F.lit(0), F.unix_micros(ts_lit(as_of)) - F.unix_micros(created))
    newer = (F.round(F.log2(low)) * half_life - age) / half_life
    return F.when(units == 0, F.lit(0.0)).otherwise(units / low * F.pow(F.lit(2.0), newer))


def decayed(value: Column, created: Column, as_of, half_life_days: float = DEFAULT_HALF_LIFE_DAYS,
            decay: bool = True) -> Column:
    """value * 0.5 ^ (age_days / half_life_days), or value itself without decay."""
    if not decay:
        return value
    return value * F.pow(F.lit(0.5), age_days(created, as_of) / F.lit(float(half_life_days)))
