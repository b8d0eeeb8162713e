"""Time expressions that do not depend on the session time zone."""

from __future__ import annotations

import zoneinfo

from pyspark.sql import Column
from pyspark.sql import functions as F

# Windows zone names seen in user profiles and the IANA zones they stand for.
WINDOWS_ZONES = {
    "Pacific Standard Time": "America/Los_Angeles",
    "W. Europe Standard Time": "Europe/Berlin",
}

# IANA names known to the tz database shipped with Python, less names Spark cannot convert:
# 'Factory' and 'localtime' are not real zones, and 'ROC' is a legacy link the JVM's zone database lacks.
NOT_CONVERTIBLE = {"Factory", "localtime", "ROC"}
IANA_ZONES = sorted(z for z in zoneinfo.available_timezones() if z not in NOT_CONVERTIBLE)


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def utc_wall(ts: str | Column) -> Column:
    """The UTC wall-clock time of an instant as ``timestamp_ntz``, whatever the session zone."""
    seconds = (F.unix_micros(_col(ts).cast("timestamp")) / F.lit(1_000_000).cast("decimal(7,0)")).cast("decimal(18,6)")
    return F.lit("1970-01-01 00:00:00").cast("timestamp_ntz") + F.make_dt_interval(secs=seconds)


def utc_date(ts: str | Column) -> Column:
    """UTC calendar date of an instant."""
    return F.to_date(utc_wall(ts))


def zone_name(zone: str | Column) -> Column:
    """A usable IANA zone: IANA names pass, known Windows names map, anything else is 'UTC'."""
    if not IANA_ZONES:
        raise RuntimeError("this machine has no time-zone database; install the tzdata package")
    z = _col(zone)
    mapped = F.lit(None).cast("string")
    for win, iana in WINDOWS_ZONES.items():
        mapped = F.when(z == win, F.lit(iana)).otherwise(mapped)
    return F.when(z.isin(IANA_ZONES), z).otherwise(F.coalesce(mapped, F.lit("UTC")))


def local_wall(ts: str | Column, zone: str | Column) -> Column:
    """Wall-clock time of an instant in ``zone`` (daylight saving applied) as ``timestamp_ntz``."""
    return F.convert_timezone(F.lit("UTC"), _col(zone), utc_wall(ts))
