"""Column expressions for result visibility and voting state.

The web interface hides counts *before* the voting end; the public
programming interface compares the other way round and hides them *after*
the end.  Both rules are kept, each with its exact comparison, because
callers of either interface depend on what they return.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F


def ts_lit(value: str | datetime | Column) -> Column:
    """A timestamp literal from an ISO string ('2026-05-01T00:00:00Z'), a datetime or a column."""
    if isinstance(value, Column):
        return value
    if isinstance(value, datetime):
        return F.lit(value)
    return F.lit(value).cast("timestamp")


def hide_flag(hide: str | Column = "hide_results") -> Column:
    """The stored hide flag; null (column not yet set) means false."""
    return F.coalesce(F.col(hide) if isinstance(hide, str) else hide, F.lit(False))


def results_hidden(as_of, hide="hide_results", end="voting_end_utc") -> Column:
    """Web rule: counts read as zero while results are hidden and the end lies after ``as_of``."""
    end_c = F.col(end)
    return hide_flag(hide) & end_c.isNotNull() & (end_c > ts_lit(as_of))


def results_hidden_as_coded(as_of, hide="hide_results", end="voting_end_utc") -> Column:
    """Public-interface rule: counts read as zero once ``as_of`` is past the end of a hiding poll."""
    end_c = F.col(end)
    return hide_flag(hide) & end_c.isNotNull() & (ts_lit(as_of) > end_c)


def voting_open(as_of, end="voting_end_utc") -> Column:
    """Votes are accepted until the end instant inclusive; no end date means never closing."""
    end_c = F.col(end)
    return end_c.isNull() | (end_c >= ts_lit(as_of))


def status(as_of, hide="hide_results", end="voting_end_utc") -> Column:
    """'no_deadline', 'ended' (strictly past the end), else 'open_hidden' or 'open'."""
    end_c = F.col(end)
    return (F.when(end_c.isNull(), F.lit("no_deadline"))
            .when(ts_lit(as_of) > end_c, F.lit("ended"))
            .when(hide_flag(hide), F.lit("open_hidden"))
            .otherwise(F.lit("open")))


def can_show_results(as_of, hide="hide_results", end="voting_end_utc") -> Column:
    end_c = F.col(end)
    return end_c.isNull() | (ts_lit(as_of) > end_c) | ~hide_flag(hide)
