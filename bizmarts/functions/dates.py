"""Date expressions.  ``as_of=None`` means the current date, evaluated by Spark."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

AsOf = dt.date | str | None


def as_of_column(as_of: AsOf = None) -> Column:
    """The evaluation date as a DATE column: a literal, or ``current_date()``."""
    if as_of is None:
        return F.current_date()
    if isinstance(as_of, str):
        as_of = dt.date.fromisoformat(as_of)
    return F.lit(as_of)


def year_start(d: Column) -> Column:
    """1 January of the date's year (a DATE; ``date_trunc`` would give a timestamp)."""
    return F.trunc(d, "year")


def years_back_start(as_of: AsOf, years: int) -> Column:
    """1 January of (as_of's year - years), with no upper bound implied."""
    return F.add_months(year_start(as_of_column(as_of)), -12 * years)


def month_start(d: Column) -> Column:
    return F.trunc(d, "month")


def quarter_start(d: Column) -> Column:
    return F.trunc(d, "quarter")


def utc_date(ts: Column) -> Column:
    """UTC calendar date of a timestamp, independent of the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(86_400_000_000)).cast("int"))


def utc_midnight(d: Column) -> Column:
    """Midnight UTC of a date, as a timestamp instant."""
    return F.timestamp_seconds(F.unix_date(d).cast("bigint") * F.lit(86_400))
