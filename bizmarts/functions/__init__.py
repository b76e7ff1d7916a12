"""Column expressions shared by the reports; all are Spark built-ins (codegen, no UDF)."""

from bizmarts.functions.dates import (
    as_of_column,
    month_start,
    quarter_start,
    utc_date,
    year_start,
    years_back_start,
)
from bizmarts.functions.numeric import round_ratio, rounded_percent

__all__ = [
    "as_of_column",
    "month_start",
    "quarter_start",
    "utc_date",
    "year_start",
    "years_back_start",
    "round_ratio",
    "rounded_percent",
]
