"""Reusable DataFrame operators the reports are assembled from."""

from bizmarts.operators.hierarchy import ancestor_closure, parent_edges
from bizmarts.operators.latest import latest_row_per_key, rows_on_latest_value, rows_on_latest_value_at
from bizmarts.operators.ranking import count_below, sort_nulls_high, sort_nulls_low, top_k_per_group
from bizmarts.operators.sessions import daily_counts, gap_sessions

__all__ = [
    "ancestor_closure",
    "parent_edges",
    "latest_row_per_key",
    "rows_on_latest_value",
    "rows_on_latest_value_at",
    "count_below",
    "sort_nulls_high",
    "sort_nulls_low",
    "top_k_per_group",
    "daily_counts",
    "gap_sessions",
]
