"""Generic DataFrame operators: versions, joins, aggregates and repeated rows."""

from gridcase.operators.relational import (
    broadcast_bounded_by, broadcast_if_small, crosstab_totals, dense_daily, expand_by, latest_version,
    repeated_rows, row_count_at_most, summarize, union_tables)

__all__ = [
    "broadcast_bounded_by", "broadcast_if_small", "crosstab_totals", "dense_daily", "expand_by",
    "latest_version", "repeated_rows", "row_count_at_most", "summarize", "union_tables",
]
