"""Column-level helpers shared by the operators (no UDFs: all built-in expressions)."""

from storepulse.functions.exprs import (
    date_lit,
    with_pct,
    with_ratio,
    timestamp_lit,
)

__all__ = ["date_lit", "with_pct", "with_ratio", "timestamp_lit"]
