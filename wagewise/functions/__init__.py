"""Column expressions shared by the jobs (all Spark built-ins)."""

from wagewise.functions.columns import (
    canonical_text,
    count_text,
    direction,
    loan_limit,
    money_text,
    month_start,
    ts_text,
    wall_clock,
    winner,
)

__all__ = ["canonical_text", "count_text", "direction", "loan_limit", "money_text",
           "month_start", "ts_text", "wall_clock", "winner"]
