"""Column expressions shared by the builders and reports.

All of them compose built-in Spark functions, so they stay inside whole-stage
code generation and never call back into Python.
"""

from starmart.functions.dates import date_key, elapsed_days, elapsed_hours, year_month
from starmart.functions.labels import UNKNOWN, fill_unknown, normalize_label
from starmart.functions.numeric import (
    as_money,
    item_total_value,
    numeric_value,
    pct,
    round_half_up,
    round_money,
)

__all__ = [
    "UNKNOWN",
    "as_money",
    "date_key",
    "elapsed_days",
    "elapsed_hours",
    "fill_unknown",
    "item_total_value",
    "normalize_label",
    "numeric_value",
    "pct",
    "round_half_up",
    "round_money",
    "year_month",
]
