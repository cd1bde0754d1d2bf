"""Generic dimensional-modelling operators: keys, de-duplication, lookups, checks.

They take column names and know nothing about orders or leads; the warehouse
builders in :mod:`starmart.plans` compose them.
"""

from starmart.operators.checks import duplicate_count, null_count, orphan_count, row_count
from starmart.operators.keys import dedupe_keep_first, with_row_key
from starmart.operators.lookups import (
    attach_label,
    join_with_match_flag,
    lookup_key,
    orphan_rows,
    translate_labels,
)
from starmart.operators.measures import allocate, group_total, min_support
from starmart.operators.ranking import label_dimension, top_k

__all__ = [
    "allocate",
    "attach_label",
    "dedupe_keep_first",
    "duplicate_count",
    "group_total",
    "join_with_match_flag",
    "label_dimension",
    "lookup_key",
    "min_support",
    "null_count",
    "orphan_count",
    "orphan_rows",
    "row_count",
    "top_k",
    "translate_labels",
    "with_row_key",
]
