"""Generic data-quality measurements, each returned as a one-row DataFrame.

Each check is an aggregate, never a ``.count()`` action, so several checks can
be combined into one job and nothing but the single result row reaches the
driver.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.operators.lookups import orphan_rows


def row_count(df: DataFrame, alias: str = "value") -> DataFrame:
    """Number of rows."""
    return df.agg(F.count(F.lit(1)).alias(alias))


def null_count(df: DataFrame, column: str, alias: str = "value") -> DataFrame:
    """Number of rows where `column` is NULL."""
    return df.agg(F.count_if(F.col(column).isNull()).alias(alias))


def duplicate_count(df: DataFrame, keys: Sequence[str], alias: str = "value") -> DataFrame:
    """Rows beyond the first per key; NULL keys count as one value.

    The key is wrapped in a struct, which is never NULL itself, so a NULL key
    is counted as a value instead of being skipped.
    """
    distinct = F.count_distinct(F.struct(*[F.col(k) for k in keys]))
    return df.agg((F.count(F.lit(1)) - distinct).alias(alias))


def orphan_count(
    child: DataFrame, parent: DataFrame, child_key: str, parent_key: str | None = None,
    alias: str = "value",
) -> DataFrame:
    """Rows of `child` with no matching `parent` row; NULL matches NULL."""
    return row_count(orphan_rows(child, parent, child_key, parent_key), alias)
