"""Dimension lookups and the joins around them.

All are equi-joins.  No side is hinted for broadcast: with adaptive execution
Spark broadcasts a dimension only after measuring it below the broadcast
threshold, and otherwise shuffles both sides and splits skewed keys.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_MATCH = "__starmart_matched"


def lookup_key(
    df: DataFrame,
    dim: DataFrame,
    on: Sequence[tuple[str | Column, str]],
    key: str,
    alias: str | None = None,
    null_safe: bool = False,
) -> DataFrame:
    """Add the dimension key matching `on` (pairs of fact expression, dim column).

    A miss gives NULL; fact rows are never dropped or repeated because each
    dimension holds one row per natural key.  With `null_safe` a NULL value
    matches the dimension's NULL member.
    """
    target = alias or key
    names = [f"__starmart_lk{i}" for i in range(len(on))]
    right = dim.select(*[F.col(d).alias(n) for (_, d), n in zip(on, names)], F.col(key).alias(target))
    cond = None
    for (left, _), n in zip(on, names):
        left_col = F.col(left) if isinstance(left, str) else left
        eq = left_col.eqNullSafe(F.col(n)) if null_safe else left_col == F.col(n)
        cond = eq if cond is None else cond & eq
    return df.join(right, cond, "left").drop(*names)


def attach_label(
    df: DataFrame, dim: DataFrame, key: str, label: str, alias: str | None = None
) -> DataFrame:
    """Add a dimension label by key (the reverse lookup used by reports)."""
    target = alias or label
    k = "__starmart_label_key"
    right = dim.select(F.col(key).alias(k), F.col(label).alias(target))
    return df.join(right, F.col(key) == F.col(k), "left").drop(k)


def join_with_match_flag(
    left: DataFrame, right: DataFrame, on: str, flag: str
) -> DataFrame:
    """Left join on a non-null key and add a 0/1 flag telling whether it matched."""
    marked = right.withColumn(_MATCH, F.lit(1))
    joined = left.join(marked, on, "left")
    return joined.withColumn(flag, F.col(_MATCH).isNotNull().cast("int")).drop(_MATCH)


def orphan_rows(
    child: DataFrame, parent: DataFrame, child_key: str, parent_key: str | None = None
) -> DataFrame:
    """Rows of `child` whose key is in no `parent` row; NULL matches NULL."""
    pk = "__starmart_parent_key"
    keys = parent.select(F.col(parent_key or child_key).alias(pk)).distinct()
    return child.join(keys, F.col(child_key).eqNullSafe(F.col(pk)), "left_anti")


def translate_labels(
    labels: DataFrame, translations: DataFrame, key: str, translated: str, target: str
) -> DataFrame:
    """Add `target`: the translation of `key` where one exists, else the label itself.

    When several translations share a key the smallest wins, so the result never
    depends on row order; a NULL label stays NULL.
    """
    t = "__starmart_translated"
    one = translations.where(F.col(key).isNotNull()).groupBy(key).agg(F.min(translated).alias(t))
    joined = labels.join(one, key, "left")
    return joined.withColumn(
        target, F.when(F.col(key).isNotNull(), F.coalesce(F.col(t), F.col(key)))
    ).drop(t)
