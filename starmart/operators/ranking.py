"""Label dimensions and top-k selection."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.functions.labels import fill_unknown, normalize_label
from starmart.operators.keys import Numbering, with_row_key


def label_dimension(
    source: DataFrame,
    column: str,
    key: str,
    label: str | None = None,
    normalize: bool = True,
    fill: bool = True,
    extra_members: Sequence[str] = (),
    number: Numbering = with_row_key,
) -> DataFrame:
    """Distinct labels of `column`, keyed 1..n in code-point order, NULL last.

    With `normalize` labels are trimmed and lower-cased first; with `fill` a
    missing label becomes 'unknown', otherwise NULL stays a member.
    `extra_members` are added once each (the payment groups, for example), and
    `number` may key the members otherwise.
    """
    name = label or column
    value = F.col(column)
    if normalize:
        value = normalize_label(value)
    if fill:
        value = fill_unknown(value)
    members = source.select(value.alias(name))
    if extra_members:
        spark = source.sparkSession
        extra = spark.createDataFrame([(m,) for m in extra_members], f"{name} string")
        members = members.unionByName(extra)
    return number(members.distinct(), key, [name], unique=True)


def top_k(df: DataFrame, k: int, order_by: Sequence[Column]) -> DataFrame:
    """The first `k` rows in `order_by` order (a sorted limit, planned as top-k)."""
    return df.orderBy(*order_by).limit(k)
