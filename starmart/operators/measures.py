"""Group totals, proportional allocation and minimum-support filters."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def group_total(
    df: DataFrame, keys: Sequence[str], value: str, alias: str, exact: bool = True
) -> DataFrame:
    """Add the sum of `value` over each group of `keys` to every row.

    Written as an aggregate joined back on the keys rather than a window: the
    aggregate combines map-side and adaptive execution can split a very large
    group in the join, where a window would hold the whole group in one task.
    With `exact` the sum is taken as DECIMAL(28,6), so it does not depend on
    the order in which partitions are combined.
    """
    v = F.col(value).cast("decimal(28,6)") if exact else F.col(value)
    totals = df.groupBy(*keys).agg(F.sum(v).cast("double").alias(alias))
    return df.join(totals, list(keys), "left")


def allocate(amount: str | Column, weight: str | Column, total: str | Column) -> Column:
    """`amount` x `weight` / `total`: a share in proportion to weight.

    NULL when the amount is NULL or the total is not positive; not rounded.
    """
    a, w, t = (F.col(c) if isinstance(c, str) else c for c in (amount, weight, total))
    return F.when(a.isNotNull() & (t > 0), a * w / t)


def min_support(groups: DataFrame, count: str, threshold: int) -> DataFrame:
    """Keep groups whose `count` is at least `threshold` (a HAVING clause)."""
    return groups.where(F.col(count) >= F.lit(threshold))
