"""Surrogate keys and first-row-per-key de-duplication.

Both work on tables of any size without moving all rows into one partition.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import reduce
from operator import and_, or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.session import freeze

#: Gives rows a key: (rows, key name, order_by, unique) as :func:`with_row_key` takes them.
Numbering = Callable[..., DataFrame]

_POS = "__starmart_pos"
_TIE = "__starmart_tie"
_PART = "__starmart_part"
_COUNT = "__starmart_count"
_PICK = "__starmart_pick"
_ROW_BITS = 33  # monotonically_increasing_id keeps the row index in its low 33 bits


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def with_row_key(
    df: DataFrame, key_name: str, order_by: Sequence[str | Column], unique: bool = False
) -> DataFrame:
    """Prepend a gapless 1..n key that follows `order_by` (ascending, NULLs last).

    A global ``row_number()`` would move every row into one partition.  Instead
    rows are range-partitioned and sorted on the order, each row takes its
    position inside its partition, and the running row count of the earlier
    partitions is added.  Positions are taken while the sorted partitions are
    written as Parquet to the shared checkpoint folder (see
    :func:`starmart.session.freeze`), so the stored positions are the ones that
    get counted and numbered, even if an executor is lost, and readers of the
    keyed table get column pruning.

    Pass `unique=True` when `order_by` never ties (a natural key): partition
    assignment then depends only on the values and the partitioner's fixed
    bounds, so a retried task reproduces it.

    Otherwise rows that tie on the whole order are exact copies.  A large group
    of copies must not land in one partition, so copies are counted, combined
    map-side, and dealt out again with a number each, which gives every row a
    place of its own in the order.  Which copy takes which key cannot be told
    apart, so the keyed table is the same on every run.
    """
    columns = list(df.columns)
    order = [_col(c).asc_nulls_last() for c in order_by]
    if not unique:
        counted = df.groupBy(*columns).agg(F.count(F.lit(1)).alias(_TIE))
        df = counted.withColumn(_TIE, F.explode(F.sequence(F.lit(1).cast("long"), F.col(_TIE))))
        order.append(F.col(_TIE).asc())
    ranged = freeze(
        df.repartitionByRange(*order)
        .sortWithinPartitions(*order)
        .drop(_TIE)
        .withColumn(_POS, F.monotonically_increasing_id()),
        "keys",
    )
    part = F.shiftright(F.col(_POS), _ROW_BITS)
    # Row counts per partition: one small row per partition (the partition count
    # bounds it), computed once here.  Readers of the keyed table look them up in
    # a constant instead of a join, after which Spark would take the table for many
    # times its size and shuffle whole facts to look up a dimension of a few rows.
    counts = dict(
        ranged.groupBy(part.alias(_PART)).agg(F.count(F.lit(1)).alias(_COUNT)).collect()
    )
    offsets = [0]
    for pid in range(max(counts, default=0)):
        offsets.append(offsets[-1] + counts.get(pid, 0))
    local = F.col(_POS).bitwiseAND(F.lit((1 << _ROW_BITS) - 1))
    offset = F.element_at(F.lit(offsets).cast("array<long>"), (part + 1).cast("int"))
    keyed = ranged.withColumn(key_name, (offset + local + 1).cast("long"))
    return keyed.select(key_name, *columns)


def lasting_keys(previous: DataFrame, next_key: int) -> Numbering:
    """Number members so that those in `previous` keep their keys and new ones get unused keys.

    New members get `next_key` and the keys after it, in their order.  `order_by` names the
    columns that tell members apart; NULL is a member like any other.
    """

    def number(
        df: DataFrame, key_name: str, order_by: Sequence[str], unique: bool = True
    ) -> DataFrame:
        known = previous.select(key_name, *[F.col(c).alias(f"__starmart_{c}") for c in order_by])
        same = [F.col(c) == F.col(f"__starmart_{c}") for c in order_by]
        alike = [F.col(c).eqNullSafe(F.col(f"__starmart_{c}")) for c in order_by]
        # Members with a NULL are matched apart: a null-safe join would shuffle all members
        # again, though they were just brought together by these columns.
        has_null = reduce(or_, [F.col(c).isNull() for c in order_by])
        known_null = reduce(or_, [F.col(f"__starmart_{c}").isNull() for c in order_by])
        matched = df.where(~has_null).join(known, reduce(and_, same), "left").unionByName(
            df.where(has_null).join(known.where(known_null), reduce(and_, alike), "left"))
        members = freeze(matched.select(key_name, *df.columns), "members")
        new = members.where(F.col(key_name).isNull()).drop(key_name)
        new = with_row_key(new, key_name, order_by, unique)
        return members.where(F.col(key_name).isNotNull()).unionByName(
            new.withColumn(key_name, F.col(key_name) + (next_key - 1))
        )

    return number


def dedupe_keep_first(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str] | None = None
) -> DataFrame:
    """One row per key: the first by `order_by` ascending with NULLs last.

    `order_by` defaults to the remaining columns in their stored order.  The
    survivor is chosen by an aggregate, so a key with very many rows is
    combined map-side instead of being gathered into one task.
    """
    rest = [c for c in df.columns if c not in keys]
    order = list(order_by) if order_by is not None else rest
    ranking = []
    for i, c in enumerate(order):
        ranking += [F.col(c).isNull().alias(f"_n{i}"), F.col(c).alias(f"_v{i}")]
    # Values that the order compares are taken from there, not carried a second time.
    held = {c: f"_v{i}" for i, c in enumerate(order)}
    payload = [F.col(c).alias(c) for c in rest if c not in held]
    picked = df.groupBy(*keys).agg(F.min(F.struct(*ranking, *payload)).alias(_PICK))
    return picked.select(*keys, *[F.col(f"{_PICK}.{held.get(c, c)}").alias(c) for c in rest]).select(
        *df.columns
    )
