"""Bring a stored warehouse up to date by writing only what changed.

Tables are stored in parts of neighbouring keys.  A refresh compares the rows
that the sources give now with the stored ones, and writes the parts in which
rows came, went or changed; the others stay where they are.  Members of a
dimension keep their surrogate keys for good and no key is given out twice, so
facts of unchanged members stay equal as well.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starmart.operators.keys import Numbering, lasting_keys, with_row_key
from starmart.plans.warehouse import BUILD_WAVES, Warehouse
from starmart.schemas import DIMENSIONS, FACTS, WAREHOUSE, WAREHOUSE_TABLES
from starmart.session import freeze
from starmart.sources.raw import Sources
from starmart.sources.store import (
    PART,
    Stored,
    StoredWarehouse,
    WarehouseNotFoundError,
    new_refresh_id,
    publish,
    read_stored,
    write_parts,
)

PART_ROWS = 1_000_000
_NEW, _OLD, _FROM, _TO = "__starmart_new", "__starmart_old", "__starmart_from", "__starmart_to"
_HASHES = ["__starmart_h0", "__starmart_h1"]

#: The surrogate key of each table that has one.
SURROGATES = {
    name: WAREHOUSE[name].fields[0].name
    for name in [*DIMENSIONS, *FACTS] if name != "dim_date"
}


class _Update(Warehouse):
    """Tables built from new sources with the keys of a stored warehouse."""

    def __init__(self, sources: Sources, before: StoredWarehouse | None):
        super().__init__(sources)
        self.before = before

    def numbering(self, name: str) -> Numbering:
        if self.before is None:
            return with_row_key
        if name in FACTS:
            # Rows of a fact are known by all they hold; only new ones get a key, later.
            return lambda rows, key, order_by, unique=False: rows.withColumn(key, F.lit(None).cast("long"))
        return lasting_keys(self.before.table(name), _next_key(self.before, name))

    def replace(self, name: str, table: DataFrame) -> None:
        self._tables[name] = table


def _next_key(before: StoredWarehouse, name: str) -> int:
    recorded = [s.next_key for s in before.stored(name) if s.next_key is not None]
    highest = before.table(name).agg(F.max(SURROGATES[name])).first()[0]
    return max([*recorded, (highest or 0) + 1])


def _with_part(rows: DataFrame, name: str, part_rows: int) -> DataFrame:
    key = SURROGATES.get(name)
    return rows.withColumn(PART, F.expr(f"`{key}` div {part_rows}") if key else F.lit(0).cast("long"))


def _with_hashes(rows: DataFrame, content: list[str]) -> DataFrame:
    """Two hashes of the content, 96 bits in all, to find equal rows by."""
    return rows.withColumns({_HASHES[0]: F.xxhash64(*content), _HASHES[1]: F.hash(*content)})


def changed_rows(old: DataFrame, new: DataFrame, content: list[str]) -> DataFrame:
    """The distinct rows that two tables hold in different numbers.

    Returns the `content` columns, how often each row is in either table, and the
    first and last part of the old table that hold it (`old` has a column `part`).
    """
    sides = old.select(*content, F.lit(0).alias(_NEW), F.lit(1).alias(_OLD), PART).unionByName(
        new.select(*content, F.lit(1).alias(_NEW), F.lit(0).alias(_OLD), F.lit(None).cast("long").alias(PART))
    )
    return sides.groupBy(*content).agg(
        F.sum(_NEW).alias(_NEW), F.sum(_OLD).alias(_OLD), F.min(PART).alias(_FROM), F.max(PART).alias(_TO)
    ).where(F.col(_NEW) != F.col(_OLD))


def rewritten_rows(stored: DataFrame, gone: DataFrame, more: DataFrame, content: list[str]) -> DataFrame:
    """The `stored` rows without those in `gone` (part and hashes of the content), and `more` rows.

    All are dealt by part, so the rows of a part meet where they are written: one shuffle does.
    """
    dealt = _with_hashes(stored, content).withColumn(_OLD, F.lit(False)).unionByName(
        gone.withColumn(_OLD, F.lit(True)), allowMissingColumns=True).unionByName(
        _with_hashes(more, content).withColumn(_OLD, F.lit(None).cast("boolean"))).repartition(PART)
    # Added rows have no mark and are looked at apart, so nothing removes them.
    removed = F.max(_OLD).over(Window.partitionBy(PART, *_HASHES, F.col(_OLD).isNull()))
    return dealt.withColumn(_NEW, removed).where(~F.coalesce(_NEW, F.lit(False))).select(*stored.columns)


def _store_changes(
    before: StoredWarehouse, name: str, new: DataFrame, refresh: str, part_rows: int
) -> tuple[list[Stored], int, int]:
    """Write the changed parts of a table; returns all its folders, and rows added and removed."""
    spark, columns = before.spark, WAREHOUSE[name].fieldNames()
    stored, key = before.stored(name), SURROGATES.get(name)
    content = [c for c in columns if not (name in FACTS and c == key)]
    old = _with_part(before.table(name), name, part_rows)
    if name == "fact_order_performance":
        # New order lines come out of their joins dealt by order; so dealt, the stored ones meet them in place.
        old = old.repartition("order_id")
    changed = freeze(changed_rows(old, new, content), "changes")

    fewer = F.col(_OLD) > F.col(_NEW)
    difference = F.col(_NEW) - F.col(_OLD)
    added, removed = changed.agg(
        F.sum(F.greatest(difference, F.lit(0))), F.sum(F.greatest(-difference, F.lit(0)))).first()
    if not added and not removed:
        return stored, 0, 0

    # Copies of a row cannot be told apart, so where their number fell those that stay are written anew.
    times = F.when(fewer, F.col(_NEW)).otherwise(difference)
    more = changed.where(times > 0).select(*content, F.explode(F.sequence(F.lit(1).cast("long"), times)).alias(_NEW))
    next_key = _next_key(before, name) if key else None
    if name in FACTS:
        order = _fact_order(name, content)
        more = with_row_key(more, key, [*order, _NEW], unique=True).withColumn(key, F.col(key) + (next_key - 1))
    more = freeze(_with_part(more.select(*columns), name, part_rows), "added")
    if key:
        next_key = max(next_key, (more.agg(F.max(key)).first()[0] or 0) + 1)

    # Only the small numbers of parts that hold a removed row or get an added one are collected.
    gone = _with_hashes(changed.where(fewer), content).select(
        F.explode(F.sequence(_FROM, _TO)).alias(PART), *_HASHES)
    touched = gone.select(PART).union(more.select(PART))
    touched = {row[PART] for row in touched.distinct().collect()}
    stale = [s for s in stored if s.part is None or s.part in touched]
    rows = rewritten_rows(_with_part(read_stored(spark, before.location, name, stale), name, part_rows), gone, more, content)
    written = write_parts(rows, before.location, refresh, name, next_key, together=True)
    now = [s for s in stored if s not in stale and s.folder] + written
    # Every folder records the next key, so that it is known whichever of them later goes.
    now = [replace(s, next_key=next_key) for s in now] or [Stored(name, 0, None, None, next_key)]
    return now, int(added), int(removed)


def _fact_order(name: str, content: list[str]) -> list[str]:
    """New order lines are numbered by purchase date first, as in a full refresh."""
    first = [c for c in content if c == "purchase_date_key"]
    return first + [c for c in content if c not in first]


def refresh_changes(
    spark: SparkSession, sources: Sources, location: str, part_rows: int = PART_ROWS, parallelism: int = 8
) -> DataFrame:
    """Refresh the warehouse at `location`, writing only parts of tables that changed.

    Without a published warehouse there, all fifteen tables are written.  Afterwards each
    table equals that of a full refresh except for surrogate keys.  The refresh is
    published as a whole; one that was stopped is never seen, and running it again gives
    the same warehouse.  `part_rows` is the number of keys in a part, which one task writes.

    Returns ``(table_name, row_count, added_count, removed_count)`` per table.  Repeated
    rows count each, and a changed row counts as one removed and one added.
    """
    try:
        before = StoredWarehouse(spark, location)
    except WarehouseNotFoundError:
        before = None
    refresh = new_refresh_id()
    wh = _Update(sources, before)

    def store(name: str) -> tuple[str, list[Stored], int, int]:
        new = wh.table(name)
        if before is None:
            key = SURROGATES.get(name)
            next_key = (new.agg(F.max(key)).first()[0] or 0) + 1 if key else None
            # Tables with new keys are stored in the order of these.
            written = write_parts(
                _with_part(new, name, part_rows), location, refresh, name, next_key, together=key is not None)
            return name, written or [Stored(name, 0, None, None, next_key)], sum(s.row_count for s in written), 0
        return name, *_store_changes(before, name, new, refresh, part_rows)

    results = []
    with ThreadPoolExecutor(max_workers=max(1, parallelism)) as pool:
        for wave in BUILD_WAVES:
            wh.materialize(wave, parallelism)
            for name, stored, added, removed in pool.map(store, [n for n in wave if n in WAREHOUSE_TABLES]):
                results.append((name, stored, added, removed))
                # Later tables, the quality report among them, read what was stored.
                wh.replace(name, read_stored(spark, location, name, stored))
    publish(spark, location, refresh, [s for _, stored, _, _ in results for s in stored])
    return spark.createDataFrame(
        [(name, sum(s.row_count for s in stored), added, removed) for name, stored, added, removed in results],
        "table_name string, row_count bigint, added_count bigint, removed_count bigint",
    )
