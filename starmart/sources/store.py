"""Store a warehouse as Parquet and read it back.

Each refresh is written to its own folder, ``<location>/refresh=<id>/<table>``,
and is published by writing a small manifest last.  Readers always use the
newest refresh that has a manifest, so they never see tables of two refreshes
mixed, and a stopped refresh is simply never published.  A refresh never
overwrites a folder that a running reader may still scan.

The manifest lists the folders that hold each table.  A full refresh has one
per table.  A refresh that writes only changes stores tables in parts by key
and lists unchanged parts where an earlier refresh left them.  Older refreshes
are left in place; a retention policy may remove folders that no kept
manifest lists.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable
from concurrent.futures import ThreadPoolExecutor
from dataclasses import astuple, dataclass
from datetime import datetime, timezone

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.schemas import WAREHOUSE

MANIFEST = "manifest"
PART = "part"


class WarehouseNotFoundError(FileNotFoundError):
    """Raised when a warehouse, a refresh or a table is absent."""


@dataclass(frozen=True)
class Stored:
    """A folder with rows of a table: all of them, or those of one part.

    `folder` is relative to the warehouse and None for a table without rows.
    Keys from `next_key` on were never given to a row; None if not recorded.
    """

    table_name: str
    row_count: int
    folder: str | None
    part: int | None = None
    next_key: int | None = None


_MANIFEST_COLUMNS = (
    "refresh_id string, table_name string, row_count bigint, folder string, part bigint, next_key bigint"
)


def _root(location: str) -> str:
    return location.rstrip("/")


def new_refresh_id() -> str:
    """A refresh id that sorts by creation time."""
    stamp = datetime.now(timezone.utc).strftime("%Y%m%dT%H%M%S%fZ")
    return f"{stamp}-{uuid.uuid4().hex[:8]}"


def refresh_path(location: str, refresh: str) -> str:
    return f"{_root(location)}/refresh={refresh}"


def publish(spark: SparkSession, location: str, refresh: str, stored: Iterable[Stored]) -> DataFrame:
    """Make a refresh visible to readers; returns ``(table_name, row_count)`` per table."""
    path = f"{refresh_path(location, refresh)}/{MANIFEST}"
    manifest = spark.createDataFrame([(refresh, *astuple(s)) for s in stored], _MANIFEST_COLUMNS)
    manifest.coalesce(1).write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path).groupBy("table_name").agg(F.sum("row_count").alias("row_count"))


def write_warehouse(
    spark: SparkSession,
    tables: dict[str, DataFrame],
    location: str,
    refresh: str | None = None,
    parallelism: int = 8,
) -> DataFrame:
    """Write every table of one refresh, then publish it with a manifest.

    Tables are written concurrently; the manifest is written only after all
    of them succeeded.  Returns ``(table_name, row_count)`` per written table,
    counted from the written files.
    """
    refresh = refresh or new_refresh_id()

    def write(item: tuple[str, DataFrame]) -> Stored:
        name, df = item
        path = f"{refresh_path(location, refresh)}/{name}"
        df.write.mode("errorifexists").parquet(path)
        # Parquet footers hold row counts, so this reads no table data.
        return Stored(name, spark.read.parquet(path).count(), f"refresh={refresh}/{name}")

    with ThreadPoolExecutor(max_workers=max(1, parallelism)) as pool:
        stored = list(pool.map(write, tables.items()))
    return publish(spark, location, refresh, stored)


def write_parts(
    rows: DataFrame, location: str, refresh: str, name: str, next_key: int | None, together: bool = False
) -> list[Stored]:
    """Write rows with a column `part` as one folder per part, each file sorted by the first column.

    A part is written by one task, so its size must be bounded.  Where the rows of a part
    stand `together` already, they are written without a shuffle, by a few tasks at most.
    """
    path = f"{refresh_path(location, refresh)}/{name}"
    key = next(c for c in rows.columns if c != PART)
    dealt = rows if together else rows.repartition(PART)
    dealt.sortWithinPartitions(PART, key).write.mode("errorifexists").partitionBy(PART).parquet(path)
    try:
        counts = rows.sparkSession.read.parquet(path).groupBy(PART).count().collect()
    except AnalysisException:  # no row, so no file to read a schema from
        counts = []
    folder = f"refresh={refresh}/{name}"
    return [Stored(name, n, f"{folder}/{PART}={part}", part, next_key) for part, n in sorted(counts)]


def current_refresh(spark: SparkSession, location: str) -> str:
    """The newest published refresh id under `location`."""
    try:
        manifests = spark.read.parquet(f"{_root(location)}/refresh=*/{MANIFEST}")
        row = manifests.agg(F.max("refresh_id").alias("r")).first()
    except AnalysisException as exc:
        raise WarehouseNotFoundError(f"no published warehouse under {location}") from exc
    if row is None or row["r"] is None:
        raise WarehouseNotFoundError(f"no published warehouse under {location}")
    return row["r"]


class StoredWarehouse:
    """Tables of one published refresh, read lazily by name."""

    def __init__(self, spark: SparkSession, location: str, refresh: str | None = None):
        self.spark = spark
        self.location = location
        self.refresh = refresh or current_refresh(spark, location)
        self._tables: dict[str, DataFrame] = {}
        self._stored: dict[str, list[Stored]] | None = None

    def stored(self, name: str) -> list[Stored]:
        """The folders that hold a table."""
        if self._stored is None:
            path = f"{refresh_path(self.location, self.refresh)}/{MANIFEST}"
            found: dict[str, list[Stored]] = {}
            for row in self.spark.read.parquet(path).drop("refresh_id").collect():
                found.setdefault(row["table_name"], []).append(Stored(**row.asDict()))
            self._stored = found
        if name not in self._stored:
            raise WarehouseNotFoundError(
                f"table {name} is absent from refresh {self.refresh} under {self.location}")
        return self._stored[name]

    def table(self, name: str) -> DataFrame:
        if name not in self._tables:
            self._tables[name] = read_stored(self.spark, self.location, name, self.stored(name))
        return self._tables[name]


def read_stored(spark: SparkSession, location: str, name: str, stored: Iterable[Stored]) -> DataFrame:
    """The rows of a table in the given folders; raises if one is gone."""
    paths = [f"{_root(location)}/{s.folder}" for s in stored if s.folder]
    if not paths:
        return spark.createDataFrame([], WAREHOUSE[name])
    try:
        return spark.read.parquet(*paths)
    except AnalysisException as exc:
        raise WarehouseNotFoundError(f"table {name} is incomplete under {location}") from exc


def load_table(spark: SparkSession, location: str, name: str) -> DataFrame:
    """Read one table of the current refresh; raises if it is absent."""
    return StoredWarehouse(spark, location).table(name)
