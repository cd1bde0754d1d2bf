"""Read the ten raw marketplace sources by name with declared schemas.

Each source is found by its table name under one location, as Parquet (the
default) or as CSV with a header line.  Columns are bound by name and cast to
the declared type, so column order and extra columns in the files do not
matter.  Timestamps that cannot be read become NULL; every other value is kept
exactly as stored, untrimmed.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from starmart.schemas import REQUIRED_SOURCES, SOURCES
from starmart.sources.quoted_csv import read_quoted_csv

# Texts a CSV export uses for a missing value; they are read as NULL.
CSV_NULL_TOKENS = [
    "", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan", "1.#IND", "1.#QNAN",
    "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a", "nan", "null",
]


class MissingSourcesError(FileNotFoundError):
    """Raised once, naming every required source that could not be found."""

    def __init__(self, location: str, missing: list[str]):
        self.missing = missing
        listing = ", ".join(f"{name} ({SOURCES[name][0]})" for name in missing)
        super().__init__(f"missing required sources under {location}: {listing}")


class MissingColumnsError(ValueError):
    """Raised when a source lacks declared columns."""


class Sources(Mapping[str, DataFrame]):
    """The raw sources by short name (orders, order_items, payments, ...)."""

    def __init__(self, frames: dict[str, DataFrame], present: dict[str, bool]):
        self._frames = frames
        self.present = present

    def __getitem__(self, name: str) -> DataFrame:
        return self._frames[name]

    def __iter__(self) -> Iterator[str]:
        return iter(self._frames)

    def __len__(self) -> int:
        return len(self._frames)


def _path(location: str, table: str, fmt: str) -> str:
    return f"{location.rstrip('/')}/{table}.{fmt}"


def _open(spark: SparkSession, path: str, fmt: str, options: dict[str, str], free_text: bool) -> DataFrame:
    if fmt == "parquet":
        return spark.read.options(**options).parquet(path)
    if fmt == "csv":
        base = {"header": "true", "inferSchema": "false", "escape": '"', "mode": "PERMISSIVE"}
        if free_text and not options:
            text = read_quoted_csv(spark, path)
        else:
            text = spark.read.options(**{**base, **options}).csv(path)
        columns = {name: F.col(f"`{name}`") for name in text.columns}
        return text.select([F.when(~c.isin(*CSV_NULL_TOKENS), c).alias(name) for name, c in columns.items()])
    return spark.read.format(fmt).options(**options).load(path)


def bind_columns(df: DataFrame, schema: StructType, source: str = "source") -> DataFrame:
    """Select the declared columns by name and cast them to the declared types.

    Text columns are kept exactly as stored.  Where text is parsed into a
    number or timestamp (CSV), tokens such as 'NA' and unreadable values become
    NULL instead of failing the read.
    """
    present = {c.lower(): c for c in df.columns}
    missing = [f.name for f in schema.fields if f.name.lower() not in present]
    if missing:
        raise MissingColumnsError(f"{source} lacks declared columns: {', '.join(missing)}")
    out = []
    for field in schema.fields:
        actual = df.schema[present[field.name.lower()]]
        c = F.col(f"`{actual.name}`")
        if actual.dataType == field.dataType:
            out.append(c.alias(field.name))
            continue
        if isinstance(actual.dataType, StringType):
            c = F.when(~c.isin(*CSV_NULL_TOKENS), c)
            if not isinstance(field.dataType, StringType):
                # Text parses straight to the declared type; a timestamp without
                # zone never passes through the session time zone.
                c = c.try_cast(field.dataType)
        else:
            c = c.try_cast(field.dataType)
        out.append(c.alias(field.name))
    return df.select(*out)


def open_sources(
    spark: SparkSession,
    location: str,
    fmt: str = "parquet",
    options: dict[str, dict[str, str]] | None = None,
    paths: dict[str, str] | None = None,
) -> dict[str, DataFrame]:
    """The sources found under `location` with every column they hold, by short name.

    Takes the arguments of :func:`read_sources` and fails like it when required
    sources are missing; an absent optional source is left out.  CSV columns are text.
    """
    options = options or {}
    paths = paths or {}
    raw: dict[str, DataFrame] = {}
    missing: list[str] = []
    for name, (table, _) in SOURCES.items():
        try:
            path = paths.get(name) or _path(location, table, fmt)
            raw[name] = _open(spark, path, fmt, options.get(name, {}), free_text=name == "reviews")
        except AnalysisException as exc:
            if "PATH_NOT_FOUND" not in str(exc) and "does not exist" not in str(exc):
                raise
            if name in REQUIRED_SOURCES:
                missing.append(name)
    if missing:
        raise MissingSourcesError(location, missing)
    return raw


def bind_sources(spark: SparkSession, raw: dict[str, DataFrame]) -> Sources:
    """Opened sources with their declared columns and types; an absent one is an empty table."""
    frames = {
        name: bind_columns(raw[name], schema, name) if name in raw else spark.createDataFrame([], schema)
        for name, (_, schema) in SOURCES.items()
    }
    return Sources(frames, {name: name in raw for name in SOURCES})


def read_sources(
    spark: SparkSession,
    location: str,
    fmt: str = "parquet",
    options: dict[str, dict[str, str]] | None = None,
    paths: dict[str, str] | None = None,
) -> Sources:
    """Read all ten sources from `location`.

    Each source is read from ``<location>/<table>.<fmt>`` unless `paths` names
    another path for its short name (a folder of files, a glob, another store).
    Fails with one :class:`MissingSourcesError` naming every missing required
    source.  An absent category translation source reads as an empty table of
    its two declared columns.  `options` gives per-source reader options.  Reviews hold
    free text, so their CSV may have quoted line breaks (see
    :mod:`starmart.sources.quoted_csv`); with options of their own they are read
    by Spark's reader alone, which needs ``multiLine`` for such files.
    """
    return bind_sources(spark, open_sources(spark, location, fmt, options, paths))


def column_report(spark: SparkSession, raw: dict[str, DataFrame]) -> DataFrame:
    """What arrived in each column of opened sources: rows, values present, distinct values.

    Returns (table_name, column_name, row_count, filled_count, distinct_count).  Values are
    compared as text.  All columns of a source are counted in one shuffle, in which
    equal values are combined first, so a value that fills a column is no burden.
    """
    columns, counts = [], None
    for name, (table, schema) in SOURCES.items():
        found = raw[name].columns if name in raw else schema.fieldNames()
        columns += [(table, column) for column in found]
        if name not in raw:
            continue
        values = raw[name].select([F.col(f"`{c}`").cast("string").alias(c) for c in found])
        part = (
            values.unpivot([], [F.col(f"`{c}`") for c in found], "column_name", "value")
            .groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("n"))
            .groupBy(F.lit(table).alias("table_name"), "column_name")
            .agg(
                F.sum("n").alias("row_count"),
                F.sum(F.when(F.col("value").isNotNull(), F.col("n"))).alias("filled_count"),
                F.count("value").alias("distinct_count"),
            )
        )
        counts = part if counts is None else counts.unionByName(part)
    listed = spark.createDataFrame(columns, "table_name string, column_name string")
    return listed.join(counts, ["table_name", "column_name"], "left").fillna(0)


def load_sources(sources: Sources) -> DataFrame:
    """One row per source: short name, rows read (repeats included), columns kept."""
    rows = None
    for name, df in sources.items():
        part = df.agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(name).alias("source_name"),
            "row_count",
            F.lit(len(df.columns)).cast("int").alias("column_count"),
        )
        rows = part if rows is None else rows.unionByName(part)
    return rows
