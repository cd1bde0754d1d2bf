"""Read CSV files whose quoted fields hold line breaks, with many tasks per file.

A task that starts in the middle of a file cannot tell whether it is inside a
quoted field, so such files are usually read by one task each.  Here the lines of a
file are read by as many tasks as it has splits, and the quotes in each split are
counted.  A line begins a record if an even number of quotes comes before it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

_SPLIT = ["file", "block"]


def read_quoted_csv(spark: SparkSession, path: str) -> DataFrame:
    """All columns of CSV files with a header, as text; inner quotes are doubled.

    Every file has the same header, on one line.  Empty fields and lines are treated as
    Spark's own reader does.
    """
    columns = spark.read.csv(path, header=True, escape='"').columns
    schema = ", ".join(f"`c{i}` string" for i in range(len(columns)))
    # The names of other columns cannot clash with those used here.
    parsed = F.from_csv("record", schema, {"escape": '"', "multiLine": "true"})
    records = _records(spark, path).select(parsed.alias("row"))
    return records.select([F.col(f"row.c{i}").alias(name) for i, name in enumerate(columns)])


def _records(spark: SparkSession, path: str) -> DataFrame:
    """(record) for every record of the files but their headers, line breaks included."""
    lines = spark.read.option("lineSep", "\n").text(path).select(
        F.col("_metadata.file_path").alias("file"),
        F.col("_metadata.file_block_start").alias("block"),
        # Grows along a split, whichever splits a task reads.
        F.monotonically_increasing_id().alias("line"),
        "value",
        (F.length("value") - F.length(F.replace("value", F.lit('"'), F.lit("")))).alias("quotes"),
    )
    # One small row per split: is it entered inside a quoted field?
    splits = lines.groupBy(*_SPLIT).agg(F.sum("quotes").alias("quotes"))
    earlier = Window.partitionBy("file").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    entered = splits.select(*_SPLIT, F.coalesce(F.sum("quotes").over(earlier), F.lit(0)).alias("before"))

    in_split = Window.partitionBy(*_SPLIT).orderBy("line")
    so_far = F.coalesce(F.sum("quotes").over(in_split.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    begins = ((F.col("before") + F.col("so_far")) % 2 == 0).cast("int")
    # Lines before the first record that begins in a split have number 0.
    numbered = lines.withColumn("so_far", so_far).join(entered, _SPLIT).withColumn(
        "number", F.sum(begins).over(in_split))
    pieces = numbered.groupBy(*_SPLIT, "number").agg(F.array_join(F.transform(
        F.sort_array(F.collect_list(F.struct("line", "value"))), lambda row: row["value"]), "\n").alias("text"))
    last = F.max("number").over(Window.partitionBy(*_SPLIT))
    pieces = pieces.withColumn("at_edge", (F.col("number") == 0) | (F.col("number") == last))

    # A split's first and last piece may belong to records that cross its borders.
    order = Window.partitionBy("file").orderBy("block", "number")
    edges = pieces.where("at_edge").withColumn("record", F.sum((F.col("number") > 0).cast("int")).over(order))
    joined = edges.groupBy("file", "record").agg(
        F.min(F.struct("block", "number")).alias("first"),
        F.array_join(F.transform(
            F.sort_array(F.collect_list(F.struct("block", "number", "text"))), lambda row: row["text"]), "\n").alias("text"))
    records = pieces.where(~F.col("at_edge")).select("block", "number", "text").unionByName(
        joined.select("first.block", "first.number", "text"))
    is_header = (F.col("block") == 0) & (F.col("number") == 1)
    return records.where(~is_header).select(F.regexp_replace("text", r"\r\z", "").alias("record")).where("record <> ''")
