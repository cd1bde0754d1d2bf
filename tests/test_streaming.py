"""The two streams: any split into batches, stop and resume, same result as batch."""

from __future__ import annotations

from pathlib import Path

import pytest
from pyspark.sql import functions as F

from starmart.plans.views import vw_lead_funnel, vw_sales_monthly
from starmart.plans.warehouse import open_warehouse
from starmart.schemas import SOURCES
from starmart.sources.raw import bind_columns, read_sources
from starmart.streaming import (
    current_lead_funnel,
    current_monthly_sales,
    start_lead_funnel_stream,
    start_monthly_sales_stream,
)
from starmart.streaming.monthly_sales import monthly_updates


def split_into_files(spark, folder: str, table: str, target: Path, parts: int) -> list[Path]:
    """Write the rows of `table` as `parts` single Parquet files, split by a row hash."""
    df = spark.read.parquet(f"{folder}/{table}.parquet")
    bucket = F.abs(F.xxhash64(*df.columns)) % parts
    files = []
    for i in range(parts):
        out = target / f"part{i}"
        df.where(bucket == i).coalesce(1).write.parquet(str(out))
        files.append(next(out.glob("part-*.parquet")))
    return files


def arrive(file: Path, incoming: Path, i: int) -> None:
    """Let one staged file arrive in the watched folder."""
    file.rename(incoming / f"batch{i}.parquet")


def stream_of(spark, folder: str, incoming: Path, name: str):
    table, schema = SOURCES[name]
    stored = spark.read.parquet(f"{folder}/{table}.parquet").schema
    raw = spark.readStream.schema(stored).option("maxFilesPerTrigger", 1).parquet(str(incoming))
    return bind_columns(raw, schema, name)


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


@pytest.mark.parametrize("sample", ["sf0.001", "odd"])
def test_monthly_sales_stream_resumes_and_matches_batch(spark, data_dir, tmp_path, sample):
    folder = f"{data_dir}/{sample}"
    wh = open_warehouse(spark, folder)
    staged = tmp_path / "staged"
    incoming = tmp_path / "incoming"
    incoming.mkdir()
    parts = split_into_files(spark, folder, "order_items", staged, 4)
    sink, ckpt = str(tmp_path / "sink"), str(tmp_path / "ckpt")

    def run():
        q = start_monthly_sales_stream(
            stream_of(spark, folder, incoming, "order_items"), wh.sources["orders"],
            wh.sources["reviews"], sink, ckpt,
        )
        q.awaitTermination()

    # First two batches arrive, the job stops; the rest arrive and it resumes.
    for i, p in enumerate(parts[:2]):
        arrive(p, incoming, i)
    run()
    partial = current_monthly_sales(spark, sink).collect()
    assert partial
    for i, p in enumerate(parts[2:], start=2):
        arrive(p, incoming, i)
    run()
    run()  # nothing new: must not count anything twice
    assert rows(current_monthly_sales(spark, sink)) == rows(vw_sales_monthly(wh))


@pytest.mark.parametrize("sample", ["sf0.001", "odd"])
def test_lead_funnel_stream_matches_batch(spark, data_dir, tmp_path, sample):
    folder = f"{data_dir}/{sample}"
    wh = open_warehouse(spark, folder)
    staged = tmp_path / "staged"
    incoming = tmp_path / "incoming"
    incoming.mkdir()
    parts = split_into_files(spark, folder, "closed_deals", staged, 3)
    sink, ckpt = str(tmp_path / "sink"), str(tmp_path / "ckpt")
    for i, p in enumerate(parts):
        arrive(p, incoming, i)
        q = start_lead_funnel_stream(
            stream_of(spark, folder, incoming, "closed_deals"), wh.sources["mql"], sink, ckpt
        )
        q.awaitTermination()
    got = current_lead_funnel(spark, wh.sources["mql"], sink)
    assert rows(got) == rows(vw_lead_funnel(wh))


def test_order_lines_are_never_broadcast(spark, data_dir):
    sources = read_sources(spark, f"{data_dir}/sf0.001")
    updates = monthly_updates(sources["order_items"], sources["orders"], sources["reviews"])
    plan = updates._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and "Broadcast" not in plan
