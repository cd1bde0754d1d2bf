"""Refreshes that report: what arrived from CSV exports, and which figures a refresh restated."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.plans.views import vw_sales_monthly
from starmart.plans.warehouse import Warehouse, store_warehouse
from starmart.session import freeze
from starmart.sources.raw import bind_sources, column_report, open_sources
from starmart.sources.store import StoredWarehouse


def refresh_from_csv(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str,
    options: dict[str, dict[str, str]] | None = None,
    paths: dict[str, str] | None = None,
) -> DataFrame:
    """Write all fifteen warehouse tables from CSV exports; report what each column held.

    The files are parsed once and kept as Parquet, since a refresh reads most
    sources several times.  See :func:`starmart.sources.raw.column_report` for the result.
    """
    opened = open_sources(spark, source_dir, "csv", options, paths)
    raw = {name: freeze(df, f"csv-{name}") for name, df in opened.items()}
    store_warehouse(spark, Warehouse(bind_sources(spark, raw)), warehouse_dir)
    return column_report(spark, raw)


def restated_sales(before: StoredWarehouse, after: StoredWarehouse) -> DataFrame:
    """Each month's sales figures in an earlier refresh and in a later one.

    A month that the earlier refresh lacks had 0 orders and 0 revenue in it, and
    no mean review or late rate.
    """
    figures = ["orders_count", "revenue", "avg_review_score", "late_delivery_rate_pct"]

    def months(wh: StoredWarehouse, suffix: str) -> DataFrame:
        return vw_sales_monthly(wh).select(
            F.col("year_month").alias(f"month{suffix}"), *[F.col(f).alias(f + suffix) for f in figures])

    old, new = months(before, "_before"), months(after, "_after")
    joined = new.join(old, F.col("month_after").eqNullSafe(F.col("month_before")), "left")
    return joined.fillna(0, ["orders_count_before", "revenue_before"]).select(
        F.col("month_after").alias("year_month"), *[f + suffix for f in figures for suffix in ("_before", "_after")])
