"""Forecast each category's revenue for the months ahead."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.plans.operations import category_monthly_revenue
from starmart.session import freeze

TREND_MONTHS = 18
SHARE_MONTHS = 12


def _number(year_month: str | Column) -> Column:
    """Months since year 0 of 'YYYY-MM'."""
    return (F.substring(year_month, 1, 4).cast("int") * 12 + F.substring(year_month, 6, 2).cast("int") - 1).cast("int")


def sales_forecast(wh, cutoff: str = "2023-07-01", months: int = 6) -> DataFrame:
    """Expected revenue of every category sold before `cutoff` in each of the `months` from it on.

    All sales follow the straight line through the last `TREND_MONTHS` months, and each category
    keeps its share of the last `SHARE_MONTHS`.  A single category sells too unevenly for a line of its own.
    """
    day = date.fromisoformat(cutoff)
    first = day.year * 12 + day.month - 1
    sold = category_monthly_revenue(wh).where(F.col("year_month").isNotNull()).select(
        "category", (_number("year_month") - first).alias("month"), "revenue").where("month < 0")
    sold = freeze(sold, "category-months")  # read several times below
    recent = F.when(F.col("month") >= -SHARE_MONTHS, F.col("revenue")).otherwise(0.0)
    shares = sold.groupBy("category").agg(F.sum(recent).alias("recent"))

    # One row per month; months without sales count as 0.
    span = wh.spark.range(-TREND_MONTHS, 0).select(F.col("id").cast("int").alias("month"))
    started = sold.agg(F.min("month"), F.sum(recent)).first()
    totals = span.where(F.col("month") >= (started[0] or 0)).join(
        sold.groupBy("month").agg(F.sum("revenue").alias("revenue")), "month", "left").fillna(0.0)
    slope, level = totals.agg(F.regr_slope("revenue", "month"), F.regr_intercept("revenue", "month")).first()
    if slope is None:  # fewer than two months to learn from
        slope, level = 0.0, totals.agg(F.avg("revenue")).first()[0] or 0.0

    ahead = F.explode(F.sequence(F.lit(0), F.lit(months - 1)))
    number = F.col("ahead") + first
    total = F.greatest(F.lit(0.0), F.lit(level) + F.lit(slope) * F.col("ahead"))
    share = F.greatest(F.lit(0.0), F.coalesce(F.try_divide(F.col("recent"), F.lit(started[1] or 0.0)), F.lit(0.0)))
    return shares.withColumn("ahead", ahead).select(
        "category", F.format_string("%04d-%02d", F.floor(number / 12), number % 12 + 1).alias("year_month"),
        (total * share).alias("forecast_revenue"))
