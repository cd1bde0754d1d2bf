"""The three stored report views and the measures they share.

Measures are defined once here.  Means are over item rows (an order with
three lines weighs three times); order counts are distinct and cannot be added
across groups.  Everything but counts is rounded half-up to 2 places after
aggregating.  Revenue is summed as a decimal.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.functions.dates import year_month
from starmart.functions.labels import UNKNOWN
from starmart.functions.numeric import as_money, pct, round_half_up, round_money
from starmart.operators.lookups import attach_label


def key_year(c: str) -> Column:
    """Calendar year of a YYYYMMDD key."""
    return (F.col(c) / 10000).cast("int")


def key_month(c: str) -> Column:
    """Month of a YYYYMMDD key."""
    return ((F.col(c) / 100).cast("int") % 100).cast("int")


def orders_count() -> Column:
    return F.count_distinct("order_id").alias("orders_count")


def revenue(alias: str = "revenue") -> Column:
    return round_money(F.sum(as_money("item_total_value"))).alias(alias)


def mean(c: str, alias: str) -> Column:
    return round_half_up(F.avg(c)).alias(alias)


def rate(flag: str, alias: str) -> Column:
    """100 x the mean of a 0/1 flag over rows where it is known."""
    return round_half_up(F.lit(100.0) * F.avg(flag)).alias(alias)


def conversion_rate(alias: str = "conversion_rate_pct") -> Column:
    """100 x converted leads / all leads, NULL without leads."""
    return round_half_up(pct(F.sum("is_converted"), F.count(F.lit(1)))).alias(alias)


def with_category(fact: DataFrame, wh) -> DataFrame:
    """Add `category`: the English category name, 'unknown' when missing."""
    labelled = attach_label(
        fact, wh.table("dim_product_category"), "category_key", "product_category_name_english",
        alias="__english",
    )
    return labelled.withColumn("category", F.coalesce("__english", F.lit(UNKNOWN)))


def sales_monthly_rows(fact: DataFrame, distinct_orders: Column) -> DataFrame:
    """Monthly sales figures of `fact` with the given order-count measure."""
    rows = fact.select(
        key_year("purchase_date_key").alias("year"),
        key_month("purchase_date_key").alias("month"),
        "order_id",
        "item_total_value",
        "review_score_avg",
        "delivery_delay_days",
        "is_late_delivery",
    )
    monthly = rows.groupBy("year", "month").agg(
        distinct_orders.alias("orders_count"),
        revenue(),
        mean("review_score_avg", "avg_review_score"),
        mean("delivery_delay_days", "avg_delivery_days"),
        rate("is_late_delivery", "late_delivery_rate_pct"),
    )
    return monthly.select(
        "year",
        "month",
        year_month("year", "month").alias("year_month"),
        "orders_count",
        "revenue",
        "avg_review_score",
        "avg_delivery_days",
        "late_delivery_rate_pct",
    ).orderBy(F.col("year").asc_nulls_last(), F.col("month").asc_nulls_last())


def vw_sales_monthly(wh) -> DataFrame:
    """Orders, revenue, mean review, mean delivery days and late rate by purchase month.

    Lines without a purchase date form one group whose year, month and
    year_month are NULL; it sorts last.
    """
    return sales_monthly_rows(wh.table("fact_order_performance"), F.count_distinct("order_id"))


def vw_category_performance(wh) -> DataFrame:
    """Orders, revenue, mean review and late rate by English category, by revenue."""
    fact = with_category(wh.table("fact_order_performance"), wh)
    grouped = fact.groupBy("category").agg(
        orders_count(),
        revenue(),
        mean("review_score_avg", "avg_review_score"),
        rate("is_late_delivery", "late_delivery_rate_pct"),
    )
    return grouped.orderBy(F.col("revenue").desc_nulls_last(), F.col("category").asc())


def lead_funnel_rows(fact: DataFrame, wh, fill: bool) -> DataFrame:
    """Funnel measures of lead-fact rows grouped by origin label."""
    labelled = attach_label(fact, wh.table("dim_lead_origin"), "origin_key", "origin")
    if fill:
        labelled = labelled.withColumn("origin", F.coalesce("origin", F.lit(UNKNOWN)))
    return labelled.groupBy("origin").agg(
        F.count(F.lit(1)).alias("mql_count"),
        F.coalesce(F.sum("is_converted"), F.lit(0)).cast("long").alias("converted_count"),
        conversion_rate(),
        mean("conversion_delay_days", "avg_conversion_delay_days"),
        mean("declared_monthly_revenue", "avg_declared_monthly_revenue"),
    )


def vw_lead_funnel(wh) -> DataFrame:
    """Leads, conversions, rate, mean delay and mean declared revenue by origin."""
    grouped = lead_funnel_rows(wh.table("fact_lead_conversion"), wh, fill=False)
    return grouped.orderBy(F.col("mql_count").desc(), F.col("origin").asc_nulls_last())


VIEW_BUILDERS: dict[str, Callable[[object], DataFrame]] = {
    "vw_sales_monthly": vw_sales_monthly,
    "vw_category_performance": vw_category_performance,
    "vw_lead_funnel": vw_lead_funnel,
}
