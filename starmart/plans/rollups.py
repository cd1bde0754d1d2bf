"""Sales and delivery figures stored as mergeable sums and sketches.

Each is stored once at its finest grain, without reading the order fact again for
wider slices: sums add up, and sketches of distinct ids and of durations merge.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.functions.dates import year_month
from starmart.functions.labels import UNKNOWN
from starmart.functions.numeric import as_money, round_money
from starmart.operators.lookups import attach_label
from starmart.plans.views import key_month, key_year, with_category
from starmart.session import freeze

SLICES = ["year_month", "customer_state", "category"]
_IDS_K = 15  # 2**15 registers: counts are within 3% even five standard errors out
_DAYS_K = 1000  # ranks are within 0.5%


def _purchase_month() -> Column:
    return F.coalesce(year_month(key_year("purchase_date_key"), key_month("purchase_date_key")), F.lit(UNKNOWN))


def store_sales_cube(wh) -> DataFrame:
    """Store revenue and sketches of orders and buyers per month, customer state and category.

    A missing state, category or month is 'unknown'.
    """
    customers = wh.table("dim_customer").select("customer_key", "customer_unique_id", "customer_state")
    fact = with_category(wh.table("fact_order_performance"), wh).join(customers, "customer_key", "left")
    rows = fact.select(
        _purchase_month().alias("year_month"), F.coalesce("customer_state", F.lit(UNKNOWN)).alias("customer_state"),
        "category", "item_total_value", "order_id", "customer_unique_id")
    return freeze(rows.groupBy(*SLICES).agg(
        F.sum(as_money("item_total_value")).alias("revenue"),
        F.hll_sketch_agg("order_id", F.lit(_IDS_K)).alias("orders"),
        F.hll_sketch_agg("customer_unique_id", F.lit(_IDS_K)).alias("buyers"),
    ), "sales-cube")


def sales_slices(cube: DataFrame) -> DataFrame:
    """Every slice of a stored sales cube; NULL stands for all months, states or categories.

    Counts are estimates within 3%; an order or buyer counts once in every slice.
    """
    def count(sketch: str, name: str) -> Column:
        return F.hll_sketch_estimate(F.hll_union_agg(sketch)).alias(name)

    slices = cube.cube(*SLICES).agg(
        round_money(F.sum("revenue")).alias("revenue"), count("orders", "orders_count"), count("buyers", "buyers_count"))
    # Without any sales there is no total either.
    return slices.where(F.col("orders_count") > 0)


def store_delivery_days(wh) -> DataFrame:
    """Store a sketch of the delivery days per seller state, customer state and purchase month."""
    delivered = wh.table("fact_order_performance").where(F.col("delivery_delay_days").isNotNull())
    routed = attach_label(delivered, wh.table("dim_seller"), "seller_key", "seller_state")
    routed = attach_label(routed, wh.table("dim_customer"), "customer_key", "customer_state")
    states = [F.coalesce(c, F.lit(UNKNOWN)).alias(c) for c in ("seller_state", "customer_state")]
    return freeze(
        routed.select(*states, _purchase_month().alias("year_month"), "delivery_delay_days")
        .groupBy("seller_state", "customer_state", "year_month")
        .agg(F.count(F.lit(1)).alias("deliveries"), F.kll_sketch_agg_double("delivery_delay_days", _DAYS_K).alias("days")),
        "delivery-days")


def delivery_percentiles(stored: DataFrame) -> DataFrame:
    """Median and 95th percentile of delivery days per route, for each month, each year and overall."""
    periods = F.array_distinct(F.array("year_month", F.split_part("year_month", F.lit("-"), F.lit(1)), F.lit("all")))
    merged = stored.withColumn("period", F.explode(periods)).groupBy("seller_state", "customer_state", "period").agg(
        F.sum("deliveries").alias("deliveries_count"), F.kll_merge_agg_double("days", _DAYS_K).alias("days"))
    return merged.select(
        "seller_state", "customer_state", "period", "deliveries_count",
        F.kll_sketch_get_quantile_double("days", F.lit(0.5)).alias("median_days"),
        F.kll_sketch_get_quantile_double("days", F.lit(0.95)).alias("p95_days"))
