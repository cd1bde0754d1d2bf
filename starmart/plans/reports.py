"""Dashboard reports over the warehouse: sales, delivery, satisfaction, funnel.

Every report takes a warehouse (anything with ``table(name)``) and optional
filters, where ``None`` means "no filter".  Filters are column predicates, so
Catalyst pushes them toward the scans; a state or origin filter becomes a
semi-join against the filtered dimension.  Ties in rankings are broken by the
label ascending so results never depend on row order.  Only dimensions a
report uses are joined, and per-key aggregates are formed before labels are
attached where labels map one-to-one to keys.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.functions.dates import year_month
from starmart.functions.labels import UNKNOWN
from starmart.operators.lookups import attach_label
from starmart.operators.measures import min_support
from starmart.operators.ranking import top_k
from starmart.plans.views import (
    conversion_rate,
    key_month,
    key_year,
    lead_funnel_rows,
    mean,
    orders_count,
    rate,
    revenue,
    sales_monthly_rows,
    vw_sales_monthly,
    with_category,
)

# Sketch size of the estimated distinct counts: 2^14 HLL buckets, about 0.8%
# relative standard error, so a 3% bound holds with a wide margin.
HLL_LG_K = 14


def estimated_distinct(c: str, lg_k: int = HLL_LG_K):
    """Estimated number of distinct non-NULL values of `c` (an HLL sketch).

    Each task keeps a compact sketch instead of shuffling the distinct values;
    sketches also merge, so they could be stored per group and combined later.
    """
    return F.hll_sketch_estimate(F.hll_sketch_agg(F.col(c), lg_k))


# ---------------------------------------------------------------- slicing


def order_rows(wh, year: int | None = None, state: str | None = None) -> DataFrame:
    """Order-fact rows of a purchase year and a customer state (each optional).

    A row without a purchase date or a customer fails a filter that is given.
    """
    fact = wh.table("fact_order_performance")
    if year is not None:
        # A range on the date key reaches the Parquet scan as a pushed filter.
        y = int(year) * 10000
        fact = fact.where(F.col("purchase_date_key").between(y + 101, y + 1231))
    if state is not None:
        customers = wh.table("dim_customer").where(F.col("customer_state") == F.lit(state))
        fact = fact.join(customers.select("customer_key"), "customer_key", "left_semi")
    return fact


def lead_rows(wh, origin: str | None = None) -> DataFrame:
    """Lead-fact rows whose origin label equals `origin` (optional)."""
    fact = wh.table("fact_lead_conversion")
    if origin is not None:
        origins = wh.table("dim_lead_origin").where(F.col("origin") == F.lit(origin))
        fact = fact.join(origins.select("origin_key"), "origin_key", "left_semi")
    return fact


def _with_state(fact: DataFrame, wh) -> DataFrame:
    labelled = attach_label(fact, wh.table("dim_customer"), "customer_key", "customer_state")
    return labelled.withColumn("customer_state", F.coalesce("customer_state", F.lit(UNKNOWN)))


# ---------------------------------------------------------------- executive page


def executive_kpis(wh) -> DataFrame:
    """One row: revenue, orders, customers, sellers, mean review, late rate.

    Customer and seller ids are one-to-one with their keys, so counting
    distinct keys counts the ids reached through the dimensions without
    joining them; rows without a key add nothing.
    """
    return wh.table("fact_order_performance").agg(
        revenue("total_revenue"),
        orders_count(),
        F.count_distinct("customer_key").alias("customers_count"),
        F.count_distinct("seller_key").alias("sellers_count"),
        mean("review_score_avg", "avg_review_score"),
        rate("is_late_delivery", "late_delivery_rate_pct"),
    )


def executive_kpis_approx(wh) -> DataFrame:
    """executive_kpis with estimated distinct counts of orders, customers and sellers.

    Exact distinct counts of three columns multiply the rows before the
    shuffle; sketches keep one small fixed-size state per task instead.
    """
    return wh.table("fact_order_performance").agg(
        revenue("total_revenue"),
        estimated_distinct("order_id").alias("orders_count"),
        estimated_distinct("customer_key").alias("customers_count"),
        estimated_distinct("seller_key").alias("sellers_count"),
        mean("review_score_avg", "avg_review_score"),
        rate("is_late_delivery", "late_delivery_rate_pct"),
    )


def lead_kpis(wh) -> DataFrame:
    """One row: number of leads and overall conversion rate (NULL without leads)."""
    return wh.table("fact_lead_conversion").agg(
        F.count(F.lit(1)).alias("mql_count"), conversion_rate()
    )


def sales_trend(wh) -> DataFrame:
    """The dated months of the monthly sales view, oldest first."""
    return vw_sales_monthly(wh).where(F.col("year_month").isNotNull()).orderBy("year", "month")


def sales_monthly_approx(wh) -> DataFrame:
    """Monthly sales figures with an estimated distinct order count per month."""
    return sales_monthly_rows(wh.table("fact_order_performance"), estimated_distinct("order_id"))


def lead_trend(wh) -> DataFrame:
    """Lead cohorts by first-contact month: leads, conversions, rate; undated dropped."""
    fact = wh.table("fact_lead_conversion").where(F.col("first_contact_date_key").isNotNull())
    monthly = fact.groupBy(
        key_year("first_contact_date_key").alias("year"),
        key_month("first_contact_date_key").alias("month"),
    ).agg(
        F.count(F.lit(1)).alias("mql_count"),
        F.coalesce(F.sum("is_converted"), F.lit(0)).cast("long").alias("converted_count"),
        conversion_rate(),
    )
    return monthly.select(
        year_month("year", "month").alias("year_month"),
        "mql_count",
        "converted_count",
        "conversion_rate_pct",
    ).orderBy("year_month")


# ---------------------------------------------------------------- sales page


def sales_years(wh) -> DataFrame:
    """Purchase years that have order lines, ascending."""
    fact = wh.table("fact_order_performance").where(F.col("purchase_date_key").isNotNull())
    return fact.select(key_year("purchase_date_key").alias("year")).distinct().orderBy("year")


def sales_states(wh) -> DataFrame:
    """Customer states reached by order lines, ascending, exactly as stored."""
    # Distinct keys first: combined map-side, so the semi-join shuffles one row
    # per customer instead of one per order line.
    keys = wh.table("fact_order_performance").select("customer_key").distinct()
    customers = wh.table("dim_customer").join(keys, "customer_key", "left_semi")
    return (
        customers.where(F.col("customer_state").isNotNull())
        .select("customer_state")
        .distinct()
        .orderBy("customer_state")
    )


def sales_kpis(wh, year: int | None = None, state: str | None = None) -> DataFrame:
    """One row: revenue, orders, sellers and mean order payment over item rows."""
    return order_rows(wh, year, state).agg(
        revenue(),
        orders_count(),
        F.count_distinct("seller_key").alias("sellers_count"),
        mean("payment_value_total", "avg_payment"),
    )


def top_categories(
    wh, year: int | None = None, state: str | None = None, k: int = 15
) -> DataFrame:
    """The `k` English categories with the most revenue."""
    fact = with_category(order_rows(wh, year, state), wh)
    grouped = fact.groupBy("category").agg(orders_count(), revenue())
    return top_k(grouped, k, [F.col("revenue").desc_nulls_last(), F.col("category").asc()])


def top_sellers(wh, year: int | None = None, state: str | None = None, k: int = 10) -> DataFrame:
    """The `k` sellers with the most revenue; a line without a seller key is 'unknown'.

    Revenue is summed per seller key before the seller id is attached, so the
    join touches one row per seller instead of every line.
    """
    per_key = order_rows(wh, year, state).groupBy("seller_key").agg(
        F.sum(F.col("item_total_value").cast("decimal(28,6)")).alias("__total")
    )
    labelled = attach_label(per_key, wh.table("dim_seller"), "seller_key", "seller_id")
    grouped = labelled.select(
        F.coalesce("seller_id", F.lit(UNKNOWN)).alias("seller_id"),
        F.round("__total", 2).cast("double").alias("revenue"),
    )
    return top_k(grouped, k, [F.col("revenue").desc_nulls_last(), F.col("seller_id").asc()])


def _orders_by_state(wh, year: int | None, distinct_orders) -> DataFrame:
    lines = order_rows(wh, year).select("customer_key", "order_id")
    grouped = _with_state(lines, wh).groupBy("customer_state").agg(
        distinct_orders.alias("orders_count")
    )
    return grouped.orderBy(F.col("orders_count").desc(), F.col("customer_state").asc())


def orders_by_state(wh, year: int | None = None) -> DataFrame:
    """Distinct orders by customer state ('unknown' without one), most first."""
    return _orders_by_state(wh, year, F.count_distinct("order_id"))


def orders_by_state_approx(wh, year: int | None = None) -> DataFrame:
    """orders_by_state with estimated distinct counts."""
    return _orders_by_state(wh, year, estimated_distinct("order_id"))


def payment_mix(wh, year: int | None = None, state: str | None = None) -> DataFrame:
    """Distinct orders by payment group; unpaid orders count as 'unknown'."""
    fact = attach_label(
        order_rows(wh, year, state), wh.table("dim_payment_type"), "payment_type_key", "payment_type"
    )
    grouped = fact.withColumn(
        "payment_type", F.coalesce("payment_type", F.lit(UNKNOWN))
    ).groupBy("payment_type").agg(orders_count())
    return grouped.orderBy(F.col("orders_count").desc(), F.col("payment_type").asc())


# ---------------------------------------------------------------- delivery page


def customer_states(wh) -> DataFrame:
    """Every customer state in the customer dimension, ascending."""
    return (
        wh.table("dim_customer")
        .where(F.col("customer_state").isNotNull())
        .select("customer_state")
        .distinct()
        .orderBy("customer_state")
    )


def _known_lateness(wh, state: str | None) -> DataFrame:
    return order_rows(wh, state=state).where(F.col("is_late_delivery").isNotNull())


def delivery_kpis(wh, state: str | None = None) -> DataFrame:
    """One row over lines with known lateness: review, delivery days, late rate, orders."""
    return _known_lateness(wh, state).agg(
        mean("review_score_avg", "avg_review_score"),
        mean("delivery_delay_days", "avg_delivery_days"),
        rate("is_late_delivery", "late_rate"),
        orders_count(),
    )


def late_vs_review(wh, state: str | None = None) -> DataFrame:
    """Late against on-time lines: distinct orders and mean review of each.

    Delivery exactly on the estimate is on time.
    """
    fact = _known_lateness(wh, state).withColumn(
        "delivery_status",
        F.when(F.col("is_late_delivery") == 1, F.lit("late")).otherwise(F.lit("on_time")),
    )
    return (
        fact.groupBy("delivery_status")
        .agg(orders_count(), mean("review_score_avg", "avg_review_score"))
        .orderBy("delivery_status")
    )


def delivery_by_state(wh, min_orders: int = 20) -> DataFrame:
    """Mean delivery days by state for states with at least `min_orders` orders."""
    fact = wh.table("fact_order_performance").where(F.col("delivery_delay_days").isNotNull())
    grouped = _with_state(fact, wh).groupBy("customer_state").agg(
        orders_count(), mean("delivery_delay_days", "avg_delivery_days")
    )
    return min_support(grouped, "orders_count", min_orders).orderBy(
        F.col("avg_delivery_days").desc_nulls_last(), F.col("customer_state").asc()
    )


def late_rate_by_state(wh, min_orders: int = 20) -> DataFrame:
    """Late rate by state for states with at least `min_orders` orders of known lateness."""
    fact = wh.table("fact_order_performance").where(F.col("is_late_delivery").isNotNull())
    grouped = _with_state(fact, wh).groupBy("customer_state").agg(
        orders_count(), rate("is_late_delivery", "late_rate")
    )
    return min_support(grouped, "orders_count", min_orders).orderBy(
        F.col("late_rate").desc_nulls_last(), F.col("customer_state").asc()
    )


def review_distribution(wh, state: str | None = None) -> DataFrame:
    """Item rows per distinct order review mean (not rounded or binned)."""
    fact = order_rows(wh, state=state).where(F.col("review_score_avg").isNotNull())
    return (
        fact.groupBy("review_score_avg")
        .agg(F.count(F.lit(1)).alias("item_count"))
        .orderBy("review_score_avg")
    )


def lowest_rated_categories(
    wh, state: str | None = None, min_orders: int = 20, k: int = 15
) -> DataFrame:
    """The `k` categories with the lowest mean review among those with enough orders."""
    fact = order_rows(wh, state=state).where(F.col("review_score_avg").isNotNull())
    grouped = with_category(fact, wh).groupBy("category").agg(
        orders_count(), mean("review_score_avg", "avg_review_score")
    )
    kept = min_support(grouped, "orders_count", min_orders)
    return top_k(kept, k, [F.col("avg_review_score").asc_nulls_last(), F.col("category").asc()])


# ---------------------------------------------------------------- funnel page


def lead_origins(wh) -> DataFrame:
    """The origins in the origin dimension, ascending."""
    return (
        wh.table("dim_lead_origin")
        .where(F.col("origin").isNotNull())
        .select("origin")
        .orderBy("origin")
    )


def funnel_kpis(wh, origin: str | None = None) -> DataFrame:
    """One row: leads, conversions, conversion rate and mean delay (negatives kept)."""
    return lead_rows(wh, origin).agg(
        F.count(F.lit(1)).alias("mql_count"),
        F.sum("is_converted").cast("long").alias("converted_count"),
        conversion_rate("conversion_rate"),
        mean("conversion_delay_days", "avg_conversion_delay"),
    )


def leads_by_origin(wh, origin: str | None = None) -> DataFrame:
    """Leads per origin label ('unknown' without a key), most first."""
    fact = attach_label(lead_rows(wh, origin), wh.table("dim_lead_origin"), "origin_key", "origin")
    grouped = fact.withColumn("origin", F.coalesce("origin", F.lit(UNKNOWN))).groupBy(
        "origin"
    ).agg(F.count(F.lit(1)).alias("mql_count"))
    return grouped.orderBy(F.col("mql_count").desc(), F.col("origin").asc())


def funnel_by_origin(wh, origin: str | None = None) -> DataFrame:
    """Leads, conversions, rate and mean delay per origin, most leads first."""
    grouped = lead_funnel_rows(lead_rows(wh, origin), wh, fill=True)
    return grouped.select(
        "origin", "mql_count", "converted_count", "conversion_rate_pct", "avg_conversion_delay_days"
    ).orderBy(F.col("mql_count").desc(), F.col("origin").asc())


def segment_conversion(
    wh, origin: str | None = None, min_leads: int = 5, k: int = 15
) -> DataFrame:
    """Conversion by business segment for segments with enough leads, top `k` by rate.

    Segments exist only on won deals, so every named segment converts at 100
    and only 'unknown' mixes outcomes; the ranking is mostly a tie broken by name.
    """
    fact = attach_label(
        lead_rows(wh, origin), wh.table("dim_business_segment"), "business_segment_key",
        "business_segment",
    ).withColumn("business_segment", F.coalesce("business_segment", F.lit(UNKNOWN)))
    grouped = fact.groupBy("business_segment").agg(
        F.count(F.lit(1)).alias("mql_count"),
        F.coalesce(F.sum("is_converted"), F.lit(0)).cast("long").alias("converted_count"),
        conversion_rate(),
        mean("declared_monthly_revenue", "avg_declared_monthly_revenue"),
    )
    kept = min_support(grouped, "mql_count", min_leads)
    return top_k(
        kept, k, [F.col("conversion_rate_pct").desc_nulls_last(), F.col("business_segment").asc()]
    )


def top_sales_reps(wh, origin: str | None = None, k: int = 15) -> DataFrame:
    """The `k` closing representatives with the most won leads.

    Unconverted leads fall under 'unknown' (the pair of two unknown ids, or no
    key), which can therefore show many leads and few wins.
    """
    fact = attach_label(
        lead_rows(wh, origin), wh.table("dim_sales_team"), "sales_team_key", "sr_id"
    ).withColumn("sr_id", F.coalesce("sr_id", F.lit(UNKNOWN)))
    grouped = fact.groupBy("sr_id").agg(
        F.coalesce(F.sum("is_converted"), F.lit(0)).cast("long").alias("converted_count")
    )
    return top_k(grouped, k, [F.col("converted_count").desc(), F.col("sr_id").asc()])


__all__ = [
    "customer_states",
    "delivery_by_state",
    "delivery_kpis",
    "estimated_distinct",
    "executive_kpis",
    "executive_kpis_approx",
    "funnel_by_origin",
    "funnel_kpis",
    "late_rate_by_state",
    "late_vs_review",
    "lead_kpis",
    "lead_origins",
    "lead_rows",
    "lead_trend",
    "leads_by_origin",
    "lowest_rated_categories",
    "order_rows",
    "orders_by_state",
    "orders_by_state_approx",
    "payment_mix",
    "review_distribution",
    "sales_kpis",
    "sales_monthly_approx",
    "sales_states",
    "sales_trend",
    "sales_years",
    "segment_conversion",
    "top_categories",
    "top_sales_reps",
    "top_sellers",
]
