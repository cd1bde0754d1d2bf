"""Reports for running the marketplace: sellers, buyers, payments and routes.

They go beyond the dashboard: each one gives every seller, order, route or month,
not only the top of a ranking.  Sorting is left to the reader, since most of
these results grow with the data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.functions.dates import elapsed_days, year_month
from starmart.functions.labels import UNKNOWN, fold_text
from starmart.functions.numeric import as_money, item_total_value, pct, round_half_up
from starmart.operators.lookups import attach_label
from starmart.plans.views import key_month, key_year, mean, orders_count, rate, revenue, with_category


def seller_scorecard(wh, sellers: DataFrame) -> DataFrame:
    """Orders, revenue, mean review and late rate of every marketplace seller.

    `sellers` is the raw seller table; sellers known only from won deals are left
    out.  A seller without sales has 0 orders, 0 revenue and NULL means.
    """
    per_key = wh.table("fact_order_performance").groupBy("seller_key").agg(
        orders_count(),
        revenue(),
        mean("review_score_avg", "avg_review_score"),
        rate("is_late_delivery", "late_delivery_rate_pct"),
    )
    known = wh.table("dim_seller").join(sellers.select("seller_id"), "seller_id", "left_semi")
    return known.select("seller_id", "seller_key").join(per_key, "seller_key", "left").select(
        "seller_id",
        F.coalesce("orders_count", F.lit(0)).cast("long").alias("orders_count"),
        F.coalesce("revenue", F.lit(0.0)).alias("revenue"),
        "avg_review_score",
        "late_delivery_rate_pct",
    )


def category_monthly_revenue(wh) -> DataFrame:
    """Distinct orders and revenue per English category and purchase month."""
    fact = with_category(wh.table("fact_order_performance"), wh)
    grouped = fact.groupBy(
        "category",
        key_year("purchase_date_key").alias("year"),
        key_month("purchase_date_key").alias("month"),
    ).agg(orders_count(), revenue())
    return grouped.select("category", year_month("year", "month").alias("year_month"), "orders_count", "revenue")


def repeat_customers(wh, orders: DataFrame) -> DataFrame:
    """Persons by the month of their first purchase, and how many ordered more than once.

    `orders` is the raw order table.  A person has several orders if their
    smallest and largest order id differ, so no distinct count is needed.
    """
    buyers = wh.table("dim_customer").where(F.col("customer_unique_id").isNotNull())
    persons = (
        orders.join(buyers.select("customer_id", "customer_unique_id"), "customer_id")
        .groupBy("customer_unique_id")
        .agg(
            F.min("order_purchase_timestamp").alias("first_purchase"),
            (F.min("order_id") < F.max("order_id")).cast("int").alias("repeats"),
        )
    )
    months = persons.groupBy(
        F.year("first_purchase").alias("year"), F.month("first_purchase").alias("month")
    ).agg(
        F.count(F.lit(1)).alias("customers_count"),
        F.coalesce(F.sum("repeats"), F.lit(0)).alias("repeat_customers_count"),
    )
    return months.select(
        year_month("year", "month").alias("year_month"),
        "customers_count",
        "repeat_customers_count",
        round_half_up(pct("repeat_customers_count", "customers_count")).alias("repeat_rate_pct"),
    )


def payment_reconciliation(items: DataFrame, payments: DataFrame) -> DataFrame:
    """What the lines of each order cost against what was paid for it.

    Each side is summed per order before the join, so neither multiplies the other.
    """
    cost = items.where(F.col("order_id").isNotNull()).groupBy("order_id").agg(
        F.round(F.sum(as_money(item_total_value("price", "freight_value"))), 2).alias("cost")
    )
    paid = payments.where(F.col("order_id").isNotNull()).groupBy("order_id").agg(
        F.round(F.sum(as_money(F.coalesce("payment_value", F.lit(0.0)))), 2).alias("paid")
    )
    difference = F.coalesce("paid", F.lit(0)) - F.coalesce("cost", F.lit(0))
    status = (
        F.when(F.col("cost").isNull(), "no_items")
        .when(F.col("paid").isNull(), "unpaid")
        .when(difference < 0, "underpaid")
        .when(difference > 0, "overpaid")
        .otherwise("matched")
    )
    return cost.join(paid, "order_id", "full").select(
        "order_id",
        F.col("cost").cast("double").alias("order_value"),
        F.col("paid").cast("double").alias("paid_value"),
        difference.cast("double").alias("difference"),
        status.alias("status"),
    )


def shipping_lanes(wh, orders: DataFrame, items: DataFrame) -> DataFrame:
    """Hand-over and transit times and lateness by seller state and customer state.

    Covers the order lines whose lateness is known.  The raw orders and lines
    are read because the order fact keeps days, not times.
    """
    delivered = orders.where(
        F.col("order_delivered_customer_date").isNotNull() & F.col("order_estimated_delivery_date").isNotNull()
    )
    # States are looked up on each side before the join, where rows are fewest.
    delivered = delivered.join(
        wh.table("dim_customer").select("customer_id", "customer_state"), "customer_id", "left"
    )
    lines = items.select("order_id", "seller_id", "shipping_limit_date").join(
        wh.table("dim_seller").select("seller_id", "seller_state"), "seller_id", "left"
    )
    carrier = F.col("order_delivered_carrier_date")
    late = elapsed_days("order_estimated_delivery_date", "order_delivered_customer_date") > 0
    rows = delivered.join(lines, "order_id").select(
        F.coalesce("seller_state", F.lit(UNKNOWN)).alias("seller_state"),
        F.coalesce("customer_state", F.lit(UNKNOWN)).alias("customer_state"),
        "order_id",
        elapsed_days("order_purchase_timestamp", "order_delivered_carrier_date").alias("handover"),
        elapsed_days("order_delivered_carrier_date", "order_delivered_customer_date").alias("transit"),
        late.cast("int").alias("is_late"),
        F.when(late, (carrier > F.col("shipping_limit_date")).cast("int")).alias("late_handover"),
    )
    return rows.groupBy("seller_state", "customer_state").agg(
        orders_count(),
        mean("handover", "avg_handover_days"),
        mean("transit", "avg_transit_days"),
        rate("is_late", "late_delivery_rate_pct"),
        rate("late_handover", "late_handover_share_pct"),
    )


def acquired_seller_sales(wh) -> DataFrame:
    """By lead origin: sellers won through marketing, and what they have sold since.

    A seller won several times belongs to the earliest win, ties to the smallest lead id.
    """
    leads = wh.table("fact_lead_conversion").where(
        F.col("seller_key").isNotNull() & F.col("won_date_key").isNotNull()
    )
    first = leads.groupBy("seller_key").agg(
        F.min(F.struct("won_date_key", "mql_id", "origin_key")).alias("win")
    ).select("seller_key", "win.won_date_key", "win.origin_key")
    won = attach_label(first, wh.table("dim_lead_origin"), "origin_key", "origin").select(
        "seller_key", "won_date_key", F.coalesce("origin", F.lit(UNKNOWN)).alias("origin")
    )
    sales = (
        wh.table("fact_order_performance").select("seller_key", "purchase_date_key", "order_id", "item_total_value")
        .join(won, "seller_key")
        .where(F.col("purchase_date_key") >= F.col("won_date_key"))
        .groupBy("origin")
        .agg(F.count_distinct("seller_key").alias("selling"), orders_count(), revenue())
    )
    sellers = won.groupBy("origin").agg(F.count(F.lit(1)).alias("acquired_sellers_count"))
    return sellers.join(sales, "origin", "left").select(
        "origin",
        "acquired_sellers_count",
        F.coalesce("selling", F.lit(0)).cast("long").alias("selling_sellers_count"),
        F.coalesce("orders_count", F.lit(0)).cast("long").alias("orders_count"),
        F.coalesce("revenue", F.lit(0.0)).alias("revenue"),
    )


def review_words(reviews: DataFrame) -> DataFrame:
    """Every word of review titles and messages: reviews that hold it, and their mean score.

    Words are runs of letters, whatever their case and accents.  Reviews without a score or text are left out.
    """
    text = F.concat_ws("\n", "review_comment_title", "review_comment_message")
    scored = reviews.where(F.col("review_score").isNotNull()).select("review_score", fold_text(text).alias("text"))
    words = F.array_distinct(F.regexp_extract_all("text", F.lit(r"(\p{L}+)")))
    return scored.select("review_score", F.explode(words).alias("word")).groupBy("word").agg(
        F.count(F.lit(1)).alias("reviews_count"), F.avg("review_score").alias("avg_review_score"))
