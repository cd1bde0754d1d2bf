"""Reports on buyers: where they lived, when they come back, and what they buy together."""

from __future__ import annotations

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starmart.functions.labels import EDGE_SPACE, UNKNOWN
from starmart.plans.views import with_category

WEEK_MICROS = 7 * 86_400_000_000


def customer_history(wh, orders: DataFrame) -> DataFrame:
    """Each person's successive places, with the time since when and until when they held.

    An order gives its person's place at its purchase, as `dim_customer` has it; of an order's
    rows the earliest purchase counts, then the smallest customer id.  Places are equal whatever
    the case and outer white space of the city.  The orders of one person are sorted in one task.
    """
    placed = orders.groupBy("order_id").agg(F.min(F.struct("order_purchase_timestamp", "customer_id")).alias("first"))
    customers = wh.table("dim_customer").where(F.col("customer_unique_id").isNotNull())
    known = placed.select("order_id", "first.*").join(customers, "customer_id")
    # Orders of one instant are one purchase; the largest id tells the place.
    purchases = known.groupBy("customer_unique_id", F.col("order_purchase_timestamp").alias("at")).agg(
        F.max(F.struct("order_id", "customer_city", "customer_state")).alias("place"), F.count(F.lit(1)).alias("orders"))
    person = Window.partitionBy("customer_unique_id").orderBy("at")
    city = F.lower(F.regexp_replace("place.customer_city", EDGE_SPACE, ""))
    same = F.struct(city.alias("city"), F.col("place.customer_state").alias("state"))
    marked = purchases.withColumn("same", same)
    moved = F.lag("at").over(person).isNull() | ~F.col("same").eqNullSafe(F.lag("same").over(person))
    stays = marked.withColumn("moved", moved.cast("int")).withColumn("stay", F.sum("moved").over(person)).groupBy(
        "customer_unique_id", "stay").agg(
        F.min(F.struct("at", "place")).alias("first"), F.sum("orders").alias("orders_count"))
    following = Window.partitionBy("customer_unique_id").orderBy("stay")
    return stays.select(
        "customer_unique_id", "first.place.customer_city", "first.place.customer_state", F.col("first.at").alias("valid_from"),
        F.lead("first.at").over(following).alias("valid_to"), "orders_count")


def second_purchase_curve(wh, orders: DataFrame) -> DataFrame:
    """Share of buyers who have come back by each week after their first purchase.

    Buyers with one order are observed until the latest purchase of all and then leave the
    count, so short observation does not lower the share (a product-limit estimate).
    """
    buyers = wh.table("dim_customer").where(F.col("customer_unique_id").isNotNull())
    bought = orders.join(buyers.select("customer_id", "customer_unique_id"), "customer_id").groupBy(
        "customer_unique_id", "order_id").agg(F.min("order_purchase_timestamp").alias("at"))
    # Only the first two orders of a person matter; Spark keeps no more of them before the shuffle.
    place = F.row_number().over(Window.partitionBy("customer_unique_id").orderBy("at", "order_id"))
    persons = bought.withColumn("place", place).where("place <= 2").groupBy("customer_unique_id").agg(
        F.min("at").alias("first"), F.max("at").alias("last"), (F.count(F.lit(1)) > 1).cast("int").alias("returned"))
    end = F.lit(orders.agg(F.max("order_purchase_timestamp")).first()[0]).cast("timestamp_ntz")
    until = F.when(F.col("returned") == 1, F.col("last")).otherwise(end)
    span = F.timestamp_diff("MICROSECOND", F.col("first"), until)
    weeks = persons.groupBy(F.floor(span / WEEK_MICROS).cast("int").alias("week")).agg(
        F.count(F.lit(1)).alias("leaving"), F.sum("returned").alias("returned"))
    # From here on there is one row per week.
    every = weeks.agg(F.max("week").alias("last")).where("last IS NOT NULL").select(
        F.explode(F.sequence(F.lit(0), "last")).alias("week"))
    weeks = every.join(weeks, "week", "left").fillna(0)
    from_now = Window.orderBy("week").rowsBetween(Window.currentRow, Window.unboundedFollowing)
    so_far = Window.orderBy("week").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    at_risk = weeks.withColumn("at_risk_count", F.sum("leaving").over(from_now))
    stayed = F.collect_list(1 - F.col("returned") / F.col("at_risk_count")).over(so_far)
    return at_risk.select(
        "week", "at_risk_count", F.col("returned").alias("returned_count"),
        (100 * (1 - F.reduce(stayed, F.lit(1.0), lambda a, b: a * b))).alias("returned_share_pct"))


def category_associations(wh, min_orders: int = 5) -> DataFrame:
    """Sets of categories that at least `min_orders` orders contain, with support and lift.

    Lift compares the set's share of all orders with what its categories' own shares would give
    by chance.  Lines without a known category are left out, but their orders count.
    """
    fact = with_category(wh.table("fact_order_performance").select("order_id", "category_key"), wh)
    orders = fact.select("order_id").distinct().count()
    baskets = fact.where(F.col("category") != UNKNOWN).groupBy("order_id").agg(F.collect_set("category").alias("items"))
    # The share lies between two whole numbers of orders, so rounding cannot shift the limit.
    share = min(1.0, (min_orders - 0.5) / max(1, baskets.count()))
    sets = FPGrowth(minSupport=share).fit(baskets.select("items")).freqItemsets
    # One number per category.
    uses = {row["items"][0]: row["freq"] for row in sets.where(F.size("items") == 1).collect()}
    share_by_name = F.map_from_arrays(
        F.array(*map(F.lit, uses)).cast("array<string>"),
        F.array(*[F.lit(n / max(1, orders)) for n in uses.values()]).cast("array<double>"))
    expected = F.reduce("items", F.lit(1.0), lambda a, item: a * F.element_at(share_by_name, item))
    support = F.col("freq") / F.lit(float(max(1, orders)))
    return sets.where(F.size("items") > 1).select(
        F.array_join(F.array_sort("items"), " + ").alias("categories"), F.col("freq").alias("orders_count"),
        (100 * support).alias("support_pct"), (support / expected).alias("lift"))
