"""Predict at purchase which orders will arrive after their estimated delivery."""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.functions.dates import elapsed_hours
from starmart.session import freeze
from starmart.sources.raw import Sources

# Orders promised for the last days before the cutoff are not learnt from: those
# among them that are late have often not arrived yet, so they would look punctual.
SETTLED_DAYS = 30

_FEATURES = ["promised_days", "no_promise", "lines", "value", "freight", "weight_kg", "other_state"]


def late_delivery_risk(sources: Sources, cutoff: str = "2023-07-01") -> DataFrame:
    """The chance of late delivery of every order purchased from `cutoff` on.

    Returns (order_id, late_probability), one row per order.  A logistic
    regression learns from orders purchased and delivered before the cutoff.  It sees only
    what is known at purchase: the promised time, the goods and the route.
    Repeated rows of an order count once.  Without both late and punctual
    orders to learn from, every order gets the smoothed share of late ones.
    """
    at = F.lit(cutoff).cast("timestamp_ntz")
    bought, delivered = F.col("order_purchase_timestamp"), F.col("order_delivered_customer_date")
    known = F.when((bought < at) & (delivered < at), delivered)
    orders = (
        sources["orders"].where(bought.isNotNull())
        .groupBy("order_id", (bought >= at).alias("scored"))
        .agg(
            F.min(bought).alias("bought"), F.min("order_estimated_delivery_date").alias("promised"),
            F.min("customer_id").alias("customer_id"), F.min(known).alias("delivered"))
    )
    settled = F.col("promised") < at - F.expr(f"INTERVAL {SETTLED_DAYS} DAYS")
    late = F.when(settled, (F.col("delivered") > F.col("promised")).cast("double"))
    rows = freeze(
        _with_features(orders.withColumn("late", late).where("scored OR late IS NOT NULL"), sources), "late-risk")

    seen = rows.where("NOT scored")
    n, n_late = seen.agg(F.count("late"), F.coalesce(F.sum("late"), F.lit(0.0))).first()
    scored = rows.where("scored")
    if not 0 < n_late < n:
        return scored.select("order_id", F.lit((n_late + 1) / (n + 2)).alias("late_probability"))
    vectors = VectorAssembler(inputCols=_FEATURES, outputCol="features")
    model = LogisticRegression(labelCol="late", regParam=1e-4).fit(vectors.transform(seen))
    return model.transform(vectors.transform(scored)).select(
        "order_id", vector_to_array("probability")[1].alias("late_probability"))


def _with_features(orders: DataFrame, sources: Sources) -> DataFrame:
    """Add what is known at purchase about the promise, the goods and the route."""
    customers = sources["customers"].groupBy("customer_id").agg(F.min("customer_state").alias("customer_state"))
    sellers = sources["sellers"].groupBy("seller_id").agg(F.min("seller_state").alias("seller_state"))
    goods = (
        sources["order_items"]
        .join(sources["products"].select("product_id", "product_weight_g"), "product_id", "left")
        .join(sellers, "seller_id", "left")
        .groupBy("order_id")
        .agg(
            F.count(F.lit(1)).alias("lines"), F.sum("price").alias("value"), F.sum("freight_value").alias("freight"),
            (F.sum("product_weight_g") / 1000).alias("weight_kg"), F.min("seller_state").alias("seller_state"))
    )
    joined = orders.join(goods, "order_id", "left").join(customers, "customer_id", "left")
    features = {
        "promised_days": elapsed_hours("bought", "promised") / 24,
        "no_promise": F.col("promised").isNull(),
        "other_state": F.col("seller_state") != F.col("customer_state"),
    }
    return joined.select("order_id", "scored", "late", *[
        F.coalesce(F.nanvl(features.get(name, F.col(name)).cast("double"), F.lit(0.0)), F.lit(0.0)).alias(name)
        for name in _FEATURES])
