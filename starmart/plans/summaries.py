"""Order-level summaries of payments and reviews.

They are aggregated to one row per order before joining the order lines, so
several payments or reviews can never multiply a line.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.functions.labels import fill_unknown, normalize_label
from starmart.functions.numeric import as_money


def payment_summary(payments: DataFrame) -> DataFrame:
    """Per order: total paid, most instalments, methods, rows, main method, group.

    Types are normalised and a missing type counts as 'unknown', which can make
    an order 'mixed'; two payments of one type are not mixed.  The main method
    is the type of the largest payment (NULL values last), ties to the lowest
    sequence number, then the smaller type.

    The types of an order are gathered as a set, which is as small as the list of
    payment types, so one shuffle does.  Rows combine map-side, so an order with very
    many payments is never gathered into one task.
    """
    typed = payments.where(F.col("order_id").isNotNull()).withColumn(
        "payment_type", fill_unknown(normalize_label("payment_type"))
    )
    value = F.col("payment_value")
    rank = F.struct(
        value.isNull().alias("value_missing"),
        (-value).alias("neg_value"),
        F.col("payment_sequential").isNull().alias("seq_missing"),
        F.col("payment_sequential").alias("seq"),
    )
    per_order = typed.groupBy("order_id").agg(
        F.coalesce(F.sum(as_money(value)), F.lit(0)).cast("double").alias("payment_value_total"),
        F.max("payment_installments").alias("payment_installments_max"),
        F.size(F.collect_set("payment_type")).cast("long").alias("payment_method_count"),
        F.count("payment_sequential").alias("payment_records_count"),
        F.min(F.struct(rank.alias("best"), F.col("payment_type"))).alias("main"),
    )
    return per_order.select(
        "order_id",
        "payment_value_total",
        "payment_installments_max",
        "payment_method_count",
        "payment_records_count",
        F.col("main.payment_type").alias("main_payment_type"),
        F.when(F.col("payment_method_count") > 1, F.lit("mixed"))
        .otherwise(F.col("main.payment_type"))
        .alias("payment_type_group"),
    )


def review_summary(reviews: DataFrame) -> DataFrame:
    """Per order: mean, lowest and highest score and the number of reviews.

    The count is of rows with a review id, scored or not; means skip NULL
    scores and are NULL when none is left.
    """
    return (
        reviews.where(F.col("order_id").isNotNull())
        .groupBy("order_id")
        .agg(
            F.avg("review_score").alias("review_score_avg"),
            F.min("review_score").alias("review_score_min"),
            F.max("review_score").alias("review_score_max"),
            F.count("review_id").alias("review_count"),
        )
    )
