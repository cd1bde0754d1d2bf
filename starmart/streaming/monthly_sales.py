"""Monthly sales kept current while order lines arrive as a stream.

Order rows and reviews are static; order lines stream in, in any order and
any split into batches.  Every line is joined to its order rows (lines whose
order is absent never count), so a line that arrives months late still counts
in its order's purchase month.  The distinct order count is exact: a streaming
de-duplication on (month, order) emits one marker per order and month, and one
streaming aggregation adds markers and line measures per month.  Sums and
counts are kept raw; rounding happens when the figures are read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import DecimalType, DoubleType, IntegerType, LongType, StructField, StructType

from starmart.functions.dates import elapsed_days, year_month
from starmart.functions.numeric import as_money, item_total_value, round_half_up, round_money
from starmart.plans.summaries import review_summary
from starmart.session import freeze_bucketed
from starmart.streaming.sink import batch_writer, latest_rows

KEYS = ["year", "month"]
STATE = StructType(
    [
        StructField("year", IntegerType()),
        StructField("month", IntegerType()),
        StructField("orders_count", LongType()),
        StructField("revenue_total", DecimalType(38, 6)),
        StructField("review_sum", DoubleType()),
        StructField("review_n", LongType()),
        StructField("delivery_sum", DoubleType()),
        StructField("delivery_n", LongType()),
        StructField("late_sum", LongType()),
        StructField("late_n", LongType()),
    ]
)


def order_measures(orders: DataFrame, reviews: DataFrame) -> DataFrame:
    """Per order row: purchase month and the order-level measures each line repeats."""
    difference = elapsed_days("order_estimated_delivery_date", "order_delivered_customer_date")
    return (
        orders.where(F.col("order_id").isNotNull())
        .join(review_summary(reviews), "order_id", "left")
        .select(
            "order_id",
            F.year("order_purchase_timestamp").alias("year"),
            F.month("order_purchase_timestamp").alias("month"),
            "review_score_avg",
            elapsed_days("order_purchase_timestamp", "order_delivered_customer_date").alias(
                "delivery_delay_days"
            ),
            (difference > 0).cast("int").alias("is_late_delivery"),
        )
    )


def monthly_updates(lines: DataFrame, orders: DataFrame, reviews: DataFrame) -> DataFrame:
    """The streaming aggregate: raw monthly sums, updated as lines arrive."""
    static = freeze_bucketed(order_measures(orders, reviews), "order_id", "stream-static")
    rows = (
        lines.where(F.col("order_id").isNotNull())
        .select("order_id", item_total_value("price", "freight_value").alias("item_total_value"))
        # A batch of lines can look small enough to broadcast, which would take every line through the driver.
        .join(static.hint("merge"), "order_id", "inner")
    )
    zero = F.lit(None)
    markers = rows.dropDuplicates(["year", "month", "order_id"]).select(
        "year", "month", F.lit(1).alias("new_order"),
        zero.cast("double").alias("item_total_value"), zero.cast("double").alias("review_score_avg"),
        zero.cast("double").alias("delivery_delay_days"), zero.cast("int").alias("is_late_delivery"),
    )
    measures = rows.select(
        "year", "month", F.lit(0).alias("new_order"), "item_total_value", "review_score_avg",
        "delivery_delay_days", "is_late_delivery",
    )
    return markers.unionByName(measures).groupBy("year", "month").agg(
        F.sum("new_order").cast("long").alias("orders_count"),
        F.sum(as_money("item_total_value")).cast("decimal(38,6)").alias("revenue_total"),
        F.sum("review_score_avg").alias("review_sum"),
        F.count("review_score_avg").alias("review_n"),
        F.sum("delivery_delay_days").alias("delivery_sum"),
        F.count("delivery_delay_days").alias("delivery_n"),
        F.sum("is_late_delivery").cast("long").alias("late_sum"),
        F.count("is_late_delivery").alias("late_n"),
    )


def start_monthly_sales_stream(
    lines: DataFrame,
    orders: DataFrame,
    reviews: DataFrame,
    sink_path: str,
    checkpoint_path: str,
    trigger: dict | None = None,
) -> StreamingQuery:
    """Start the stream; updated months are published to `sink_path` each batch.

    Restarting with the same `checkpoint_path` resumes from saved progress
    without counting a line twice or missing one.
    """
    updates = monthly_updates(lines, orders, reviews)
    writer = (
        updates.writeStream.outputMode("update")
        .foreachBatch(batch_writer(sink_path, KEYS, STATE))
        .option("checkpointLocation", checkpoint_path)
    )
    writer = writer.trigger(**(trigger or {"availableNow": True}))
    return writer.start()


def current_monthly_sales(spark: SparkSession, sink_path: str) -> DataFrame:
    """The current monthly figures, with the columns and rounding of the monthly view."""
    s = latest_rows(spark, sink_path, KEYS, STATE)
    return s.select(
        "year",
        "month",
        year_month("year", "month").alias("year_month"),
        "orders_count",
        round_money("revenue_total").alias("revenue"),
        round_half_up(F.try_divide("review_sum", "review_n")).alias("avg_review_score"),
        round_half_up(F.try_divide("delivery_sum", "delivery_n")).alias("avg_delivery_days"),
        round_half_up(F.try_divide(F.lit(100.0) * F.col("late_sum"), F.col("late_n"))).alias(
            "late_delivery_rate_pct"
        ),
    ).orderBy(F.col("year").asc_nulls_last(), F.col("month").asc_nulls_last())
