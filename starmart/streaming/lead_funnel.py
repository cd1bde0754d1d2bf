"""The lead funnel by origin kept current while won deals arrive as a stream.

Leads are static: their count per origin is fixed, unconverted leads
included.  Won deals stream in, in any order and any split into batches; each
is joined to its lead rows, so a deal that arrives any time after the first
contact still converts its lead, and deals without a lead never count.  As in
the batch fact, every deal of a lead counts; no lead id is kept in the state.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import DoubleType, LongType, StringType, StructField, StructType

from starmart.functions.dates import elapsed_days
from starmart.functions.labels import fill_unknown, normalize_label
from starmart.functions.numeric import pct, round_half_up
from starmart.session import freeze_bucketed
from starmart.streaming.sink import batch_writer, latest_rows

KEYS = ["origin"]
STATE = StructType(
    [
        StructField("origin", StringType()),
        StructField("converted_count", LongType()),
        StructField("delay_sum", DoubleType()),
        StructField("delay_n", LongType()),
        StructField("declared_sum", DoubleType()),
        StructField("declared_n", LongType()),
    ]
)


def _leads(leads: DataFrame) -> DataFrame:
    return leads.select(
        "mql_id", "first_contact_date", fill_unknown(normalize_label("origin")).alias("origin")
    )


def funnel_updates(deals: DataFrame, leads: DataFrame) -> DataFrame:
    """The streaming aggregate: conversions and raw sums per origin."""
    static = freeze_bucketed(_leads(leads).where(F.col("mql_id").isNotNull()), "mql_id", "stream-static")
    converted = (
        deals.where(F.col("mql_id").isNotNull())
        .select("mql_id", "won_date", "declared_monthly_revenue")
        .join(static, "mql_id", "inner")
        .withColumn("delay", elapsed_days("first_contact_date", "won_date"))
    )
    return converted.groupBy("origin").agg(
        F.count(F.lit(1)).alias("converted_count"),
        F.sum("delay").alias("delay_sum"),
        F.count("delay").alias("delay_n"),
        F.sum("declared_monthly_revenue").alias("declared_sum"),
        F.count("declared_monthly_revenue").alias("declared_n"),
    )


def start_lead_funnel_stream(
    deals: DataFrame,
    leads: DataFrame,
    sink_path: str,
    checkpoint_path: str,
    trigger: dict | None = None,
) -> StreamingQuery:
    """Start the stream; updated origins are published to `sink_path` each batch."""
    writer = (
        funnel_updates(deals, leads)
        .writeStream.outputMode("update")
        .foreachBatch(batch_writer(sink_path, KEYS, STATE))
        .option("checkpointLocation", checkpoint_path)
    )
    return writer.trigger(**(trigger or {"availableNow": True})).start()


def current_lead_funnel(spark: SparkSession, leads: DataFrame, sink_path: str) -> DataFrame:
    """The current funnel by origin, with the columns and rounding of the funnel view."""
    per_origin = _leads(leads).groupBy("origin").agg(F.count(F.lit(1)).alias("mql_count"))
    streamed = latest_rows(spark, sink_path, KEYS, STATE)
    joined = per_origin.join(streamed, "origin", "left")
    converted = F.coalesce("converted_count", F.lit(0)).cast("long")
    return joined.select(
        "origin",
        "mql_count",
        converted.alias("converted_count"),
        round_half_up(pct(converted, F.col("mql_count"))).alias("conversion_rate_pct"),
        round_half_up(F.try_divide("delay_sum", "delay_n")).alias("avg_conversion_delay_days"),
        round_half_up(F.try_divide("declared_sum", "declared_n")).alias(
            "avg_declared_monthly_revenue"
        ),
    ).orderBy(F.col("mql_count").desc(), F.col("origin").asc_nulls_last())
