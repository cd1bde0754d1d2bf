"""Report orders that pass a deadline unfinished: unpaid orders and overdue deliveries.

Events of an order arrive as streams, each at most `LATENESS` after its own time and
otherwise in any order.  The state of an order is the earliest deadline, the
earliest time it was finished, and the earliest time it was under way.  A timer in event time
wakes its group once every event up to the deadline must have arrived; then the order is reported or not, for
good.  Every order stays in the state, so that one that turns up again is not reported twice.

Orders are dealt into a fixed number of groups by a hash of their id.  A group keeps its orders as one
table and takes in the events of all of them at once, which is far cheaper than a call for each order.
The groups are held by few tasks, since starting a task takes longer than its share of a usual batch.

Events without an order id only move the clock, for times when no order does.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout
from pyspark.sql.types import BooleanType, LongType, StringType, StructField, StructType

from starmart.streaming.sink import batch_writer, latest_rows

LATENESS = "1 day"
KEYS = ["order_id"]
MISSED = StructType([
    StructField("order_id", StringType()),
    StructField("due", LongType()),
    StructField("under_way", BooleanType()),
])
ORDER_GROUPS = 512  # fixed for the life of a checkpoint
STATE_PARTITIONS = 48  # at most; a checkpoint keeps the number that it began with
_GROUP = "order_group"
_NEVER = 2**62
_TIMES = ["due", "finished", "under_way"]
_ORDERS = pa.schema([("order_id", pa.string()), *[(time, pa.int64()) for time in _TIMES], ("settled", pa.bool_())])


def _micros(time: str | Column) -> Column:
    """Microseconds since 1970 of a timestamp without zone, whatever the session's time zone."""
    time = F.col(time) if isinstance(time, str) else time
    return F.timestamp_diff("MICROSECOND", F.lit("1970-01-01").cast("timestamp_ntz"), time)


def _time(micros: Column) -> Column:
    return F.timestamp_add("MICROSECOND", micros, F.lit("1970-01-01").cast("timestamp_ntz"))


def _events(
    stream: DataFrame, time: str, due: Column | None = None, finished: Column | None = None, under_way: Column | None = None
) -> DataFrame:
    """(order_group, order_id, at, due, finished, under_way) of a stream whose rows happen at `time`."""
    never = F.lit(_NEVER).cast("long")
    return stream.select(
        F.pmod(F.xxhash64("order_id"), F.lit(ORDER_GROUPS)).alias(_GROUP), "order_id",
        F.timestamp_micros(_micros(time)).alias("at"),
        *[(never if value is None else F.coalesce(value, never)).alias(name)
          for name, value in zip(_TIMES, (due, finished, under_way), strict=True)],
    ).withWatermark("at", LATENESS)


def _watch(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """Take in the events of a group of orders, and settle those whose deadline has passed."""
    known = [pa.ipc.open_stream(state.get[0]).read_all()] if state.exists else []
    for batch in batches:
        times = [pa.array(batch[time].to_numpy(), pa.int64()) for time in _TIMES]
        events = [pa.array(batch["order_id"], pa.string()), *times, pa.repeat(False, len(batch))]
        known.append(pa.table(events, schema=_ORDERS).filter(pc.is_valid(events[0])))
    found = pa.concat_tables(known).group_by("order_id", use_threads=False).aggregate([*[(time, "min") for time in _TIMES], ("settled", "any")])
    if not found.num_rows:
        return
    due, settled = found["due_min"], found["settled_any"]
    # Timers count milliseconds, so a deadline is rounded up to lie at or before its timer.
    last = state.getCurrentWatermarkMs() * 1000
    waiting = pc.and_(pc.invert(settled), pc.less(due, _NEVER))
    passed = pc.and_(waiting, pc.less_equal(due, last))
    missed = found.filter(pc.and_(passed, pc.greater(found["finished_min"], due)))
    if missed.num_rows:
        yield pd.DataFrame({
            "order_id": missed["order_id"].to_pylist(), "due": missed["due_min"].to_numpy(),
            "under_way": pc.less_equal(missed["under_way_min"], missed["due_min"]).to_numpy()})
    orders = pa.table([found["order_id"], *[found[f"{time}_min"] for time in _TIMES], pc.or_(settled, passed)], schema=_ORDERS)
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, _ORDERS) as out:
        out.write_table(orders.combine_chunks())
    state.update((sink.getvalue().to_pybytes(),))
    next_due = pc.min(due.filter(pc.and_(waiting, pc.greater(due, last)))).as_py()
    if next_due is not None:
        state.setTimeoutTimestamp(-(-next_due // 1000))


def _start(events: DataFrame, sink_path: str, checkpoint_path: str, trigger: dict | None) -> StreamingQuery:
    missed = events.groupBy(_GROUP).applyInPandasWithState(
        _watch, MISSED, "orders binary", "append", GroupStateTimeout.EventTimeTimeout)
    writer = (
        missed.writeStream.outputMode("append")
        .foreachBatch(batch_writer(sink_path, KEYS, MISSED))
        .option("checkpointLocation", checkpoint_path)
    )
    writer = writer.trigger(**(trigger or {"availableNow": True}))
    # A query takes over the settings that its session has when it starts.
    conf, partitions = events.sparkSession.conf, "spark.sql.shuffle.partitions"
    usual = conf.get(partitions)
    conf.set(partitions, min(int(usual), STATE_PARTITIONS))
    try:
        return writer.start()
    finally:
        conf.set(partitions, usual)


def start_unpaid_orders_stream(
    orders: DataFrame,
    payments: DataFrame,
    sink_path: str,
    checkpoint_path: str,
    wait_days: int = 3,
    trigger: dict | None = None,
) -> StreamingQuery:
    """Watch orders (order_id, order_purchase_timestamp) for payments (order_id, paid_at).

    An order is reported if no payment was made up to `wait_days` after its purchase.  The slower
    of the two streams sets the pace, so neither is taken to be late because of the other.
    """
    purchased = _micros("order_purchase_timestamp") + wait_days * 86_400_000_000
    events = _events(orders, "order_purchase_timestamp", due=purchased).unionByName(
        _events(payments, "paid_at", finished=_micros("paid_at")))
    return _start(events, sink_path, checkpoint_path, trigger)


def unpaid_orders(spark: SparkSession, sink_path: str, wait_days: int = 3) -> DataFrame:
    """The orders reported so far, with their purchase and the end of the waiting time."""
    missed = latest_rows(spark, sink_path, KEYS, MISSED)
    return missed.select(
        "order_id", _time(F.col("due") - wait_days * 86_400_000_000).alias("order_purchase_timestamp"),
        _time(F.col("due")).alias("due_at"))


def start_overdue_deliveries_stream(
    events: DataFrame, sink_path: str, checkpoint_path: str, trigger: dict | None = None
) -> StreamingQuery:
    """Watch events (order_id, event, event_time, order_estimated_delivery_date) of orders.

    `event` is `purchase`, which names the estimate, `carrier` or `delivery`.  An order is reported if
    it was not delivered up to its estimate.
    """
    at = _micros("event_time")
    watched = _events(
        events, "event_time", due=F.when(F.col("event") == "purchase", _micros("order_estimated_delivery_date")),
        finished=F.when(F.col("event") == "delivery", at), under_way=F.when(F.col("event") == "carrier", at))
    return _start(watched, sink_path, checkpoint_path, trigger)


def overdue_deliveries(spark: SparkSession, sink_path: str) -> DataFrame:
    """The orders reported so far, their estimate, and whether the carrier had them by then."""
    missed = latest_rows(spark, sink_path, KEYS, MISSED)
    return missed.select(
        "order_id", _time(F.col("due")).alias("order_estimated_delivery_date"), F.col("under_way").alias("with_carrier"))
