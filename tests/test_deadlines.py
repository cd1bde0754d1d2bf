"""Deadline streams: late and mixed arrivals, repeated orders, stops, and the clock without orders."""

from __future__ import annotations

import random
from datetime import datetime, timedelta

from starmart.streaming.deadlines import (
    ORDER_GROUPS,
    STATE_PARTITIONS,
    overdue_deliveries,
    start_overdue_deliveries_stream,
    start_unpaid_orders_stream,
    unpaid_orders,
)

DAY = timedelta(days=1)
START = datetime(2022, 1, 1)
END = datetime(2023, 1, 1)


def _deliver(spark, folder, streams: dict[str, tuple[str, list[tuple]]], start) -> None:
    """Rows (arrival, time, ...) reach their stream in four slices by arrival; the query runs after each."""
    for part in range(4):
        for name, (schema, rows) in streams.items():
            here = [row[1:] for row in rows if int((row[0] - START) / (END - START) * 3.999) == part]
            spark.createDataFrame(here, schema).coalesce(1).write.mode("append").parquet(f"{folder}/{name}")
        opened = [spark.readStream.schema(schema).parquet(f"{folder}/{name}") for name, (schema, _) in streams.items()]
        start(*opened, f"{folder}/sink", f"{folder}/progress").awaitTermination()


def test_unpaid_orders(spark, tmp_path):
    chance = random.Random(2)
    orders, payments, expected = [], [], []
    for i in range(60):
        bought = START + DAY * chance.uniform(0, 300)
        orders.append((bought + DAY * chance.random(), bought, f"o{i}"))
        if i % 5 == 0:
            # The order turns up again with a later time, which does not count.
            orders.append((bought + 20 * DAY, bought + 20 * DAY, f"o{i}"))
        paid = [bought + wait for wait in chance.choice([[], [3 * DAY], [3 * DAY + timedelta(microseconds=1)], [DAY, 9 * DAY]])]
        payments += [(at + DAY * chance.random(), at, f"o{i}") for at in paid]
        if not any(at <= bought + 3 * DAY for at in paid):
            expected.append((f"o{i}", bought, bought + 3 * DAY))
    payments.append((START, START, "of no known order"))
    orders.append((END, END, None))
    payments.append((END, END, None))
    _deliver(spark, tmp_path, {
        "orders": ("order_purchase_timestamp timestamp_ntz, order_id string", orders),
        "payments": ("paid_at timestamp_ntz, order_id string", payments),
    }, start_unpaid_orders_stream)
    assert sorted(map(tuple, unpaid_orders(spark, f"{tmp_path}/sink").collect())) == sorted(expected)


def test_overdue_deliveries(spark, tmp_path):
    chance = random.Random(3)
    events, expected = [], []
    for i in range(40):
        bought = START + DAY * chance.uniform(0, 300)
        estimate = bought + 10 * DAY
        carrier = chance.choice([None, bought + 2 * DAY, estimate, bought + 11 * DAY])
        delivered = chance.choice([None, estimate, estimate + timedelta(microseconds=1), bought + 5 * DAY])
        for event, at in {"purchase": bought, "carrier": carrier, "delivery": delivered}.items():
            if at:
                events.append((at + DAY * chance.random(), at, f"o{i}", event, estimate))
        if not delivered or delivered > estimate:
            expected.append((f"o{i}", estimate, bool(carrier) and carrier <= estimate))
    events.append((END, END, None, None, None))
    schema = "event_time timestamp_ntz, order_id string, event string, order_estimated_delivery_date timestamp_ntz"
    _deliver(spark, tmp_path, {"events": (schema, events)}, start_overdue_deliveries_stream)
    assert sorted(map(tuple, overdue_deliveries(spark, f"{tmp_path}/sink").collect())) == sorted(expected)


def test_state_groups_do_not_grow_with_the_orders(spark, tmp_path):
    count = 2 * ORDER_GROUPS
    ids = spark.range(count).selectExpr("'o' || id AS order_id", "timestamp_ntz'2022-01-01' AS order_purchase_timestamp")
    tick = "timestamp_ntz'2023-01-01' AS {}"
    ids.unionByName(spark.range(1).selectExpr("NULL AS order_id", tick.format("order_purchase_timestamp"))).write.parquet(f"{tmp_path}/orders")
    paid = spark.range(0, count, 2).selectExpr("'o' || id AS order_id", "timestamp_ntz'2022-01-02' AS paid_at")
    paid.unionByName(spark.range(1).selectExpr("NULL AS order_id", tick.format("paid_at"))).write.parquet(f"{tmp_path}/payments")
    streams = [spark.readStream.schema(spark.read.parquet(f"{tmp_path}/{n}").schema).parquet(f"{tmp_path}/{n}")
               for n in ("orders", "payments")]
    query = start_unpaid_orders_stream(*streams, f"{tmp_path}/sink", f"{tmp_path}/progress")
    query.awaitTermination()
    assert query.lastProgress["stateOperators"][0]["numRowsTotal"] <= ORDER_GROUPS
    assert unpaid_orders(spark, f"{tmp_path}/sink").count() == count // 2


def test_few_tasks_hold_the_state(spark, tmp_path):
    schema = "event_time timestamp_ntz, order_id string, event string, order_estimated_delivery_date timestamp_ntz"
    spark.createDataFrame([(START, "o1", "purchase", START + DAY), (END, None, None, None)], schema).write.parquet(f"{tmp_path}/events")
    usual = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "60")
    try:
        query = start_overdue_deliveries_stream(
            spark.readStream.schema(schema).parquet(f"{tmp_path}/events"), f"{tmp_path}/sink", f"{tmp_path}/progress")
        assert spark.conf.get("spark.sql.shuffle.partitions") == "60"
        query.awaitTermination()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", usual)
    assert query.lastProgress["stateOperators"][0]["numShufflePartitions"] == STATE_PARTITIONS
    assert overdue_deliveries(spark, f"{tmp_path}/sink").count() == 1
