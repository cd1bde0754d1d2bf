"""A warehouse refreshed by its changes against one built anew from the same sources."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from starmart.plans.increments import _HASHES, SURROGATES, refresh_changes, rewritten_rows
from starmart.plans.warehouse import Warehouse
from starmart.schemas import DIMENSIONS, FACTS, WAREHOUSE, WAREHOUSE_TABLES
from starmart.sources.raw import Sources, read_sources
from starmart.sources.store import StoredWarehouse, new_refresh_id, write_parts

PART_ROWS = 60


def _orders_from(sources: Sources, first: str, last: str) -> Sources:
    bought = F.col("order_purchase_timestamp")
    known = sources["orders"].where((bought >= F.lit(first).cast("timestamp_ntz")) & (bought < F.lit(last).cast("timestamp_ntz")))
    customers = sources["customers"].join(known.select("customer_id"), "customer_id", "left_semi")
    return Sources(
        {**sources, "orders": known, "customers": customers.select(sources["customers"].columns)}, sources.present)


def _keys(wh, name: str) -> dict:
    """Surrogate key by member, a member being the columns after the key that tell it apart."""
    width = 3 if name == "dim_sales_team" else 2
    return {tuple(row)[1:width]: row[0] for row in wh.table(name).collect()}


@pytest.fixture(scope="module")
def refreshed(spark, data_dir, tmp_path_factory):
    sources, location = read_sources(spark, f"{data_dir}/odd"), str(tmp_path_factory.mktemp("increments"))
    states = [_orders_from(sources, "2021-01-01", "2023-01-01"), _orders_from(sources, "2021-09-01", "2024-01-01")]
    stored, reports = [], []
    for state in states:
        reports.append({row["table_name"]: row for row in refresh_changes(spark, state, location, PART_ROWS).collect()})
        stored.append(StoredWarehouse(spark, location))
    return states, location, stored, reports


def test_equals_a_full_refresh_but_for_surrogate_keys(refreshed):
    states, _, (_, after), (_, report) = refreshed
    full = Warehouse(states[1])
    for name in WAREHOUSE_TABLES:
        columns = [c for c in WAREHOUSE[name].fieldNames() if c not in SURROGATES.values()]
        found, expected = after.table(name).select(columns), full.table(name).select(columns)
        assert found.exceptAll(expected).count() == expected.exceptAll(found).count() == 0, name
        assert report[name]["row_count"] == expected.count()
    for fact, key, dim in [("fact_order_performance", "customer_key", "dim_customer"),
                           ("fact_order_performance", "product_key", "dim_product")]:
        first, second = (
            {(r[0], r[1]): r[2] for r in wh.table(fact).join(wh.table(dim), key, "left").groupBy(
                WAREHOUSE[fact].fieldNames()[1], WAREHOUSE[dim].fieldNames()[1]).count().collect()}
            for wh in (after, full))
        assert first == second


def test_members_keep_their_keys_and_none_is_given_twice(refreshed):
    _, _, (before, after), _ = refreshed
    for name in set(DIMENSIONS) - {"dim_date"}:
        old, new = _keys(before, name), _keys(after, name)
        assert all(new[member] == old[member] for member in old.keys() & new.keys())
        gone = {key for member, key in old.items() if member not in new}
        assert not gone & set(new.values()) and len(set(new.values())) == len(new)
    for name in FACTS:
        keys = after.table(name).select(SURROGATES[name])
        assert keys.distinct().count() == keys.count()


def test_counts_and_unchanged_parts(refreshed):
    states, _, (before, after), (first, second) = refreshed
    assert all(row["added_count"] == row["row_count"] and row["removed_count"] == 0 for row in first.values())
    for name in WAREHOUSE_TABLES:
        row = second[name]
        assert first[name]["row_count"] + row["added_count"] - row["removed_count"] == row["row_count"]
        if not row["added_count"] and not row["removed_count"]:
            assert before.stored(name) == after.stored(name)
    fact = "fact_order_performance"
    assert {s.folder for s in before.stored(fact)} & {s.folder for s in after.stored(fact)}


def test_a_stopped_refresh_is_not_seen_and_the_next_one_finds_no_change(spark, refreshed):
    states, location, (_, after), _ = refreshed
    # What a refresh leaves behind that was stopped before it was published.
    write_parts(after.table("dim_seller").withColumn("part", F.lit(0)), location, new_refresh_id(), "dim_seller", None)
    report = refresh_changes(spark, states[1], location, PART_ROWS).collect()
    assert {(row["added_count"], row["removed_count"]) for row in report} == {(0, 0)}
    again = StoredWarehouse(spark, location)
    assert all(again.stored(name) == after.stored(name) for name in WAREHOUSE_TABLES)


def test_changed_parts_are_rewritten_with_one_shuffle(spark):
    rows = [(0, 1, "a"), (0, 2, "b"), (1, 3, "b"), (1, 3, "b"), (1, 4, None)]
    stored = spark.createDataFrame(rows, "part long, id long, name string")
    gone = spark.createDataFrame([(0, 2, "b"), (1, 3, "b")], stored.schema)
    more = spark.createDataFrame([(1, 3, "b"), (2, 5, "c")], stored.schema)
    hashed = gone.select("part", F.xxhash64("id", "name").alias(_HASHES[0]), F.hash("id", "name").alias(_HASHES[1]))
    result = rewritten_rows(stored, hashed, more, ["id", "name"])
    assert sorted(map(tuple, result.collect()), key=str) == [(0, 1, "a"), (1, 3, "b"), (1, 4, None), (2, 5, "c")]
    assert result._jdf.queryExecution().executedPlan().toString().split("Initial Plan")[0].count("Exchange") == 1
