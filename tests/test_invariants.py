"""Properties that hold on any input: keys, allocation, membership, partitioning."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from starmart.plans.warehouse import Warehouse, open_warehouse
from starmart.schemas import DIMENSIONS, WAREHOUSE
from starmart.sources.raw import Sources, read_sources


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def wh(request, spark, data_dir):
    return open_warehouse(spark, f"{data_dir}/{request.param}")


def test_keys_are_gapless_and_unique(wh):
    for name in DIMENSIONS[1:] + ["fact_order_performance", "fact_lead_conversion"]:
        key = WAREHOUSE[name].fields[0].name
        stats = wh.table(name).agg(
            F.min(key), F.max(key), F.count_distinct(key), F.count(F.lit(1))
        ).first()
        n = stats[3]
        assert tuple(stats) == ((1, n, n, n) if n else (None, None, 0, 0)), name


def test_allocations_add_up_to_the_order_payment(wh):
    fact = wh.table("fact_order_performance")
    per_order = fact.groupBy("order_id").agg(
        F.sum("allocated_payment_value").alias("allocated"),
        F.sum("item_total_value").alias("value"),
        F.first("payment_value_total").alias("paid"),
        F.count(F.lit(1)).alias("rows"),
    ).where(F.col("paid").isNotNull() & (F.col("value") > 0))
    off = per_order.where(F.abs(F.col("allocated") - F.col("paid")) > 1e-6 * F.greatest(F.lit(1.0), F.col("paid")))
    assert per_order.count() > 0 and off.count() == 0


def test_seller_members_are_marketplace_plus_deal_only(wh):
    sources = wh.sources
    market = sources["sellers"].select("seller_id").distinct()
    deal_only = (
        sources["closed_deals"].where(F.col("seller_id").isNotNull()).select("seller_id").distinct()
        .join(market, "seller_id", "left_anti")
    )
    assert wh.table("dim_seller").count() == market.count() + deal_only.count()


def test_fact_rows_equal_matched_lines_and_leads(wh):
    s = wh.sources
    lines = s["order_items"].where(F.col("order_id").isNotNull()).join(
        s["orders"].select("order_id"), "order_id"
    )
    assert wh.table("fact_order_performance").count() == lines.count()
    assert wh.table("fact_lead_conversion").count() == s["mql"].count()


def test_results_do_not_depend_on_input_partitioning(spark, data_dir):
    base = read_sources(spark, f"{data_dir}/sf0.001")
    tables = {}
    for parts in (1, 13):
        shuffled = Sources({n: df.repartition(parts) for n, df in base.items()}, base.present)
        w = Warehouse(shuffled)
        tables[parts] = {n: w.table(n) for n in ["fact_order_performance", "fact_lead_conversion",
                                                   "dim_customer", "etl_quality_report"]}
    for name, a in tables[1].items():
        b = tables[13][name]
        assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0, name
