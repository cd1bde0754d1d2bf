"""Sales forecasts: close to what came, blind to it, and defined for odd histories."""

from __future__ import annotations

from collections import defaultdict
from datetime import timedelta

import pytest
from pyspark.sql import functions as F

from starmart.plans.forecast import sales_forecast
from starmart.plans.operations import category_monthly_revenue
from starmart.plans.warehouse import Warehouse, open_warehouse
from starmart.sources.raw import Sources
from support import make_sources, ts


def test_forecasts_are_close_and_do_not_see_the_future(spark, data_dir):
    warehouse = open_warehouse(spark, f"{data_dir}/sf0.1")
    rows = sales_forecast(warehouse).collect()
    months = sorted({row["year_month"] for row in rows})
    assert months == [f"2023-{month:02}" for month in range(7, 13)]
    expected, came, by_month = defaultdict(float), defaultdict(float), defaultdict(float)
    for row in rows:
        expected[row["category"]] += row["forecast_revenue"]
        by_month[row["year_month"]] += row["forecast_revenue"]
    for row in category_monthly_revenue(warehouse).collect():
        if row["year_month"] in months and row["category"] in expected:
            came[row["category"]] += row["revenue"]
            by_month[row["year_month"]] -= row["revenue"]
    total = sum(came.values())
    assert sum(map(abs, by_month.values())) <= 0.10 * total
    assert sum(abs(expected[c] - came[c]) for c in expected) <= 0.20 * total


def test_future_sales_change_nothing(spark, data_dir):
    sources = open_warehouse(spark, f"{data_dir}/sf0.001").sources
    cutoff = F.lit("2023-07-01").cast("timestamp_ntz")
    known = Sources({**sources, "orders": sources["orders"].where(F.col("order_purchase_timestamp") < cutoff)}, sources.present)
    key = lambda row: tuple(row)[:2]
    first, second = (sorted(sales_forecast(wh).collect(), key=key) for wh in (Warehouse(sources), Warehouse(known)))
    assert [key(r) for r in first] == [key(r) for r in second]
    assert [r["forecast_revenue"] for r in first] == pytest.approx([r["forecast_revenue"] for r in second])


def test_the_order_fact_is_read_once(spark, data_dir):
    warehouse = open_warehouse(spark, f"{data_dir}/sf0.001")
    fact = set(warehouse.table("fact_order_performance").inputFiles())
    assert not fact & set(sales_forecast(warehouse).inputFiles())


@pytest.mark.parametrize(("days_before", "expected"), [(20, 10.0), (600, 0.0)])
def test_a_single_sale(spark, days_before, expected):
    bought = ts("2023-07-01") - timedelta(days=days_before)
    sources = make_sources(spark, {
        "orders": [{"order_id": "o", "customer_id": "c", "order_status": "delivered", "order_purchase_timestamp": bought}],
        "order_items": [{"order_id": "o", "order_item_id": 1, "product_id": "p", "seller_id": "s", "price": 10.0, "freight_value": 0.0}],
    })
    rows = sales_forecast(Warehouse(sources)).collect()
    assert [(row["category"], row["forecast_revenue"]) for row in rows] == [("unknown", expected)] * 6
