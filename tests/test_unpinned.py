"""Jobs whose result no SQL statement pins down, checked against exact versions."""

from __future__ import annotations

import json

import pytest
from pyspark.sql import functions as F

from starmart.plans import pages as P
from starmart.plans import reports as R
from starmart.plans.warehouse import build_warehouse, open_warehouse


def within(estimate: int, exact: int) -> bool:
    """The promised accuracy: 3% of the exact count, or 1 below 34."""
    return abs(estimate - exact) <= (1 if exact < 34 else 0.03 * exact)


@pytest.mark.parametrize("sample", ["sf0.01", "odd"])
def test_estimated_counts_are_close_to_exact(spark, data_dir, sample):
    wh = open_warehouse(spark, f"{data_dir}/{sample}")
    exact, approx = R.executive_kpis(wh).first(), R.executive_kpis_approx(wh).first()
    for c in ("orders_count", "customers_count", "sellers_count"):
        assert within(approx[c], exact[c]), c
    for c in ("total_revenue", "avg_review_score", "late_delivery_rate_pct"):
        assert approx[c] == exact[c]

    exact_m = {(r["year"], r["month"]): r for r in R.vw_sales_monthly(wh).collect()}
    approx_m = {(r["year"], r["month"]): r for r in R.sales_monthly_approx(wh).collect()}
    assert exact_m.keys() == approx_m.keys()
    for k, r in approx_m.items():
        assert within(r["orders_count"], exact_m[k]["orders_count"])
        assert r["revenue"] == exact_m[k]["revenue"]

    exact_s = dict(tuple(r) for r in R.orders_by_state(wh).collect())
    approx_s = dict(tuple(r) for r in R.orders_by_state_approx(wh).collect())
    assert exact_s.keys() == approx_s.keys()
    assert all(within(approx_s[k], v) for k, v in exact_s.items())


def test_page_panels_equal_the_reports(spark, data_dir):
    wh = open_warehouse(spark, f"{data_dir}/sf0.001")
    panels = P.sales_performance_page(wh, year=2022)
    assert panels["top_categories"].collect() == R.top_categories(wh, 2022).collect()
    assert panels["orders_by_state"].collect() == R.orders_by_state(wh, 2022).collect()
    stacked = P.as_rows(P.marketing_funnel_page(wh))
    kpis = [json.loads(r["row_json"]) for r in stacked.where(F.col("panel") == "funnel_kpis").collect()]
    assert kpis == [R.funnel_kpis(wh).first().asDict()]
    quality = P.data_quality_page(wh)
    assert quality["etl_quality_report"].count() == 39
    assert quality["values_model"].count() == 14


def test_refresh_registers_tables_and_views(spark, data_dir, tmp_path):
    build_warehouse(spark, f"{data_dir}/sf0.001", str(tmp_path / "wh"))
    monthly = spark.sql("SELECT * FROM vw_sales_monthly WHERE year_month IS NOT NULL")
    assert sorted(map(tuple, monthly.collect())) == sorted(map(tuple, R.sales_trend(
        open_warehouse(spark, f"{data_dir}/sf0.001")).collect()))
    assert spark.sql("SELECT COUNT(*) FROM fact_lead_conversion").first()[0] > 0
