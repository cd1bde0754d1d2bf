"""Plan shape: no Python in the hot path, no cartesian products, pushed-down filters."""

from __future__ import annotations

import pytest

from starmart import queries as q
from starmart.operators import dedupe_keep_first
from starmart.plans import reports as R
from starmart.plans.quality import order_id_checks
from starmart.plans.summaries import payment_summary
from starmart.plans.warehouse import open_warehouse

REPORTS = [
    "vw_sales_monthly", "vw_category_performance", "vw_lead_funnel", "executive_kpis",
    "top_categories", "top_sellers", "orders_by_state", "payment_mix", "delivery_by_state",
    "lowest_rated_categories", "funnel_by_origin", "segment_conversion", "top_sales_reps",
    "etl_quality_report", "warehouse_checks",
]
FORBIDDEN = ["BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"]


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", REPORTS)
def test_no_python_or_cartesian_product(spark, data_dir, name):
    text = plan_text(getattr(q, name)(spark, f"{data_dir}/sf0.001"))
    for op in FORBIDDEN:
        assert op not in text, f"{name} plans {op}"


def test_state_filter_is_a_semi_join_on_the_filtered_dimension(spark, data_dir):
    wh = open_warehouse(spark, f"{data_dir}/sf0.001")
    text = plan_text(R.sales_kpis(wh, state="SP"))
    # The state filter runs on the customer dimension, whose keys then semi-join
    # the lines; no customer column is carried through the fact.
    assert "LeftSemi" in text and "(customer_state#" in text and "= SP)" in text


def test_top_k_is_planned_as_take_ordered(spark, data_dir):
    wh = open_warehouse(spark, f"{data_dir}/sf0.001")
    assert "TakeOrderedAndProject" in plan_text(R.top_categories(wh))


def test_source_scans_read_only_needed_columns(spark, data_dir):
    wh = open_warehouse(spark, f"{data_dir}/sf0.001")
    from starmart.plans.quality import duplicated_order_ids

    text = plan_text(duplicated_order_ids(wh.sources))
    assert "ReadSchema: struct<order_id:string>" in text


def test_year_filter_is_pushed_to_the_stored_fact(spark, data_dir, tmp_path):
    from starmart.plans.warehouse import build_warehouse
    from starmart.sources.store import StoredWarehouse

    build_warehouse(spark, f"{data_dir}/sf0.001", str(tmp_path / "wh"))
    text = plan_text(R.sales_kpis(StoredWarehouse(spark, str(tmp_path / "wh")), year=2022))
    assert "PushedFilters: [IsNotNull(purchase_date_key), GreaterThanOrEqual(purchase_date_key,20220101)" in text


def test_dedupe_combines_rows_before_the_shuffle(spark):
    # One key holds a third of the rows; the survivor must be picked by a
    # partial aggregate on each input partition, so that key reaches the
    # shuffle as one row per partition instead of all of its rows.
    rows = [("hot" if i % 3 == 0 else f"k{i}", i, f"t{i % 5}") for i in range(300)]
    df = spark.createDataFrame(rows, "k string, n int, t string").repartition(4)
    picked = dedupe_keep_first(df, ["k"])
    text = plan_text(picked)
    assert "partial_min(" in text
    # The plan prints children below their parent: the partial aggregate sits
    # under the hash exchange on the key, so it runs before the shuffle.
    assert text.index("partial_min(") > text.index("Exchange hashpartitioning(k")
    assert picked.filter("k = 'hot'").collect()[0]["n"] == 0
    assert picked.count() == 201


def shuffles(df) -> int:
    return plan_text(df).count("Exchange hashpartitioning")


def test_order_level_figures_take_one_shuffle(spark):
    payments = spark.createDataFrame(
        [("a", 1, "card", 1, 2.0), ("a", 2, "voucher", 1, 3.0), ("a", 3, " Card", 4, None)],
        "order_id string, payment_sequential int, payment_type string, payment_installments int, payment_value double")
    summary = payment_summary(payments)
    assert shuffles(summary) == 1
    assert summary.first().asDict() == {
        "order_id": "a", "payment_value_total": 5.0, "payment_installments_max": 4, "payment_method_count": 2,
        "payment_records_count": 3, "main_payment_type": "voucher", "payment_type_group": "mixed"}

    ids = {"orders": ["a", "a", "b", None], "order_items": ["a", "c", "c"], "payments": [None, "a"], "reviews": ["b"]}
    checks = order_id_checks({name: spark.createDataFrame([(i,) for i in found], "order_id string") for name, found in ids.items()})
    assert shuffles(checks) == 1
    assert {row["check_name"]: row["value"] for row in checks.collect()} == {
        "orders_without_items": 2, "orders_without_payments": 1, "orders_without_reviews": 3,
        "items_without_order": 2, "duplicated_order_ids": 1}
