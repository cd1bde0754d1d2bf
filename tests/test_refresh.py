"""Refreshing: sources as folders, new data in one session, CSV text, partial warehouses."""

from __future__ import annotations

import csv

import pytest
from pyspark.errors import AnalysisException

from support import make_sources, ts
from starmart import queries as q
from starmart.plans import facts, pages
from starmart.plans.audit import audit_warehouse
from starmart.plans.refreshes import refresh_from_csv, restated_sales
from starmart.plans.warehouse import Warehouse, open_warehouse, store_warehouse
from starmart.schemas import SOURCES, WAREHOUSE_TABLES
from starmart.session import freeze
from starmart.sources.raw import read_sources
from starmart.sources.store import StoredWarehouse, write_warehouse
from starmart.streaming.sink import latest_rows
from starmart.streaming.monthly_sales import KEYS, STATE


def _orders(n: int) -> dict[str, list[dict]]:
    """`n` delivered orders of one line each, paid and reviewed; figures are made up for the test."""
    ids = [f"o{i}" for i in range(n)]
    return {
        "orders": [dict(order_id=i, customer_id=f"c{i}", order_status="delivered",
                        order_purchase_timestamp=ts("2022-03-05"), order_delivered_customer_date=ts("2022-03-09"),
                        order_estimated_delivery_date=ts("2022-03-08")) for i in ids],
        "order_items": [dict(order_id=i, order_item_id=1, product_id="p", seller_id="s",
                             shipping_limit_date=ts("2022-03-06"), price=10.0, freight_value=2.5) for i in ids],
        "payments": [dict(order_id=i, payment_sequential=1, payment_type="voucher", payment_installments=1,
                          payment_value=12.5) for i in ids],
        "reviews": [dict(review_id=f"r{i}", order_id=i, review_score=4, review_creation_date=ts("2022-03-10"), review_answer_timestamp=ts("2022-03-11")) for i in ids],
        "customers": [dict(customer_id=f"c{i}", customer_unique_id=f"u{i}", customer_zip_code_prefix=1,
                           customer_city="x", customer_state="SP") for i in ids],
        "products": [dict(product_id="p", product_category_name="toys")],
        "sellers": [dict(seller_id="s", seller_zip_code_prefix=1, seller_city="x", seller_state="SP")],
        "mql": [dict(mql_id=m, first_contact_date=ts("2022-04-01"), landing_page_id="l", origin="search")
                for m in ("m1", "m2")],
        "closed_deals": [dict(mql_id="m1", seller_id="s", won_date=ts("2022-04-05"))],
    }


def _write(spark, folder, n: int) -> str:
    for name, df in make_sources(spark, _orders(n)).items():
        df.repartition(3).write.mode("overwrite").parquet(f"{folder}/{SOURCES[name][0]}.parquet")
    return str(folder)


def test_streams_read_tables_stored_as_folders_and_take_up_new_files(spark, tmp_path):
    source = _write(spark, tmp_path, 7)
    row = q.monthly_sales_stream(spark, source).collect()[0]
    assert (row["orders_count"], row["revenue"]) == (7, 87.5)
    funnel = q.lead_funnel_stream(spark, source).collect()[0]
    assert (funnel["mql_count"], funnel["converted_count"]) == (2, 1)
    more = make_sources(spark, _orders(1))["order_items"]
    more.write.mode("append").parquet(f"{source}/order_items.parquet")
    row = q.monthly_sales_stream(spark, source).collect()[0]
    assert (row["orders_count"], row["revenue"]) == (7, 100.0)  # one more line of a known order


def test_a_refresh_reads_the_sources_again(spark, tmp_path):
    source = _write(spark, tmp_path, 2)
    counts = lambda df: {r["table_name"]: r["row_count"] for r in df.collect()}
    assert counts(q.build_warehouse(spark, source))["fact_order_performance"] == 2
    _write(spark, tmp_path, 5)
    assert counts(q.build_warehouse(spark, source))["fact_order_performance"] == 5
    assert q.load_table(spark, source).count() == 5
    assert open_warehouse(spark, source).table("fact_order_performance").count() == 5


def test_csv_reviews_keep_line_breaks_without_options(spark, tmp_path):
    for name, df in make_sources(spark, _orders(3)).items():
        with open(tmp_path / f"{SOURCES[name][0]}.csv", "w", newline="") as out:
            writer = csv.writer(out)
            # Exports have free text before the dates, here with a line break and quotes.
            extra = ["review_comment_message"] if name == "reviews" else []
            writer.writerow(extra + df.columns)
            writer.writerows(['good,\n"very" good'] * len(extra) + list(row) for row in df.collect())
    reviews = read_sources(spark, str(tmp_path), "csv")["reviews"].collect()
    assert [r["review_score"] for r in reviews] == [4, 4, 4]
    assert {r["review_creation_date"] for r in reviews} == {ts("2022-03-10")}


def test_refresh_from_csv_reports_what_each_column_held(spark, tmp_path):
    for name, df in make_sources(spark, _orders(3)).items():
        if name == "categories":
            continue
        with open(tmp_path / f"{SOURCES[name][0]}.csv", "w", newline="") as out:
            writer = csv.writer(out)
            extra = {"reviews": ["review_comment_message"]}.get(name, [])
            writer.writerow(extra + df.columns)
            # Made-up comments: a missing one, and two that differ only in white space.
            comments = iter(["n/a", 'a "b",\nc', ' a "b",\nc'])
            writer.writerows([next(comments) for _ in extra] + list(row) for row in df.collect())
    rows = refresh_from_csv(spark, str(tmp_path), str(tmp_path / "warehouse")).collect()
    got = {(r[0], r[1]): tuple(r)[2:] for r in rows}
    assert got["order_reviews", "review_comment_message"] == (3, 2, 2)
    assert got["order_items", "price"] == (3, 3, 1)
    assert got["closed_deals", "won_date"] == (1, 1, 1) and got["closed_deals", "sr_id"] == (1, 0, 0)
    assert got["category_translations", "product_category_name"] == (0, 0, 0)
    assert StoredWarehouse(spark, str(tmp_path / "warehouse")).table("fact_order_performance").count() == 3


def test_restated_sales_set_two_refreshes_side_by_side(spark, tmp_path):
    refreshes = []
    for n in (0, 2):
        store_warehouse(spark, Warehouse(make_sources(spark, _orders(n))), str(tmp_path))
        refreshes.append(StoredWarehouse(spark, str(tmp_path)))
    assert [tuple(r) for r in restated_sales(*refreshes).collect()] == [
        ("2022-03", 0, 2, 0.0, 25.0, None, 4.0, None, 100.0)]


def test_audit_judges_each_view_by_its_own_tables_and_registers_nothing(spark, tmp_path):
    wh = Warehouse(make_sources(spark, _orders(2)))
    tables = {name: wh.table(name) for name in WAREHOUSE_TABLES if name != "dim_lead_type"}
    write_warehouse(spark, tables, str(tmp_path))
    spark.range(1).createOrReplaceTempView("vw_sales_monthly")
    rows = {r["object_name"]: r["present"] for r in audit_warehouse(spark, StoredWarehouse(spark, str(tmp_path))).collect()}
    assert [name for name, present in rows.items() if not present] == ["dim_lead_type"]
    assert spark.table("vw_sales_monthly").columns == ["id"]
    spark.catalog.dropTempView("vw_sales_monthly")


def test_page_panels_have_one_schema_with_and_without_filters(spark):
    wh = Warehouse(make_sources(spark, _orders(2)))
    assert pages.sales_performance_page(wh)["top_categories"].columns == (
        pages.sales_performance_page(wh, year=2022)["top_categories"].columns)
    assert pages.marketing_funnel_page(wh)["funnel_by_origin"].columns == (
        pages.marketing_funnel_page(wh, origin="search")["funnel_by_origin"].columns)


def test_order_fact_does_no_lookup_twice(spark):
    wh = Warehouse(make_sources(spark, _orders(2)))
    # Stored first, so that the plan holds the fact's own joins only.
    dims = {n: freeze(wh.table(n)) for n in [
        "dim_customer", "dim_order_status", "dim_product", "dim_seller", "dim_payment_type"]}
    seen = []
    facts.fact_order_performance(
        wh.sources, dims, lambda df, name, order: seen.append(df) or df.selectExpr("1L AS " + name, "*"))
    plan = seen[0]._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("Join ") <= 10


def test_only_a_missing_sink_reads_as_empty(spark, tmp_path):
    assert latest_rows(spark, str(tmp_path / "none"), KEYS, STATE).count() == 0
    (tmp_path / "bad" / "batch_id=0").mkdir(parents=True)
    (tmp_path / "bad" / "batch_id=0" / "part-0.parquet").write_text("damaged on purpose")
    with pytest.raises(Exception) as error:
        latest_rows(spark, str(tmp_path / "bad"), KEYS, STATE).collect()
    assert not isinstance(error.value, AnalysisException) or error.value.getCondition() != "PATH_NOT_FOUND"
