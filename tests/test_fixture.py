"""A small warehouse whose expected figures were worked out by hand.

Dates are in 2018 and at midnight unless a time is shown.
"""

from __future__ import annotations

import pytest
from support import make_sources, ts
from pyspark.sql import functions as F

from starmart.plans import operations as O
from starmart.plans import quality as Q
from starmart.plans import reports as R
from starmart.plans import views as V
from starmart.plans.warehouse import Warehouse


@pytest.fixture(scope="module")
def wh(spark):
    orders = [
        dict(order_id="o1", customer_id="c1", order_status="delivered",
             order_purchase_timestamp=ts("2018-01-01 12:00"), order_approved_at=ts("2018-01-01 13:30"),
             order_delivered_carrier_date=ts("2018-01-04 12:00"),
             order_delivered_customer_date=ts("2018-01-10 06:00"), order_estimated_delivery_date=ts("2018-01-10")),
        dict(order_id="o2", customer_id="c2", order_status="delivered",
             order_purchase_timestamp=ts("2018-01-20"), order_approved_at=ts("2018-01-20"),
             order_delivered_customer_date=ts("2018-01-25"), order_estimated_delivery_date=ts("2018-01-25")),
        dict(order_id="o3", customer_id="c3", order_status="canceled",
             order_purchase_timestamp=ts("2018-02-05"), order_estimated_delivery_date=ts("2018-02-20")),
        dict(order_id="o4", customer_id="c1", order_status="unavailable",
             order_purchase_timestamp=ts("2018-02-06"), order_estimated_delivery_date=ts("2018-02-21")),
    ]
    items = [
        dict(order_id="o1", order_item_id=1, product_id="p1", seller_id="s1", price=50.0, freight_value=10.0,
             shipping_limit_date=ts("2018-01-04")),
        dict(order_id="o1", order_item_id=2, product_id="p2", seller_id="s2", price=40.0, freight_value=None,
             shipping_limit_date=ts("2018-01-05")),
        dict(order_id="o2", order_item_id=1, product_id="p1", seller_id="s1", price=20.0, freight_value=5.0),
        dict(order_id="o3", order_item_id=1, product_id="p3", seller_id="s1", price=0.0, freight_value=0.0),
        dict(order_id="o9", order_item_id=1, product_id="p1", seller_id="s1", price=7.0, freight_value=1.0),
    ]
    payments = [
        dict(order_id="o1", payment_sequential=1, payment_type="credit_card", payment_installments=3, payment_value=80.0),
        dict(order_id="o1", payment_sequential=2, payment_type="voucher", payment_installments=1, payment_value=30.0),
        dict(order_id="o3", payment_sequential=1, payment_type="boleto", payment_installments=1, payment_value=10.0),
    ]
    reviews = [
        dict(review_id="r1", order_id="o1", review_score=1),
        dict(review_id="r2", order_id="o1", review_score=2),
        dict(review_id="r3", order_id="o2", review_score=5),
    ]
    customers = [
        dict(customer_id="c1", customer_unique_id="u1", customer_state="SP"),
        dict(customer_id="c2", customer_unique_id="u2", customer_state="RJ"),
        dict(customer_id="c3", customer_unique_id="u3", customer_state="SP"),
        dict(customer_id="c3", customer_unique_id="u3", customer_state="SP"),
    ]
    products = [
        dict(product_id="p1", product_category_name="livros"),
        dict(product_id="p2", product_category_name="jogos"),
        dict(product_id="p3", product_category_name=None),
    ]
    mql = [
        dict(mql_id="m1", first_contact_date=ts("2018-01-01"), origin=" Social "),
        dict(mql_id="m2", first_contact_date=ts("2018-01-02"), origin="social"),
        dict(mql_id="m3", first_contact_date=ts("2018-01-03"), origin=None),
    ]
    deals = [
        dict(mql_id="m1", seller_id="s9", sdr_id="d1", sr_id="a1", won_date=ts("2018-01-03 12:00"),
             business_segment="pet", declared_monthly_revenue=1000.0),
        dict(mql_id="m7", seller_id="s1", sdr_id="d1", sr_id="a2", won_date=ts("2018-01-09"),
             business_segment="pet", declared_monthly_revenue=None),
    ]
    sources = make_sources(spark, {
        "orders": orders, "order_items": items, "payments": payments, "reviews": reviews,
        "customers": customers, "products": products,
        "sellers": [dict(seller_id="s1"), dict(seller_id="s2")],
        "mql": mql, "closed_deals": deals,
        "categories": [dict(product_category_name="livros", product_category_name_english="books")],
    })
    return Warehouse(sources)


def rows(df):
    return [tuple(r) for r in df.collect()]


def test_order_fact_lines(wh):
    fact = wh.table("fact_order_performance").join(
        wh.table("dim_payment_type"), "payment_type_key", "left"
    )
    got = fact.select(
        "order_id", "order_item_id", "item_total_value", "allocated_payment_value", "payment_type",
        "review_score_avg", "delivery_delay_days", "delivery_difference_days", "is_late_delivery",
        "approval_delay_hours",
    ).orderBy("order_id", "order_item_id")
    assert rows(got) == [
        ("o1", 1, 60.0, 66.0, "mixed", 1.5, 8.75, 0.25, 1, 1.5),
        ("o1", 2, 40.0, 44.0, "mixed", 1.5, 8.75, 0.25, 1, 1.5),
        ("o2", 1, 25.0, None, None, 5.0, 5.0, 0.0, 0, 0.0),
        ("o3", 1, 0.0, None, "boleto", None, None, None, None, None),
    ]
    keys = sorted(r[0] for r in wh.table("fact_order_performance").select("order_item_key").collect())
    assert keys == [1, 2, 3, 4]


def test_views(wh):
    monthly = V.vw_sales_monthly(wh).select(
        "year_month", "orders_count", "revenue", "avg_review_score", "avg_delivery_days",
        "late_delivery_rate_pct",
    )
    assert rows(monthly) == [
        ("2018-01", 2, 125.0, 2.67, 7.5, 66.67),
        ("2018-02", 1, 0.0, None, None, None),
    ]
    assert rows(V.vw_category_performance(wh)) == [
        ("books", 2, 85.0, 3.25, 50.0),
        ("jogos", 1, 40.0, 1.5, 100.0),
        ("unknown", 1, 0.0, None, None),
    ]
    assert rows(V.vw_lead_funnel(wh)) == [
        ("social", 2, 1, 50.0, 2.5, 1000.0),
        ("unknown", 1, 0, 0.0, None, None),
    ]


def test_dimensions(wh):
    assert rows(wh.table("dim_seller").select("seller_id")) == [("s1",), ("s2",), ("s9",)]
    assert rows(wh.table("dim_payment_type").select("payment_type")) == [
        ("boleto",), ("credit_card",), ("mixed",), ("unknown",), ("voucher",)
    ]
    cats = rows(wh.table("dim_product_category"))
    assert cats == [(1, "jogos", "jogos"), (2, "livros", "books"), (3, None, None)]
    # The uncategorised product points at the NULL member, so no product lacks a key.
    assert wh.table("dim_product").where(F.col("category_key").isNull()).count() == 0


def test_quality_counts(wh):
    report = {(r["area"], r["check_name"]): r["value"] for r in wh.table("etl_quality_report").collect()}
    assert len(report) == 39
    relationships = [report[("relationships", n)] for n in [
        "orders_without_items", "orders_without_payments", "orders_without_reviews",
        "items_without_order", "deals_without_mql", "closed_deal_sellers_not_in_marketplace_sellers"]]
    assert relationships == ["1", "2", "2", "1", "1", "1"]
    assert [report[("duplicates", n)] for n in [
        "duplicated_order_ids", "duplicated_customer_ids", "duplicated_seller_ids", "duplicated_mql_ids"]
    ] == ["0", "1", "0", "0"]
    assert [report[("missing", n)] for n in [
        "orders_missing_delivered_customer_date", "products_missing_category",
        "reviews_missing_score", "closed_deals_missing_declared_revenue"]] == ["2", "1", "0", "1"]
    assert rows(Q.quality_kpis(wh.table("etl_quality_report"))) == [(39, 7, 8, 4)]
    assert dict(rows(Q.warehouse_checks(wh))) == {
        "orders_without_payment": 1, "orders_without_review": 1,
        "products_without_category": 0, "converted_leads_without_seller_key": 0,
    }


def test_reports_and_filters(wh):
    assert rows(R.sales_kpis(wh)) == [(125.0, 3, 2, 76.67)]
    assert rows(R.sales_kpis(wh, year=2018, state="RJ")) == [(25.0, 1, 1, None)]
    assert rows(R.sales_kpis(wh, year=1999)) == [(None, 0, 0, None)]
    assert rows(R.late_vs_review(wh)) == [("late", 1, 1.5), ("on_time", 1, 5.0)]
    assert rows(R.funnel_kpis(wh, origin="nowhere")) == [(0, None, None, None)]
    assert rows(R.funnel_kpis(wh, origin="social")) == [(2, 1, 50.0, 2.5)]
    assert rows(R.top_sales_reps(wh)) == [("a1", 1), ("unknown", 0)]
    assert rows(R.lead_kpis(wh)) == [(3, 33.33)]


def test_marketplace_reports(wh):
    orders, items = wh.sources["orders"], wh.sources["order_items"]
    assert sorted(rows(O.seller_scorecard(wh, wh.sources["sellers"]))) == [
        ("s1", 3, 85.0, 3.25, 50.0), ("s2", 1, 40.0, 1.5, 100.0)]
    assert sorted(rows(O.category_monthly_revenue(wh))) == [
        ("books", "2018-01", 2, 85.0), ("jogos", "2018-01", 1, 40.0), ("unknown", "2018-02", 1, 0.0)]
    assert sorted(rows(O.repeat_customers(wh, orders))) == [("2018-01", 2, 1, 50.0), ("2018-02", 1, 0, 0.0)]
    assert sorted(rows(O.payment_reconciliation(items, wh.sources["payments"]))) == [
        ("o1", 100.0, 110.0, 10.0, "overpaid"), ("o2", 25.0, None, -25.0, "unpaid"),
        ("o3", 0.0, 10.0, 10.0, "overpaid"), ("o9", 8.0, None, -8.0, "unpaid")]
    assert sorted(rows(O.shipping_lanes(wh, orders, items))) == [
        ("unknown", "RJ", 1, None, None, 0.0, None), ("unknown", "SP", 1, 3.0, 5.75, 100.0, 50.0)]
    assert rows(O.acquired_seller_sales(wh)) == [("social", 1, 0, 0, 0.0)]
