"""Edge cases of the business rules, on small rows built here."""

from __future__ import annotations

from support import make_sources, ts
from pyspark.sql import functions as F

from starmart.plans import reports as R
from starmart.plans import views as V
from starmart.plans.summaries import payment_summary
from starmart.plans.warehouse import Warehouse


def rows(df):
    return [tuple(r) for r in df.collect()]


def order(oid, cust, day="2018-03-01", status="delivered", delivered="2018-03-05",
          estimate="2018-03-10"):
    return dict(order_id=oid, customer_id=cust, order_status=status,
                order_purchase_timestamp=ts(day) if day else None,
                order_delivered_customer_date=ts(delivered) if delivered else None,
                order_estimated_delivery_date=ts(estimate))


def line(oid, seller="s1", product="p1", price=10.0, n=1):
    return dict(order_id=oid, order_item_id=n, product_id=product, seller_id=seller,
                shipping_limit_date=ts("2018-03-02"), price=price, freight_value=0.0)


def test_min_support_keeps_twenty_and_drops_nineteen(spark):
    orders, items, customers = [], [], []
    for state, n in [("AA", 20), ("BB", 19)]:
        for i in range(n):
            oid, cid = f"{state}{i:02d}", f"c{state}{i:02d}"
            orders.append(order(oid, cid))
            items.append(line(oid))
            customers.append(dict(customer_id=cid, customer_state=state))
    wh = Warehouse(make_sources(spark, {"orders": orders, "order_items": items, "customers": customers}))
    assert [r[0] for r in R.delivery_by_state(wh).collect()] == ["AA"]
    assert [r[0] for r in R.late_rate_by_state(wh).collect()] == ["AA"]
    assert rows(R.orders_by_state(wh)) == [("AA", 20), ("BB", 19)]


def test_segments_need_five_leads(spark):
    leads, deals = [], []
    for seg, n in [("x", 5), ("y", 4)]:
        for i in range(n):
            mid = f"m{seg}{i}"
            leads.append(dict(mql_id=mid, first_contact_date=ts("2018-01-01"), origin="web"))
            deals.append(dict(mql_id=mid, seller_id="s1", business_segment=seg.upper() + " ",
                              won_date=ts("2018-01-05")))
    wh = Warehouse(make_sources(spark, {"mql": leads, "closed_deals": deals}))
    assert rows(R.segment_conversion(wh)) == [("x", 5, 5, 100.0, None)]


def test_top_k_cut_breaks_ties_by_label(spark):
    orders = [order(f"o{i:02d}", "c1") for i in range(12)]
    items = [line(f"o{i:02d}", seller=f"s{11 - i:02d}") for i in range(12)]
    wh = Warehouse(make_sources(spark, {"orders": orders, "order_items": items,
                                        "sellers": [dict(seller_id=f"s{i:02d}") for i in range(12)]}))
    got = rows(R.top_sellers(wh))
    assert got == [(f"s{i:02d}", 10.0) for i in range(10)]


def test_labels_that_collide_after_cleaning_are_one_member(spark):
    orders = [order("o1", "c1", status="Delivered"), order("o2", "c1", status=" delivered "),
              order("o3", "c1", status="DELIVERED"), order("o4", "c1", status="\tShipped")]
    items = [line(o) for o in ("o1", "o2", "o3", "o4")]
    wh = Warehouse(make_sources(spark, {"orders": orders, "order_items": items}))
    assert rows(wh.table("dim_order_status")) == [(1, "delivered"), (2, "shipped")]
    keys = rows(wh.table("fact_order_performance").groupBy("order_status_key").count().orderBy("order_status_key"))
    assert keys == [(1, 3), (2, 1)]


def test_undated_lines_form_a_null_month_dropped_by_the_trend(spark):
    orders = [order("o1", "c1"), order("o2", "c1", day=None)]
    wh = Warehouse(make_sources(spark, {"orders": orders, "order_items": [line("o1"), line("o2")]}))
    monthly = rows(V.vw_sales_monthly(wh).select("year", "month", "year_month", "orders_count"))
    assert monthly == [(2018, 3, "2018-03", 1), (None, None, None, 1)]
    assert rows(R.sales_trend(wh).select("year_month")) == [("2018-03",)]


def test_all_null_payment_values_total_zero(spark):
    payments = [
        dict(order_id="o1", payment_sequential=2, payment_type="voucher", payment_installments=1),
        dict(order_id="o1", payment_sequential=1, payment_type="boleto", payment_installments=1),
        dict(order_id="o2", payment_sequential=1, payment_type="nan", payment_installments=1,
             payment_value=5.0),
        dict(order_id="o2", payment_sequential=2, payment_type=" NaN ", payment_installments=3,
             payment_value=5.0),
        dict(order_id=None, payment_sequential=1, payment_type="boleto", payment_installments=1,
             payment_value=9.0),
    ]
    sources = make_sources(spark, {"payments": payments})
    got = rows(payment_summary(sources["payments"]).orderBy("order_id"))
    assert got == [
        ("o1", 0.0, 1, 2, 2, "boleto", "mixed"),
        ("o2", 10.0, 3, 1, 2, "unknown", "unknown"),
    ]


def test_deal_won_before_first_contact_keeps_a_negative_delay(spark):
    leads = [dict(mql_id="m1", first_contact_date=ts("2018-01-10"), origin="web"),
             dict(mql_id="m2", first_contact_date=ts("2018-01-10"), origin="web")]
    deals = [dict(mql_id="m1", won_date=ts("2018-01-08")), dict(mql_id="m2", won_date=None)]
    wh = Warehouse(make_sources(spark, {"mql": leads, "closed_deals": deals}))
    assert rows(R.funnel_kpis(wh)) == [(2, 2, 100.0, -2.0)]


def test_empty_sources_build_an_empty_warehouse(spark):
    wh = Warehouse(make_sources(spark, {}))
    assert rows(R.executive_kpis(wh)) == [(None, 0, 0, 0, None, None)]
    assert rows(R.lead_kpis(wh)) == [(0, None)]
    assert rows(R.funnel_kpis(wh)) == [(0, None, None, None)]
    assert V.vw_sales_monthly(wh).count() == 0
    report = wh.table("etl_quality_report")
    assert report.count() == 39
    note = report.where(F.col("area") == "source_notes").first()
    assert note["value"] == "missing_optional_using_original_category_names" and note["value_num"] == 0.0
    # Only the payment-type dimension has members without data: 'mixed' and 'unknown'.
    assert report.where(F.col("area") != "source_notes").agg(F.sum("value_num")).first()[0] == 2.0
    assert rows(wh.table("dim_payment_type")) == [(1, "mixed"), (2, "unknown")]
