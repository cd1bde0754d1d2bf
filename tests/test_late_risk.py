"""Late-delivery risk: learns from settled orders only, scores every later order once."""

from __future__ import annotations

from datetime import timedelta

from support import make_sources, ts
from starmart.plans.late_risk import late_delivery_risk


def _order(i: int, bought, promised_days: int, took_days: int | None, **columns) -> dict:
    """An order made up for the test."""
    took = None if took_days is None else bought + timedelta(days=took_days)
    return dict(order_id=f"o{i}", customer_id=f"c{i}", order_status="delivered", order_purchase_timestamp=bought,
                order_delivered_customer_date=took, order_estimated_delivery_date=bought + timedelta(days=promised_days), **columns)


def _risk(spark, orders: list[dict]) -> dict[str, float]:
    return {r["order_id"]: r["late_probability"] for r in late_delivery_risk(make_sources(spark, {"orders": orders})).collect()}


def test_short_promises_are_riskier_and_later_deliveries_change_nothing(spark):
    past = [_order(i, ts("2023-01-01"), 2 + i % 20, 9 + i % 3) for i in range(80)]
    new = [_order(100, ts("2023-07-01"), 3, 1), _order(101, ts("2023-08-01"), 20, 1)]
    first = _risk(spark, past + new + new[:1])
    assert set(first) == {"o100", "o101"} and first["o100"] > 0.8 > 0.2 > first["o101"]
    late_now = [_order(100, ts("2023-07-01"), 3, 50), _order(101, ts("2023-08-01"), 20, None)]
    assert _risk(spark, past + late_now) == first


def test_without_both_outcomes_every_order_gets_the_smoothed_share(spark):
    new = [_order(9, ts("2023-09-01"), 5, None), dict(order_id="bare", order_purchase_timestamp=ts("2023-09-01"))]
    assert _risk(spark, new) == {"o9": 0.5, "bare": 0.5}
    assert _risk(spark, [_order(i, ts("2023-01-01"), 9, 2) for i in range(2)] + new) == {"o9": 0.25, "bare": 0.25}
    assert _risk(spark, []) == {}
