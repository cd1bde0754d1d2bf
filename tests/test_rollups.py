"""Stored sales slices, delivery percentiles and category sets against the order fact itself."""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from itertools import combinations, product

import pytest

from starmart.plans.buyers import category_associations
from starmart.plans.rollups import delivery_percentiles, sales_slices, store_delivery_days, store_sales_cube
from starmart.plans.warehouse import open_warehouse


@pytest.fixture(scope="module")
def warehouse(spark, data_dir):
    return open_warehouse(spark, f"{data_dir}/odd")


@pytest.fixture(scope="module")
def lines(warehouse):
    """The order fact with the labels of its keys."""
    labels = {
        name: {row[key]: row[value] for row in warehouse.table(name).collect()} for name, key, value in [
            ("dim_seller", "seller_key", "seller_state"), ("dim_product_category", "category_key", "product_category_name_english")]}
    customers = {row["customer_key"]: row for row in warehouse.table("dim_customer").collect()}
    rows = []
    for row in warehouse.table("fact_order_performance").collect():
        buyer, day = customers.get(row["customer_key"]), str(row["purchase_date_key"])
        rows.append({
            "order": row["order_id"], "value": row["item_total_value"], "days": row["delivery_delay_days"],
            "buyer": buyer and buyer["customer_unique_id"], "state": (buyer and buyer["customer_state"]) or "unknown",
            "seller_state": labels["dim_seller"].get(row["seller_key"]) or "unknown", "month": f"{day[:4]}-{day[4:6]}",
            "category": labels["dim_product_category"].get(row["category_key"]) or "unknown"})
    return rows


def test_every_sales_slice(warehouse, lines):
    groups = defaultdict(list)
    for line in lines:
        for key in product(*[(line[name], None) for name in ("month", "state", "category")]):
            groups[key].append(line)
    found = {tuple(row)[:3]: row for row in sales_slices(store_sales_cube(warehouse)).collect()}
    assert found.keys() == groups.keys()
    for key, group in groups.items():
        assert found[key]["revenue"] == pytest.approx(sum(line["value"] or 0 for line in group), abs=0.006)
        for column, name in [("orders_count", "order"), ("buyers_count", "buyer")]:
            exact = len({line[name] for line in group} - {None})
            assert abs(found[key][column] - exact) <= max(1, 0.03 * exact)


def test_percentiles_of_every_route_and_period(warehouse, lines):
    groups = defaultdict(list)
    for line in lines:
        if line["days"] is not None:
            for period in (line["month"], line["month"][:4], "all"):
                groups[line["seller_state"], line["state"], period].append(line["days"])
    rows = delivery_percentiles(store_delivery_days(warehouse)).collect()
    assert {tuple(row)[:4] for row in rows} == {(*key, len(days)) for key, days in groups.items()}
    for row in rows:
        days = groups[tuple(row)[:3]]
        for p, value in [(0.5, row["median_days"]), (0.95, row["p95_days"])]:
            assert sum(d < value for d in days) / len(days) <= p + 0.01
            assert sum(d <= value for d in days) / len(days) >= p - 0.01


@pytest.mark.parametrize("least", [1, 5])
def test_category_sets_equal_counting_all_of_them(warehouse, lines, least):
    baskets = defaultdict(set)
    for line in lines:
        baskets[line["order"]] |= {line["category"]} - {"unknown"}
    uses = Counter(s for b in baskets.values() for n in range(1, len(b) + 1) for s in combinations(sorted(b), n))
    n = len(baskets)
    expected = {
        " + ".join(s): (count, 100 * count / n, count / n / math.prod(uses[c,] / n for c in s))
        for s, count in uses.items() if len(s) > 1 and count >= least}
    found = {row["categories"]: tuple(row)[1:] for row in category_associations(warehouse, least).collect()}
    assert found.keys() == expected.keys()
    for name, figures in expected.items():
        assert found[name] == pytest.approx(figures)
