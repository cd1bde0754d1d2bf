"""Data-quality checks and the long quality report.

Source checks read the sources as given, before any cleaning or
de-duplication.  Orphan checks count rows, not distinct keys, and treat NULL
as equal to NULL; duplicate checks count rows beyond the first per key.
Checks on one table are folded into one aggregate, and in the report all checks
on order ids share one pass over the ids of orders, lines, payments and reviews,
so the report scans each source about once or twice.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.functions.numeric import numeric_value
from starmart.operators.checks import duplicate_count, null_count, orphan_count, row_count
from starmart.schemas import DIMENSIONS, FACTS, SOURCES

TRANSLATION_NOTE = "product_category_name_translation"
AVAILABLE = "available"
MISSING_TRANSLATIONS = "missing_optional_using_original_category_names"

AREAS = ["raw_rows", "source_notes", "dimension_rows", "fact_rows", "relationships", "duplicates", "missing"]
SLICES = {
    "raw_rows": ["raw_rows"],
    "model": ["dimension_rows", "fact_rows"],
    "relationships": ["relationships"],
    "duplicates": ["duplicates"],
    "missing": ["missing"],
}


def _labelled(df: DataFrame, area: str, check: str) -> DataFrame:
    return df.select(
        F.lit(area).alias("area"), F.lit(check).alias("check_name"), F.col("value").cast("long")
    )


def _union(parts: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, parts)


# ---------------------------------------------------------------- row counts


def raw_rows(sources) -> DataFrame:
    """Rows read per source (repeats and orphans included; 0 for an absent optional one)."""
    return _union([_labelled(row_count(sources[name]), "raw_rows", name) for name in SOURCES])


def source_notes(sources) -> DataFrame:
    """Whether the optional category translation source has rows."""
    return sources["categories"].agg(
        F.lit("source_notes").alias("area"),
        F.lit(TRANSLATION_NOTE).alias("check_name"),
        F.when(F.count(F.lit(1)) > 0, F.lit(AVAILABLE))
        .otherwise(F.lit(MISSING_TRANSLATIONS))
        .alias("value"),
    )


def dimension_rows(wh) -> DataFrame:
    """Rows per dimension."""
    return _union([_labelled(row_count(wh.table(n)), "dimension_rows", n) for n in DIMENSIONS])


def fact_rows(wh) -> DataFrame:
    """Rows per fact."""
    return _union([_labelled(row_count(wh.table(n)), "fact_rows", n) for n in FACTS])


# ---------------------------------------------------------------- relationships


def _order_coverage(sources) -> DataFrame:
    """Per order row: whether any line, payment or review names its order id.

    One grouped pass over the three child tables' ids (combined map-side) and
    one null-safe join replace three anti-joins.
    """
    def ids(name: str, flag: str) -> DataFrame:
        cols = {f: F.lit(f == flag) for f in ("has_items", "has_payments", "has_reviews")}
        return sources[name].select(F.col("order_id").alias("__oid"), *[v.alias(k) for k, v in cols.items()])

    children = ids("order_items", "has_items").unionByName(
        ids("payments", "has_payments")
    ).unionByName(ids("reviews", "has_reviews"))
    present = children.groupBy("__oid").agg(
        F.max("has_items").alias("has_items"),
        F.max("has_payments").alias("has_payments"),
        F.max("has_reviews").alias("has_reviews"),
    )
    orders = sources["orders"].select("order_id")
    return orders.join(present, F.col("order_id").eqNullSafe(F.col("__oid")), "left")


def _missing_child(sources, flag: str, check: str) -> DataFrame:
    value = _order_coverage(sources).agg(
        F.count_if(~F.coalesce(F.col(flag), F.lit(False))).alias("value")
    )
    return _labelled(value, "relationships", check)


def orders_without_items(sources) -> DataFrame:
    """Order rows whose id no order line names."""
    return _missing_child(sources, "has_items", "orders_without_items")


def orders_without_payments(sources) -> DataFrame:
    """Order rows whose id no payment names (all orders, with or without lines)."""
    return _missing_child(sources, "has_payments", "orders_without_payments")


def orders_without_reviews(sources) -> DataFrame:
    """Order rows whose id no review names (all orders, with or without lines)."""
    return _missing_child(sources, "has_reviews", "orders_without_reviews")


def order_id_checks(sources) -> DataFrame:
    """The three order checks above, lines without an order, and repeated order ids.

    The rows of the four tables are counted per order id, NULL like any other.  Counts
    combine map-side, so each id is shuffled once per table and needs no join.
    """
    tables = ["orders", "order_items", "payments", "reviews"]
    ids = [
        sources[name].select("order_id", *[F.lit(int(t == name)).cast("long").alias(t) for t in tables])
        for name in tables
    ]
    rows = _union(ids).groupBy("order_id").agg(*[F.sum(t).alias(t) for t in tables])
    orders = F.col("orders")
    checks = [
        ("relationships", "orders_without_items", F.when(F.col("order_items") == 0, orders)),
        ("relationships", "orders_without_payments", F.when(F.col("payments") == 0, orders)),
        ("relationships", "orders_without_reviews", F.when(F.col("reviews") == 0, orders)),
        ("relationships", "items_without_order", F.when(orders == 0, F.col("order_items"))),
        ("duplicates", "duplicated_order_ids", F.when(orders > 1, orders - 1)),
    ]
    counts = rows.agg(*[F.coalesce(F.sum(n), F.lit(0)).alias(check) for _, check, n in checks])
    found = F.array(*[
        F.struct(F.lit(area).alias("area"), F.lit(check).alias("check_name"), F.col(check).cast("long").alias("value"))
        for area, check, _ in checks
    ])
    return counts.select(F.explode(found).alias("c")).select("c.*")


def items_without_order(sources) -> DataFrame:
    """Order lines whose order is absent from the orders source."""
    return _labelled(
        orphan_count(sources["order_items"], sources["orders"], "order_id"),
        "relationships", "items_without_order",
    )


def deals_without_mql(sources) -> DataFrame:
    """Won deals whose lead is absent from the leads source."""
    return _labelled(
        orphan_count(sources["closed_deals"], sources["mql"], "mql_id"),
        "relationships", "deals_without_mql",
    )


def closed_deal_sellers_not_in_marketplace_sellers(sources) -> DataFrame:
    """Won deals whose seller is not a marketplace seller (a NULL seller counts)."""
    return _labelled(
        orphan_count(sources["closed_deals"], sources["sellers"], "seller_id"),
        "relationships", "closed_deal_sellers_not_in_marketplace_sellers",
    )


# ---------------------------------------------------------------- duplicates


def duplicated_order_ids(sources) -> DataFrame:
    """Order rows beyond the first per order id."""
    return _labelled(duplicate_count(sources["orders"], ["order_id"]), "duplicates", "duplicated_order_ids")


def duplicated_customer_ids(sources) -> DataFrame:
    """Customer rows beyond the first per customer id."""
    return _labelled(
        duplicate_count(sources["customers"], ["customer_id"]), "duplicates", "duplicated_customer_ids"
    )


def duplicated_seller_ids(sources) -> DataFrame:
    """Marketplace seller rows beyond the first per seller id."""
    return _labelled(
        duplicate_count(sources["sellers"], ["seller_id"]), "duplicates", "duplicated_seller_ids"
    )


def duplicated_mql_ids(sources) -> DataFrame:
    """Lead rows beyond the first per lead id."""
    return _labelled(duplicate_count(sources["mql"], ["mql_id"]), "duplicates", "duplicated_mql_ids")


# ---------------------------------------------------------------- missing values


def orders_missing_delivered_customer_date(sources) -> DataFrame:
    """Order rows without a (readable) customer delivery time, whatever the status."""
    return _labelled(
        null_count(sources["orders"], "order_delivered_customer_date"),
        "missing", "orders_missing_delivered_customer_date",
    )


def products_missing_category(sources) -> DataFrame:
    """Products whose raw category name is NULL (blank names are not counted)."""
    return _labelled(
        null_count(sources["products"], "product_category_name"), "missing", "products_missing_category"
    )


def reviews_missing_score(sources) -> DataFrame:
    """Reviews without a score."""
    return _labelled(null_count(sources["reviews"], "review_score"), "missing", "reviews_missing_score")


def closed_deals_missing_declared_revenue(sources) -> DataFrame:
    """Won deals without a declared monthly revenue (a declared 0 is a value)."""
    return _labelled(
        null_count(sources["closed_deals"], "declared_monthly_revenue"),
        "missing", "closed_deals_missing_declared_revenue",
    )


# ---------------------------------------------------------------- the report


def _duplicates(key: str):
    return F.count(F.lit(1)) - F.count_distinct(F.struct(F.col(key)))


def _nulls(column: str):
    return F.count_if(F.col(column).isNull())


# Checks that read a single source, computed together with its row count.  Repeated
# order ids are counted by `order_id_checks`.
SOURCE_CHECKS = {
    "orders": [
        ("missing", "orders_missing_delivered_customer_date",
         lambda: _nulls("order_delivered_customer_date")),
    ],
    "customers": [("duplicates", "duplicated_customer_ids", lambda: _duplicates("customer_id"))],
    "sellers": [("duplicates", "duplicated_seller_ids", lambda: _duplicates("seller_id"))],
    "mql": [("duplicates", "duplicated_mql_ids", lambda: _duplicates("mql_id"))],
    "products": [("missing", "products_missing_category", lambda: _nulls("product_category_name"))],
    "reviews": [("missing", "reviews_missing_score", lambda: _nulls("review_score"))],
    "closed_deals": [
        ("missing", "closed_deals_missing_declared_revenue",
         lambda: _nulls("declared_monthly_revenue")),
    ],
}


def source_profile(sources) -> DataFrame:
    """Row counts plus the duplicate and missing-value checks, one scan per source."""
    parts = []
    for name in SOURCES:
        checks = [("raw_rows", name, lambda: F.count(F.lit(1)))] + SOURCE_CHECKS.get(name, [])
        measured = sources[name].agg(*[m().alias(f"c{i}") for i, (_, _, m) in enumerate(checks)])
        rows = F.array(
            *[
                F.struct(
                    F.lit(area).alias("area"),
                    F.lit(check).alias("check_name"),
                    F.col(f"c{i}").cast("long").alias("value"),
                )
                for i, (area, check, _) in enumerate(checks)
            ]
        )
        parts.append(measured.select(F.explode(rows).alias("r")).select("r.*"))
    return _union(parts)


def source_checks(sources) -> DataFrame:
    """The checks that read only the sources: rows, relationships, duplicates,
    missing values and the translation note, as ``(area, check_name, value)``
    with `value` as text.  They need no warehouse table, so they can run while
    the dimensions are built.
    """
    counts = _union(
        [
            source_profile(sources),
            order_id_checks(sources),
            deals_without_mql(sources),
            closed_deal_sellers_not_in_marketplace_sellers(sources),
        ]
    ).select("area", "check_name", F.col("value").cast("string").alias("value"))
    return counts.unionByName(source_notes(sources))


def etl_quality_report(wh, checked_sources: DataFrame | None = None) -> DataFrame:
    """All 39 checks as ``(area, check_name, value, value_num)``.

    `value` is the count as plain digits, or the note text; `value_num` is the
    count as a double and 0 for the note.  Each source is scanned once for its
    own checks; the relationship checks add one pass per pair of tables.
    `checked_sources` may hold :func:`source_checks` computed earlier.
    """
    model = _union([dimension_rows(wh), fact_rows(wh)]).select(
        "area", "check_name", F.col("value").cast("string").alias("value")
    )
    checked = checked_sources if checked_sources is not None else source_checks(wh.sources)
    report = checked.unionByName(model)
    return report.select(
        "area",
        "check_name",
        "value",
        F.when(F.col("area") == "source_notes", F.lit(0.0))
        .otherwise(numeric_value("value"))
        .alias("value_num"),
    )


def quality_kpis(report: DataFrame) -> DataFrame:
    """One row: checks, areas, total relationship issues, number of missing-value checks."""
    return report.agg(
        F.count(F.lit(1)).alias("total_checks"),
        F.count_distinct("area").alias("areas_count"),
        F.coalesce(
            F.sum(F.when(F.col("area") == "relationships", F.col("value_num"))), F.lit(0.0)
        ).cast("long").alias("relationship_issues"),
        F.count_if(F.col("area") == "missing").alias("missing_checks"),
    )


def quality_by_area(report: DataFrame) -> DataFrame:
    """Number of checks per area."""
    return report.groupBy("area").agg(F.count(F.lit(1)).alias("checks_count")).orderBy("area")


def quality_check_values(report: DataFrame, slice_name: str) -> DataFrame:
    """One slice of the report (raw_rows, model, relationships, duplicates, missing), smallest first."""
    if slice_name not in SLICES:
        raise ValueError(f"unknown slice {slice_name!r}; expected one of {sorted(SLICES)}")
    return (
        report.where(F.col("area").isin(*SLICES[slice_name]))
        .select("check_name", numeric_value("value").alias("value_num"))
        .orderBy("value_num", "check_name")
    )


def warehouse_checks(wh) -> DataFrame:
    """Four checks on built tables: unpaid and unreviewed fact orders, products
    without a category key, converted leads without a seller key.

    Only orders with lines in the fact are considered here, unlike the source
    checks orders_without_payments and orders_without_reviews.
    """
    fact = wh.table("fact_order_performance")
    orders = fact.agg(
        F.count_distinct(F.when(F.col("payment_value_total").isNull(), F.col("order_id"))).alias("a"),
        F.count_distinct(F.when(F.col("review_count").isNull(), F.col("order_id"))).alias("b"),
    )
    products = wh.table("dim_product").agg(F.count_if(F.col("category_key").isNull()).alias("c"))
    leads = wh.table("fact_lead_conversion").agg(
        F.count_if((F.col("is_converted") == 1) & F.col("seller_key").isNull()).alias("d")
    )
    parts = [
        orders.select(F.lit("orders_without_payment").alias("check_name"), F.col("a").alias("value")),
        orders.select(F.lit("orders_without_review").alias("check_name"), F.col("b").alias("value")),
        products.select(F.lit("products_without_category").alias("check_name"), F.col("c").alias("value")),
        leads.select(
            F.lit("converted_leads_without_seller_key").alias("check_name"), F.col("d").alias("value")
        ),
    ]
    return _union(parts).select("check_name", F.col("value").cast("long"))
