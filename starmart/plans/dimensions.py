"""The twelve dimensions of the warehouse.

Keys are gapless 1..n ranks of the natural key in code-point order (NULL last
where a NULL member exists), unless `number` gives the members other keys.  The
date dimension is keyed by YYYYMMDD instead.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.functions.dates import date_key
from starmart.functions.labels import UNKNOWN, fill_unknown, normalize_label
from starmart.operators.keys import Numbering, dedupe_keep_first, with_row_key
from starmart.operators.lookups import lookup_key, translate_labels
from starmart.operators.ranking import label_dimension
from starmart.schemas import DATE_COLUMNS
from starmart.sources.raw import Sources

# Full English month names, January first, for the calendar's month_name.
MONTH_NAMES = [
    "January", "February", "March", "April", "May", "June",
    "July", "August", "September", "October", "November", "December",
]


def dim_date(sources: Sources) -> DataFrame:
    """Every day seen in the ten business date columns, with calendar attributes.

    The calendar is sparse: days no source mentions are absent.  The week is
    the ISO-8601 week while the year stays the calendar year, so 2021-01-01 has
    year 2021 and week 53.
    """
    days = []
    for name, columns in DATE_COLUMNS.items():
        df = sources[name]
        days.append(
            df.select(F.explode(F.array(*[F.to_date(c) for c in columns])).alias("full_date"))
        )
    distinct = reduce(DataFrame.unionByName, days).where(F.col("full_date").isNotNull()).distinct()
    names = F.array(*[F.lit(m) for m in MONTH_NAMES])
    d = F.col("full_date")
    return distinct.select(
        date_key(d).alias("date_key"),
        d.alias("full_date"),
        F.dayofmonth(d).alias("day"),
        F.month(d).alias("month"),
        F.element_at(names, F.month(d)).alias("month_name"),
        F.quarter(d).alias("quarter"),
        F.year(d).alias("year"),
        F.weekofyear(d).alias("week_of_year"),
    )


def dim_customer(sources: Sources, number: Numbering = with_row_key) -> DataFrame:
    """One row per customer id, keyed in id order; text kept exactly as stored.

    When an id repeats, the survivor is the first by person id, zip prefix,
    city and state, NULLs last.
    """
    customers = dedupe_keep_first(sources["customers"], ["customer_id"])
    return number(customers, "customer_key", ["customer_id"], unique=True)


def dim_seller(sources: Sources, number: Numbering = with_row_key) -> DataFrame:
    """Marketplace sellers plus sellers known only from won deals, keyed in id order.

    Deal-only sellers have NULL zip prefix, city and state.
    """
    market = dedupe_keep_first(sources["sellers"], ["seller_id"])
    deal_only = (
        sources["closed_deals"]
        .select("seller_id")
        .where(F.col("seller_id").isNotNull())
        .distinct()
        .join(market.select("seller_id"), "seller_id", "left_anti")
    )
    members = market.unionByName(deal_only, allowMissingColumns=True)
    return number(members, "seller_key", ["seller_id"], unique=True)


def dim_product_category(sources: Sources, number: Numbering = with_row_key) -> DataFrame:
    """Normalised categories used by products, translated where possible.

    The NULL category is a member (keyed last) so uncategorised products still
    get a key; its English name is NULL.  A category without a translation keeps
    its own name.
    """
    used = sources["products"].select(
        normalize_label("product_category_name").alias("product_category_name")
    ).distinct()
    translations = sources["categories"].select(
        normalize_label("product_category_name").alias("product_category_name"),
        F.col("product_category_name_english").alias("english"),
    )
    members = translate_labels(
        used, translations, "product_category_name", "english", "product_category_name_english"
    )
    return number(members, "category_key", ["product_category_name"], unique=True)


def dim_product(
    sources: Sources, categories: DataFrame, number: Numbering = with_row_key
) -> DataFrame:
    """One row per product with its category key and seven measures.

    Fixes the two misspelt source headers.  A product without a category gets
    the NULL category member's key.
    """
    products = dedupe_keep_first(sources["products"], ["product_id"])
    with_cat = products.withColumn(
        "__category", normalize_label("product_category_name")
    )
    keyed = lookup_key(
        with_cat,
        categories,
        [("__category", "product_category_name")],
        "category_key",
        null_safe=True,
    )
    members = keyed.select(
        "product_id",
        "category_key",
        F.col("product_name_lenght").alias("product_name_length"),
        F.col("product_description_lenght").alias("product_description_length"),
        "product_photos_qty",
        "product_weight_g",
        "product_length_cm",
        "product_height_cm",
        "product_width_cm",
    )
    return number(members, "product_key", ["product_id"], unique=True)


def dim_payment_type(sources: Sources, number: Numbering = with_row_key) -> DataFrame:
    """Normalised payment types plus 'mixed' and 'unknown', keyed alphabetically.

    A type that normalises to NULL stays a NULL member; it is not filled.
    """
    return label_dimension(
        sources["payments"],
        "payment_type",
        "payment_type_key",
        fill=False,
        extra_members=("mixed", UNKNOWN),
        number=number,
    )


def dim_order_status(sources: Sources, number: Numbering = with_row_key) -> DataFrame:
    """Distinct normalised order statuses, keyed alphabetically, NULL kept last."""
    return label_dimension(sources["orders"], "order_status", "order_status_key", fill=False, number=number)


def dim_lead_origin(sources: Sources, number: Numbering = with_row_key) -> DataFrame:
    """Distinct normalised lead origins, missing ones as 'unknown'."""
    return label_dimension(sources["mql"], "origin", "origin_key", number=number)


def dim_business_segment(sources: Sources, number: Numbering = with_row_key) -> DataFrame:
    """Distinct normalised segments of all won deals, missing ones as 'unknown'.

    Segments exist only on deals, so unconverted leads later look up 'unknown',
    which is a member only when some deal lacks a segment.
    """
    return label_dimension(
        sources["closed_deals"], "business_segment", "business_segment_key", number=number
    )


def dim_lead_type(sources: Sources, number: Numbering = with_row_key) -> DataFrame:
    """Distinct normalised lead types of all won deals, missing ones as 'unknown'."""
    return label_dimension(sources["closed_deals"], "lead_type", "lead_type_key", number=number)


def dim_lead_profile(sources: Sources, number: Numbering = with_row_key) -> DataFrame:
    """Distinct normalised behaviour profiles of won deals, missing ones as 'unknown'.

    A value listing two traits is one member; it is not split.
    """
    return label_dimension(
        sources["closed_deals"], "lead_behaviour_profile", "lead_profile_key", number=number
    )


def dim_sales_team(sources: Sources, number: Numbering = with_row_key) -> DataFrame:
    """Distinct (development rep, closing rep) pairs of won deals.

    A missing id reads as 'unknown'; ids are otherwise kept exactly.
    """
    pairs = sources["closed_deals"].select(
        fill_unknown("sdr_id").alias("sdr_id"), fill_unknown("sr_id").alias("sr_id")
    ).distinct()
    return number(pairs, "sales_team_key", ["sdr_id", "sr_id"], unique=True)


def build_dimensions(sources: Sources) -> dict[str, DataFrame]:
    """All twelve dimensions by table name; keyed ones are stored as they are built."""
    categories = dim_product_category(sources)
    return {
        "dim_date": dim_date(sources),
        "dim_customer": dim_customer(sources),
        "dim_seller": dim_seller(sources),
        "dim_product_category": categories,
        "dim_product": dim_product(sources, categories),
        "dim_payment_type": dim_payment_type(sources),
        "dim_order_status": dim_order_status(sources),
        "dim_lead_origin": dim_lead_origin(sources),
        "dim_business_segment": dim_business_segment(sources),
        "dim_lead_type": dim_lead_type(sources),
        "dim_lead_profile": dim_lead_profile(sources),
        "dim_sales_team": dim_sales_team(sources),
    }
