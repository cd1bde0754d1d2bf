"""Declared schemas of the raw sources and of the warehouse tables.

Sources are bound by column name and cast to these types, so extra columns and
any column order in the files are harmless.  Warehouse schemas are what the
builders produce and what the audit compares a stored warehouse against.
"""

from __future__ import annotations

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

S = StringType()
I = IntegerType()
L = LongType()
D = DoubleType()
TS = TimestampNTZType()


def struct(*fields: tuple[str, DataType]) -> StructType:
    """Build a StructType of nullable fields from (name, type) pairs."""
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


# Short source name -> (stored table name, declared columns kept by the loader).
SOURCES: dict[str, tuple[str, StructType]] = {
    "orders": (
        "shop_orders",
        struct(
            ("order_id", S),
            ("customer_id", S),
            ("order_status", S),
            ("order_purchase_timestamp", TS),
            ("order_approved_at", TS),
            ("order_delivered_carrier_date", TS),
            ("order_delivered_customer_date", TS),
            ("order_estimated_delivery_date", TS),
        ),
    ),
    "order_items": (
        "order_items",
        struct(
            ("order_id", S),
            ("order_item_id", I),
            ("product_id", S),
            ("seller_id", S),
            ("shipping_limit_date", TS),
            ("price", D),
            ("freight_value", D),
        ),
    ),
    "payments": (
        "order_payments",
        struct(
            ("order_id", S),
            ("payment_sequential", I),
            ("payment_type", S),
            ("payment_installments", I),
            ("payment_value", D),
        ),
    ),
    "reviews": (
        "order_reviews",
        struct(
            ("review_id", S),
            ("order_id", S),
            ("review_score", I),
            ("review_creation_date", TS),
            ("review_answer_timestamp", TS),
        ),
    ),
    "customers": (
        "shop_customers",
        struct(
            ("customer_id", S),
            ("customer_unique_id", S),
            ("customer_zip_code_prefix", I),
            ("customer_city", S),
            ("customer_state", S),
        ),
    ),
    "products": (
        "products",
        struct(
            ("product_id", S),
            ("product_category_name", S),
            ("product_name_lenght", D),
            ("product_description_lenght", D),
            ("product_photos_qty", D),
            ("product_weight_g", D),
            ("product_length_cm", D),
            ("product_height_cm", D),
            ("product_width_cm", D),
        ),
    ),
    "sellers": (
        "sellers",
        struct(
            ("seller_id", S),
            ("seller_zip_code_prefix", I),
            ("seller_city", S),
            ("seller_state", S),
        ),
    ),
    "mql": (
        "marketing_leads",
        struct(("mql_id", S), ("first_contact_date", TS), ("origin", S)),
    ),
    "closed_deals": (
        "closed_deals",
        struct(
            ("mql_id", S),
            ("seller_id", S),
            ("sdr_id", S),
            ("sr_id", S),
            ("won_date", TS),
            ("business_segment", S),
            ("lead_type", S),
            ("lead_behaviour_profile", S),
            ("has_company", S),
            ("has_gtin", S),
            ("average_stock", S),
            ("declared_product_catalog_size", D),
            ("declared_monthly_revenue", D),
        ),
    ),
    "categories": (
        "category_translations",
        struct(("product_category_name", S), ("product_category_name_english", S)),
    ),
}

REQUIRED_SOURCES = [name for name in SOURCES if name != "categories"]
OPTIONAL_SOURCES = ["categories"]

# The business date columns of each source; the calendar holds their days.
DATE_COLUMNS: dict[str, list[str]] = {
    "orders": [
        "order_purchase_timestamp",
        "order_approved_at",
        "order_delivered_carrier_date",
        "order_delivered_customer_date",
        "order_estimated_delivery_date",
    ],
    "order_items": ["shipping_limit_date"],
    "reviews": ["review_creation_date", "review_answer_timestamp"],
    "mql": ["first_contact_date"],
    "closed_deals": ["won_date"],
}


WAREHOUSE: dict[str, StructType] = {
    "dim_date": struct(
        ("date_key", I),
        ("full_date", DateType()),
        ("day", I),
        ("month", I),
        ("month_name", S),
        ("quarter", I),
        ("year", I),
        ("week_of_year", I),
    ),
    "dim_customer": struct(
        ("customer_key", L),
        ("customer_id", S),
        ("customer_unique_id", S),
        ("customer_zip_code_prefix", I),
        ("customer_city", S),
        ("customer_state", S),
    ),
    "dim_seller": struct(
        ("seller_key", L),
        ("seller_id", S),
        ("seller_zip_code_prefix", I),
        ("seller_city", S),
        ("seller_state", S),
    ),
    "dim_product_category": struct(
        ("category_key", L),
        ("product_category_name", S),
        ("product_category_name_english", S),
    ),
    "dim_product": struct(
        ("product_key", L),
        ("product_id", S),
        ("category_key", L),
        ("product_name_length", D),
        ("product_description_length", D),
        ("product_photos_qty", D),
        ("product_weight_g", D),
        ("product_length_cm", D),
        ("product_height_cm", D),
        ("product_width_cm", D),
    ),
    "dim_payment_type": struct(("payment_type_key", L), ("payment_type", S)),
    "dim_order_status": struct(("order_status_key", L), ("order_status", S)),
    "dim_lead_origin": struct(("origin_key", L), ("origin", S)),
    "dim_business_segment": struct(("business_segment_key", L), ("business_segment", S)),
    "dim_lead_type": struct(("lead_type_key", L), ("lead_type", S)),
    "dim_lead_profile": struct(("lead_profile_key", L), ("lead_behaviour_profile", S)),
    "dim_sales_team": struct(("sales_team_key", L), ("sdr_id", S), ("sr_id", S)),
    "fact_order_performance": struct(
        ("order_item_key", L),
        ("order_id", S),
        ("order_item_id", I),
        ("customer_key", L),
        ("seller_key", L),
        ("product_key", L),
        ("category_key", L),
        ("payment_type_key", L),
        ("order_status_key", L),
        ("purchase_date_key", I),
        ("approved_date_key", I),
        ("delivered_carrier_date_key", I),
        ("delivered_customer_date_key", I),
        ("estimated_delivery_date_key", I),
        ("shipping_limit_date_key", I),
        ("price", D),
        ("freight_value", D),
        ("item_total_value", D),
        ("payment_value_total", D),
        ("allocated_payment_value", D),
        ("payment_installments_max", I),
        ("payment_method_count", L),
        ("review_score_avg", D),
        ("review_score_min", I),
        ("review_score_max", I),
        ("review_count", L),
        ("delivery_delay_days", D),
        ("delivery_difference_days", D),
        ("is_late_delivery", I),
        ("approval_delay_hours", D),
    ),
    "fact_lead_conversion": struct(
        ("lead_key", L),
        ("mql_id", S),
        ("seller_key", L),
        ("origin_key", L),
        ("business_segment_key", L),
        ("lead_type_key", L),
        ("lead_profile_key", L),
        ("sales_team_key", L),
        ("first_contact_date_key", I),
        ("won_date_key", I),
        ("is_converted", I),
        ("conversion_delay_days", D),
        ("declared_monthly_revenue", D),
        ("declared_product_catalog_size", D),
        ("average_stock", S),
        ("has_company", S),
        ("has_gtin", S),
    ),
    "etl_quality_report": struct(
        ("area", S), ("check_name", S), ("value", S), ("value_num", D)
    ),
}

DIMENSIONS = [name for name in WAREHOUSE if name.startswith("dim_")]
FACTS = ["fact_order_performance", "fact_lead_conversion"]
WAREHOUSE_TABLES = list(WAREHOUSE)

# Key columns of each stored table, checked by the warehouse audit.
TABLE_KEYS: dict[str, list[str]] = {
    name: [schema.fields[0].name] for name, schema in WAREHOUSE.items()
}
TABLE_KEYS["etl_quality_report"] = ["area", "check_name"]

VIEWS: dict[str, StructType] = {
    "vw_sales_monthly": struct(
        ("year", I),
        ("month", I),
        ("year_month", S),
        ("orders_count", L),
        ("revenue", D),
        ("avg_review_score", D),
        ("avg_delivery_days", D),
        ("late_delivery_rate_pct", D),
    ),
    "vw_category_performance": struct(
        ("category", S),
        ("orders_count", L),
        ("revenue", D),
        ("avg_review_score", D),
        ("late_delivery_rate_pct", D),
    ),
    "vw_lead_funnel": struct(
        ("origin", S),
        ("mql_count", L),
        ("converted_count", L),
        ("conversion_rate_pct", D),
        ("avg_conversion_delay_days", D),
        ("avg_declared_monthly_revenue", D),
    ),
}

AUDIT = struct(
    ("object_name", S),
    ("object_type", S),
    ("present", BooleanType()),
    ("columns_match", BooleanType()),
    ("key_nulls", L),
    ("key_duplicates", L),
)
