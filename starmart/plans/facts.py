"""The two facts: order performance at item grain and lead conversion at lead grain."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starmart.functions.dates import date_key, elapsed_days, elapsed_hours
from starmart.functions.labels import fill_unknown, normalize_label
from starmart.functions.numeric import as_money, item_total_value
from starmart.operators.keys import Numbering, with_row_key
from starmart.operators.lookups import join_with_match_flag, lookup_key
from starmart.operators.measures import allocate
from starmart.plans.summaries import payment_summary, review_summary
from starmart.schemas import WAREHOUSE
from starmart.sources.raw import Sources


def fact_order_performance(
    sources: Sources, dims: dict[str, DataFrame], number: Numbering = with_row_key
) -> DataFrame:
    """One row per pair of an order line and an order row with the same order id.

    Repeated order rows repeat their lines; lines without an order and orders
    without lines drop.  Payment and review summaries are attached per order and
    stay NULL without one.  The allocated payment splits the order's payment
    over its fact rows in proportion to their value.

    Plan shape: order-level keys (customer, status) are resolved on the orders,
    which are fewer than the lines; item-level keys (product, category, seller)
    on the lines.  Smaller dimensions come first, so that the wider shuffles carry
    their keys instead of their text.  Order totals and the join of lines, orders and
    summaries are then all on order_id, so they share one shuffle of each input.
    """
    orders = sources["orders"].where(F.col("order_id").isNotNull())
    items = sources["order_items"].where(F.col("order_id").isNotNull())

    items = items.withColumn("item_total_value", item_total_value("price", "freight_value"))

    orders = orders.withColumn("__status", normalize_label("order_status"))
    orders = lookup_key(
        orders, dims["dim_order_status"], [("__status", "order_status")], "order_status_key",
        null_safe=True,
    )
    orders = lookup_key(orders, dims["dim_customer"], [("customer_id", "customer_id")], "customer_key")

    items = lookup_key(items, dims["dim_seller"], [("seller_id", "seller_id")], "seller_key")
    # One lookup brings both the product key and the product's category key.
    products = dims["dim_product"].select(
        F.col("product_id").alias("__pid"), "product_key", "category_key"
    )
    items = items.join(products, F.col("product_id") == F.col("__pid"), "left").drop("__pid")

    # Sum of line values per order over the order's lines; times the number of
    # order rows it equals the sum over the order's fact rows.
    order = Window.partitionBy("order_id")
    orders = orders.withColumn("__order_rows", F.count(F.lit(1)).over(order))
    items = items.withColumn("__items_total", F.sum(as_money("item_total_value")).over(order))

    payments = payment_summary(sources["payments"]).select(
        "order_id",
        "payment_value_total",
        "payment_installments_max",
        "payment_method_count",
        "payment_type_group",
    )
    reviews = review_summary(sources["reviews"])

    lines = (
        items.join(orders, "order_id", "inner")
        .join(payments, "order_id", "left")
        .join(reviews, "order_id", "left")
    )
    lines = lookup_key(
        lines, dims["dim_payment_type"], [("payment_type_group", "payment_type")], "payment_type_key"
    )
    order_total = (F.col("__items_total") * F.col("__order_rows")).cast("double")
    difference = elapsed_days("order_estimated_delivery_date", "order_delivered_customer_date")
    fact = lines.select(
        "order_id",
        "order_item_id",
        "customer_key",
        "seller_key",
        "product_key",
        "category_key",
        "payment_type_key",
        "order_status_key",
        date_key("order_purchase_timestamp").alias("purchase_date_key"),
        date_key("order_approved_at").alias("approved_date_key"),
        date_key("order_delivered_carrier_date").alias("delivered_carrier_date_key"),
        date_key("order_delivered_customer_date").alias("delivered_customer_date_key"),
        date_key("order_estimated_delivery_date").alias("estimated_delivery_date_key"),
        date_key("shipping_limit_date").alias("shipping_limit_date_key"),
        "price",
        "freight_value",
        "item_total_value",
        "payment_value_total",
        allocate("payment_value_total", "item_total_value", order_total).alias(
            "allocated_payment_value"
        ),
        "payment_installments_max",
        "payment_method_count",
        "review_score_avg",
        "review_score_min",
        "review_score_max",
        "review_count",
        elapsed_days("order_purchase_timestamp", "order_delivered_customer_date").alias(
            "delivery_delay_days"
        ),
        difference.alias("delivery_difference_days"),
        (difference > 0).cast("int").alias("is_late_delivery"),
        elapsed_hours("order_purchase_timestamp", "order_approved_at").alias(
            "approval_delay_hours"
        ),
    )
    # Numbered in purchase-date order first, so stored files are clustered by
    # date and date-range filters skip row groups.
    order = ["purchase_date_key"] + [c for c in fact.columns if c != "purchase_date_key"]
    keyed = number(fact, "order_item_key", order)
    return _conform(keyed, "fact_order_performance")


def fact_lead_conversion(
    sources: Sources, dims: dict[str, DataFrame], number: Numbering = with_row_key
) -> DataFrame:
    """One row per lead and matching won deal, plus one per lead without a deal.

    Repeated lead rows repeat; deals without a lead never enter.  A lead is
    converted when a deal matches, even one without a win date.  Deal labels
    exist only for converted leads, so unconverted leads look up 'unknown',
    whose key is NULL when no deal lacks that label.
    """
    leads = sources["mql"]
    deals = sources["closed_deals"].where(F.col("mql_id").isNotNull()).select(
        "mql_id",
        F.col("seller_id").alias("deal_seller_id"),
        "sdr_id",
        "sr_id",
        "won_date",
        "business_segment",
        "lead_type",
        "lead_behaviour_profile",
        "has_company",
        "has_gtin",
        "average_stock",
        "declared_product_catalog_size",
        "declared_monthly_revenue",
    )
    # Sellers are looked up on the few won deals, not on every lead.
    deals = lookup_key(deals, dims["dim_seller"], [("deal_seller_id", "seller_id")], "seller_key")
    f = join_with_match_flag(leads, deals, "mql_id", "is_converted")
    f = f.select(
        "*",
        fill_unknown(normalize_label("origin")).alias("__origin"),
        fill_unknown(normalize_label("business_segment")).alias("__segment"),
        fill_unknown(normalize_label("lead_type")).alias("__type"),
        fill_unknown(normalize_label("lead_behaviour_profile")).alias("__profile"),
        fill_unknown("sdr_id").alias("__sdr"),
        fill_unknown("sr_id").alias("__sr"),
    )
    f = lookup_key(f, dims["dim_lead_origin"], [("__origin", "origin")], "origin_key")
    f = lookup_key(
        f, dims["dim_business_segment"], [("__segment", "business_segment")], "business_segment_key"
    )
    f = lookup_key(f, dims["dim_lead_type"], [("__type", "lead_type")], "lead_type_key")
    f = lookup_key(
        f, dims["dim_lead_profile"], [("__profile", "lead_behaviour_profile")], "lead_profile_key"
    )
    f = lookup_key(
        f, dims["dim_sales_team"], [("__sdr", "sdr_id"), ("__sr", "sr_id")], "sales_team_key"
    )
    fact = f.select(
        "mql_id",
        "seller_key",
        "origin_key",
        "business_segment_key",
        "lead_type_key",
        "lead_profile_key",
        "sales_team_key",
        date_key("first_contact_date").alias("first_contact_date_key"),
        date_key("won_date").alias("won_date_key"),
        "is_converted",
        elapsed_days("first_contact_date", "won_date").alias("conversion_delay_days"),
        "declared_monthly_revenue",
        "declared_product_catalog_size",
        "average_stock",
        "has_company",
        "has_gtin",
    )
    keyed = number(fact, "lead_key", fact.columns)
    return _conform(keyed, "fact_lead_conversion")


def _conform(df: DataFrame, table: str) -> DataFrame:
    """Project to the declared column order and types of `table`."""
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in WAREHOUSE[table].fields])
