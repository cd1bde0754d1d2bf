"""Every job as a function of ``(spark, source_dir)`` returning a DataFrame.

`source_dir` holds the ten raw sources as Parquet, one ``<table>.parquet`` per
source.  Warehouse tables are built once per session and source folder (see
:func:`starmart.plans.warehouse.open_warehouse`), so running many reports in
one session builds the facts once.  Jobs that write (the full refresh, the
streams) use folders under the session's checkpoint folder.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.plans import audit as A
from starmart.plans import buyers as B
from starmart.plans import cities as C
from starmart.plans import forecast as FC
from starmart.plans import late_risk
from starmart.plans import operations as O
from starmart.plans import pages as P
from starmart.plans import quality as Q
from starmart.plans import reports as R
from starmart.plans import rollups as RU
from starmart.plans import summaries as S
from starmart.plans import views as V
from starmart.plans.warehouse import open_warehouse, store_warehouse
from starmart.plans.warehouse import warehouse_sql as _warehouse_sql
from starmart.session import checkpoint_dir
from starmart.sources import raw as raw_sources
from starmart.sources.store import StoredWarehouse
from starmart.streaming import lead_funnel as LF
from starmart.streaming import monthly_sales as MS

# ---------------------------------------------------------------- helpers


def _wh(spark: SparkSession, source_dir: str):
    return open_warehouse(spark, source_dir)


def _work_dir(spark: SparkSession, purpose: str, source_dir: str) -> str:
    digest = hashlib.sha1(source_dir.rstrip("/").encode()).hexdigest()[:12]
    return f"{checkpoint_dir(spark)}/starmart/{purpose}/{digest}"


_STORED: dict[tuple[str, str], tuple[StoredWarehouse, DataFrame]] = {}


def _stored(
    spark: SparkSession, source_dir: str, refresh: bool = False
) -> tuple[StoredWarehouse, DataFrame]:
    """The warehouse last written by this session for a source folder.

    `refresh` reads the sources anew and writes another; so do all later reports then.
    """
    key = (spark.sparkContext.applicationId, source_dir.rstrip("/"))
    if refresh or key not in _STORED:
        location = _work_dir(spark, "warehouse", source_dir)
        written = store_warehouse(spark, open_warehouse(spark, source_dir, refresh=refresh), location)
        _STORED[key] = (StoredWarehouse(spark, location), written)
    return _STORED[key]


# ---------------------------------------------------------------- sources and sinks


def load_sources(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows read and declared columns kept per raw source."""
    return raw_sources.load_sources(raw_sources.read_sources(spark, source_dir))


def build_warehouse(spark: SparkSession, source_dir: str) -> DataFrame:
    """Full refresh into a warehouse folder, anew on every call; one row per written table."""
    return _stored(spark, source_dir, refresh=True)[1]


def load_table(spark: SparkSession, source_dir: str) -> DataFrame:
    """The order fact read back from the written warehouse."""
    return _stored(spark, source_dir)[0].table("fact_order_performance")


def warehouse_sql(spark: SparkSession, source_dir: str) -> DataFrame:
    """Bound-parameter SQL over the written warehouse: categories with enough orders."""
    stored = _stored(spark, source_dir)[0]
    sql = (
        "SELECT category, orders_count, revenue FROM vw_category_performance "
        "WHERE orders_count >= :min_orders ORDER BY revenue DESC, category"
    )
    return _warehouse_sql(spark, stored, sql, {"min_orders": 20})


def audit_warehouse(spark: SparkSession, source_dir: str) -> DataFrame:
    """Objects, columns and keys of the written warehouse; raises if any is unsound."""
    audit = A.audit_warehouse(spark, _stored(spark, source_dir)[0])
    A.require_sound_warehouse(audit)
    return audit


# ---------------------------------------------------------------- dimensions and facts


def dim_date(spark, source_dir):
    return _wh(spark, source_dir).table("dim_date")

def dim_customer(spark, source_dir):
    return _wh(spark, source_dir).table("dim_customer")

def dim_seller(spark, source_dir):
    return _wh(spark, source_dir).table("dim_seller")

def dim_product_category(spark, source_dir):
    return _wh(spark, source_dir).table("dim_product_category")

def dim_product(spark, source_dir):
    return _wh(spark, source_dir).table("dim_product")

def dim_payment_type(spark, source_dir):
    return _wh(spark, source_dir).table("dim_payment_type")

def dim_order_status(spark, source_dir):
    return _wh(spark, source_dir).table("dim_order_status")

def dim_lead_origin(spark, source_dir):
    return _wh(spark, source_dir).table("dim_lead_origin")

def dim_business_segment(spark, source_dir):
    return _wh(spark, source_dir).table("dim_business_segment")

def dim_lead_type(spark, source_dir):
    return _wh(spark, source_dir).table("dim_lead_type")

def dim_lead_profile(spark, source_dir):
    return _wh(spark, source_dir).table("dim_lead_profile")

def dim_sales_team(spark, source_dir):
    return _wh(spark, source_dir).table("dim_sales_team")

def fact_order_performance(spark, source_dir):
    return _wh(spark, source_dir).table("fact_order_performance")

def fact_lead_conversion(spark, source_dir):
    return _wh(spark, source_dir).table("fact_lead_conversion")

def etl_quality_report(spark, source_dir):
    return _wh(spark, source_dir).table("etl_quality_report")


def payment_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per-order payment summary."""
    return S.payment_summary(_wh(spark, source_dir).sources["payments"])


def review_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per-order review summary."""
    return S.review_summary(_wh(spark, source_dir).sources["reviews"])


# ---------------------------------------------------------------- views and reports


def vw_sales_monthly(spark, source_dir):
    return V.vw_sales_monthly(_wh(spark, source_dir))


def vw_category_performance(spark, source_dir):
    return V.vw_category_performance(_wh(spark, source_dir))


def vw_lead_funnel(spark, source_dir):
    return V.vw_lead_funnel(_wh(spark, source_dir))


def executive_kpis(spark, source_dir):
    return R.executive_kpis(_wh(spark, source_dir))


def executive_kpis_approx(spark, source_dir):
    return R.executive_kpis_approx(_wh(spark, source_dir))


def lead_kpis(spark, source_dir):
    return R.lead_kpis(_wh(spark, source_dir))


def sales_trend(spark, source_dir):
    return R.sales_trend(_wh(spark, source_dir))


def sales_monthly_approx(spark, source_dir):
    return R.sales_monthly_approx(_wh(spark, source_dir))


def lead_trend(spark, source_dir):
    return R.lead_trend(_wh(spark, source_dir))


def sales_years(spark, source_dir):
    return R.sales_years(_wh(spark, source_dir))


def sales_states(spark, source_dir):
    return R.sales_states(_wh(spark, source_dir))


def sales_kpis(spark, source_dir):
    return R.sales_kpis(_wh(spark, source_dir))


def top_categories(spark, source_dir):
    return R.top_categories(_wh(spark, source_dir))


def top_sellers(spark, source_dir):
    return R.top_sellers(_wh(spark, source_dir))


def orders_by_state(spark, source_dir):
    return R.orders_by_state(_wh(spark, source_dir))


def orders_by_state_approx(spark, source_dir):
    return R.orders_by_state_approx(_wh(spark, source_dir))


def payment_mix(spark, source_dir):
    return R.payment_mix(_wh(spark, source_dir))


def customer_states(spark, source_dir):
    return R.customer_states(_wh(spark, source_dir))


def delivery_kpis(spark, source_dir):
    return R.delivery_kpis(_wh(spark, source_dir))


def late_vs_review(spark, source_dir):
    return R.late_vs_review(_wh(spark, source_dir))


def delivery_by_state(spark, source_dir):
    return R.delivery_by_state(_wh(spark, source_dir))


def late_rate_by_state(spark, source_dir):
    return R.late_rate_by_state(_wh(spark, source_dir))


def review_distribution(spark, source_dir):
    return R.review_distribution(_wh(spark, source_dir))


def lowest_rated_categories(spark, source_dir):
    return R.lowest_rated_categories(_wh(spark, source_dir))


def lead_origins(spark, source_dir):
    return R.lead_origins(_wh(spark, source_dir))


def funnel_kpis(spark, source_dir):
    return R.funnel_kpis(_wh(spark, source_dir))


def leads_by_origin(spark, source_dir):
    return R.leads_by_origin(_wh(spark, source_dir))


def funnel_by_origin(spark, source_dir):
    return R.funnel_by_origin(_wh(spark, source_dir))


def segment_conversion(spark, source_dir):
    return R.segment_conversion(_wh(spark, source_dir))


def top_sales_reps(spark, source_dir):
    return R.top_sales_reps(_wh(spark, source_dir))


# ---------------------------------------------------------------- running the marketplace


def seller_scorecard(spark, source_dir):
    return O.seller_scorecard(_wh(spark, source_dir), _sources(spark, source_dir)["sellers"])


def category_monthly_revenue(spark, source_dir):
    return O.category_monthly_revenue(_wh(spark, source_dir))


def repeat_customers(spark, source_dir):
    return O.repeat_customers(_wh(spark, source_dir), _sources(spark, source_dir)["orders"])


def sales_cube(spark, source_dir):
    """Store the sales cube and answer every slice from it."""
    return RU.sales_slices(RU.store_sales_cube(_wh(spark, source_dir)))


def delivery_percentiles(spark, source_dir):
    return RU.delivery_percentiles(RU.store_delivery_days(_wh(spark, source_dir)))


def customer_history(spark, source_dir):
    return B.customer_history(_wh(spark, source_dir), _sources(spark, source_dir)["orders"])


def second_purchase_curve(spark, source_dir):
    return B.second_purchase_curve(_wh(spark, source_dir), _sources(spark, source_dir)["orders"])


def category_associations(spark, source_dir):
    return B.category_associations(_wh(spark, source_dir))


def city_spellings(spark, source_dir):
    sources = _sources(spark, source_dir)
    return C.city_spellings(sources["customers"], sources["sellers"])


def sales_forecast(spark, source_dir):
    return FC.sales_forecast(_wh(spark, source_dir))


def review_words(spark, source_dir):
    # Titles and messages are no part of the warehouse, so they are read from the source itself.
    return O.review_words(raw_sources.open_sources(spark, source_dir)["reviews"])


def payment_reconciliation(spark, source_dir):
    sources = _sources(spark, source_dir)
    return O.payment_reconciliation(sources["order_items"], sources["payments"])


def shipping_lanes(spark, source_dir):
    sources = _sources(spark, source_dir)
    return O.shipping_lanes(_wh(spark, source_dir), sources["orders"], sources["order_items"])


def acquired_seller_sales(spark, source_dir):
    return O.acquired_seller_sales(_wh(spark, source_dir))


# ---------------------------------------------------------------- quality


def _sources(spark, source_dir):
    return _wh(spark, source_dir).sources


def raw_rows(spark, source_dir):
    return Q.raw_rows(_sources(spark, source_dir))


def source_notes(spark, source_dir):
    return Q.source_notes(_sources(spark, source_dir))


def dimension_rows(spark, source_dir):
    return Q.dimension_rows(_wh(spark, source_dir))


def fact_rows(spark, source_dir):
    return Q.fact_rows(_wh(spark, source_dir))


def orders_without_items(spark, source_dir):
    return Q.orders_without_items(_sources(spark, source_dir))


def orders_without_payments(spark, source_dir):
    return Q.orders_without_payments(_sources(spark, source_dir))


def orders_without_reviews(spark, source_dir):
    return Q.orders_without_reviews(_sources(spark, source_dir))


def items_without_order(spark, source_dir):
    return Q.items_without_order(_sources(spark, source_dir))


def deals_without_mql(spark, source_dir):
    return Q.deals_without_mql(_sources(spark, source_dir))


def closed_deal_sellers_not_in_marketplace_sellers(spark, source_dir):
    return Q.closed_deal_sellers_not_in_marketplace_sellers(_sources(spark, source_dir))


def duplicated_order_ids(spark, source_dir):
    return Q.duplicated_order_ids(_sources(spark, source_dir))


def duplicated_customer_ids(spark, source_dir):
    return Q.duplicated_customer_ids(_sources(spark, source_dir))


def duplicated_seller_ids(spark, source_dir):
    return Q.duplicated_seller_ids(_sources(spark, source_dir))


def duplicated_mql_ids(spark, source_dir):
    return Q.duplicated_mql_ids(_sources(spark, source_dir))


def orders_missing_delivered_customer_date(spark, source_dir):
    return Q.orders_missing_delivered_customer_date(_sources(spark, source_dir))


def products_missing_category(spark, source_dir):
    return Q.products_missing_category(_sources(spark, source_dir))


def reviews_missing_score(spark, source_dir):
    return Q.reviews_missing_score(_sources(spark, source_dir))


def closed_deals_missing_declared_revenue(spark, source_dir):
    return Q.closed_deals_missing_declared_revenue(_sources(spark, source_dir))


def quality_kpis(spark, source_dir):
    return Q.quality_kpis(_wh(spark, source_dir).table("etl_quality_report"))


def quality_by_area(spark, source_dir):
    return Q.quality_by_area(_wh(spark, source_dir).table("etl_quality_report"))


def quality_check_values(spark, source_dir):
    """The relationships slice of the quality report."""
    return Q.quality_check_values(_wh(spark, source_dir).table("etl_quality_report"), "relationships")


def warehouse_checks(spark, source_dir):
    return Q.warehouse_checks(_wh(spark, source_dir))


def late_delivery_risk(spark, source_dir):
    """Orders purchased since July 2023 with their chance of arriving late."""
    return late_risk.late_delivery_risk(_sources(spark, source_dir))


# ---------------------------------------------------------------- pages


def executive_overview_page(spark, source_dir):
    return P.as_rows(P.executive_overview_page(_wh(spark, source_dir)))


def sales_performance_page(spark, source_dir):
    return P.as_rows(P.sales_performance_page(_wh(spark, source_dir)))


def delivery_satisfaction_page(spark, source_dir):
    return P.as_rows(P.delivery_satisfaction_page(_wh(spark, source_dir)))


def marketing_funnel_page(spark, source_dir):
    return P.as_rows(P.marketing_funnel_page(_wh(spark, source_dir)))


def data_quality_page(spark, source_dir):
    return P.as_rows(P.data_quality_page(_wh(spark, source_dir)))


# ---------------------------------------------------------------- streams


def _stream_source(spark, source_dir: str, name: str) -> DataFrame:
    """A file stream over the stored table `name`, be it one file or a folder of files."""
    from starmart.schemas import SOURCES

    table, schema = SOURCES[name]
    path = f"{source_dir.rstrip('/')}/{table}.parquet"
    stored = spark.read.parquet(path).schema
    # As a pattern the path may also name a single file.
    pattern = f"{source_dir.rstrip('/')}/{{{table}.parquet}}"
    stream = spark.readStream.schema(stored).option("maxFilesPerTrigger", 8).parquet(pattern)
    return raw_sources.bind_columns(stream, schema, name)


def monthly_sales_stream(spark, source_dir):
    """Bring the monthly sales up to date with the stored order lines and return them.

    Progress is kept per source folder, so a stopped run is taken up again.
    """
    sources = _sources(spark, source_dir)
    run = _work_dir(spark, "monthly_sales_stream", source_dir)
    query = MS.start_monthly_sales_stream(
        _stream_source(spark, source_dir, "order_items"),
        sources["orders"],
        sources["reviews"],
        f"{run}/sink",
        f"{run}/checkpoint",
    )
    query.awaitTermination()
    return MS.current_monthly_sales(spark, f"{run}/sink")


def lead_funnel_stream(spark, source_dir):
    """Bring the lead funnel up to date with the stored won deals and return it."""
    sources = _sources(spark, source_dir)
    run = _work_dir(spark, "lead_funnel_stream", source_dir)
    query = LF.start_lead_funnel_stream(
        _stream_source(spark, source_dir, "closed_deals"),
        sources["mql"],
        f"{run}/sink",
        f"{run}/checkpoint",
    )
    query.awaitTermination()
    return LF.current_lead_funnel(spark, sources["mql"], f"{run}/sink")


__all__ = [name for name in dir() if not name.startswith("_") and name not in {
    "annotations", "hashlib", "DataFrame", "SparkSession", "F", "A", "B", "C", "FC", "RU", "O", "P", "Q", "R", "S",
    "V", "LF", "MS", "late_risk", "open_warehouse", "checkpoint_dir", "raw_sources", "StoredWarehouse",
}]
