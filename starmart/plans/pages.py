"""Dashboard page refreshes: every panel of a page from one call.

Each page function returns its panels by name, ready for a dashboard to
render.  :func:`as_rows` stacks panels into one long table of
``(panel, row_json)`` for callers that want a single result set.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.plans import quality as Q
from starmart.plans import reports as R


def executive_overview_page(wh) -> dict[str, DataFrame]:
    """Headline sales and lead figures and the monthly sales and lead trends."""
    return {
        "executive_kpis": R.executive_kpis(wh),
        "lead_kpis": R.lead_kpis(wh),
        "sales_trend": R.sales_trend(wh),
        "lead_trend": R.lead_trend(wh),
    }


def sales_performance_page(wh, year: int | None = None, state: str | None = None) -> dict[str, DataFrame]:
    """Filter values, headline, top categories and sellers, orders by state, payment mix."""
    return {
        "sales_years": R.sales_years(wh),
        "sales_states": R.sales_states(wh),
        "sales_kpis": R.sales_kpis(wh, year, state),
        "top_categories": R.top_categories(wh, year, state),
        "top_sellers": R.top_sellers(wh, year, state),
        "orders_by_state": R.orders_by_state(wh, year),
        "payment_mix": R.payment_mix(wh, year, state),
    }


def delivery_satisfaction_page(wh, state: str | None = None) -> dict[str, DataFrame]:
    """Headline, late against on time, state rankings, score distribution, lowest-rated categories."""
    return {
        "customer_states": R.customer_states(wh),
        "delivery_kpis": R.delivery_kpis(wh, state),
        "late_vs_review": R.late_vs_review(wh, state),
        "delivery_by_state": R.delivery_by_state(wh),
        "late_rate_by_state": R.late_rate_by_state(wh),
        "review_distribution": R.review_distribution(wh, state),
        "lowest_rated_categories": R.lowest_rated_categories(wh, state),
    }


def marketing_funnel_page(wh, origin: str | None = None) -> dict[str, DataFrame]:
    """Origins, headline, leads and funnel by origin, segment conversion, top representatives."""
    return {
        "lead_origins": R.lead_origins(wh),
        "funnel_kpis": R.funnel_kpis(wh, origin),
        "leads_by_origin": R.leads_by_origin(wh, origin),
        "funnel_by_origin": R.funnel_by_origin(wh, origin),
        "segment_conversion": R.segment_conversion(wh, origin),
        "top_sales_reps": R.top_sales_reps(wh, origin),
    }


def data_quality_page(wh) -> dict[str, DataFrame]:
    """Headline, checks per area, the five value slices, the full report, warehouse checks."""
    report = wh.table("etl_quality_report")
    panels = {
        "quality_kpis": Q.quality_kpis(report),
        "quality_by_area": Q.quality_by_area(report),
    }
    for name in Q.SLICES:
        panels[f"values_{name}"] = Q.quality_check_values(report, name)
    panels["etl_quality_report"] = report
    panels["warehouse_checks"] = Q.warehouse_checks(wh)
    return panels


def as_rows(panels: dict[str, DataFrame]) -> DataFrame:
    """Stack panels into ``(panel, row_json)``, one row per panel row."""
    stacked = [
        df.select(F.lit(name).alias("panel"), F.to_json(F.struct(*df.columns)).alias("row_json"))
        for name, df in panels.items()
    ]
    return reduce(DataFrame.unionByName, stacked)
