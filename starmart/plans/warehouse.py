"""The warehouse: twelve dimensions, two facts and the quality report.

:class:`Warehouse` builds each table from the sources on first use and keeps
it for the session, so every report reads the same facts without rebuilding
them.  Keyed tables are checkpointed to the shared checkpoint folder while
their keys are assigned, which also cuts their lineage.
:func:`build_warehouse` is the full refresh: read, build, write, publish.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession

from starmart.operators.keys import Numbering, with_row_key
from starmart.plans import dimensions as D
from starmart.plans import facts as F_
from starmart.schemas import DIMENSIONS, FACTS, WAREHOUSE_TABLES
from starmart.sources.raw import Sources, read_sources
from starmart.sources.store import StoredWarehouse, write_warehouse


# An intermediate table: the quality checks that read only the sources.
SOURCE_CHECKS = "quality_source_checks"


class Warehouse:
    """Warehouse tables built lazily from one set of sources, each built once."""

    def __init__(self, sources: Sources):
        self.sources = sources
        self._tables: dict[str, DataFrame] = {}

    @property
    def spark(self) -> SparkSession:
        return next(iter(self.sources.values())).sparkSession

    def numbering(self, name: str) -> Numbering:
        """How the rows of a table get their surrogate keys: 1..n in a fixed order."""
        return with_row_key

    def dims(self) -> dict[str, DataFrame]:
        return {name: self.table(name) for name in DIMENSIONS}

    def materialize(self, names: Iterable[str] | None = None, parallelism: int = 8) -> None:
        """Build the named tables (default: all fifteen), independent ones at once.

        Tables are built in dependency waves (dimensions, the product dimension,
        facts, quality report); within a wave Spark runs the jobs concurrently,
        which keeps the cluster busy while small dimensions are keyed.
        """
        wanted = set(WAREHOUSE_TABLES if names is None else names)
        if "etl_quality_report" in wanted:
            wanted.add(SOURCE_CHECKS)
        with ThreadPoolExecutor(max_workers=max(1, parallelism)) as pool:
            for wave in BUILD_WAVES:
                todo = [n for n in wave if n in wanted and n not in self._tables]
                for name, df in zip(todo, pool.map(self._build, todo)):
                    self._tables[name] = df

    def _build(self, name: str) -> DataFrame:
        builder = _BUILDERS.get(name)
        if builder is None:
            raise KeyError(f"unknown warehouse table {name}")
        return builder(self)

    def table(self, name: str) -> DataFrame:
        if name not in self._tables:
            builder = _BUILDERS.get(name)
            if builder is None:
                raise KeyError(f"unknown warehouse table {name}")
            self._tables[name] = builder(self)
        return self._tables[name]


def _dims_for_orders(wh: Warehouse) -> dict[str, DataFrame]:
    names = ["dim_customer", "dim_order_status", "dim_product", "dim_seller", "dim_payment_type"]
    return {n: wh.table(n) for n in names}


def _dims_for_leads(wh: Warehouse) -> dict[str, DataFrame]:
    names = [
        "dim_seller", "dim_lead_origin", "dim_business_segment", "dim_lead_type",
        "dim_lead_profile", "dim_sales_team",
    ]
    return {n: wh.table(n) for n in names}


def _source_checks(wh: Warehouse) -> DataFrame:
    from starmart.plans.quality import source_checks
    from starmart.session import freeze

    return freeze(source_checks(wh.sources), "quality-sources")


def _quality(wh: Warehouse) -> DataFrame:
    from starmart.plans.quality import etl_quality_report
    from starmart.session import freeze

    # 39 rows read by several panels: computed once and stored.
    return freeze(etl_quality_report(wh, wh.table(SOURCE_CHECKS)), "quality")


_BUILDERS: dict[str, Callable[[Warehouse], DataFrame]] = {
    "dim_date": lambda wh: D.dim_date(wh.sources),
    "dim_customer": lambda wh: D.dim_customer(wh.sources, wh.numbering("dim_customer")),
    "dim_seller": lambda wh: D.dim_seller(wh.sources, wh.numbering("dim_seller")),
    "dim_product_category": lambda wh: D.dim_product_category(wh.sources, wh.numbering("dim_product_category")),
    "dim_product": lambda wh: D.dim_product(wh.sources, wh.table("dim_product_category"), wh.numbering("dim_product")),
    "dim_payment_type": lambda wh: D.dim_payment_type(wh.sources, wh.numbering("dim_payment_type")),
    "dim_order_status": lambda wh: D.dim_order_status(wh.sources, wh.numbering("dim_order_status")),
    "dim_lead_origin": lambda wh: D.dim_lead_origin(wh.sources, wh.numbering("dim_lead_origin")),
    "dim_business_segment": lambda wh: D.dim_business_segment(wh.sources, wh.numbering("dim_business_segment")),
    "dim_lead_type": lambda wh: D.dim_lead_type(wh.sources, wh.numbering("dim_lead_type")),
    "dim_lead_profile": lambda wh: D.dim_lead_profile(wh.sources, wh.numbering("dim_lead_profile")),
    "dim_sales_team": lambda wh: D.dim_sales_team(wh.sources, wh.numbering("dim_sales_team")),
    "fact_order_performance": lambda wh: F_.fact_order_performance(
        wh.sources, _dims_for_orders(wh), wh.numbering("fact_order_performance")
    ),
    "fact_lead_conversion": lambda wh: F_.fact_lead_conversion(
        wh.sources, _dims_for_leads(wh), wh.numbering("fact_lead_conversion")
    ),
    "etl_quality_report": _quality,
    SOURCE_CHECKS: _source_checks,
}
assert set(_BUILDERS) == set(WAREHOUSE_TABLES) | {SOURCE_CHECKS}

# Tables of one wave depend only on tables of earlier waves.
BUILD_WAVES = [
    [n for n in DIMENSIONS if n != "dim_product"] + [SOURCE_CHECKS],
    ["dim_product"],
    list(FACTS),
    ["etl_quality_report"],
]


_OPEN: dict[tuple[str, str, str], Warehouse] = {}


def open_warehouse(
    spark: SparkSession, source_dir: str, fmt: str = "parquet", refresh: bool = False
) -> Warehouse:
    """The session's warehouse over the sources in `source_dir`, built on first use.

    It is kept for the session; `refresh` reads the sources again.
    """
    key = (spark.sparkContext.applicationId, source_dir.rstrip("/"), fmt)
    if refresh or key not in _OPEN:
        _OPEN[key] = Warehouse(read_sources(spark, source_dir, fmt))
    return _OPEN[key]


def build_warehouse(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str,
    fmt: str = "parquet",
    refresh: str | None = None,
    options: dict[str, dict[str, str]] | None = None,
    paths: dict[str, str] | None = None,
) -> DataFrame:
    """Full refresh: read the ten sources, build and write all fifteen tables.

    `options` and `paths` are those of :func:`starmart.sources.raw.read_sources`.

    The refresh becomes visible to readers only once every table is written
    (see :mod:`starmart.sources.store`).  Keys are ranks of natural keys or of
    whole rows, so a rerun on the same input writes identical tables.  The
    written tables and the three report views are then registered as views of
    the session.  Returns ``(table_name, row_count)`` for the fifteen tables.
    """
    wh = Warehouse(read_sources(spark, source_dir, fmt, options, paths))
    return store_warehouse(spark, wh, warehouse_dir, refresh)


def store_warehouse(
    spark: SparkSession, wh: Warehouse, warehouse_dir: str, refresh: str | None = None
) -> DataFrame:
    """Write all fifteen tables of `wh` as one published refresh and register them."""
    wh.materialize()
    tables = {name: wh.table(name) for name in WAREHOUSE_TABLES}
    written = write_warehouse(spark, tables, warehouse_dir, refresh)
    register_warehouse(spark, StoredWarehouse(spark, warehouse_dir))
    return written


def register_warehouse(spark: SparkSession, warehouse: Warehouse | StoredWarehouse) -> list[str]:
    """Register the fifteen tables and the three report views as temporary views."""
    from starmart.plans.views import VIEW_BUILDERS

    names = []
    for name in WAREHOUSE_TABLES:
        warehouse.table(name).createOrReplaceTempView(name)
        names.append(name)
    for name, builder in VIEW_BUILDERS.items():
        builder(warehouse).createOrReplaceTempView(name)
        names.append(name)
    return names


def warehouse_sql(
    spark: SparkSession,
    warehouse: Warehouse | StoredWarehouse,
    sql: str,
    args: dict | None = None,
) -> DataFrame:
    """Run SQL with bound parameters over the warehouse tables and report views.

    Parameters are bound by Spark (``:name`` markers), never pasted into the
    text.  A failing query raises instead of returning an empty result.
    """
    register_warehouse(spark, warehouse)
    return spark.sql(sql, args=args or {})
