"""Full refresh to Parquet, reading back, auditing and running SQL over it."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from starmart.plans.audit import WarehouseAuditError, audit_warehouse, require_sound_warehouse
from starmart.plans.warehouse import build_warehouse, warehouse_sql
from starmart.schemas import WAREHOUSE_TABLES
from starmart.sources.store import StoredWarehouse, WarehouseNotFoundError, load_table


@pytest.fixture(scope="module")
def built(spark, data_dir, tmp_path_factory):
    location = str(tmp_path_factory.mktemp("warehouse"))
    written = {r["table_name"]: r["row_count"] for r in build_warehouse(
        spark, f"{data_dir}/sf0.001", location).collect()}
    return location, written


def test_refresh_writes_fifteen_tables(spark, built):
    location, written = built
    assert sorted(written) == sorted(WAREHOUSE_TABLES)
    stored = StoredWarehouse(spark, location)
    for name, count in written.items():
        assert stored.table(name).count() == count
    assert written["etl_quality_report"] == 39


def test_rerun_writes_identical_tables_and_is_published_whole(spark, data_dir, built):
    location, _ = built
    first = StoredWarehouse(spark, location)
    build_warehouse(spark, f"{data_dir}/sf0.001", location)
    second = StoredWarehouse(spark, location)
    assert second.refresh > first.refresh
    for name in WAREHOUSE_TABLES:
        a, b = first.table(name), second.table(name)
        assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_audit_passes_and_catches_problems(spark, built, tmp_path):
    location, _ = built
    audit = audit_warehouse(spark, StoredWarehouse(spark, location))
    rows = audit.collect()
    assert len(rows) == 18
    assert all(r["present"] and r["columns_match"] for r in rows)
    assert all((r["key_nulls"] or 0) == 0 and (r["key_duplicates"] or 0) == 0 for r in rows)
    require_sound_warehouse(audit)

    # A refresh missing a table and holding a table with a repeated key.
    stored = StoredWarehouse(spark, location)
    broken = str(tmp_path / "broken")
    from starmart.sources.store import write_warehouse

    tables = {n: stored.table(n) for n in WAREHOUSE_TABLES if n != "dim_lead_type"}
    tables["dim_order_status"] = tables["dim_order_status"].unionByName(
        tables["dim_order_status"].limit(1)
    )
    write_warehouse(spark, tables, broken)
    bad = {r["object_name"]: r for r in audit_warehouse(spark, StoredWarehouse(spark, broken)).collect()}
    assert bad["dim_lead_type"]["present"] is False
    assert bad["dim_order_status"]["key_duplicates"] == 1
    with pytest.raises(WarehouseAuditError):
        require_sound_warehouse(audit_warehouse(spark, StoredWarehouse(spark, broken)))


def test_load_table_fails_loudly(spark, built, tmp_path):
    location, _ = built
    assert load_table(spark, location, "dim_date").count() > 0
    with pytest.raises(WarehouseNotFoundError):
        load_table(spark, location, "no_such_table")
    with pytest.raises(WarehouseNotFoundError):
        load_table(spark, str(tmp_path / "empty"), "dim_date")


def test_sql_with_bound_parameters(spark, built):
    location, _ = built
    stored = StoredWarehouse(spark, location)
    df = warehouse_sql(
        spark, stored,
        "SELECT year, SUM(orders_count) AS n FROM vw_sales_monthly WHERE year >= :y GROUP BY year",
        {"y": 2022},
    )
    years = [r["year"] for r in df.collect()]
    assert years and min(years) >= 2022
    total = warehouse_sql(spark, stored, "SELECT COUNT(*) AS n FROM fact_order_performance").first()["n"]
    assert total == stored.table("fact_order_performance").count()
    with pytest.raises(Exception):
        warehouse_sql(spark, stored, "SELECT * FROM no_such_view").collect()
    assert stored.table("fact_order_performance").where(F.col("order_item_key").isNull()).count() == 0


def test_registered_audit_passes_on_a_sound_refresh(spark, data_dir):
    from starmart import queries

    rows = queries.audit_warehouse(spark, f"{data_dir}/sf0.001").collect()
    assert len(rows) == 18 and all(r["present"] and r["columns_match"] for r in rows)
