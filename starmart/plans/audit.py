"""Audit a stored warehouse: objects present, columns as declared, keys sound."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from starmart.schemas import AUDIT, TABLE_KEYS, VIEWS, WAREHOUSE
from starmart.sources.store import StoredWarehouse, WarehouseNotFoundError


class WarehouseAuditError(AssertionError):
    """Raised by :func:`require_sound_warehouse` with every problem found."""


def _same_columns(actual: StructType, expected: StructType) -> bool:
    return [(f.name, f.dataType) for f in actual.fields] == [
        (f.name, f.dataType) for f in expected.fields
    ]


def audit_warehouse(spark: SparkSession, warehouse: StoredWarehouse) -> DataFrame:
    """One row per expected table and view: present, columns_match, key_nulls, key_duplicates.

    Key checks read only the key columns of each table and run as one
    aggregate per table; absent objects and views get NULL key counts.  A view
    is present if the tables it reads are.  Nothing is registered in the session, and
    the audit runs once: the result holds its 18 rows.
    """
    from starmart.plans.views import VIEW_BUILDERS

    parts: list[DataFrame] = []

    def literal(name: str, kind: str, present: bool, match: bool | None) -> DataFrame:
        return spark.createDataFrame([(name, kind, present, match, None, None)], AUDIT)

    for name, schema in WAREHOUSE.items():
        try:
            df = warehouse.table(name)
        except WarehouseNotFoundError:
            parts.append(literal(name, "table", False, None))
            continue
        keys = TABLE_KEYS[name]
        if not all(k in df.columns for k in keys):
            parts.append(literal(name, "table", True, False))
            continue
        key_null = reduce(lambda a, b: a | b, [F.col(k).isNull() for k in keys])
        counts = df.select(*keys).agg(
            F.count_if(key_null).alias("key_nulls"),
            (F.count(F.lit(1)) - F.count_distinct(F.struct(*keys))).alias("key_duplicates"),
        )
        parts.append(
            counts.select(
                F.lit(name).alias("object_name"),
                F.lit("table").alias("object_type"),
                F.lit(True).alias("present"),
                F.lit(_same_columns(df.schema, schema)).alias("columns_match"),
                F.col("key_nulls").cast("long"),
                F.col("key_duplicates").cast("long"),
            )
        )
    for name, schema in VIEWS.items():
        try:
            view = VIEW_BUILDERS[name](warehouse)
        except WarehouseNotFoundError:
            parts.append(literal(name, "view", False, None))
            continue
        parts.append(literal(name, "view", True, _same_columns(view.schema, schema)))
    return spark.createDataFrame(reduce(DataFrame.unionByName, parts).collect(), AUDIT)


def require_sound_warehouse(audit: DataFrame) -> None:
    """Raise if any object is absent, mismatched or has NULL or repeated keys."""
    problems = []
    for row in audit.collect():  # one row per expected object (18)
        if not row["present"]:
            problems.append(f"{row['object_name']} is absent")
        elif not row["columns_match"]:
            problems.append(f"{row['object_name']} columns differ from the declared schema")
        if row["key_nulls"]:
            problems.append(f"{row['object_name']} has {row['key_nulls']} NULL keys")
        if row["key_duplicates"]:
            problems.append(f"{row['object_name']} has {row['key_duplicates']} repeated keys")
    if problems:
        raise WarehouseAuditError("; ".join(problems))
