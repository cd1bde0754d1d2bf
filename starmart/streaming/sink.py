"""An idempotent table sink for aggregates published in update mode.

Each micro-batch writes its updated groups to ``<path>/batch_id=<n>``,
replacing that folder if the batch is replayed after a failure, so a replay
never adds rows twice.  The current table takes, per group, the row of the
newest batch.  Together with the query's checkpoint this gives exactly-once
results across stops and restarts.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

BATCH = "batch_id"
SNAPSHOT = "snapshot_id"
SNAPSHOT_EVERY = 50  # batches


def batch_writer(path: str, keys: Sequence[str], schema: StructType) -> Callable[[DataFrame, int], None]:
    """A foreachBatch function that writes each batch's updated groups.

    Now and then it also stores the newest row of every group, so that readers
    need not go through all batches ever written.
    """
    root = path.rstrip("/")

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{root}/{BATCH}={batch_id}")
        if batch_id % SNAPSHOT_EVERY == SNAPSHOT_EVERY - 1:
            newest = latest_rows(batch.sparkSession, path, keys, schema, before=batch_id)
            newest.write.mode("overwrite").parquet(f"{root}/{SNAPSHOT}={batch_id}")

    return write


def _stored(spark: SparkSession, path: str, part: str, schema: StructType) -> DataFrame:
    """All batches or all snapshots with their number; empty before the first."""
    numbered = StructType([*schema.fields, StructField(part, LongType())])
    try:
        return spark.read.schema(numbered).option("basePath", path).parquet(f"{path.rstrip('/')}/{part}=*")
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], numbered)


def latest_rows(
    spark: SparkSession, path: str, keys: Sequence[str], schema: StructType, before: int | None = None
) -> DataFrame:
    """The newest published row of every group; empty before the first batch.

    Reads the newest snapshot (numbered under `before`, if given) and the batches after it.
    """
    snapshots = _stored(spark, path, SNAPSHOT, schema)
    if before is not None:
        snapshots = snapshots.filter(F.col(SNAPSHOT) < before)
    last = snapshots.agg(F.max(SNAPSHOT)).first()[0]
    updates = _stored(spark, path, BATCH, schema)
    if last is not None:
        updates = updates.filter(F.col(BATCH) > last).unionByName(
            snapshots.filter(F.col(SNAPSHOT) == last).withColumnRenamed(SNAPSHOT, BATCH))
    values = [c for c in schema.fieldNames() if c not in keys]
    newest = updates.groupBy(*keys).agg(
        F.max_by(F.struct(*values), F.col(BATCH)).alias("__latest")
    )
    return newest.select(*keys, *[F.col(f"__latest.{c}").alias(c) for c in values])
