"""Spark session settings and the shared checkpoint folder."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings the jobs are designed around: adaptive execution re-plans joins and
# partition counts from runtime sizes, broadcasts only sides it measured below
# the threshold, and splits skewed join partitions (one seller holds about a
# tenth of all order lines).  Streaming state (every order and month seen)
# lives in RocksDB on local disk with changes saved to the checkpoint, so it can
# grow beyond executor memory.
RECOMMENDED_CONF = {
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.parquet.inferTimestampNTZ.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(
    app_name: str = "starmart", master: str | None = None, conf: dict[str, str] | None = None
) -> SparkSession:
    """Create or reuse a session with the recommended settings plus `conf`."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder for checkpoints and intermediate tables.

    Uses the folder the session already names (``spark.checkpoint.dir`` or the
    context's checkpoint directory).  Only a local session without one gets a
    fresh private folder; a cluster session without one is an error, because a
    machine-local folder would not survive the loss of that machine.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get(
        "spark.checkpoint.dir", None
    )
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; name a shared folder for checkpoints"
            )
        configured = tempfile.mkdtemp(prefix="starmart-checkpoints-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir()


def freeze(df: DataFrame, purpose: str = "table") -> DataFrame:
    """Write `df` as Parquet under the shared checkpoint folder and read it back.

    This cuts the lineage like a checkpoint, survives the loss of any executor,
    and, unlike a row checkpoint, gives readers column pruning and filter
    pushdown.  Spark's commit protocol keeps exactly one attempt of every task,
    so values computed while writing (positions, tie-breakers) are fixed.
    Each call writes a new folder, so a reader of an earlier one is never
    disturbed.
    """
    spark = df.sparkSession
    path = f"{checkpoint_dir(spark)}/starmart-{purpose}/{uuid.uuid4().hex}"
    df.write.parquet(path)
    return spark.read.parquet(path)


def freeze_bucketed(df: DataFrame, key: str, purpose: str = "table") -> DataFrame:
    """Store `df` bucketed by `key` under the shared checkpoint folder; read it back.

    Used for the static side of a stream-static join: every micro-batch joins
    its new rows to the whole static table, and with the static table stored
    in as many buckets as there are shuffle partitions, only the batch's rows
    are shuffled while the static side is read in place.  The table is
    registered under a fresh name in the session catalog; its files live in
    the shared folder.
    """
    spark = df.sparkSession
    name = f"starmart_{purpose.replace('-', '_')}_{uuid.uuid4().hex[:12]}"
    path = f"{checkpoint_dir(spark)}/starmart-{purpose}/{name}"
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    df.write.bucketBy(buckets, key).option("path", path).saveAsTable(name)
    return spark.table(name)
