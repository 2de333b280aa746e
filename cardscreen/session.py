"""Session settings and the shared work folder.

``build_session`` gives a session tuned for screening jobs: adaptive query
execution (runtime coalescing of small partitions, splitting of skewed join
partitions such as one card number holding a large share of all messages,
runtime broadcast of a join side only when its measured size is under the
threshold), UTC session time, and the RocksDB state store so that streaming
de-duplication state lives on disk instead of the JVM heap.

``work_dir`` hands out folders for written tables, stream outputs and
checkpoints. They live under the cluster's shared checkpoint folder
(``spark.checkpoint.dir``), never on a machine-local disk, so a job survives
the loss of any executor.
"""

from __future__ import annotations

import posixpath
import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings the screening jobs are designed for, sized for a large cluster:
# shuffles start with 8192 partitions, and adaptive execution joins small ones
# until they hold about 256 MB. It doesn't cut large ones except in skewed joins,
# so raise the initial number when a shuffle moves more than 2 TB. The number of
# shuffle partitions is that of a stream's state, which keeps it for as long as
# its checkpoint lives. Users can override any of them (a laptop session wants
# far fewer of both).
DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.initialPartitionNum": "8192",
    "spark.sql.shuffle.partitions": "512",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256m",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.files.maxPartitionBytes": "256m",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def build_session(
    app_name: str = "cardscreen",
    master: str | None = None,
    conf: dict[str, str] | None = None,
) -> SparkSession:
    """Get or create a session with the screening defaults plus ``conf``."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder, as the session names it."""
    try:
        checkpoint = spark.sparkContext.getCheckpointDir()
    except Exception:
        checkpoint = None
    if checkpoint:
        return checkpoint
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured
    raise RuntimeError(
        "spark.checkpoint.dir is not set: set it to a folder on shared storage "
        "(HDFS, object store) that every executor can reach"
    )


def work_dir(spark: SparkSession, job: str, run_id: str | None = None) -> str:
    """A fresh folder for one run of ``job`` under the shared checkpoint folder.

    Pass ``run_id`` to reuse the folder of an earlier run, for example to
    restart a stream from its checkpoint.
    """
    return posixpath.join(shared_dir(spark), "cardscreen", job, run_id or uuid.uuid4().hex)


def stored(df: DataFrame, job: str) -> DataFrame:
    """``df`` written as a table under the shared checkpoint folder and read back: later steps
    start from files that every executor reaches, not from the plan that made them."""
    path = work_dir(df.sparkSession, job)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
