"""Session-level settings the jobs rely on.

Jobs that cut lineage (dense surrogate keys) or keep progress (streams, staged
loads) write to the shared checkpoint folder the cluster names in
``spark.checkpoint.dir``. The library reads that setting; only a local-mode
session without one gets a scratch folder of its own.
"""

from __future__ import annotations

import hashlib
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings the jobs rely on: adaptive execution re-plans joins from actual
# sizes, coalesces small shuffle partitions and splits skewed join keys (one
# product carries a tenth of all sales lines; unmatched lines share a NULL key).
# Where one side of a join is small in every partition, it is hashed, so that the
# sales lines on the other side need no sorting; neither do writes to a few folders.
# Sales lines take about 11 bytes each in files and less in a shuffle, so that tasks
# of Spark's usual size would hold ten million of them and spill what they group.
# Streams keep what they remember on disk instead of in the executors' heap.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    "spark.sql.files.maxPartitionBytes": "32m",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16m",
    "spark.sql.maxConcurrentOutputFileWriters": "4",
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
    "spark.sql.streaming.stateStore.rocksdb.boundedMemoryUsage": "true",
}


def tune(spark: SparkSession) -> None:
    """Applies :data:`RECOMMENDED_CONF` where the session has no value."""
    for key, value in RECOMMENDED_CONF.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session.

    Read from the SparkContext (``setCheckpointDir``) or, failing that, from
    ``spark.checkpoint.dir``. In local mode with neither set, a fresh scratch
    folder is used. On a cluster it raises instead, because a machine-local
    folder would not survive the loss of an executor.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir() or configured
    if sc.master.startswith("local"):
        # One machine runs every task, so a local folder is shared by all of them.
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="tallyhall-checkpoint-"))
        return sc.getCheckpointDir()
    raise RuntimeError(
        "No checkpoint folder: set spark.checkpoint.dir (or call "
        "SparkContext.setCheckpointDir) to a folder shared by the cluster."
    )


def scratch_path(spark: SparkSession, purpose: str) -> str:
    """A new, unique folder path under the checkpoint folder for one run of a job."""
    base = checkpoint_dir(spark).rstrip("/")
    return f"{base}/tallyhall/{purpose}-{uuid.uuid4().hex[:12]}"


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """Writes an intermediate table under the checkpoint folder and reads it back,
    so that later steps neither repeat its work nor depend on the executors that did it."""
    path = scratch_path(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def lasting_path(spark: SparkSession, purpose: str, source: str) -> str:
    """The folder where a job on ``source`` keeps its output and progress from
    run to run: always the same under ``spark.checkpoint.dir``, or for the
    session's duration where that is unset."""
    base = (spark.conf.get("spark.checkpoint.dir", None) or checkpoint_dir(spark)).rstrip("/")
    return f"{base}/tallyhall/{purpose}-{hashlib.sha256(source.rstrip('/').encode()).hexdigest()[:16]}"
