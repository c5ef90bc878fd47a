"""Session helpers: a configured SparkSession and per-run scratch folders.

Scratch folders live under the shared folder named by ``spark.checkpoint.dir``
so that they survive executor loss on a cluster.  A fresh uuid-named folder is
taken for each run; nothing is ever deleted.
"""

from __future__ import annotations

import functools
import re
import tempfile
import uuid
from contextlib import contextmanager

from pyspark.sql import SparkSession

RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    # RFC 8259 allows repeated member names; keep the last one, as most JSON parsers do
    "spark.sql.variant.allowDuplicateKeys": "true",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def build_session(master: str | None = None, app_name: str = "kestrel",
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs are tuned for."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(extra or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and scratch output.

    Taken from ``spark.checkpoint.dir`` or the context's checkpoint folder.
    When neither is set and Spark runs in local mode (one machine, so a local
    folder is shared by every task), a new temporary folder is set as the
    context's checkpoint folder; on a cluster an unset folder is an error.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root and re.match(r"local(\[|$)", spark.sparkContext.master):
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="run-"))
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set: name a folder on shared storage "
            "(HDFS, S3, ...) that every executor can reach")
    return root.rstrip("/")


def scratch_dir(spark: SparkSession, job: str) -> str:
    """A new, unique folder under the checkpoint root for one run of ``job``."""
    return f"{checkpoint_root(spark)}/kestrel/{job}/{uuid.uuid4().hex}"


@contextmanager
def setting(spark: SparkSession, key: str, value: str):
    """Within the block, the session has this value for a setting."""
    old = spark.conf.get(key)
    spark.conf.set(key, value)
    try:
        yield
    finally:
        spark.conf.set(key, old)


def stream_partitions(spark: SparkSession, n: int | None = None):
    """Within the block, new streaming queries get ``n`` state partitions (default: the cluster's cores).

    A stateful query fixes its number of state partitions from
    ``spark.sql.shuffle.partitions`` when it first starts (restarts keep the
    checkpoint's value).  Batch jobs often want far more shuffle partitions
    than a stream's state needs, so the setting is changed only here and
    restored afterwards.
    """
    return setting(spark, "spark.sql.shuffle.partitions", str(n or spark.sparkContext.defaultParallelism))


def sized_stream_job(job):
    """Run a ``(spark, folder)`` stream job inside ``stream_partitions``."""
    @functools.wraps(job)
    def run(spark: SparkSession, folder: str):
        with stream_partitions(spark):
            return job(spark, folder)
    return run
