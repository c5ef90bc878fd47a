"""A position store for log consumers, kept as an append-only Parquet table.

A save holds a partition's last offset and how many of its messages the
consumer has read.  A consumer's position in a partition is its latest save
(upsert semantics on read).  Both values are totals, not additions, so a
retried batch saves the same row again and nothing counts twice.  The table
is partitioned by consumer, so reading one consumer's positions skips the
files of every other consumer.  Saves made elsewhere (an existing table of
positions) can be given as ``seed``.
"""

from __future__ import annotations

from urllib.parse import quote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.plans.message_log import PARTITION, current_positions
from kestrel.streaming.batch_tables import committed, write_once

SAVES = "consumer string, topic string, partition int, last_offset bigint, n_read bigint, saved_at timestamp"


class PositionStore:
    def __init__(self, spark: SparkSession, path: str, seed: DataFrame | None = None):
        self.spark = spark
        self.path = path.rstrip("/")
        self.seed = seed

    @property
    def saves_path(self) -> str:
        return f"{self.path}/saves"

    def ensure(self) -> "PositionStore":
        """Create the table empty when absent; existing data is left as it is."""
        self.spark.createDataFrame([], SAVES).write.mode("ignore").partitionBy("consumer").parquet(self.saves_path)
        return self

    def _snapshot_root(self, consumer: str) -> str:
        return f"{self.path}/snapshots/{quote(consumer, safe='')}"

    def _newest_snapshot(self, consumer: str) -> tuple[int, str] | None:
        jvm = self.spark.sparkContext._jvm
        root = jvm.org.apache.hadoop.fs.Path(self._snapshot_root(consumer))
        fs = root.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())
        if not fs.exists(root):
            return None
        marks = [int(st.getPath().getName()[len("upto="):]) for st in fs.listStatus(root)
                 if st.getPath().getName().startswith("upto=")
                 and committed(self.spark, f"{self._snapshot_root(consumer)}/{st.getPath().getName()}")]
        if not marks:
            return None
        return max(marks), f"{self._snapshot_root(consumer)}/upto={max(marks)}"

    def saves(self, consumer: str | None = None) -> DataFrame:
        """Saves, from the seed and the store; for one consumer with a snapshot, the snapshot's
        positions plus only the saves made after it."""
        stored = self.spark.read.schema(SAVES).parquet(self.saves_path)
        if self.seed is not None:
            stored = self.seed.select(*stored.columns).unionByName(stored)
        if consumer is None:
            return stored
        stored = stored.where(F.col("consumer") == consumer)
        snapshot = self._newest_snapshot(consumer)
        if snapshot is None:
            return stored
        mark, path = snapshot
        newer = stored.where(F.unix_micros("saved_at") > mark)
        return self.spark.read.parquet(path).select(*stored.columns).unionByName(newer)

    def compact(self, consumer: str) -> int | None:
        """Snapshot one consumer's current positions; later reads skip the saves it covers.

        The mark is the newest ``saved_at`` among the saves read; a consumer's
        batches save in order, so every later save is newer.  Returns the mark,
        or None when there are no saves.
        """
        current = self.positions(consumer).cache()
        try:
            mark = current.agg(F.max(F.unix_micros("saved_at"))).first()[0]
            if mark is None:
                return None
            write_once(current.select("consumer", *PARTITION, "last_offset", "n_read", "saved_at"),
                       f"{self._snapshot_root(consumer)}/upto={mark}")
            return mark
        finally:
            current.unpersist()

    def positions(self, consumer: str | None = None) -> DataFrame:
        return current_positions(self.saves(consumer), consumer)

    def save(self, batch: DataFrame, consumer: str, batch_id: int, snapshots_dir: str, start: DataFrame) -> None:
        """Save each partition's position after a batch of distinct messages.

        The last offset is the larger of the previous one and the batch's; the
        batch's messages are added to the count, which stays unknown (null) where
        an earlier save had none.

        The full positions after every batch are kept as a small snapshot per
        batch under ``snapshots_dir`` (one row per partition), so a batch reads
        only the previous batch's snapshot, or ``start`` (topic, partition,
        last_offset, n_read) for the first batch, never the whole store.  Only
        the partitions the batch touched are appended to the store.
        """
        spark, path = batch.sparkSession, f"{snapshots_dir}/batch_id={batch_id}"
        previous = f"{snapshots_dir}/batch_id={batch_id - 1}"
        before = spark.read.parquet(previous) if batch_id > 0 and committed(spark, previous) else start
        before = before.select(*PARTITION, "last_offset", "n_read", F.lit(True).alias("known"))
        read = batch.groupBy(*PARTITION).agg(F.max("offset").alias("batch_last"), F.count(F.lit(1)).alias("n_batch"))
        n_read = F.when(F.col("known"), F.col("n_read")).otherwise(0) + F.coalesce("n_batch", F.lit(0))
        write_once(before.join(read, list(PARTITION), "full").select(
            *PARTITION, F.greatest("last_offset", "batch_last").alias("last_offset"), n_read.alias("n_read"),
            F.col("n_batch").isNotNull().alias("touched")), path)
        (spark.read.parquet(path).where("touched")
         .select(F.lit(consumer).alias("consumer"), *PARTITION, "last_offset", "n_read",
                 F.current_timestamp().alias("saved_at"))
         .write.mode("append").partitionBy("consumer").parquet(self.saves_path))
