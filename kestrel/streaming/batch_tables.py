"""Per-micro-batch tables written from ``foreachBatch``, each batch once.

A batch table holds one folder per micro-batch (``batch_id=N``).  A batch that is retried after its
folder was committed is not written again; what an interrupted attempt left in the folder is first moved
aside, to ``_unfinished`` beside it, which readers skip.  Batch ids start again at 0 with a new checkpoint, so a
folder belongs to the checkpoint that first wrote to it (``claim``); another one gets an error instead
of having its batches taken for written.

Batches often hold parts of a result that a reader has to merge, such as new values of keys.
``read_merged`` does so, and ``compact`` writes the merged rows as a snapshot under ``_snapshots``, marked
with the last batch it covers; readers then take the newest snapshot and only the batch folders after it.
``read_updates`` and ``compact_updates`` do this for values that only grow.  Nothing is ever deleted.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Sequence

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

SNAPSHOTS = "_snapshots"
UNFINISHED = "_unfinished"

Merge = Callable[[DataFrame], DataFrame]


def _located(spark: SparkSession, path: str):
    """``path`` for Hadoop, with its file system."""
    located = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return located, located.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def committed(spark: SparkSession, path: str) -> bool:
    """True when a Spark write to ``path`` completed (its ``_SUCCESS`` marker exists)."""
    marker, fs = _located(spark, f"{path}/_SUCCESS")
    return fs.exists(marker)


def _set_aside(spark: SparkSession, path: str) -> None:
    """Move what an interrupted write left in ``path`` to where no reader looks."""
    left, fs = _located(spark, path)
    if fs.exists(left):
        aside, _ = _located(spark, f"{left.getParent().toString()}/{UNFINISHED}/{left.getName()}-{uuid.uuid4().hex}")
        fs.mkdirs(aside.getParent())
        if not fs.rename(left, aside):
            raise OSError(f"{path} holds an unfinished write that can't be moved to {aside.toString()}")


def write_once(df: DataFrame, path: str, fmt: str = "parquet", partition_by: Sequence[str] = (), **options: str) -> None:
    """Write ``df`` to its own folder unless an earlier attempt already completed it."""
    if not committed(df.sparkSession, path):
        _set_aside(df.sparkSession, path)
        df.write.format(fmt).partitionBy(*partition_by).options(**options).save(path)


def claim(spark: SparkSession, path: str, checkpoint: str) -> None:
    """Make ``path`` the output of the query with this checkpoint; an error if it is another query's."""
    write_once(spark.range(1).select(F.lit(checkpoint).alias("checkpoint")), f"{path}/_writer")
    owner = spark.read.parquet(f"{path}/_writer").first().checkpoint
    if owner != checkpoint:
        raise ValueError(f"{path} holds the output of the query with checkpoint {owner}: "
                         f"choose a new output folder for checkpoint {checkpoint}")


def write_batch(df: DataFrame, path: str, batch_id: int, partition_by: Sequence[str] = ()) -> None:
    """Write the rows of one micro-batch to its folder, once."""
    # the table's schema, kept so that a table without batches can still be read
    write_once(df.limit(0), f"{path}/_schema")
    write_once(df, f"{path}/batch_id={batch_id}", partition_by=partition_by)


def _unfinished(spark: SparkSession, path: str) -> list[int]:
    """Batches that are being written, or were when their query stopped."""
    folders, fs = _located(spark, f"{path}/batch_id=*")
    markers, _ = _located(spark, f"{path}/batch_id=*/_SUCCESS")
    batches, done = fs.globStatus(folders) or [], fs.globStatus(markers) or []
    if len(batches) == len(done):
        return []
    names = {b.getPath().getName() for b in batches} - {m.getPath().getParent().getName() for m in done}
    return [int(name.removeprefix("batch_id=")) for name in names]


def read_batch_table(spark: SparkSession, path: str) -> DataFrame:
    """All rows of a batch table's complete batches, with ``batch_id``."""
    schema = spark.read.parquet(f"{path}/_schema").schema
    rows, unfinished = spark.read.schema(schema.add("batch_id", LongType())).parquet(path), _unfinished(spark, path)
    return rows.where(~F.col("batch_id").isin(unfinished)) if unfinished else rows


def largest_per_key(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Each key with its largest values, which are the latest of counts that only grow."""
    largest = rows.groupBy(*keys).agg(*[F.max(c).alias(c) for c in rows.columns if c not in keys])
    return largest.select(*rows.columns)


def _newest_snapshot(spark: SparkSession, path: str) -> int | None:
    root = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{path}/{SNAPSHOTS}")
    fs = root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(root):
        return None
    names = [status.getPath().getName() for status in fs.listStatus(root)]
    return max((int(n.removeprefix("upto=")) for n in names
                if n.startswith("upto=") and committed(spark, f"{path}/{SNAPSHOTS}/{n}")), default=None)


def _updates(spark: SparkSession, path: str, upto: int | None = None) -> DataFrame:
    """Rows of the newest snapshot and of the batches after it (older batch folders are pruned)."""
    rows, mark = read_batch_table(spark, path), _newest_snapshot(spark, path)
    if upto is not None:
        rows = rows.where(F.col("batch_id") <= upto)
    if mark is None:
        return rows.drop("batch_id")
    newer = rows.where(F.col("batch_id") > mark).drop("batch_id")
    return spark.read.parquet(f"{path}/{SNAPSHOTS}/upto={mark}").unionByName(newer)


def read_merged(spark: SparkSession, path: str, merge: Merge) -> DataFrame:
    """The rows of a batch table as ``merge`` puts them together."""
    return merge(_updates(spark, path))


def compact(spark: SparkSession, path: str, merge: Merge) -> int | None:
    """Write the merged rows as a snapshot, covering all batches before the newest one.

    ``merge`` must accept its own result among its rows.  The newest batch may
    still be committing, so it is left to the batch folders; every earlier
    batch is complete, as one query writes its batches in order.  Returns the
    snapshot's mark (last batch covered), or None when there is nothing new to
    cover.
    """
    newest, covered = read_batch_table(spark, path).agg(F.max("batch_id")).first()[0], _newest_snapshot(spark, path)
    if newest is None or newest - 1 <= (-1 if covered is None else covered):
        return None
    write_once(merge(_updates(spark, path, newest - 1)), f"{path}/{SNAPSHOTS}/upto={newest - 1}")
    return newest - 1


def read_updates(spark: SparkSession, path: str, keys: Sequence[str]) -> DataFrame:
    """The current row of every key of an update table whose values only grow, such as counts."""
    return read_merged(spark, path, lambda rows: largest_per_key(rows, keys))


def compact_updates(spark: SparkSession, path: str, keys: Sequence[str]) -> int | None:
    """Snapshot the current row of every key."""
    return compact(spark, path, lambda rows: largest_per_key(rows, keys))


def merging_sink(spark: SparkSession, path: str, checkpoint: str, merge: Merge, compact_every: int = 100):
    """A ``foreachBatch`` function that merges each batch by itself before it writes it, and now and then all batches."""
    claim(spark, path, checkpoint)

    def sink(df: DataFrame, batch_id: int) -> None:
        write_batch(merge(df), path, batch_id)
        if batch_id and not batch_id % compact_every:
            compact(spark, path, merge)
    return sink


def batch_sink(spark: SparkSession, path: str, checkpoint: str, show_rows: int = 0,
               then: Callable[[DataFrame, int], None] | None = None):
    """A ``foreachBatch`` function: optionally show the batch, write it to ``path``, then run ``then``.

    A batch used more than once is persisted for the duration of the call, so
    its plan (including any stateful step) runs once.
    """
    claim(spark, path, checkpoint)

    def sink(df: DataFrame, batch_id: int) -> None:
        reused = bool(show_rows) or then is not None
        if reused:
            df.persist(StorageLevel.MEMORY_AND_DISK)
        try:
            if show_rows:
                df.show(show_rows, truncate=False)
            write_batch(df, path, batch_id)
            if then is not None:
                then(df, batch_id)
        finally:
            if reused:
                df.unpersist()
    return sink
