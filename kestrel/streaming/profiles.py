"""Current user profiles, kept from a change log whose messages may come in any order.

The table holds the latest version of each user, deletions included: an older version that comes after a
deletion must not bring the profile back.  Each batch adds the latest versions of its own users, and
readers take the latest of all.  Repeated deliveries change nothing, so no state is needed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.session import scratch_dir, sized_stream_job
from kestrel.sources.tables import stream_table
from kestrel.streaming.batch_tables import merging_sink, read_merged
from kestrel.streaming.runner import run

_VERSION = ("ts", "partition", "offset", "value")


def _latest(versions: DataFrame) -> DataFrame:
    """The version of each key with the greatest ts, then partition, then offset."""
    return versions.groupBy("key").agg(F.max(F.struct(*_VERSION)).alias("latest")).select("key", "latest.*")


def run_profiles(log: DataFrame, table: str, checkpoint: str, *, topic: str = "user-profiles", until_drained: bool = True, interval: str = "5 seconds"):
    """Keep ``table`` up to date with the keyed messages of a log stream; a null value deletes."""
    changes = log.where((F.col("topic") == topic) & F.col("key").isNotNull()).select("key", *_VERSION)
    return run(changes.writeStream.foreachBatch(merging_sink(log.sparkSession, table, checkpoint, _latest)), checkpoint,
               until_drained=until_drained, interval=interval)


def current_profiles(spark: SparkSession, table: str) -> DataFrame:
    """user, profile (text as received) and updated_at of all users whose profile is not deleted."""
    latest = read_merged(spark, table, _latest)
    return latest.where(F.col("value").isNotNull()).select(F.col("key").alias("user"), F.col("value").alias("profile"), F.col("ts").alias("updated_at"))


@sized_stream_job
def user_profiles_current_job(spark: SparkSession, folder: str) -> DataFrame:
    work = scratch_dir(spark, "user_profiles_current")
    run_profiles(stream_table(spark, folder, "log_messages"), f"{work}/profiles", f"{work}/checkpoint")
    return current_profiles(spark, f"{work}/profiles")


# Reference SQL (DuckDB).
USER_PROFILES_CURRENT_SQL = """SELECT key AS user, value AS profile, ts AS updated_at FROM (
  SELECT *, row_number() OVER (PARTITION BY key ORDER BY ts DESC, "partition" DESC, "offset" DESC) AS r
  FROM log_messages WHERE topic = 'user-profiles' AND key IS NOT NULL) WHERE r = 1 AND value IS NOT NULL"""
