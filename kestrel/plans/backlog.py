"""How far behind the log its consumers were whenever they saved their position."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.operators.running import running
from kestrel.plans.message_log import PARTITION, distinct_messages
from kestrel.sources.tables import read_table

SAVE = ("consumer", "topic", "partition", "saved_at", "last_offset")
HOUR = 3_600_000_000
OFFSETS = 100_000  # offsets that are counted in one task


def backlog_history(log: DataFrame, saves: DataFrame) -> DataFrame:
    """Each distinct save with ``end_offset``, the end of the log at that time, and ``backlog``, the messages up to it still unread.

    The end is the greatest offset of a message with ``ts`` at or before the save.  Saves are put among the
    messages twice: by time, to find the end, and by offset, to count what lies between position and end.
    """
    saves, messages = saves.select(*SAVE).distinct(), distinct_messages(log, "ts")
    by_time = messages.select(*PARTITION, F.unix_micros("ts").alias("place"), F.col("offset").alias("value")).unionByName(
        saves.select(*PARTITION, F.unix_micros("saved_at").alias("place"), F.struct(*SAVE).alias("save")), allowMissingColumns=True)
    ends = running(by_time, PARTITION, "place", "value", "end_offset", HOUR, total=False).where("save is not null").select("save", "end_offset")

    marks = F.explode(F.array(F.struct(F.col("save.last_offset").alias("place"), F.lit(False).alias("at_end")),
                              F.struct(F.col("end_offset").alias("place"), F.lit(True).alias("at_end"))))
    marked = ends.where("end_offset is not null").select("save", marks.alias("mark")).select("save.topic", "save.partition", "save", "mark.*")
    by_offset = messages.select(*PARTITION, F.col("offset").alias("place"), F.lit(1).cast("bigint").alias("value")).unionByName(marked, allowMissingColumns=True)
    counted = running(by_offset, PARTITION, "place", "value", "until", OFFSETS).where("save is not null")
    until = F.coalesce("until", F.lit(0))
    unread = counted.groupBy("save").agg(F.sum(F.when(F.col("at_end"), until).otherwise(-until)).alias("unread"))
    return (ends.join(unread, "save", "left")
            .select("save.*", "end_offset", F.greatest(F.coalesce("unread", F.lit(0)), F.lit(0)).cast("bigint").alias("backlog")))


def consumer_backlog_history_job(spark: SparkSession, folder: str) -> DataFrame:
    return backlog_history(read_table(spark, folder, "log_messages"), read_table(spark, folder, "saved_offsets"))


# Reference SQL (DuckDB): counts the messages of each save one by one.
CONSUMER_BACKLOG_HISTORY_SQL = """WITH m AS (SELECT DISTINCT topic, "partition", "offset", ts FROM log_messages),
  s AS (SELECT DISTINCT consumer, topic, "partition", saved_at, last_offset FROM saved_offsets),
  e AS (SELECT s.consumer, s.topic, s."partition", s.saved_at, s.last_offset, max(m."offset") AS end_offset
        FROM s LEFT JOIN m ON m.topic = s.topic AND m."partition" = s."partition" AND m.ts <= s.saved_at GROUP BY ALL)
  SELECT e.*, (SELECT count(*) FROM m WHERE m.topic = e.topic AND m."partition" = e."partition"
               AND m."offset" > e.last_offset AND m."offset" <= e.end_offset) AS backlog FROM e"""
