"""Batch jobs over a partitioned, append-only message log and the positions its consumers saved.

A message is identified by (topic, partition, offset); rows equal in those
are repeated deliveries of one message and count once.  Offsets rise within a
partition but may start above 0 and skip values.  Positions are read from a
store of saves: a consumer's position in a partition is its latest save.
All per-partition work is keyed on the message id first, so a partition or a
key holding a third of the log is spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.operators.ranking import top_k_per_group
from kestrel.sources.tables import read_table

MESSAGE_ID = ("topic", "partition", "offset")
PARTITION = ("topic", "partition")
POSITION = ("consumer", "topic", "partition")


def distinct_messages(log: DataFrame, *columns: str) -> DataFrame:
    """One row per message with its id and ``columns``; repeated deliveries are identical rows."""
    return log.select(*MESSAGE_ID, *columns).distinct()


def current_positions(saves: DataFrame, consumer: str | None = None) -> DataFrame:
    """Latest save per (consumer, topic, partition): largest saved_at, then last_offset, then n_read.

    Null n_read orders lowest.  The maximum needs no window, and each task sends one row per position.
    """
    if consumer is not None:
        saves = saves.where(F.col("consumer") == consumer)
    latest = F.max(F.struct("saved_at", "last_offset", "n_read")).alias("s")
    return (saves.groupBy(*POSITION).agg(latest)
            .select(*POSITION, "s.last_offset", "s.n_read", "s.saved_at"))


def partition_bounds(log: DataFrame) -> DataFrame:
    """first_offset, last_offset and distinct message count per (topic, partition)."""
    return log.groupBy(*PARTITION).agg(
        F.min("offset").alias("first_offset"), F.max("offset").alias("last_offset"),
        F.count_distinct("offset").alias("n_messages"))


def start_offsets(log: DataFrame, saves: DataFrame, consumer: str) -> DataFrame:
    """Where ``consumer`` starts in every partition of the log: saved last_offset + 1, else the earliest."""
    parts = log.groupBy(*PARTITION).agg(F.min("offset").alias("earliest"))
    pos = current_positions(saves, consumer).select(*PARTITION, "last_offset")
    joined = parts.join(pos, list(PARTITION), "left")
    return joined.select(
        *PARTITION,
        F.coalesce(F.col("last_offset") + 1, F.col("earliest")).alias("start_offset"),
        F.col("last_offset").isNotNull().alias("from_saved"))


def consumer_lag(log: DataFrame, saves: DataFrame) -> DataFrame:
    """Messages each consumer still has to read in every partition it has a position for.

    The saved offsets of a partition cut its messages into gaps.  Messages are
    counted per gap, whatever the number of consumers; a consumer's lag is the
    sum of the gaps above its position.
    """
    pos = current_positions(saves).select(*POSITION, "last_offset")
    marks = pos.groupBy(*PARTITION).agg(F.array_sort(F.collect_set("last_offset")).alias("marks"))
    gap = F.size(F.filter("marks", lambda mark: mark < F.col("offset")))
    gaps = (distinct_messages(log).join(marks, list(PARTITION)).groupBy(*PARTITION, gap.alias("gap"))
            .agg(F.count(F.lit(1)).alias("n"), F.max("offset").alias("last"))
            .groupBy(*PARTITION).agg(F.max("last").alias("end_offset"), F.collect_list(F.struct("gap", "n")).alias("gaps")))
    above = F.filter("gaps", lambda g: g["gap"] >= F.array_position("marks", F.col("last_offset")))
    lag = F.aggregate(above, F.lit(0).cast("bigint"), lambda total, g: total + g["n"])
    return (pos.join(marks, list(PARTITION)).join(gaps, list(PARTITION), "left")
            .select(*POSITION, "last_offset", "end_offset", F.coalesce(lag, F.lit(0)).cast("bigint").alias("lag")))


def redelivered_messages(log: DataFrame) -> DataFrame:
    """Messages that occur in two or more rows, with their row count."""
    return (log.groupBy(*MESSAGE_ID).agg(F.count(F.lit(1)).alias("n_deliveries"))
            .where(F.col("n_deliveries") >= 2))


def sensor_value_fields(log: DataFrame, topic: str = "sensor-readings") -> DataFrame:
    """Comma fields of a sensor value by position: id (int), temperature (double), status (text)."""
    msgs = distinct_messages(log.where((F.col("topic") == topic) & F.col("value").isNotNull()), "value")
    pieces = F.split(F.col("value"), ",", -1)
    p0, p1 = F.try_element_at(pieces, F.lit(1)), F.try_element_at(pieces, F.lit(2))
    return msgs.select(
        "partition", "offset",
        F.when(p0.rlike(r"^[+-]?[0-9]+\z"), p0.try_cast("int")).alias("sensor_id"),
        F.when(p1.rlike(r"^[+-]?[0-9]+(\.[0-9]+)?\z"), p1.try_cast("double")).alias("temperature"),
        F.try_element_at(pieces, F.lit(3)).alias("status"))


def topic_counts_per_minute(log: DataFrame) -> DataFrame:
    """Distinct messages per topic and minute of message time (late messages in their own minute)."""
    return (distinct_messages(log, "ts")
            .groupBy("topic", F.date_trunc("minute", "ts").alias("minute_start"))
            .agg(F.count(F.lit(1)).alias("n")))


def top_keys_per_topic(log: DataFrame, k: int = 3) -> DataFrame:
    """The k non-null keys with most distinct messages per topic, ties by key."""
    counts = (distinct_messages(log, "key").where(F.col("key").isNotNull())
              .groupBy("topic", "key").agg(F.count(F.lit(1)).alias("n")))
    return (top_k_per_group(counts, ["topic"], [F.desc("n"), F.asc("key")], k)
            .select("topic", "rank", "key", "n"))


def partition_gaps(log: DataFrame) -> DataFrame:
    """Offsets missing inside each partition's range (expired by compaction or never written)."""
    b = partition_bounds(log)
    return b.select(*PARTITION, "first_offset", "last_offset", "n_messages",
                    (F.col("last_offset") - F.col("first_offset") + 1 - F.col("n_messages"))
                    .alias("n_missing"))


def message_counts(log: DataFrame) -> DataFrame:
    """Distinct messages per topic."""
    return (log.groupBy("topic").agg(F.count_distinct("partition", "offset").alias("n_messages")))


def write_ledger(log: DataFrame, path: str) -> DataFrame:
    """Write the ledger a full read of the log leaves behind and return it as read back."""
    partition_bounds(log).write.mode("errorifexists").parquet(path)
    return log.sparkSession.read.parquet(path)


# --- jobs over a folder of tables ---

def _log(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "log_messages")


def _saves(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "saved_offsets")


def current_positions_job(spark, folder):
    return current_positions(_saves(spark, folder))


def start_offsets_with_default_job(spark, folder):
    return start_offsets(_log(spark, folder), _saves(spark, folder), "archiver")


def last_offset_ledger_job(spark, folder):
    from kestrel.session import scratch_dir
    return write_ledger(_log(spark, folder), f"{scratch_dir(spark, 'last_offset_ledger')}/ledger")


def consumer_lag_job(spark, folder):
    return consumer_lag(_log(spark, folder), _saves(spark, folder))


def redelivered_messages_job(spark, folder):
    return redelivered_messages(_log(spark, folder))


def sensor_value_fields_job(spark, folder):
    return sensor_value_fields(_log(spark, folder))


def topic_counts_per_minute_job(spark, folder):
    return topic_counts_per_minute(_log(spark, folder))


def log_partition_gaps_job(spark, folder):
    return partition_gaps(_log(spark, folder))


def top_keys_per_topic_job(spark, folder):
    return top_keys_per_topic(_log(spark, folder))


# Reference SQL (DuckDB).
_LATEST = """SELECT consumer, topic, "partition", last_offset, n_read, saved_at FROM (
  SELECT *, row_number() OVER (PARTITION BY consumer, topic, "partition"
         ORDER BY saved_at DESC, last_offset DESC, n_read DESC NULLS LAST) AS r FROM saved_offsets) WHERE r = 1"""
_MSGS = 'SELECT DISTINCT topic, "partition", "offset", key, value, ts FROM log_messages'
CURRENT_POSITIONS_SQL = _LATEST
START_OFFSETS_WITH_DEFAULT_SQL = f"""SELECT p.topic, p."partition",
  coalesce(s.last_offset + 1, p.earliest) AS start_offset, s.last_offset IS NOT NULL AS from_saved
  FROM (SELECT topic, "partition", min("offset") AS earliest FROM log_messages GROUP BY ALL) p
  LEFT JOIN ({_LATEST}) s ON s.consumer = 'archiver' AND s.topic = p.topic AND s."partition" = p."partition" """
LAST_OFFSET_LEDGER_SQL = """SELECT topic, "partition", min("offset") AS first_offset, max("offset") AS last_offset,
  count(DISTINCT "offset") AS n_messages FROM log_messages GROUP BY ALL"""
CONSUMER_LAG_SQL = f"""SELECT s.consumer, s.topic, s."partition", s.last_offset,
  (SELECT max("offset") FROM log_messages m WHERE m.topic = s.topic AND m."partition" = s."partition") AS end_offset,
  (SELECT count(DISTINCT "offset") FROM log_messages m
    WHERE m.topic = s.topic AND m."partition" = s."partition" AND m."offset" > s.last_offset) AS lag
  FROM ({_LATEST}) s"""
REDELIVERED_MESSAGES_SQL = """SELECT topic, "partition", "offset", count(*) AS n_deliveries FROM log_messages
  GROUP BY ALL HAVING count(*) >= 2"""
SENSOR_VALUE_FIELDS_SQL = f"""SELECT "partition", "offset",
  CASE WHEN regexp_full_match(p[1], '[+-]?[0-9]+') THEN TRY_CAST(p[1] AS INTEGER) END AS sensor_id,
  CASE WHEN regexp_full_match(p[2], '[+-]?[0-9]+(\\.[0-9]+)?') THEN TRY_CAST(p[2] AS DOUBLE) END AS temperature,
  CASE WHEN len(p) >= 3 THEN p[3] END AS status
  FROM (SELECT "partition", "offset", string_split(value, ',') AS p FROM ({_MSGS})
        WHERE topic = 'sensor-readings' AND value IS NOT NULL)"""
TOPIC_COUNTS_PER_MINUTE_SQL = f"""SELECT topic, date_trunc('minute', ts) AS minute_start, count(*) AS n
  FROM ({_MSGS}) GROUP BY ALL"""
TOP_KEYS_PER_TOPIC_SQL = f"""SELECT topic, CAST(r AS INTEGER) AS rank, key, n FROM (
  SELECT topic, key, n, row_number() OVER (PARTITION BY topic ORDER BY n DESC, key) AS r FROM (
    SELECT topic, key, count(*) AS n FROM ({_MSGS}) WHERE key IS NOT NULL GROUP BY ALL)) WHERE r <= 3"""
MESSAGE_COUNTER_SQL = f"SELECT topic, count(*) AS n_messages FROM ({_MSGS}) GROUP BY ALL"
LOG_PARTITION_GAPS_SQL = f"""SELECT topic, "partition", first_offset, last_offset, n_messages,
  last_offset - first_offset + 1 - n_messages AS n_missing FROM ({LAST_OFFSET_LEDGER_SQL})"""
