"""Consumers of a partitioned message log, as Structured Streaming queries.

The log stream has the columns of a Kafka source (topic, partition, offset,
key, value, ts): from Kafka itself (``kestrel.sources.live``) or from Parquet
files of messages followed as a stream.  Files may hold a message twice; such
copies are dropped with streaming deduplication on (topic, partition, offset),
whose state lives in the checkpoint.  Kafka gives every offset once per query,
so its streams need no such state (``redelivers=False``).  Start positions are
computed once per run, written to the run's folder and joined to the stream.

Output is written before positions, and both once per batch: a stop between
the two replays the batch from the checkpoint, which only adds the missing
part.  A new run on the same store goes on from the saved positions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.functions.text import space_words
from kestrel.plans.message_log import MESSAGE_ID, PARTITION
from kestrel.session import scratch_dir, sized_stream_job
from kestrel.sources.tables import read_table, stream_table
from kestrel.streaming.batch_tables import batch_sink, read_batch_table, write_once
from kestrel.streaming.position_store import PositionStore
from kestrel.streaming.runner import run
from kestrel.streaming.windows import current_counts, run_updates, windowed_counts

OUTPUT = ("topic", "partition", "offset", "key", "value")


def deduplicated(log: DataFrame, within: str | None = None) -> DataFrame:
    """Drop repeated deliveries of a message.

    By default the state keeps every message id seen (exact on any input).
    With ``within`` (e.g. "2 hours") copies are recognised only while they are
    that close in ``ts``, and older ids leave the state, which bounds it on an
    endless log; producer retries are copies with the same ``ts``.
    """
    if within is None:
        return log.dropDuplicates(list(MESSAGE_ID))
    return log.withWatermark("ts", within).dropDuplicatesWithinWatermark(list(MESSAGE_ID))


def _kept(df: DataFrame, path: str) -> DataFrame:
    """Write a small start table once per run folder and read it back, so every batch, and every
    restart on the same checkpoint, sees the same starts."""
    write_once(df, path)
    return df.sparkSession.read.parquet(path)


def from_assigned(log: DataFrame, starts: dict[str, int]) -> DataFrame:
    """Only the given topics, from an inclusive start offset applied to every partition of each."""
    cond = F.lit(False)
    for topic, start in starts.items():
        cond = cond | ((F.col("topic") == topic) & (F.col("offset") >= start))
    return log.where(cond)


def from_start_table(log: DataFrame, starts: DataFrame) -> DataFrame:
    """Messages at or after ``start_offset`` of their partition; partitions missing from ``starts``
    are read from the beginning and rows with ``refused`` true are skipped whole."""
    s = starts.select(*PARTITION, "start_offset",
                      (F.col("refused") if "refused" in starts.columns else F.lit(False)).alias("refused"))
    joined = log.join(s, list(PARTITION), "left")
    keep = F.col("start_offset").isNull() & F.col("refused").isNull() | \
        (~F.coalesce(F.col("refused"), F.lit(False)) & (F.col("offset") >= F.col("start_offset")))
    return joined.where(keep).drop("start_offset", "refused")


def starts_after_last(positions: DataFrame) -> DataFrame:
    return positions.select(*PARTITION, (F.col("last_offset") + 1).alias("start_offset"))


def starts_from_count(positions: DataFrame) -> DataFrame:
    """Start at n_read when it equals last_offset + 1; any other save refuses the partition."""
    agree = F.coalesce(F.col("n_read") == F.col("last_offset") + 1, F.lit(False))
    return positions.select(*PARTITION, F.col("n_read").alias("start_offset"), (~agree).alias("refused"),
                            "last_offset", "n_read")


def consumed(spark: SparkSession, out_dir: str, columns=OUTPUT) -> DataFrame:
    """Messages written by a consumer."""
    return read_batch_table(spark, out_dir).select(*columns)


# --- runners ---

def run_consume(log: DataFrame, out_dir: str, checkpoint: str, *, columns=OUTPUT, show_rows: int = 0,
                until_drained: bool = True, then=None, dedupe_within: str | None = None, redelivers: bool = True):
    once = deduplicated(log, dedupe_within) if redelivers else log
    writer = once.select(*columns).writeStream.foreachBatch(
        batch_sink(log.sparkSession, out_dir, checkpoint, show_rows=show_rows, then=then))
    return run(writer, checkpoint, until_drained=until_drained, interval="5 seconds")


def _positions_at_start(store: PositionStore, consumer: str, work: str) -> DataFrame:
    positions = store.ensure().positions(consumer)
    return _kept(positions.select(*PARTITION, "last_offset", "n_read"), f"{work}/positions_at_start")


def run_resume_after_last(log: DataFrame, store: PositionStore, consumer: str, work: str, **options):
    """Read after each partition's saved position and save positions after each batch's output.

    ``work`` is this consumer run's folder (checkpoint, start table, position
    snapshots, output); restarting with the same folder resumes the run.
    ``options`` are those of ``run_consume``.
    """
    positions = _positions_at_start(store, consumer, work)

    def save(batch: DataFrame, batch_id: int) -> None:
        store.save(batch, consumer, batch_id, f"{work}/positions", positions)

    return run_consume(from_start_table(log, starts_after_last(positions)), f"{work}/out", f"{work}/checkpoint",
                       then=save, **options)


def run_resume_from_count(log: DataFrame, store: PositionStore, consumer: str, work: str, **options):
    """Read on from the number of messages already read; show and skip partitions where it disagrees
    with the last offset.  Folders and ``options`` as in ``run_resume_after_last``."""
    positions = _positions_at_start(store, consumer, work)
    starts = starts_from_count(positions)
    print("partitions refused because their count and last offset disagree:")
    starts.where("refused").select(*PARTITION, "last_offset", "n_read").show(100, truncate=False)

    def save(batch: DataFrame, batch_id: int) -> None:
        store.save(batch, consumer, batch_id, f"{work}/positions", positions)

    return run_consume(from_start_table(log, starts), f"{work}/out", f"{work}/checkpoint", then=save, **options)


def run_message_counter(log: DataFrame, store: PositionStore, consumer: str, work: str, *,
                        until_drained: bool = True, dedupe_within: str | None = None, redelivers: bool = True):
    """Add the messages after each partition's saved position to the counts in the store."""
    positions = _positions_at_start(store, consumer, work)

    def count(batch: DataFrame, batch_id: int) -> None:
        store.save(batch, consumer, batch_id, f"{work}/positions", positions)

    new = from_start_table(log, starts_after_last(positions))
    once = deduplicated(new, dedupe_within) if redelivers else new
    return run(once.select(*MESSAGE_ID).writeStream.foreachBatch(count), f"{work}/checkpoint",
               until_drained=until_drained)


def topic_totals(store: PositionStore, consumer: str) -> DataFrame:
    return store.positions(consumer).groupBy("topic").agg(F.sum("n_read").alias("n_messages"))


def chat_word_counts(log: DataFrame, topic: str = "chat-lines", size: str = "60 seconds",
                     slide: str = "30 seconds", late_tolerance: str | None = None,
                     dedupe_within: str | None = None, redelivers: bool = True) -> DataFrame:
    chat = log.where((F.col("topic") == topic) & F.col("value").isNotNull())
    return windowed_counts(deduplicated(chat, dedupe_within) if redelivers else chat, "ts", space_words("value"),
                           size, slide, "word", None if dedupe_within else late_tolerance)


# --- jobs: follow the log_messages table of a folder as a stream ---

def _log(spark, folder):
    return stream_table(spark, folder, "log_messages")


@sized_stream_job
def log_consume_job(spark: SparkSession, folder: str) -> DataFrame:
    work = scratch_dir(spark, "log_consume")
    run_consume(_log(spark, folder), f"{work}/out", f"{work}/checkpoint", show_rows=20)
    return consumed(spark, f"{work}/out")


@sized_stream_job
def log_replay_from_offsets_job(spark: SparkSession, folder: str) -> DataFrame:
    work = scratch_dir(spark, "log_replay_from_offsets")
    cols = OUTPUT + ("ts",)
    run_consume(from_assigned(_log(spark, folder), {"orders": 1000}), f"{work}/out",
                f"{work}/checkpoint", columns=cols)
    return consumed(spark, f"{work}/out", cols)


@sized_stream_job
def log_resume_after_last_job(spark: SparkSession, folder: str) -> DataFrame:
    work = scratch_dir(spark, "log_resume_after_last")
    store = PositionStore(spark, f"{work}/store", seed=read_table(spark, folder, "saved_offsets"))
    run_resume_after_last(_log(spark, folder), store, "archiver", work)
    return consumed(spark, f"{work}/out")


@sized_stream_job
def log_resume_from_count_job(spark: SparkSession, folder: str) -> DataFrame:
    work = scratch_dir(spark, "log_resume_from_count")
    store = PositionStore(spark, f"{work}/store", seed=read_table(spark, folder, "saved_offsets"))
    run_resume_from_count(_log(spark, folder), store, "word-counter", work)
    return consumed(spark, f"{work}/out")


@sized_stream_job
def message_counter_job(spark: SparkSession, folder: str) -> DataFrame:
    work = scratch_dir(spark, "message_counter")
    store = PositionStore(spark, f"{work}/store")
    run_message_counter(_log(spark, folder), store, "message-counter", work)
    return topic_totals(store, "message-counter")


@sized_stream_job
def chat_sliding_word_count_job(spark: SparkSession, folder: str) -> DataFrame:
    work = scratch_dir(spark, "chat_sliding_word_count")
    run_updates(chat_word_counts(_log(spark, folder)), f"{work}/counts", f"{work}/checkpoint")
    return current_counts(spark, f"{work}/counts", ["window_start", "word"])


# Reference SQL (DuckDB).
_MSGS = 'SELECT DISTINCT topic, "partition", "offset", key, value, ts FROM log_messages'
_LATEST = """SELECT topic, "partition", last_offset, n_read FROM (
  SELECT *, row_number() OVER (PARTITION BY topic, "partition"
         ORDER BY saved_at DESC, last_offset DESC, n_read DESC NULLS LAST) AS r
  FROM saved_offsets WHERE consumer = '{c}') WHERE r = 1"""
LOG_CONSUME_SQL = f'SELECT topic, "partition", "offset", key, value FROM ({_MSGS})'
LOG_REPLAY_FROM_OFFSETS_SQL = f"""SELECT topic, "partition", "offset", key, value, ts FROM ({_MSGS})
  WHERE topic = 'orders' AND "offset" >= 1000"""
LOG_RESUME_AFTER_LAST_SQL = f"""SELECT m.topic, m."partition", m."offset", m.key, m.value FROM ({_MSGS}) m
  LEFT JOIN ({_LATEST.format(c='archiver')}) s ON s.topic = m.topic AND s."partition" = m."partition"
  WHERE s.last_offset IS NULL OR m."offset" > s.last_offset"""
LOG_RESUME_FROM_COUNT_SQL = f"""SELECT m.topic, m."partition", m."offset", m.key, m.value FROM ({_MSGS}) m
  LEFT JOIN ({_LATEST.format(c='word-counter')}) s ON s.topic = m.topic AND s."partition" = m."partition"
  WHERE s.last_offset IS NULL OR (s.n_read = s.last_offset + 1 AND m."offset" >= s.n_read)"""
MESSAGE_COUNTER_SQL = f"SELECT topic, count(*) AS n_messages FROM ({_MSGS}) GROUP BY ALL"
CHAT_SLIDING_WORD_COUNT_SQL = f"""SELECT ws AS window_start, ws + INTERVAL 60 SECOND AS window_end, word, count(*) AS n
  FROM (SELECT word, t, unnest([b, b - INTERVAL 30 SECOND]) AS ws
        FROM (SELECT ts AS t, time_bucket(INTERVAL 30 SECOND, ts) AS b,
                unnest(list_filter(string_split(value, ' '), lambda w: w <> '')) AS word
              FROM ({_MSGS}) WHERE topic = 'chat-lines' AND value IS NOT NULL))
  WHERE ws <= t AND t < ws + INTERVAL 60 SECOND GROUP BY ALL"""
