"""Jobs on a stream of text lines stamped on arrival: windowed word counts, per-batch counts, pair archive.

Words are the line split at single spaces with empty pieces dropped, case and
punctuation kept.  The jobs take a streaming DataFrame with ``arrived_at``
and ``line``: from a live socket (``kestrel.sources.live.socket_lines``) or
from files followed as a stream.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.functions.text import space_words
from kestrel.session import scratch_dir, sized_stream_job
from kestrel.sources.tables import read_table, stream_table
from kestrel.streaming.batch_tables import batch_sink, read_batch_table
from kestrel.streaming.runner import run
from kestrel.streaming.windows import current_counts, run_updates, windowed_counts

WINDOW_KEYS = ("window_start", "word")


def window_word_counts(lines: DataFrame, size: str = "5 seconds", slide: str | None = "2 seconds",
                       late_tolerance: str | None = None) -> DataFrame:
    return windowed_counts(lines, "arrived_at", space_words("line"), size, slide, "word", late_tolerance)


def per_batch_word_counts(batch: DataFrame) -> DataFrame:
    """Word counts inside one micro-batch, with no running total."""
    return (batch.select(F.explode(space_words("line")).alias("word"))
            .groupBy("word").agg(F.count(F.lit(1)).alias("n")))


def first_two_fields(lines: DataFrame) -> DataFrame:
    """arrived_at, first and second comma field; trailing empty pieces dropped, inner ones kept."""
    pieces = F.split(F.regexp_replace("line", ",+\\z", ""), ",", -1)
    return lines.select("arrived_at", F.element_at(pieces, 1).alias("first"),
                        F.try_element_at(pieces, F.lit(2)).alias("second"))


# A clock tick line: minutes and seconds, as in 07:42.
TICK_PATTERN = r"^[0-9]{2}:[0-9]{2}\z"


def lines_per_minute(lines: DataFrame) -> DataFrame:
    """Feed rate: lines and clock-tick lines per minute of arrival."""
    return (lines.groupBy(F.date_trunc("minute", "arrived_at").alias("minute_start"))
            .agg(F.count(F.lit(1)).alias("n_lines"),
                 F.count_if(F.col("line").rlike(TICK_PATTERN)).alias("n_ticks")))


def run_window_word_counts(lines: DataFrame, out_dir: str, checkpoint: str, *, size="5 seconds",
                           slide="2 seconds", show_rows: int = 20, until_drained: bool = True):
    """Trigger every second (or drain once), show the updated window counts, keep them in ``out_dir``."""
    return run_updates(window_word_counts(lines, size, slide), out_dir, checkpoint,
                       show_rows=show_rows, until_drained=until_drained, interval="1 second")


def run_batch_word_counts(lines: DataFrame, out_dir: str, checkpoint: str, until_drained=True):
    write = batch_sink(lines.sparkSession, out_dir, checkpoint)

    def counts(batch: DataFrame, batch_id: int) -> None:
        write(per_batch_word_counts(batch), batch_id)

    return run(lines.writeStream.foreachBatch(counts), checkpoint,
               until_drained=until_drained, interval="1 second")


def run_pair_archive(lines: DataFrame, archive_dir: str, checkpoint: str, until_drained=True):
    """Append typed (arrived_at, first, second) records to a Parquet archive, each line once."""
    writer = first_two_fields(lines).writeStream.format("parquet").option("path", archive_dir)
    return run(writer, checkpoint, until_drained=until_drained, interval="1 second")


def audit_pair_archive(spark: SparkSession, archive_dir: str, show_rows: int = 0) -> DataFrame:
    """n_pairs and n_no_second of an archive; the file sink's log makes half-written batches invisible."""
    records = spark.read.parquet(archive_dir)
    if show_rows:
        records.show(show_rows, truncate=False)
    return records.agg(F.count(F.lit(1)).alias("n_pairs"),
                       F.count_if(F.col("second").isNull()).alias("n_no_second"))


# --- jobs: follow the socket_lines table of a folder as a stream and return the final result ---

@sized_stream_job
def socket_window_word_count_job(spark: SparkSession, folder: str) -> DataFrame:
    work = scratch_dir(spark, "socket_window_word_count")
    run_window_word_counts(stream_table(spark, folder, "socket_lines"), f"{work}/counts",
                           f"{work}/checkpoint")
    return current_counts(spark, f"{work}/counts", WINDOW_KEYS)


@sized_stream_job
def tumbling_word_count_job(spark: SparkSession, folder: str) -> DataFrame:
    work = scratch_dir(spark, "tumbling_word_count")
    run_window_word_counts(stream_table(spark, folder, "socket_lines"), f"{work}/counts",
                           f"{work}/checkpoint", size="5 seconds", slide=None)
    return current_counts(spark, f"{work}/counts", WINDOW_KEYS)


@sized_stream_job
def batch_word_count_job(spark: SparkSession, folder: str) -> DataFrame:
    work = scratch_dir(spark, "batch_word_count")
    run_batch_word_counts(stream_table(spark, folder, "socket_lines"), f"{work}/counts",
                          f"{work}/checkpoint")
    return read_batch_table(spark, f"{work}/counts").select("batch_id", "word", "n")


@sized_stream_job
def socket_pair_archive_job(spark: SparkSession, folder: str) -> DataFrame:
    work = scratch_dir(spark, "socket_pair_archive")
    run_pair_archive(stream_table(spark, folder, "socket_lines"), f"{work}/archive", f"{work}/checkpoint")
    return spark.read.parquet(f"{work}/archive")


def socket_lines_per_minute_job(spark: SparkSession, folder: str) -> DataFrame:
    return lines_per_minute(read_table(spark, folder, "socket_lines"))


# Reference SQL (DuckDB) for the final window counts.
_WORDS = "SELECT arrived_at AS t, unnest(list_filter(string_split(line, ' '), lambda w: w <> '')) AS word FROM socket_lines"
SOCKET_WINDOW_WORD_COUNT_SQL = f"""SELECT ws AS window_start, ws + INTERVAL 5 SECOND AS window_end, word, count(*) AS n
  FROM (SELECT word, unnest([time_bucket(INTERVAL 2 SECOND, t) - INTERVAL 2 SECOND,
                             time_bucket(INTERVAL 2 SECOND, t),
                             time_bucket(INTERVAL 2 SECOND, t) - INTERVAL 4 SECOND]) AS ws, t FROM ({_WORDS}))
  WHERE ws <= t AND t < ws + INTERVAL 5 SECOND GROUP BY ALL"""
TUMBLING_WORD_COUNT_SQL = f"""SELECT time_bucket(INTERVAL 5 SECOND, t) AS window_start,
  time_bucket(INTERVAL 5 SECOND, t) + INTERVAL 5 SECOND AS window_end, word, count(*) AS n
  FROM ({_WORDS}) GROUP BY ALL"""
SOCKET_PAIR_ARCHIVE_SQL = """SELECT arrived_at, coalesce(p[1], '') AS first, CASE WHEN len(p) >= 2 THEN p[2] END AS second
  FROM (SELECT arrived_at, string_split(regexp_replace(line, ',+$', ''), ',') AS p FROM socket_lines)"""
RECORD_ARCHIVE_AUDIT_SQL = f"""SELECT count(*) AS n_pairs, count(*) FILTER (WHERE second IS NULL) AS n_no_second
  FROM ({SOCKET_PAIR_ARCHIVE_SQL})"""
SOCKET_LINES_PER_MINUTE_SQL = """SELECT date_trunc('minute', arrived_at) AS minute_start, count(*) AS n_lines,
  count(*) FILTER (WHERE regexp_full_match(line, '[0-9]{2}:[0-9]{2}')) AS n_ticks FROM socket_lines GROUP BY 1"""
