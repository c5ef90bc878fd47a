"""Social-post stream jobs: filtered archives and logs, deduplication, hashtag windows, language counts.

A post is one ``post_id``; rows with the same id are repeated deliveries.
The filter keeps posts whose text holds '#' anywhere and whose lang is
exactly 'es'.  Stateless steps work on tables and streams alike.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.functions.text import hashtags, words
from kestrel.operators.ranking import top_k_per_group
from kestrel.session import scratch_dir, sized_stream_job
from kestrel.sources.tables import read_table, stream_table
from kestrel.streaming.batch_tables import batch_sink, claim, read_batch_table, read_updates, write_once
from kestrel.streaming.runner import run
from kestrel.streaming.windows import current_counts, run_updates, windowed_counts

SELECTED_FIELDS = ("quoted_id", "lang", "place_name", "user_lang", "user_location", "text")


def spanish_tagged(posts: DataFrame, marker: str = "#", lang: str = "es") -> DataFrame:
    return posts.where(F.col("text").contains(marker) & (F.col("lang") == lang))


def selected_fields(posts: DataFrame) -> DataFrame:
    return posts.select(
        "post_id", F.col("quoted_status.id").alias("quoted_id"), "lang",
        F.col("place.name").alias("place_name"), F.col("user.lang").alias("user_lang"),
        F.col("user.location").alias("user_location"), "text")


def _as_text(c: str) -> Column:
    return F.coalesce(F.col(c).cast("string"), F.lit("null"))


def text_log_lines(posts: DataFrame, fields=SELECTED_FIELDS, sep: str = ", ") -> DataFrame:
    """One line per post: the chosen fields (all six by default) as text joined by ``sep``,
    null written as null; nothing is escaped or trimmed."""
    sel = selected_fields(posts)
    return sel.select(F.concat_ws(sep, *[_as_text(c) for c in fields]).alias("line"))


def tuple_lines(posts: DataFrame, fields=SELECTED_FIELDS) -> DataFrame:
    """One line per post: '(' + the chosen fields joined by ',' + ')', null written as null."""
    sel = selected_fields(posts)
    return sel.select(F.concat(F.lit("("), F.concat_ws(",", *[_as_text(c) for c in fields]),
                               F.lit(")")).alias("line"))


def record_fields(posts: DataFrame) -> DataFrame:
    return posts.select("post_id", "quoted_status", "lang", "place",
                        F.col("user.lang").alias("user_lang"),
                        F.col("user.location").alias("user_location"), "text")


def distinct_posts(posts: DataFrame, within: str | None = None) -> DataFrame:
    """Drop repeated deliveries (state keyed by post_id on a stream).

    With ``within`` (e.g. "1 day") only deliveries at most that far apart in
    ``received_at`` are recognised as copies, and older ids leave the state.
    """
    if within is None:
        return posts.dropDuplicates(["post_id"])
    return posts.withWatermark("received_at", within).dropDuplicatesWithinWatermark(["post_id"])


def hashtag_counts(posts: DataFrame, size: str = "1 hour", slide: str = "15 minutes",
                   late_tolerance: str | None = None, dedupe_within: str | None = None) -> DataFrame:
    return windowed_counts(distinct_posts(posts, dedupe_within), "created_at", hashtags("text"), size, slide,
                           "hashtag", late_tolerance)


def posts_per_lang(posts: DataFrame, dedupe_within: str | None = None) -> DataFrame:
    return distinct_posts(posts, dedupe_within).groupBy("lang").agg(F.count(F.lit(1)).alias("n"))


def word_frequency_by_lang(posts: DataFrame, k: int = 5) -> DataFrame:
    occurrences = (posts.select("post_id", "lang", "text").distinct().where(F.col("lang").isNotNull())
                   .select("lang", F.explode(words("text")).alias("w"))
                   .select("lang", F.lower("w").alias("word")))
    counts = occurrences.groupBy("lang", "word").agg(F.count(F.lit(1)).alias("n"))
    return (top_k_per_group(counts, ["lang"], [F.desc("n"), F.asc("word")], k)
            .select("lang", "rank", "word", "n"))


def approx_distinct_users_per_lang(posts: DataFrame, log_entries: int = 14) -> DataFrame:
    """Estimate of distinct user.id per lang by a theta sketch, exact up to 2^``log_entries`` users."""
    sketch = F.theta_sketch_agg(F.col("user.id"), log_entries)
    return posts.groupBy("lang").agg(F.theta_sketch_estimate(sketch).cast("double").alias("n_users"))


def delivery_delay(posts: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per lang: distinct posts and the delay from creation to receipt in seconds (median, 95th
    percentile by a mergeable quantile sketch, and the exact maximum)."""
    delay = (F.unix_micros(F.col("received_at")) - F.unix_micros(F.col("created_at"))) / 1e6
    one = posts.select("post_id", "lang", "created_at", "received_at").distinct()
    return one.groupBy("lang").agg(
        F.count(F.lit(1)).alias("n_posts"),
        F.percentile_approx(delay, 0.5, accuracy).alias("p50_delay_s"),
        F.percentile_approx(delay, 0.95, accuracy).alias("p95_delay_s"),
        F.max(delay).alias("max_delay_s"))


# --- runners over a post stream ---

def run_console(posts: DataFrame, checkpoint: str, until_drained: bool = False, rows: int = 20):
    """Show each batch of filtered posts on the console, every 5 seconds until stopped."""
    writer = (selected_fields(spanish_tagged(posts)).writeStream.format("console")
              .option("numRows", rows).option("truncate", "false"))
    return run(writer, checkpoint, until_drained=until_drained, interval="5 seconds")


def run_text_sink(lines: DataFrame, out_dir: str, checkpoint: str, until_drained=True):
    """Append lines to text part files; the file sink commits each batch once."""
    return run(lines.writeStream.format("text").option("path", out_dir), checkpoint,
               until_drained=until_drained)


def run_parquet_sink(df: DataFrame, out_dir: str, checkpoint: str, until_drained=True):
    return run(df.writeStream.format("parquet").option("path", out_dir), checkpoint,
               until_drained=until_drained)


def run_text_log(lines: DataFrame, out_dir: str, table_dir: str, checkpoint: str, until_drained: bool = True):
    """Append lines to text part files, each batch once, and the same rows to a table: a line that holds
    line feeds can't be told from several ones in the text."""
    spark = lines.sparkSession
    claim(spark, out_dir, checkpoint)

    def write_text(batch: DataFrame, batch_id: int) -> None:
        write_once(batch, f"{out_dir}/batch_id={batch_id}", "text")

    writer = lines.writeStream.foreachBatch(batch_sink(spark, table_dir, checkpoint, then=write_text))
    return run(writer, checkpoint, until_drained=until_drained)


ARCHIVES = {"text_log": (text_log_lines, "text"), "line_archive": (tuple_lines, "text"),
            "record_archive": (record_fields, "parquet")}


def run_archives(posts: DataFrame, out_dir: str, checkpoint: str, until_drained: bool = True):
    """Write the filtered posts to a text log, a line archive and a record archive below ``out_dir``, each batch once."""
    for name in ARCHIVES:
        claim(posts.sparkSession, f"{out_dir}/{name}", checkpoint)

    def archive(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            for name, (form, fmt) in ARCHIVES.items():
                write_once(form(batch), f"{out_dir}/{name}/batch_id={batch_id}", fmt)
        finally:
            batch.unpersist()

    return run(spanish_tagged(posts).writeStream.foreachBatch(archive), checkpoint, until_drained=until_drained)


def audit_archives(spark: SparkSession, out_dir: str) -> DataFrame:
    """archive and n_lines (records, for the record archive) of the three archives, as read back."""
    records = spark.read.schema("post_id bigint").parquet(f"{out_dir}/record_archive").agg(F.count(F.lit(1)).alias("n_lines"))
    counts = {name: audit_line_archive(spark, f"{out_dir}/{name}") for name, (_, fmt) in ARCHIVES.items() if fmt == "text"}
    rows = [df.select(F.lit(name).alias("archive"), "n_lines") for name, df in (counts | {"record_archive": records}).items()]
    return rows[0].unionByName(rows[1]).unionByName(rows[2])


def audit_line_archive(spark: SparkSession, archive_dir: str, show_rows: int = 0) -> DataFrame:
    """n_lines: lines of all archive part files, split at line feeds only."""
    lines = spark.read.option("lineSep", "\n").text(archive_dir)
    if show_rows:
        lines.show(show_rows, truncate=False)
    return lines.agg(F.count(F.lit(1)).alias("n_lines"))


# --- jobs: follow the social_posts table of a folder as a stream ---

def _stream(spark, folder):
    return stream_table(spark, folder, "social_posts")


@sized_stream_job
def post_filter_console_job(spark: SparkSession, folder: str) -> DataFrame:
    work = scratch_dir(spark, "post_filter_console")
    writer = selected_fields(spanish_tagged(_stream(spark, folder))).writeStream.foreachBatch(
        batch_sink(spark, f"{work}/shown", f"{work}/checkpoint", show_rows=20))
    run(writer, f"{work}/checkpoint")
    return read_batch_table(spark, f"{work}/shown").drop("batch_id")


@sized_stream_job
def post_filter_text_log_job(spark: SparkSession, folder: str) -> DataFrame:
    work = scratch_dir(spark, "post_filter_text_log")
    run_text_log(text_log_lines(spanish_tagged(_stream(spark, folder))), f"{work}/log", f"{work}/lines", f"{work}/checkpoint")
    return read_batch_table(spark, f"{work}/lines").drop("batch_id")


@sized_stream_job
def post_filter_line_archive_job(spark: SparkSession, folder: str) -> DataFrame:
    work = scratch_dir(spark, "post_filter_line_archive")
    run_text_log(tuple_lines(spanish_tagged(_stream(spark, folder))), f"{work}/archive", f"{work}/lines", f"{work}/checkpoint")
    return read_batch_table(spark, f"{work}/lines").drop("batch_id")


@sized_stream_job
def post_filter_record_archive_job(spark: SparkSession, folder: str) -> DataFrame:
    work = scratch_dir(spark, "post_filter_record_archive")
    run_parquet_sink(record_fields(spanish_tagged(_stream(spark, folder))), f"{work}/archive",
                     f"{work}/checkpoint")
    return spark.read.parquet(f"{work}/archive")


@sized_stream_job
def post_archive_run_job(spark: SparkSession, folder: str) -> DataFrame:
    work = scratch_dir(spark, "post_archive_run")
    run_archives(_stream(spark, folder), f"{work}/archives", f"{work}/checkpoint")
    return audit_archives(spark, f"{work}/archives")


@sized_stream_job
def post_dedup_job(spark: SparkSession, folder: str) -> DataFrame:
    work = scratch_dir(spark, "post_dedup")
    run_parquet_sink(distinct_posts(_stream(spark, folder)), f"{work}/posts", f"{work}/checkpoint")
    return spark.read.parquet(f"{work}/posts")


@sized_stream_job
def posts_per_lang_running_job(spark: SparkSession, folder: str) -> DataFrame:
    work = scratch_dir(spark, "posts_per_lang_running")
    run_updates(posts_per_lang(_stream(spark, folder)), f"{work}/counts", f"{work}/checkpoint")
    return read_updates(spark, f"{work}/counts", ["lang"])


@sized_stream_job
def hashtag_window_counts_job(spark: SparkSession, folder: str) -> DataFrame:
    work = scratch_dir(spark, "hashtag_window_counts")
    run_updates(hashtag_counts(_stream(spark, folder)), f"{work}/counts", f"{work}/checkpoint")
    return current_counts(spark, f"{work}/counts", ["window_start", "hashtag"])


def post_word_frequency_by_lang_job(spark: SparkSession, folder: str) -> DataFrame:
    return word_frequency_by_lang(read_table(spark, folder, "social_posts"))


def post_delivery_delay_job(spark: SparkSession, folder: str) -> DataFrame:
    return delivery_delay(read_table(spark, folder, "social_posts"))


def approx_distinct_users_per_lang_job(spark: SparkSession, folder: str) -> DataFrame:
    return approx_distinct_users_per_lang(read_table(spark, folder, "social_posts"))


# Reference SQL (DuckDB).
_SEL = """post_id, quoted_status.id AS quoted_id, lang, place.name AS place_name, "user".lang AS user_lang,
  "user".location AS user_location, text"""
_KEPT = "FROM social_posts WHERE contains(text, '#') AND lang = 'es'"
POST_FILTER_CONSOLE_SQL = f"SELECT {_SEL} {_KEPT}"
_N = "coalesce(CAST({c} AS VARCHAR), 'null')"
_FIELDS = ["quoted_status.id", "lang", "place.name", '"user".lang', '"user".location', "text"]
POST_FILTER_TEXT_LOG_SQL = f"SELECT concat_ws(', ', {', '.join(_N.format(c=c) for c in _FIELDS)}) AS line {_KEPT}"
POST_FILTER_LINE_ARCHIVE_SQL = (f"SELECT '(' || concat_ws(',', {', '.join(_N.format(c=c) for c in _FIELDS)}) || ')'"
                                f" AS line {_KEPT}")
LINE_ARCHIVE_AUDIT_SQL = f"""SELECT CAST(coalesce(sum(1 + length(line) - length(replace(line, chr(10), ''))), 0)
  AS BIGINT) AS n_lines FROM ({POST_FILTER_LINE_ARCHIVE_SQL})"""
POST_FILTER_RECORD_ARCHIVE_SQL = f"""SELECT post_id, quoted_status, lang, place, "user".lang AS user_lang,
  "user".location AS user_location, text {_KEPT}"""
POST_ARCHIVE_RUN_SQL = f"""SELECT unnest(['text_log', 'line_archive', 'record_archive']) AS archive,
  unnest([n, n, posts]) AS n_lines FROM (SELECT n_lines AS n, (SELECT count(*) {_KEPT}) AS posts FROM ({LINE_ARCHIVE_AUDIT_SQL}))"""
POST_DEDUP_SQL = "SELECT DISTINCT * FROM social_posts"
POSTS_PER_LANG_RUNNING_SQL = "SELECT lang, count(DISTINCT post_id) AS n FROM social_posts GROUP BY lang"
HASHTAG_WINDOW_COUNTS_SQL = """SELECT ws AS window_start, ws + INTERVAL 1 HOUR AS window_end, hashtag, count(*) AS n
  FROM (SELECT hashtag, t, unnest([b, b - INTERVAL 15 MINUTE, b - INTERVAL 30 MINUTE, b - INTERVAL 45 MINUTE]) AS ws
        FROM (SELECT created_at AS t, time_bucket(INTERVAL 15 MINUTE, created_at) AS b,
                unnest(list_transform(regexp_extract_all(text, '#([A-Za-z0-9_]+)', 1), lambda x: lower(x))) AS hashtag
              FROM (SELECT DISTINCT * FROM social_posts)))
  WHERE ws <= t AND t < ws + INTERVAL 1 HOUR GROUP BY ALL"""
POST_WORD_FREQUENCY_BY_LANG_SQL = """SELECT lang, CAST(r AS INTEGER) AS rank, word, n FROM (
  SELECT lang, word, n, row_number() OVER (PARTITION BY lang ORDER BY n DESC, word) AS r FROM (
    SELECT lang, word, count(*) AS n FROM (
      SELECT lang, lower(unnest(regexp_extract_all(text, '[A-Za-z0-9_]+'))) AS word
      FROM (SELECT DISTINCT * FROM social_posts) WHERE lang IS NOT NULL) GROUP BY ALL)) WHERE r <= 5"""
APPROX_DISTINCT_USERS_PER_LANG_SQL = """SELECT lang, CAST(count(DISTINCT "user".id) AS DOUBLE) AS n_users
  FROM social_posts GROUP BY lang"""
