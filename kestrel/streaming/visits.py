"""Visits: runs of page views of one user without a long pause, from a stream in any order.

Each batch is reduced to one row for each user, page and slot of time as long as the pause.  All views of a
slot belong to one visit, so visits are put together from slots when they are read.  A late view may then
still lengthen a visit or join two, and no state is needed but that which drops repeated deliveries.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kestrel.functions import json as J
from kestrel.operators.as_of import time_slot
from kestrel.plans.message_log import MESSAGE_ID
from kestrel.session import scratch_dir, sized_stream_job
from kestrel.sources.tables import stream_table
from kestrel.streaming.batch_tables import merging_sink, read_merged
from kestrel.streaming.log_consumers import deduplicated
from kestrel.streaming.runner import run

PAUSE = 30 * 60
_SLOT = ("user", "slot")


def _view_slots(views: DataFrame, pause: int) -> DataFrame:
    """A row for each view, in the form of ``_merged_slots``."""
    parsed = J.with_parsed(views, "value")
    return parsed.select(F.col("key").alias("user"), time_slot("ts", pause).alias("slot"), J.as_string(F.col("v"), "$.page").alias("page"),
                         F.col("ts").alias("first_at"), F.col("ts").alias("last_at"), F.lit(1).cast("bigint").alias("n_views"))


def _merged_slots(rows: DataFrame) -> DataFrame:
    return rows.groupBy(*_SLOT, "page").agg(F.min("first_at").alias("first_at"), F.max("last_at").alias("last_at"), F.sum("n_views").alias("n_views"))


def run_page_views(log: DataFrame, out_dir: str, checkpoint: str, *, topic: str = "page-views", pause: int = PAUSE,
                   dedupe_within: str | None = None, redelivers: bool = True, until_drained: bool = True):
    """Add the keyed views of a log stream to the table of slots in ``out_dir``."""
    views = log.where((F.col("topic") == topic) & F.col("key").isNotNull()).select(*MESSAGE_ID, "key", "value", "ts")
    once = deduplicated(views, dedupe_within) if redelivers else views
    add = merging_sink(log.sparkSession, out_dir, checkpoint, _merged_slots)
    return run(once.writeStream.foreachBatch(lambda batch, batch_id: add(_view_slots(batch, pause), batch_id)), checkpoint, until_drained=until_drained)


def visits(spark: SparkSession, out_dir: str, pause: int = PAUSE) -> DataFrame:
    """user, started_at, last_view_at, n_views and n_pages (distinct pages) of every visit so far.

    A view less than ``pause`` seconds after the user's previous one belongs to the same visit.
    """
    pages = read_merged(spark, out_dir, _merged_slots)
    slots = pages.groupBy(*_SLOT).agg(F.min("first_at").alias("first_at"), F.max("last_at").alias("last_at"))
    in_order = Window.partitionBy("user").orderBy("slot")
    waited = F.unix_micros("first_at") - F.unix_micros(F.lag("last_at").over(in_order))
    slots = slots.withColumn("opens", F.when(F.coalesce(waited >= pause * 1_000_000, F.lit(True)), F.col("first_at")))
    started = slots.select(*_SLOT, F.last("opens", ignorenulls=True).over(in_order).alias("started_at"))
    return (pages.join(started, list(_SLOT)).groupBy("user", "started_at")
            .agg(F.max("last_at").alias("last_view_at"), F.sum("n_views").alias("n_views"), F.count_distinct("page").alias("n_pages")))


@sized_stream_job
def page_view_sessions_job(spark: SparkSession, folder: str) -> DataFrame:
    work = scratch_dir(spark, "page_view_sessions")
    run_page_views(stream_table(spark, folder, "log_messages"), f"{work}/slots", f"{work}/checkpoint")
    return visits(spark, f"{work}/slots")


# Reference SQL (DuckDB).
PAGE_VIEW_SESSIONS_SQL = """WITH v AS (SELECT DISTINCT "partition", "offset", key, value, ts FROM log_messages WHERE topic = 'page-views' AND key IS NOT NULL),
  s AS (SELECT *, CASE WHEN ts - lag(ts) OVER (PARTITION BY key ORDER BY ts) < INTERVAL 30 MINUTE THEN 0 ELSE 1 END AS opens FROM v),
  n AS (SELECT *, sum(opens) OVER (PARTITION BY key ORDER BY ts) AS visit FROM s)
  SELECT key AS user, min(ts) AS started_at, max(ts) AS last_view_at, count(*) AS n_views,
    count(DISTINCT CASE WHEN json_valid(value) AND json_type(value) = 'OBJECT' AND json_type(value, '$.page') = 'VARCHAR'
                   THEN json_extract_string(value, '$.page') END) AS n_pages
  FROM n GROUP BY key, visit"""
