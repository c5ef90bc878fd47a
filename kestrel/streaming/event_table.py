"""Typed event table of the JSON topics of a log, with a quarantine for messages that don't parse.

Each batch is written by one job, parted by outcome: loaded, quarantined or deleted.  It is complete or not
there at all, so the three always add up to the messages read, wherever the loader was stopped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.functions import json as J
from kestrel.plans.message_log import MESSAGE_ID
from kestrel.session import scratch_dir, sized_stream_job
from kestrel.sources.tables import stream_table
from kestrel.streaming.batch_tables import claim, read_batch_table, write_batch
from kestrel.streaming.log_consumers import deduplicated
from kestrel.streaming.runner import run

TOPICS = ("page-views", "orders", "user-profiles")
MEMBERS = ("user", "event_at", "n", "page", "amount", "items")


def typed_messages(messages: DataFrame) -> DataFrame:
    """Each message's id, outcome, typed members (null where missing or of another kind), and value if quarantined."""
    parsed = J.with_parsed(messages, "value")
    v = F.col("v")
    outcome = F.when(F.col("value").isNull(), "deleted").when(J.top_kind("value", v) == "object", "loaded").otherwise("quarantined")
    items = F.when(J.kind(J.member(v, "$.items")) == "array", F.try_variant_get(v, "$.items", "array<variant>"))
    rows = parsed.select(
        *MESSAGE_ID, J.as_string(v, "$.user").alias("user"), J.as_integer(v, "$.at").alias("at"), J.as_integer(v, "$.n").alias("n"),
        J.as_string(v, "$.page").alias("page"), J.as_double(v, "$.amount").alias("amount"),
        F.transform(items, lambda item: J.as_integer(item, "$")).alias("items"), outcome.alias("outcome"), "value")
    # milliseconds beyond the range of timestamps give null
    within = F.abs(F.col("at")) < 253402300800000
    return rows.select(*MESSAGE_ID, "user", F.when(within, F.timestamp_millis("at")).alias("event_at"), "n", "page", "amount", "items",
                       F.when(F.col("outcome") == "quarantined", F.col("value")).alias("value"), "outcome")


def run_loader(log: DataFrame, table: str, checkpoint: str, *, topics=TOPICS, dedupe_within: str | None = None,
               redelivers: bool = True, until_drained: bool = True):
    """Load the messages of ``topics`` from a log stream, each once."""
    spark = log.sparkSession
    claim(spark, table, checkpoint)
    chosen = log.where(F.col("topic").isin(*topics))
    once = deduplicated(chosen, dedupe_within) if redelivers else chosen

    def load(batch: DataFrame, batch_id: int) -> None:
        write_batch(typed_messages(batch.select(*MESSAGE_ID, "value")), table, batch_id, partition_by=["outcome"])

    return run(once.writeStream.foreachBatch(load), checkpoint, until_drained=until_drained)


def loaded_events(spark: SparkSession, table: str) -> DataFrame:
    return read_batch_table(spark, table).where(F.col("outcome") == "loaded").select(*MESSAGE_ID, *MEMBERS)


def quarantined_messages(spark: SparkSession, table: str) -> DataFrame:
    return read_batch_table(spark, table).where(F.col("outcome") == "quarantined").select(*MESSAGE_ID, "value")


@sized_stream_job
def log_event_table_job(spark: SparkSession, folder: str) -> DataFrame:
    work = scratch_dir(spark, "log_event_table")
    run_loader(stream_table(spark, folder, "log_messages"), f"{work}/events", f"{work}/checkpoint")
    return loaded_events(spark, f"{work}/events")


# Reference SQL (DuckDB).
LOG_EVENT_TABLE_SQL = """WITH m AS (SELECT DISTINCT topic, "partition", "offset", value FROM log_messages
    WHERE topic IN ('page-views', 'orders', 'user-profiles') AND json_valid(value) AND json_type(value) = 'OBJECT')
  SELECT topic, "partition", "offset",
    CASE WHEN json_type(value, '$.user') = 'VARCHAR' THEN json_extract_string(value, '$.user') END AS user,
    CASE WHEN json_type(value, '$.at') IN ('BIGINT', 'UBIGINT') THEN epoch_ms(CAST(json_extract(value, '$.at') AS BIGINT)) END AS event_at,
    CASE WHEN json_type(value, '$.n') IN ('BIGINT', 'UBIGINT') THEN CAST(json_extract(value, '$.n') AS BIGINT) END AS n,
    CASE WHEN json_type(value, '$.page') = 'VARCHAR' THEN json_extract_string(value, '$.page') END AS page,
    CASE WHEN json_type(value, '$.amount') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CAST(json_extract(value, '$.amount') AS DOUBLE) END AS amount,
    CASE WHEN json_type(value, '$.items') = 'ARRAY' THEN list_transform(CAST(json_extract(value, '$.items') AS JSON[]),
      lambda x: CASE WHEN json_type(x) IN ('BIGINT', 'UBIGINT') THEN CAST(x AS BIGINT) END) END AS items
  FROM m"""
