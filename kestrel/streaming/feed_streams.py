"""Streams of JSON text lines: parse with a validity flag as lines arrive, and ship a JSON log to several outputs.

Shipping first writes each micro-batch to a table, once, with an id for every
event.  The outputs are made from that table: a folder of JSON files, a log
topic and the console.  A batch that is replayed after a restart finds the same
events with the same ids.  Folders take it once; a Kafka topic may get it
again, but with the ids as message keys, so readers can tell copies.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.functions.json import repeated_names_allowed
from kestrel.plans.feed import stream_view, with_parsed
from kestrel.session import scratch_dir, sized_stream_job
from kestrel.sources.tables import stream_table
from kestrel.streaming.batch_tables import batch_sink, claim, read_batch_table, write_once
from kestrel.streaming.runner import run

EVENT_SCHEMA = "received_at timestamp, line string, is_valid boolean"
# Timestamps in JSON output keep microseconds and the zone offset.
TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"


def events(lines: DataFrame) -> DataFrame:
    """received_at, line (unchanged) and is_valid for every line."""
    return with_parsed(lines).select("received_at", "line", F.col("v").isNotNull().alias("is_valid"))


def publish(batch: DataFrame, topic: str, target: str | dict, batch_id: int) -> None:
    """Publish rows as JSON message values to a log topic, with ``event_id`` as the message key.

    ``target`` is either Kafka producer options (must include
    ``kafka.bootstrap.servers``) or a folder holding a file-backed topic with
    the columns of the log table.
    """
    value = F.to_json(F.struct(*[c for c in batch.columns if c != "event_id"]), {"ignoreNullFields": "false"})
    messages = batch.select(F.col("event_id").alias("key"), value.alias("value"))
    if isinstance(target, dict):
        messages.write.format("kafka").options(**target).option("topic", topic).save()
    else:
        write_once(messages.select(F.lit(topic).alias("topic"), "key", "value", F.current_timestamp().alias("ts")),
                   f"{target}/batch_id={batch_id}")


def ship_sink(folder: str, topic: str, topic_target: str | dict, show_rows: int = 20):
    def ship(batch: DataFrame, batch_id: int) -> None:
        table = f"{folder}/_events/batch_id={batch_id}"
        write_once(batch.withColumn("event_id", F.expr("uuid()")), table)
        kept = batch.sparkSession.read.parquet(table)
        write_once(kept.drop("event_id"), f"{folder}/batch_id={batch_id}", "json", timestampFormat=TIMESTAMP_FORMAT)
        publish(kept, topic, topic_target, batch_id)
        if show_rows:
            kept.drop("event_id").show(show_rows, truncate=False)
    return ship


def run_ship(lines: DataFrame, folder: str, topic: str, topic_target: str | dict, checkpoint: str,
             until_drained: bool = True, show_rows: int = 20):
    spark = lines.sparkSession
    for output in [folder] + ([topic_target] if isinstance(topic_target, str) else []):
        claim(spark, output, checkpoint)
    with repeated_names_allowed(spark):
        writer = events(lines).writeStream.foreachBatch(ship_sink(folder, topic, topic_target, show_rows))
        return run(writer, checkpoint, until_drained=until_drained)


def read_shipped(spark: SparkSession, folder: str) -> DataFrame:
    return (spark.read.schema(EVENT_SCHEMA).option("timestampFormat", TIMESTAMP_FORMAT).json(folder)
            .select("received_at", "line", "is_valid"))


def run_parse(lines: DataFrame, out_dir: str, checkpoint: str, until_drained: bool = True,
              show_rows: int = 20):
    spark = lines.sparkSession
    with repeated_names_allowed(spark):
        writer = stream_view(lines).writeStream.foreachBatch(
            batch_sink(spark, out_dir, checkpoint, show_rows=show_rows))
        return run(writer, checkpoint, until_drained=until_drained)


# --- jobs: follow the feed_lines table of a folder as a stream ---

@sized_stream_job
def feed_json_stream_job(spark: SparkSession, folder: str) -> DataFrame:
    work = scratch_dir(spark, "feed_json_stream")
    run_parse(stream_table(spark, folder, "feed_lines"), f"{work}/parsed", f"{work}/checkpoint")
    return read_batch_table(spark, f"{work}/parsed").drop("batch_id")


@sized_stream_job
def json_log_ship_job(spark: SparkSession, folder: str) -> DataFrame:
    work = scratch_dir(spark, "json_log_ship")
    run_ship(stream_table(spark, folder, "feed_lines"), f"{work}/events", "events",
             f"{work}/topic", f"{work}/checkpoint")
    return read_shipped(spark, f"{work}/events")


# Reference SQL (DuckDB).
FEED_JSON_STREAM_SQL = """SELECT received_at, coalesce(json_valid(line), false) AS is_valid,
  CASE WHEN json_valid(line) AND json_type(line) = 'OBJECT' AND json_type(line, '$.rsvp_id') IN ('BIGINT', 'UBIGINT')
    THEN TRY_CAST(json_extract(line, '$.rsvp_id') AS BIGINT) END AS rsvp_id,
  CASE WHEN json_valid(line) AND json_type(line) = 'OBJECT' AND json_type(line, '$.response') = 'VARCHAR'
    THEN json_extract_string(line, '$.response') END AS response FROM feed_lines"""
JSON_LOG_SHIP_SQL = "SELECT received_at, line, coalesce(json_valid(line), false) AS is_valid FROM feed_lines"
