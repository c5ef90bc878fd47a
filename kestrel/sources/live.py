"""Live stream sources: a TCP socket of text lines and a partitioned message log (Kafka).

Each returns a streaming DataFrame with the column names the jobs use:
``arrived_at, line`` for sockets and ``topic, partition, offset, key, value,
ts`` for logs, so the same jobs run on live feeds and on files followed as a
stream.  The Kafka source needs the spark-sql-kafka package on the classpath.
"""

from __future__ import annotations

import json
from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

EARLIEST = -2  # Kafka's start offset for the oldest message there is


def socket_lines(spark: SparkSession, host: str, port: int) -> DataFrame:
    """Lines from a TCP socket, stamped with their arrival time (not replayable: for demos and tests)."""
    raw = (spark.readStream.format("socket").option("host", host).option("port", str(port))
           .option("includeTimestamp", "true").load())
    return raw.select(F.col("timestamp").alias("arrived_at"), F.col("value").alias("line"))


def subscribe_options(brokers: str, topics: Iterable[str] | str, starting: str = "earliest",
                      extra: Mapping[str, str] | None = None) -> dict[str, str]:
    """Kafka source options reading whole topics from the earliest (or latest) offset."""
    names = topics if isinstance(topics, str) else ",".join(topics)
    opts = {"kafka.bootstrap.servers": brokers, "subscribe": names, "startingOffsets": starting}
    opts.update(extra or {})
    return opts


def assign_options(brokers: str, starts: Mapping[tuple[str, int], int],
                   extra: Mapping[str, str] | None = None) -> dict[str, str]:
    """Kafka source options for explicitly assigned partitions, each from an inclusive start offset."""
    assign: dict[str, list[int]] = {}
    offsets: dict[str, dict[str, int]] = {}
    for (topic, partition), offset in sorted(starts.items()):
        assign.setdefault(topic, []).append(partition)
        offsets.setdefault(topic, {})[str(partition)] = int(offset)
    opts = {"kafka.bootstrap.servers": brokers, "assign": json.dumps(assign),
            "startingOffsets": json.dumps(offsets)}
    opts.update(extra or {})
    return opts


def starts_after(positions: DataFrame, partitions: Mapping[str, int]) -> dict[tuple[str, int], int]:
    """Start offsets after a consumer's saved positions (topic, partition, last_offset), one for each of
    the topics' ``partitions``; those without a save start at the earliest offset."""
    saved = {(r.topic, r.partition): r.last_offset + 1 for r in positions.select("topic", "partition", "last_offset").collect()}
    return {(t, p): saved.get((t, p), EARLIEST) for t, n in partitions.items() for p in range(n)}


def log_messages(spark: SparkSession, options: Mapping[str, str]) -> DataFrame:
    """A Kafka stream as (topic, partition, offset, key, value, ts) with key and value as text."""
    raw = spark.readStream.format("kafka").options(**options).load()
    return raw.select("topic", "partition", "offset", F.col("key").cast("string").alias("key"),
                      F.col("value").cast("string").alias("value"), F.col("timestamp").alias("ts"))


def log_subscribe(spark: SparkSession, brokers: str, topics, starting: str = "earliest") -> DataFrame:
    return log_messages(spark, subscribe_options(brokers, topics, starting))


def log_assign(spark: SparkSession, brokers: str, starts: Mapping[tuple[str, int], int]) -> DataFrame:
    return log_messages(spark, assign_options(brokers, starts))


def follow_text_log(spark: SparkSession, folder: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Follow a folder of log files from its beginning: one row per line (``received_at``, ``line``).

    Existing files are read first, then each new file as it appears; lines
    appended to a file already read are not seen (write new files instead).
    ``received_at`` is the time the line's micro-batch was read.
    """
    reader = spark.readStream.option("lineSep", "\n")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.text(folder).select(F.current_timestamp().alias("received_at"),
                                      F.col("value").alias("line"))


def json_values(df: DataFrame, schema, column: str = "value",
                options: Mapping[str, str] | None = None) -> DataFrame:
    """Rows of a declared (possibly nested) schema parsed from JSON text in ``column``.

    Used for feeds whose messages carry JSON, such as posts in a log topic:
    fields absent from a message are null, and a message that is not JSON gives
    a row of nulls (``mode`` PERMISSIVE), so one bad message never stops a stream.
    ``options`` are JSON reader options such as ``timestampFormat``.
    """
    opts = {"mode": "PERMISSIVE", **(options or {})}
    return df.select(F.from_json(column, schema, opts).alias("_r")).select("_r.*")
