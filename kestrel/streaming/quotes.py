"""Joins quoting posts of a live stream with the posts that they quote, whichever arrives first."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.session import scratch_dir, setting, sized_stream_job
from kestrel.sources.tables import stream_table
from kestrel.streaming.batch_tables import batch_sink, read_batch_table
from kestrel.streaming.runner import run

WAIT = "24 hours"
LATE = "1 second"
_JOIN = 0  # of the query's stateful steps, counted from the output


def quotes_with_posts(quoting: DataFrame, posts: DataFrame, wait: str = WAIT, late: str = LATE) -> DataFrame:
    """post_id, quoted_id, matched, quoted_user_id and quoted_text of each quoting post.

    Both inputs are streams of the same posts, in order of ``received_at`` but for ``late``.  A post waits for
    its partner, and stays in the state, for ``wait``; a quoting post without partner is returned after that.
    """
    quoting, posts = (stream.withWatermark("received_at", late) for stream in (quoting, posts))
    copies = ["post_id", "received_at"]
    left = quoting.where("quoted_status.id is not null").select("post_id", F.col("quoted_status.id").alias("quoted_id"), "received_at").dropDuplicates(copies)
    right = posts.select("post_id", "received_at", F.col("user.id").alias("quoted_user_id"), F.col("text").alias("quoted_text")).dropDuplicates(copies)
    right = right.withColumnsRenamed({"post_id": "found_id", "received_at": "found_at"})
    near = F.expr(f"found_at >= received_at - interval {wait} and found_at <= received_at + interval {wait}")
    return left.join(right, (F.col("quoted_id") == F.col("found_id")) & near, "left").select(
        "post_id", "quoted_id", F.col("found_id").isNotNull().alias("matched"), "quoted_user_id", "quoted_text")


def run_quotes(quoting: DataFrame, posts: DataFrame, out_dir: str, checkpoint: str, *, wait: str = WAIT, late: str = LATE, until_drained: bool = True):
    spark = quoting.sparkSession
    writer = quotes_with_posts(quoting, posts, wait, late).writeStream.foreachBatch(batch_sink(spark, out_dir, checkpoint))
    # both inputs are the same posts, but one is cut to those that quote and may stand still for long
    with setting(spark, "spark.sql.streaming.multipleWatermarkPolicy", "max"):
        return run(writer, checkpoint, until_drained=until_drained)


def joined_quotes(spark: SparkSession, out_dir: str, checkpoint: str) -> DataFrame:
    """The joined posts so far; those that still wait for their partner are read from the query's state."""
    written = read_batch_table(spark, out_dir).drop("batch_id")
    state = spark.read.format("statestore").option("operatorId", _JOIN).option("joinSide", "left").load(checkpoint)
    waiting = state.select("value.post_id", "value.quoted_id").join(written, "post_id", "left_anti")
    return written.unionByName(waiting.withColumn("matched", F.lit(False)), allowMissingColumns=True)


@sized_stream_job
def quotes_joined_live_job(spark: SparkSession, folder: str) -> DataFrame:
    work = scratch_dir(spark, "quotes_joined_live")
    run_quotes(*[stream_table(spark, folder, "social_posts") for _ in range(2)], f"{work}/quotes", f"{work}/checkpoint")
    return joined_quotes(spark, f"{work}/quotes", f"{work}/checkpoint")


# Reference SQL (DuckDB).
QUOTES_JOINED_LIVE_SQL = """WITH p AS (SELECT DISTINCT post_id, received_at, "user".id AS user_id, text, quoted_status.id AS quoted_id FROM social_posts)
  SELECT q.post_id, q.quoted_id, o.post_id IS NOT NULL AS matched, o.user_id AS quoted_user_id, o.text AS quoted_text
  FROM p q LEFT JOIN p o ON o.post_id = q.quoted_id AND o.received_at BETWEEN q.received_at - INTERVAL 24 HOUR AND q.received_at + INTERVAL 24 HOUR
  WHERE q.quoted_id IS NOT NULL"""
