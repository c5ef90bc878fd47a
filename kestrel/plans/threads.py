"""Threads of posts that quote each other."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.operators.chains import chain_ends
from kestrel.session import scratch_dir
from kestrel.sources.tables import read_table


def quote_threads(posts: DataFrame, folder: str | None = None) -> DataFrame:
    """root_id, root_known, n_posts and max_depth of every thread.

    A thread is a post, or an id that is not in the table, with all posts that lead to it by quoting.
    ``n_posts`` counts those in the table.  Posts whose quotes run in a circle, or into one, have no root.
    """
    one = posts.groupBy("post_id").agg(F.max("quoted_status.id").alias("quoted_id"))
    links = one.where("quoted_id is not null and post_id is not null").select(F.col("post_id").alias("id"), F.col("quoted_id").alias("up"))
    ends = chain_ends(links, folder or scratch_dir(posts.sparkSession, "quote_threads"))
    threads = ends.groupBy("root").agg(F.count(F.lit(1)).alias("n"), F.max("steps").cast("int").alias("max_depth"))
    known = posts.select(F.col("post_id").alias("root")).distinct().withColumn("known", F.lit(1))
    known_or_0 = F.coalesce("known", F.lit(0))
    return threads.join(known, "root", "left").select(
        F.col("root").alias("root_id"), (known_or_0 == 1).alias("root_known"), (F.col("n") + known_or_0).alias("n_posts"), "max_depth")


def quote_threads_job(spark: SparkSession, folder: str) -> DataFrame:
    return quote_threads(read_table(spark, folder, "social_posts"))


# Reference SQL (DuckDB).
QUOTE_THREADS_SQL = """WITH RECURSIVE p AS (SELECT DISTINCT post_id, quoted_status.id AS up FROM social_posts),
  t AS (SELECT q.post_id, q.up AS root, 1 AS depth FROM p q WHERE q.up IS NOT NULL AND q.up NOT IN (SELECT post_id FROM p WHERE up IS NOT NULL)
        UNION ALL SELECT p.post_id, t.root, t.depth + 1 FROM p JOIN t ON p.up = t.post_id)
  SELECT root AS root_id, root IN (SELECT post_id FROM p) AS root_known,
    count(*) + CAST(root IN (SELECT post_id FROM p) AS INT) AS n_posts, CAST(max(depth) AS INT) AS max_depth FROM t GROUP BY root"""
