"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def in_few_files(rows: DataFrame) -> DataFrame:
    """The same rows in two partitions for each core at most, so that a small table isn't written as hundreds of files."""
    return rows.coalesce(2 * rows.sparkSession.sparkContext.defaultParallelism)


def _larger_to_least(links: DataFrame) -> DataFrame:
    """Link the larger neighbours of every node to the least node around it, instead of to the node itself."""
    least = links.groupBy(F.col("a").alias("b")).agg(F.min("b").alias("least"))  # none: the node itself is the least
    return links.join(least, "b", "left").select("a", F.coalesce("least", "b").alias("b")).distinct()


def _smaller_to_least(links: DataFrame) -> DataFrame:
    """Link every node and its smaller neighbours to the least of these."""
    least = links.groupBy("a").agg(F.min("b").alias("least"))
    return links.join(least, "a").select(F.explode(F.array("a", "b")).alias("a"), F.col("least").alias("b")).where("a != b").distinct()


def connected_components(links: DataFrame, folder: str) -> DataFrame:
    """(node, root) for every node with a link; the root is the least node of its component.

    Alternates between linking larger and smaller neighbours to the least one, which ends after a
    number of steps that grows with the logarithm of the longest path.  Links lead from the larger node
    to the smaller one.  Each half of a step is written below ``folder``, so lost executors cost half a
    step at most, no node's neighbours meet in one place, and the driver never holds the plan of more
    than one half.
    """
    spark, before, step = links.sparkSession, None, 0
    links = links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    while True:
        for half, to_least in (("larger", _larger_to_least), ("smaller", _smaller_to_least)):
            at = f"{folder}/{half}-{step}"
            in_few_files(to_least(links)).write.parquet(at)
            links = spark.read.schema("a bigint, b bigint").parquet(at)
        now = tuple(links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())
        if now == before:
            return links.select(F.col("a").alias("node"), F.col("b").alias("root")).unionByName(
                links.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct())
        before, step = now, step + 1
