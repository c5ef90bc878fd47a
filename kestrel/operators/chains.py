"""Follows chains of references to their ends by pointer doubling."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def chain_ends(links: DataFrame, folder: str) -> DataFrame:
    """id, root and steps for every ``id`` of ``links`` (id, up) whose chain ends; each id has one ``up``.

    A chain ends at an id that refers to nothing.  Every round doubles the distance that is known, so a chain
    of n steps takes about log2(n) rounds.  When a round finishes no chain, those left run in a circle, or
    into one, and are dropped.  Each round is written below ``folder``, where only rows that moved are added.
    """
    spark, schema = links.sparkSession, "id bigint, root bigint, steps bigint, open boolean"
    ids = links.select(F.col("id").alias("up"), F.lit(True).alias("open"))
    moved = links.join(ids, "up", "left").select("id", F.col("up").alias("root"), F.lit(1).cast("bigint").alias("steps"), F.coalesce("open", F.lit(False)).alias("open"))
    rounds, left = [], None
    while True:
        rounds.append(f"{folder}/round-{len(rounds)}")
        moved.write.parquet(rounds[-1])
        still_open = spark.read.schema(schema).parquet(rounds[-1]).where("open")
        ended = spark.read.schema(schema).parquet(*rounds).where("not open")
        before, left = left, still_open.count()
        if left in (0, before):
            return ended.drop("open")
        ahead = ended.unionByName(still_open).select(F.col("id").alias("root"), F.col("root").alias("next"), F.col("steps").alias("more"), F.col("open").alias("goes_on"))
        moved = still_open.join(ahead, "root").select("id", F.col("next").alias("root"), (F.col("steps") + F.col("more")).alias("steps"), F.col("goes_on").alias("open"))
