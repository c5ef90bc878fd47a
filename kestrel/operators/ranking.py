"""Grouped top-k and ranked lists.

``top_k_per_group`` filters ``row_number() <= k`` over a window partitioned by
the group keys.  Spark plans this with a partial ``WindowGroupLimit`` before
the shuffle, so each task sends at most k rows per group however large or
skewed a group is.  Every ordering must end in a tie-breaker so that ranks do
not depend on partitioning.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k_per_group(df: DataFrame, keys: Sequence[str], order: Sequence[Column], k: int,
                    rank_col: str = "rank") -> DataFrame:
    """Rows ranked 1..k within each group (ties cut by ``order``), with an int rank column."""
    w = Window.partitionBy(*keys).orderBy(*order)
    return (df.withColumn(rank_col, F.row_number().over(w).cast("int"))
            .where(F.col(rank_col) <= k))


def ranked_lists(ranked: DataFrame, keys: Sequence[str], fields: Sequence[str],
                 rank_col: str = "rank", list_col: str = "items") -> DataFrame:
    """Fold ranked rows (at most k per group) into one list of structs per group, in rank order."""
    entries = F.sort_array(F.collect_list(F.struct(F.col(rank_col).alias("_r"), *fields)))
    return ranked.groupBy(*keys).agg(
        F.transform(entries, lambda e: F.struct(*[e[f].alias(f) for f in fields])).alias(list_col))


def in_ignore_case(col: str, values: Sequence[str]) -> Column:
    """The whole value equals one of ``values`` ignoring case."""
    return F.lower(F.col(col)).isin([v.lower() for v in values])
