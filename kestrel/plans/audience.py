"""Distinct accounts of any period, from hourly summaries instead of the posts.

A summary is a HyperLogLog sketch of the accounts that posted in an hour.  Sketches merge, so an account that
posts in several hours counts once, and a period is answered by reading a few kilobytes for each hour.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.session import scratch_dir
from kestrel.sources.tables import read_table

REGISTERS = 14  # 2^14 registers: a standard error of 0.8%
WEEK = ("2026-03-02 00:00:00", "2026-03-09 00:00:00")


def hourly_accounts(posts: DataFrame) -> DataFrame:
    """hour and ``accounts``, the sketch of its distinct user ids."""
    return (posts.where("user.id is not null").groupBy(F.date_trunc("hour", "created_at").alias("hour"))
            .agg(F.hll_sketch_agg("user.id", REGISTERS).alias("accounts")))


def periods_between(spark: SparkSession, first: str, last: str, hours: int) -> DataFrame:
    """period_start and period_end of all periods that start and end at multiples of so many hours."""
    times = F.sequence(F.lit(first).cast("timestamp"), F.lit(last).cast("timestamp"), F.expr(f"interval {hours} hours"))
    start = spark.range(1).select(F.explode(times).alias("period_start"), times.alias("ends"))
    return start.select("period_start", F.explode("ends").alias("period_end")).where("period_start < period_end")


def distinct_accounts(summaries: DataFrame, periods: DataFrame) -> DataFrame:
    """periods with ``n_users``, the estimated number of accounts that posted in them; 0 where there are none."""
    hours = F.explode(F.sequence("period_start", F.expr("period_end - interval 1 hour"), F.expr("interval 1 hour")))
    merged = (periods.select("period_start", "period_end", hours.alias("hour")).join(summaries, "hour")
              .groupBy("period_start", "period_end").agg(F.hll_sketch_estimate(F.hll_union_agg("accounts")).cast("double").alias("n_users")))
    return periods.join(merged, ["period_start", "period_end"], "left").fillna(0.0, ["n_users"])


def distinct_users_any_period_job(spark: SparkSession, folder: str) -> DataFrame:
    stored = f"{scratch_dir(spark, 'distinct_users_any_period')}/hours"
    hourly_accounts(read_table(spark, folder, "social_posts")).write.parquet(stored)
    return distinct_accounts(spark.read.parquet(stored), periods_between(spark, *WEEK, 6))


# Reference SQL (DuckDB): exact counts, from which the estimates may differ by 5% or by 1.
EXACT_USERS_ANY_PERIOD_SQL = """WITH t AS (SELECT unnest(generate_series(TIMESTAMP '2026-03-02', TIMESTAMP '2026-03-09', INTERVAL 6 HOUR)) AS t)
  SELECT a.t AS period_start, b.t AS period_end, CAST(count(DISTINCT p."user".id) AS DOUBLE) AS n_users
  FROM t a JOIN t b ON a.t < b.t LEFT JOIN social_posts p ON p.created_at >= a.t AND p.created_at < b.t GROUP BY a.t, b.t"""
