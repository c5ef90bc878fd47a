"""Revenue of pages: every order is credited to the page that its user viewed last."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.functions import json as J
from kestrel.operators.as_of import with_latest
from kestrel.plans.message_log import MESSAGE_ID
from kestrel.sources.tables import read_table


def page_order_revenue(log: DataFrame, views: str = "page-views", orders: str = "orders") -> DataFrame:
    """page, n_orders and revenue; orders without an earlier view have page null.

    A view needs a string ``page``, an order a numeric ``amount``, both a key.  A view at the order's own
    time comes before it; of views at one time, that of the largest partition and offset is the latest.
    """
    keyed = log.where(F.col("topic").isin(views, orders) & F.col("key").isNotNull())
    parsed = J.with_parsed(keyed.select(*MESSAGE_ID, "key", "ts", "value"), "value")
    is_order = F.col("topic") == orders
    events = parsed.select(
        *MESSAGE_ID, "key", "ts", is_order.alias("is_order"),
        F.when(~is_order, J.as_string(F.col("v"), "$.page")).alias("viewed"),
        F.when(is_order, J.as_double(F.col("v"), "$.amount")).alias("amount")).where("viewed is not null or amount is not null")
    credited = with_latest(events.distinct(), "key", "ts", ["is_order", "partition", "offset"], "viewed", "page")
    return credited.where("is_order").groupBy("page").agg(F.count(F.lit(1)).alias("n_orders"), F.sum("amount").alias("revenue"))


def page_order_revenue_job(spark: SparkSession, folder: str) -> DataFrame:
    return page_order_revenue(read_table(spark, folder, "log_messages"))


# Reference SQL (DuckDB): joins each order with all earlier views.
PAGE_ORDER_REVENUE_SQL = """WITH m AS (SELECT DISTINCT topic, "partition" AS p, "offset" AS o, key, ts, value FROM log_messages
    WHERE key IS NOT NULL AND json_valid(value) AND json_type(value) = 'OBJECT'),
  v AS (SELECT *, json_extract_string(value, '$.page') AS page FROM m WHERE topic = 'page-views' AND json_type(value, '$.page') = 'VARCHAR'),
  s AS (SELECT *, CAST(json_extract(value, '$.amount') AS DOUBLE) AS amount FROM m
        WHERE topic = 'orders' AND json_type(value, '$.amount') IN ('BIGINT', 'UBIGINT', 'HUGEINT', 'DOUBLE')),
  c AS (SELECT s.p, s.o, any_value(amount) AS amount, arg_max(page, {'t': v.ts, 'p': v.p, 'o': v.o}) AS page
        FROM s LEFT JOIN v ON v.key = s.key AND v.ts <= s.ts GROUP BY s.p, s.o)
  SELECT page, count(*) AS n_orders, sum(amount) AS revenue FROM c GROUP BY page"""
