"""JSON replies from a long-lived HTTP feed: validity, typed members, paths, arrays and export.

A line is valid when, trimmed of JSON white space, it is exactly one strict
JSON value.  Only valid lines holding an object give rows in the extraction
jobs.  Members are read by kind: a value of the wrong JSON kind is null and
is never converted (the string "12" is not an integer).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.functions import json as J
from kestrel.sources.tables import read_table

TOPICS = "$.group.group_topics"


def with_parsed(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Adds ``v`` (the strict parse, once per line) and ``kind`` (its top-level kind)."""
    parsed = J.with_parsed(lines, line_col, "v")
    return parsed.withColumn("kind", J.top_kind(line_col, F.col("v")))


def reply_objects(lines: DataFrame) -> DataFrame:
    """Valid object lines, with ``v`` the parsed VARIANT and ``rsvp_id`` when it is an integer."""
    v = F.col("v")
    return (with_parsed(lines).where(F.col("kind") == "object")
            .withColumn("rsvp_id", J.as_integer(v, "$.rsvp_id")))


def parse_check(lines: DataFrame) -> DataFrame:
    """Every line with is_valid and its JSON kind (object, array, string, number, boolean, null)."""
    v = F.col("v")
    return with_parsed(lines).select("received_at", "line", v.isNotNull().alias("is_valid"), "kind")


def path_extract(lines: DataFrame) -> DataFrame:
    """rsvp_id, member.member_id (integer), event.event_id and group.group_city (strings) by key path."""
    v = F.col("v")
    return reply_objects(lines).select(
        "rsvp_id",
        J.as_integer(v, "$.member.member_id").alias("member_id"),
        J.as_string(v, "$.event.event_id").alias("event_id"),
        J.as_string(v, "$.group.group_city").alias("group_city"))


def array_element(lines: DataFrame, index: int = 0) -> DataFrame:
    """rsvp_id and the urlkey of element ``index`` (from 0) of group.group_topics."""
    return reply_objects(lines).select(
        "rsvp_id", J.as_string(F.col("v"), f"{TOPICS}[{index}].urlkey").alias("first_topic"))


def typed_fields(lines: DataFrame, strict: bool = False) -> DataFrame:
    """rsvp_id, guests as an int and group.group_lat as a double; a value of another kind is null,
    or with ``strict`` fails the job."""
    v = F.col("v")
    return reply_objects(lines).select(
        "rsvp_id", J.as_integer(v, "$.guests", "int", strict).alias("guests"),
        J.as_double(v, "$.group.group_lat", strict).alias("group_lat"))


def sizes(lines: DataFrame) -> DataFrame:
    """rsvp_id, the number of top-level members and the length of group.group_topics."""
    v = F.col("v")
    return reply_objects(lines).select(
        "rsvp_id", J.object_size(v).alias("n_members"), J.array_size(v, TOPICS).alias("n_topics"))


def topics_explode(lines: DataFrame) -> DataFrame:
    """One row per element of group.group_topics: rsvp_id, pos (from 0), urlkey, topic_name."""
    v = F.col("v")
    topics = F.when(J.kind(J.member(v, TOPICS)) == "array",
                    F.try_variant_get(v, TOPICS, "array<variant>"))
    return (reply_objects(lines)
            .select("rsvp_id", F.posexplode(topics).alias("pos", "t"))
            .select("rsvp_id", F.col("pos").cast("int").alias("pos"),
                    J.as_string(F.col("t"), "$.urlkey").alias("urlkey"),
                    J.as_string(F.col("t"), "$.topic_name").alias("topic_name")))


EXPORT_MEMBERS = ("rsvp_id", "response", "guests", "member")


def _member_json(v: Column, raw: Column, name: str) -> Column:
    """Compact JSON text of one top-level member, its kind unchanged; ``null`` when missing.

    Strings are re-escaped from the VARIANT (quote, backslash and control
    characters only).  Numbers, objects and arrays come from the raw-text
    field of ``from_json``, which keeps number spelling and member order.
    """
    m = J.member(v, f"$.{name}")
    k = J.kind(m)
    return (F.when(k.isNull() | (k == "null"), F.lit("null"))
            .when(k == "string", F.to_json(m))
            .otherwise(raw[name]))


def export_replies(lines: DataFrame, members=EXPORT_MEMBERS) -> DataFrame:
    """rsvp_id and ``json``: an object with the chosen members in order, missing ones as null."""
    raw_schema = "struct<" + ",".join(f"`{m}`:string" for m in members) + ">"
    objs = reply_objects(lines).withColumn(
        "raw", F.from_json("line", raw_schema, {"allowSingleQuotes": "false", "mode": "PERMISSIVE"}))
    v, raw = F.col("v"), F.col("raw")
    parts = []
    for i, m in enumerate(members):
        parts += [F.lit(("{" if i == 0 else ",") + f'"{m}":'), _member_json(v, raw, m)]
    return objs.select("rsvp_id", F.concat(*parts, F.lit("}")).alias("json"))


def response_counts_by_city(lines: DataFrame) -> DataFrame:
    """Distinct replies (rsvp_id) per (city, response), counted in two shuffles keyed on the id first."""
    v = F.col("v")
    return (reply_objects(lines).where(F.col("rsvp_id").isNotNull())
            .select(J.as_string(v, "$.group.group_city").alias("city"),
                    J.as_string(v, "$.response").alias("response"), "rsvp_id")
            .groupBy("city", "response").agg(F.count_distinct("rsvp_id").alias("n")))


def replies_per_event(lines: DataFrame) -> DataFrame:
    """Distinct replies (rsvp_id) per event, and how many of them answered yes or no.

    The event is ``event.event_id`` when it is a string, else null (its own
    row).  A reply delivered twice counts once: replies are grouped first, then
    events, so an event with many replies is spread over the tasks.
    """
    v = F.col("v")
    replies = (reply_objects(lines).where(F.col("rsvp_id").isNotNull())
               .select(J.as_string(v, "$.event.event_id").alias("event_id"),
                       F.coalesce(J.as_string(v, "$.response"), F.lit("")).alias("response"), "rsvp_id"))
    once = replies.groupBy("event_id", "rsvp_id").agg(
        F.max(F.col("response") == "yes").alias("yes"), F.max(F.col("response") == "no").alias("no"))
    return once.groupBy("event_id").agg(F.count(F.lit(1)).alias("n_replies"), F.count_if("yes").alias("n_yes"),
                                        F.count_if("no").alias("n_no"))


def event_attendance(lines: DataFrame) -> DataFrame:
    """Per event: members whose latest reply says yes or no, and the people expected with their guests.

    A member's latest reply has the largest mtime, then rsvp_id; yes comes before no, and more guests
    before fewer.  Replies without integer ids and mtime, a string event id or a clear answer don't count.
    """
    v = F.col("v")
    replies = reply_objects(lines).select(
        J.as_string(v, "$.event.event_id").alias("event_id"), J.as_integer(v, "$.member.member_id").alias("member_id"),
        J.as_integer(v, "$.mtime").alias("mtime"), "rsvp_id", J.as_string(v, "$.response").alias("response"),
        F.coalesce(J.as_integer(v, "$.guests"), F.lit(0)).alias("guests"))
    counted = replies.where(F.col("response").isin("yes", "no")).dropna(subset=["event_id", "member_id", "mtime", "rsvp_id"])
    latest = counted.groupBy("event_id", "member_id").agg(
        F.max(F.struct("mtime", "rsvp_id", (F.col("response") == "yes").alias("yes"), "guests")).alias("reply"))
    return latest.groupBy("event_id").agg(
        F.count_if("reply.yes").alias("n_yes"), F.count_if(~F.col("reply.yes")).alias("n_no"),
        F.sum(F.when(F.col("reply.yes"), 1 + F.col("reply.guests")).otherwise(0)).alias("n_expected"))


def stream_view(lines: DataFrame) -> DataFrame:
    """Per-line fields for a streaming feed: received_at, is_valid, rsvp_id, response."""
    v = F.col("v")
    obj = F.col("kind") == "object"
    return with_parsed(lines).select(
        "received_at", v.isNotNull().alias("is_valid"),
        F.when(obj, J.as_integer(v, "$.rsvp_id")).alias("rsvp_id"),
        F.when(obj, J.as_string(v, "$.response")).alias("response"))


# --- jobs over a folder of tables ---

def _lines(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "feed_lines")


def json_parse_check_job(spark, folder):
    return parse_check(_lines(spark, folder))


def json_path_extract_job(spark, folder):
    return path_extract(_lines(spark, folder))


def json_array_element_job(spark, folder):
    return array_element(_lines(spark, folder))


def json_typed_fields_job(spark, folder):
    return typed_fields(_lines(spark, folder))


def json_sizes_job(spark, folder):
    return sizes(_lines(spark, folder))


def json_topics_explode_job(spark, folder):
    return topics_explode(_lines(spark, folder))


def json_export_replies_job(spark, folder):
    return export_replies(_lines(spark, folder))


def feed_response_counts_by_city_job(spark, folder):
    return response_counts_by_city(_lines(spark, folder))


def feed_replies_per_event_job(spark, folder):
    return replies_per_event(_lines(spark, folder))


def event_attendance_job(spark, folder):
    return event_attendance(_lines(spark, folder))


# Reference SQL (DuckDB).
_VALID = "json_valid(line)"
_OBJ = f"{_VALID} AND json_type(line) = 'OBJECT'"
_INT = ("CASE WHEN json_type(line, '{p}') IN ('BIGINT', 'UBIGINT') "
        "THEN TRY_CAST(json_extract(line, '{p}') AS {t}) END")
_STR = "CASE WHEN json_type(line, '{p}') = 'VARCHAR' THEN json_extract_string(line, '{p}') END"
_RSVP = _INT.format(p="$.rsvp_id", t="BIGINT")
JSON_PARSE_CHECK_SQL = f"""SELECT received_at, line, coalesce({_VALID}, false) AS is_valid,
  CASE WHEN {_VALID} THEN CASE json_type(line) WHEN 'OBJECT' THEN 'object' WHEN 'ARRAY' THEN 'array'
    WHEN 'VARCHAR' THEN 'string' WHEN 'BOOLEAN' THEN 'boolean' WHEN 'NULL' THEN 'null' ELSE 'number' END END AS kind
  FROM feed_lines"""
JSON_PATH_EXTRACT_SQL = f"""SELECT {_RSVP} AS rsvp_id, {_INT.format(p='$.member.member_id', t='BIGINT')} AS member_id,
  {_STR.format(p='$.event.event_id')} AS event_id, {_STR.format(p='$.group.group_city')} AS group_city
  FROM feed_lines WHERE {_OBJ}"""
JSON_ARRAY_ELEMENT_SQL = f"""SELECT {_RSVP} AS rsvp_id,
  CASE WHEN json_type(line, '$.group.group_topics') = 'ARRAY' THEN
    {_STR.format(p='$.group.group_topics[0].urlkey')} END AS first_topic FROM feed_lines WHERE {_OBJ}"""
JSON_TYPED_FIELDS_SQL = f"""SELECT {_RSVP} AS rsvp_id, {_INT.format(p='$.guests', t='INTEGER')} AS guests,
  CASE WHEN json_type(line, '$.group.group_lat') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
    THEN CAST(json_extract(line, '$.group.group_lat') AS DOUBLE) END AS group_lat FROM feed_lines WHERE {_OBJ}"""
JSON_SIZES_SQL = f"""SELECT {_RSVP} AS rsvp_id, CAST(len(json_keys(line)) AS INTEGER) AS n_members,
  CASE WHEN json_type(line, '$.group.group_topics') = 'ARRAY'
    THEN CAST(json_array_length(line, '$.group.group_topics') AS INTEGER) END AS n_topics
  FROM feed_lines WHERE {_OBJ}"""
JSON_TOPICS_EXPLODE_SQL = f"""SELECT rsvp_id, CAST(pos - 1 AS INTEGER) AS pos,
  CASE WHEN json_type(t, '$.urlkey') = 'VARCHAR' THEN json_extract_string(t, '$.urlkey') END AS urlkey,
  CASE WHEN json_type(t, '$.topic_name') = 'VARCHAR' THEN json_extract_string(t, '$.topic_name') END AS topic_name
  FROM (SELECT {_RSVP} AS rsvp_id,
          unnest(json_extract(line, '$.group.group_topics[*]')) AS t,
          unnest(generate_series(1, CAST(json_array_length(line, '$.group.group_topics') AS BIGINT))) AS pos
        FROM feed_lines WHERE {_OBJ} AND json_type(line, '$.group.group_topics') = 'ARRAY')"""
JSON_EXPORT_REPLIES_SQL = f"""SELECT {_RSVP} AS rsvp_id,
  CAST(json_object('rsvp_id', json_extract(line, '$.rsvp_id'), 'response', json_extract(line, '$.response'),
                   'guests', json_extract(line, '$.guests'), 'member', json_extract(line, '$.member')) AS VARCHAR)
  AS json FROM feed_lines WHERE {_OBJ}"""
FEED_RESPONSE_COUNTS_BY_CITY_SQL = f"""SELECT city, response, count(DISTINCT rsvp_id) AS n FROM (
  SELECT {_STR.format(p='$.group.group_city')} AS city, {_STR.format(p='$.response')} AS response,
         {_RSVP} AS rsvp_id FROM feed_lines WHERE {_OBJ}) WHERE rsvp_id IS NOT NULL GROUP BY ALL"""
FEED_REPLIES_PER_EVENT_SQL = f"""SELECT event_id, count(DISTINCT rsvp_id) AS n_replies,
  count(DISTINCT CASE WHEN response = 'yes' THEN rsvp_id END) AS n_yes,
  count(DISTINCT CASE WHEN response = 'no' THEN rsvp_id END) AS n_no FROM (
  SELECT {_STR.format(p='$.event.event_id')} AS event_id, {_STR.format(p='$.response')} AS response,
         {_RSVP} AS rsvp_id FROM feed_lines WHERE {_OBJ}) WHERE rsvp_id IS NOT NULL GROUP BY ALL"""
EVENT_ATTENDANCE_SQL = f"""SELECT event_id, count(*) FILTER (WHERE yes) AS n_yes, count(*) FILTER (WHERE NOT yes) AS n_no,
  CAST(coalesce(sum(1 + guests) FILTER (WHERE yes), 0) AS BIGINT) AS n_expected FROM (
  SELECT *, row_number() OVER (PARTITION BY event_id, member_id ORDER BY mtime DESC, rsvp_id DESC, yes DESC, guests DESC) AS r
  FROM (SELECT {_STR.format(p='$.event.event_id')} AS event_id, {_INT.format(p='$.member.member_id', t='BIGINT')} AS member_id,
          {_INT.format(p='$.mtime', t='BIGINT')} AS mtime, {_RSVP} AS rsvp_id,
          {_STR.format(p='$.response')} = 'yes' AS yes, {_STR.format(p='$.response')} AS response,
          coalesce({_INT.format(p='$.guests', t='BIGINT')}, 0) AS guests FROM feed_lines WHERE {_OBJ})
  WHERE response IN ('yes', 'no') AND event_id IS NOT NULL AND member_id IS NOT NULL AND mtime IS NOT NULL AND rsvp_id IS NOT NULL)
  WHERE r = 1 GROUP BY event_id"""
