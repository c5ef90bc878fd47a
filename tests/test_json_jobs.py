from pyspark.sql import functions as F

from kestrel.functions import json as J
from kestrel.plans import feed
from kestrel.sources.tables import read_table
from tests.oracle import assert_matches_sql


def test_strict_validity_and_kinds(spark):
    rows = ['{"a":1}', ' {"a":1} ', '{"a":1} x', "{'a':1}", "", '{"a":', "[1,2]", '"s"', "7",
            "7.50", "2.0", "7e0", "null", "true", '{"a":NaN}', "{a:1}", "1,2", '{"a":1}]', "\t[1]\n"]
    df = spark.createDataFrame([(r,) for r in rows], "line string")
    got = [(r.ok, r.k) for r in df.select(J.parse_strict("line").alias("v"))
           .select(F.col("v").isNotNull().alias("ok"), J.kind(F.col("v")).alias("k")).collect()]
    assert got == [(True, "object"), (True, "object"), (False, None), (False, None), (False, None),
                   (False, None), (True, "array"), (True, "string"), (True, "integer"),
                   (True, "fraction"), (True, "fraction"), (True, "fraction"), (True, "null"),
                   (True, "boolean"), (False, None), (False, None), (False, None), (False, None),
                   (True, "array")]


def test_typed_reads_do_not_convert(spark):
    rows = [('{"guests":7}',), ('{"guests":"7"}',), ('{"guests":7.5}',), ('{"x":1}',)]
    df = spark.createDataFrame(rows, "line string")
    got = [r[0] for r in df.select(J.as_integer(J.parse_strict("line"), "$.guests", "int")).collect()]
    assert got == [7, None, None, None]


def test_export_keeps_kinds_and_order(spark):
    # made-up feed lines for the test
    rows = [(None, '{"rsvp_id":1,"guests":2.0,"member":{"z":1,"a":"é\\"q"},"response":"yes"}'),
            (None, '{"rsvp_id":2}')]
    df = spark.createDataFrame(rows, "received_at timestamp, line string")
    got = {r.rsvp_id: r.json for r in feed.export_replies(df).collect()}
    assert got[1] == '{"rsvp_id":1,"response":"yes","guests":2.0,"member":{"z":1,"a":"é\\"q"}}'
    assert got[2] == '{"rsvp_id":2,"response":null,"guests":null,"member":null}'


def test_feed_against_sql(spark, tables_dir):
    lines = read_table(spark, tables_dir, "feed_lines")
    for df, sql in [
        (feed.parse_check(lines), feed.JSON_PARSE_CHECK_SQL),
        (feed.path_extract(lines), feed.JSON_PATH_EXTRACT_SQL),
        (feed.array_element(lines), feed.JSON_ARRAY_ELEMENT_SQL),
        (feed.typed_fields(lines), feed.JSON_TYPED_FIELDS_SQL),
        (feed.sizes(lines), feed.JSON_SIZES_SQL),
        (feed.topics_explode(lines), feed.JSON_TOPICS_EXPLODE_SQL),
        (feed.export_replies(lines), feed.JSON_EXPORT_REPLIES_SQL),
        (feed.response_counts_by_city(lines), feed.FEED_RESPONSE_COUNTS_BY_CITY_SQL),
    ]:
        assert assert_matches_sql(df, sql, tables_dir) > 0


def test_strict_typed_reads_fail_on_wrong_kind(spark):
    import pytest
    ok = spark.createDataFrame([('{"guests":7}',), ('{"guests":null}',), ('{"x":1}',)], "line string")
    got = [r[0] for r in ok.select(J.as_integer(J.parse_strict("line"), "$.guests", "int", strict=True)).collect()]
    assert got == [7, None, None]
    for text in ('{"guests":"7"}', '{"guests":7.5}'):
        bad = spark.createDataFrame([(text,)], "line string")
        with pytest.raises(Exception, match="is not an integer"):
            bad.select(J.as_integer(J.parse_strict("line"), "$.guests", "int", strict=True)).collect()


def test_repeated_member_names(spark):
    df = spark.createDataFrame([('{"a":1,"a":2}',)], "line string")

    def first_a():
        # the setting is read when the query is analysed, so build it after changing the setting
        return df.select(J.as_integer(J.parse_strict("line"), "$.a").alias("a")).first().a

    old = spark.conf.get("spark.sql.variant.allowDuplicateKeys")
    try:
        spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
        assert first_a() == 2
        spark.conf.set("spark.sql.variant.allowDuplicateKeys", "false")
        assert first_a() is None
    finally:
        spark.conf.set("spark.sql.variant.allowDuplicateKeys", old)
