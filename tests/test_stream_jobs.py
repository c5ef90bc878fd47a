"""Streaming jobs drained over the tables equal their batch definitions."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from kestrel.streaming import posts, socket_jobs
from kestrel.sources.tables import read_table
from tests.oracle import assert_matches_sql


def test_socket_windows(spark, tables_dir):
    got = socket_jobs.socket_window_word_count_job(spark, tables_dir)
    assert assert_matches_sql(got, socket_jobs.SOCKET_WINDOW_WORD_COUNT_SQL, tables_dir) > 0
    got = socket_jobs.tumbling_word_count_job(spark, tables_dir)
    assert assert_matches_sql(got, socket_jobs.TUMBLING_WORD_COUNT_SQL, tables_dir) > 0


def test_window_edges(spark):
    t0 = dt.datetime(1970, 1, 1, 0, 0, 10)
    rows = [(t0, "w"), (t0 + dt.timedelta(seconds=1), "v")]
    df = spark.createDataFrame(rows, "arrived_at timestamp, line string")
    got = {(r.word, r.window_start.second) for r in socket_jobs.window_word_counts(df).collect()}
    assert got == {("w", 6), ("w", 8), ("w", 10), ("v", 8), ("v", 10)}


def test_pair_fields(spark):
    rows = [(None, "a,b,c"), (None, "a"), (None, "a,"), (None, "a,,c"), (None, ",b"), (None, "")]
    df = spark.createDataFrame(rows, "arrived_at timestamp, line string")
    got = [(r.first, r.second) for r in socket_jobs.first_two_fields(df).collect()]
    assert got == [("a", "b"), ("a", None), ("a", None), ("a", ""), ("", "b"), ("", None)]


def test_pair_archive(spark, tables_dir):
    got = socket_jobs.socket_pair_archive_job(spark, tables_dir)
    assert assert_matches_sql(got, socket_jobs.SOCKET_PAIR_ARCHIVE_SQL, tables_dir) > 0


def test_batch_word_count_sums_to_all_words(spark, tables_dir):
    got = socket_jobs.batch_word_count_job(spark, tables_dir)
    total = got.agg(F.sum("n")).first()[0]
    lines = read_table(spark, tables_dir, "socket_lines")
    exp = lines.select(F.explode(F.filter(F.split("line", " "), lambda w: w != ""))).count()
    assert total == exp


def test_post_streams(spark, tables_dir):
    for job, sql in [
        (posts.post_filter_console_job, posts.POST_FILTER_CONSOLE_SQL),
        (posts.post_filter_text_log_job, posts.POST_FILTER_TEXT_LOG_SQL),
        (posts.post_filter_line_archive_job, posts.POST_FILTER_LINE_ARCHIVE_SQL),
        (posts.post_filter_record_archive_job, posts.POST_FILTER_RECORD_ARCHIVE_SQL),
        (posts.post_archive_run_job, posts.POST_ARCHIVE_RUN_SQL),
        (posts.post_dedup_job, posts.POST_DEDUP_SQL),
        (posts.posts_per_lang_running_job, posts.POSTS_PER_LANG_RUNNING_SQL),
        (posts.hashtag_window_counts_job, posts.HASHTAG_WINDOW_COUNTS_SQL),
        (posts.post_word_frequency_by_lang_job, posts.POST_WORD_FREQUENCY_BY_LANG_SQL),
    ]:
        assert assert_matches_sql(job(spark, tables_dir), sql, tables_dir) > 0, job.__name__


def test_approx_users(spark, tables_dir):
    from tests.oracle import duck
    exact = dict(duck(tables_dir).execute(posts.APPROX_DISTINCT_USERS_PER_LANG_SQL).fetchall())
    got = {r.lang: r.n_users for r in posts.approx_distinct_users_per_lang_job(spark, tables_dir).collect()}
    assert got.keys() == exact.keys()
    for k, v in exact.items():
        if v < 100:
            assert got[k] == v
        assert got[k] == pytest.approx(v, rel=0.05)


def test_feed_streams(spark, tables_dir):
    from kestrel.streaming import feed_streams as fs
    assert assert_matches_sql(fs.feed_json_stream_job(spark, tables_dir), fs.FEED_JSON_STREAM_SQL, tables_dir) > 0
    assert assert_matches_sql(fs.json_log_ship_job(spark, tables_dir), fs.JSON_LOG_SHIP_SQL, tables_dir) > 0


def test_ship_writes_each_output_once_on_replay(spark, tmp_path):
    from kestrel.streaming import feed_streams as fs
    rows = [(dt.datetime(2026, 3, 2), '{"a":1}'), (dt.datetime(2026, 3, 2), '{"a":1}'),
            (dt.datetime(2026, 3, 2), "{broken")]
    batch = fs.events(spark.createDataFrame(rows, "received_at timestamp, line string"))
    sink = fs.ship_sink(str(tmp_path / "out"), "events", str(tmp_path / "topic"), show_rows=0)
    sink(batch, 0)
    sink(batch, 0)      # the same batch replayed after a restart
    assert fs.read_shipped(spark, str(tmp_path / "out")).count() == 3
    topic = spark.read.parquet(str(tmp_path / "topic"))
    assert topic.count() == 3 and topic.where("value LIKE '%is_valid%'").count() == 3
    assert topic.select("key").distinct().count() == 3


def test_delivery_delay_against_brute_force(spark, tables_dir):
    import numpy as np
    posts_df = read_table(spark, tables_dir, "social_posts").dropDuplicates(["post_id"])
    pdf = posts_df.select("lang", "created_at", "received_at").toPandas()
    pdf["d"] = (pdf.received_at - pdf.created_at).dt.total_seconds()
    got = {r.lang: r for r in posts.delivery_delay(read_table(spark, tables_dir, "social_posts")).collect()}
    for lang, g in pdf.groupby(pdf.lang.fillna("<null>")):
        r = got[None if lang == "<null>" else lang]
        d = np.sort(g.d.to_numpy())
        assert r.n_posts == len(d) and r.max_delay_s == pytest.approx(d[-1])
        for q, v in ((0.5, r.p50_delay_s), (0.95, r.p95_delay_s)):
            rank = np.searchsorted(d, v, side="right") / len(d)
            assert abs(rank - q) <= 0.01 + 1.0 / len(d)


def test_log_line_fields_are_a_parameter(spark):
    t = dt.datetime(2026, 3, 2)
    # made-up posts for the test
    rows = [(1, t, t, "hola, #a", "es", (1, "u", "es", "Sevilla"), None, (9, "x"))]
    schema = ("post_id bigint, created_at timestamp, received_at timestamp, text string, lang string, "
              "user struct<id:bigint,screen_name:string,lang:string,location:string>, "
              "place struct<name:string,country_code:string>, quoted_status struct<id:bigint,text:string>")
    df = spark.createDataFrame(rows, schema)
    assert posts.text_log_lines(df).first().line == "9, es, null, es, Sevilla, hola, #a"
    assert posts.text_log_lines(df, fields=("lang", "text"), sep="|").first().line == "es|hola, #a"
    assert posts.tuple_lines(df).first().line == "(9,es,null,es,Sevilla,hola, #a)"


def test_jobs_show_their_batches(spark, small_tables_dir, capfd):
    from kestrel.streaming import feed_streams, log_consumers
    for job, column in ((socket_jobs.socket_window_word_count_job, "window_start"), (log_consumers.log_consume_job, "offset"),
                        (feed_streams.feed_json_stream_job, "is_valid"), (feed_streams.json_log_ship_job, "is_valid")):
        job(spark, small_tables_dir)
        shown = capfd.readouterr().out
        assert f"|{column}" in shown and "only showing top 20 rows" in shown, job.__name__
