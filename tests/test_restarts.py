"""Streams stopped and restarted on the same checkpoint, with input added between runs."""

import datetime as dt

from pyspark.sql import functions as F

from kestrel.streaming import posts, socket_jobs
from kestrel.streaming.windows import current_counts

LINES = "arrived_at timestamp, line string"


def _add(spark, rows, schema, folder, name):
    spark.createDataFrame(rows, schema).coalesce(1).write.parquet(f"{folder}/{name}")


def _stream(spark, folder, schema):
    return (spark.readStream.schema(spark.createDataFrame([], schema).schema)
            .option("recursiveFileLookup", "true").parquet(folder))


def test_window_counts_resume_without_recounting(spark, tmp_path):
    src, out, cp = str(tmp_path / "src"), str(tmp_path / "out"), str(tmp_path / "cp")
    t = dt.datetime(2026, 3, 2, 0, 0, 10)
    _add(spark, [(t, "a b"), (t, "a")], LINES, src, "1")
    socket_jobs.run_window_word_counts(_stream(spark, src, LINES), out, cp, show_rows=0)
    # a late line for the same windows, and a new one
    _add(spark, [(t + dt.timedelta(seconds=1), "a"), (t - dt.timedelta(seconds=30), "c")], LINES, src, "2")
    socket_jobs.run_window_word_counts(_stream(spark, src, LINES), out, cp, show_rows=0)
    socket_jobs.run_window_word_counts(_stream(spark, src, LINES), out, cp, show_rows=0)  # nothing new
    got = {(r.window_start.second, r.word): r.n for r in current_counts(spark, out, ["window_start", "word"])
           .collect() if r.window_start.minute == 0}
    assert got[(10, "a")] == 3 and got[(8, "a")] == 3 and got[(6, "a")] == 2
    assert got[(10, "b")] == 1
    assert sum(1 for k in got if k[1] == "c") == 0     # c is in minute 23 of the previous hour


def test_pair_archive_each_line_once(spark, tmp_path):
    src, arch, cp = str(tmp_path / "src"), str(tmp_path / "arch"), str(tmp_path / "cp")
    t = dt.datetime(2026, 3, 2)
    _add(spark, [(t, "a,b"), (t, "a,b")], LINES, src, "1")
    socket_jobs.run_pair_archive(_stream(spark, src, LINES), arch, cp)
    _add(spark, [(t, "c,")], LINES, src, "2")
    socket_jobs.run_pair_archive(_stream(spark, src, LINES), arch, cp)
    socket_jobs.run_pair_archive(_stream(spark, src, LINES), arch, cp)
    got = socket_jobs.audit_pair_archive(spark, arch).first()
    assert (got.n_pairs, got.n_no_second) == (3, 1)


POSTS = ("post_id bigint, created_at timestamp, received_at timestamp, text string, lang string, "
         "user struct<id:bigint,screen_name:string,lang:string,location:string>, "
         "place struct<name:string,country_code:string>, quoted_status struct<id:bigint,text:string>")


def _post(pid, text, lang="es"):
    t = dt.datetime(2026, 3, 2, 10)
    # made-up posts for the test
    return (pid, t, t, text, lang, (1, "u", "es", None), None, None)


def test_dedup_and_text_log_across_restarts(spark, tmp_path):
    src = str(tmp_path / "src")
    _add(spark, [_post(1, "hola #a"), _post(1, "hola #a"), _post(2, "sin marca")], POSTS, src, "1")
    posts.run_parquet_sink(posts.distinct_posts(_stream(spark, src, POSTS)), str(tmp_path / "d"),
                           str(tmp_path / "dcp"))
    lines = posts.text_log_lines(posts.spanish_tagged(_stream(spark, src, POSTS)))
    posts.run_text_sink(lines, str(tmp_path / "log"), str(tmp_path / "lcp"))
    # the first post delivered again later, and a new one
    _add(spark, [_post(1, "hola #a"), _post(3, "otra #b\nlinea")], POSTS, src, "2")
    posts.run_parquet_sink(posts.distinct_posts(_stream(spark, src, POSTS)), str(tmp_path / "d"),
                           str(tmp_path / "dcp"))
    lines = posts.text_log_lines(posts.spanish_tagged(_stream(spark, src, POSTS)))
    posts.run_text_sink(lines, str(tmp_path / "log"), str(tmp_path / "lcp"))
    deduped = spark.read.parquet(str(tmp_path / "d"))
    assert sorted(r.post_id for r in deduped.collect()) == [1, 2, 3]
    logged = spark.read.option("lineSep", "\n").text(str(tmp_path / "log"))
    # three kept rows (post 1 twice in the first file, once later), one holding a line feed
    assert logged.count() == 5
    assert logged.where(F.col("value").startswith("null, es, null, es, null, hola #a")).count() == 3
    assert posts.audit_line_archive(spark, str(tmp_path / "log")).first().n_lines == 5


def test_bounded_dedupe_drops_close_copies(spark, tmp_path):
    from kestrel.streaming import log_consumers as lc
    src = str(tmp_path / "src")
    t = dt.datetime(2026, 3, 2)
    log = "topic string, partition int, offset bigint, key string, value string, ts timestamp"
    _add(spark, [("t", 0, 0, None, "a", t), ("t", 0, 0, None, "a", t), ("t", 0, 1, None, "b", t)], log, src, "1")
    out = str(tmp_path / "out")
    lc.run_consume(_stream(spark, src, log), out, str(tmp_path / "cp"), dedupe_within="1 hour")
    assert spark.read.parquet(out).count() == 2


def test_compacted_update_table_reads_the_same(spark, tmp_path):
    from kestrel.streaming.batch_tables import compact_updates, largest_per_key, read_updates, write_batch
    path = str(tmp_path / "updates")
    schema = "k string, n bigint"
    for batch_id, rows in enumerate([[("a", 1), ("b", 1)], [("a", 2)], [("c", 1)], [("b", 5)]]):
        write_batch(spark.createDataFrame(rows, schema), path, batch_id)
    assert compact_updates(spark, path, ["k"]) == 2        # the newest batch (3) is left out
    write_batch(spark.createDataFrame([("a", 7)], schema), path, 4)
    write_batch(spark.createDataFrame([("a", 7)], schema), path, 4)    # a retried batch
    assert spark.read.parquet(path).where("batch_id = 4").count() == 1
    everything = largest_per_key(spark.read.parquet(path).drop("batch_id"), ["k"])
    got = read_updates(spark, path, ["k"])
    assert sorted(got.collect()) == sorted(everything.collect()) == [("a", 7), ("b", 5), ("c", 1)]
    assert compact_updates(spark, path, ["k"]) == 3
    assert compact_updates(spark, path, ["k"]) is None
    assert sorted(read_updates(spark, path, ["k"]).collect()) == [("a", 7), ("b", 5), ("c", 1)]


def test_late_tolerance_bounds_windows(spark, tmp_path):
    from kestrel.streaming import socket_jobs
    src, out, cp = str(tmp_path / "src"), str(tmp_path / "out"), str(tmp_path / "cp")
    t = dt.datetime(2026, 3, 2, 12, 0, 0)
    _add(spark, [(t, "a")], LINES, src, "1")
    counts = socket_jobs.window_word_counts(_stream(spark, src, LINES), "5 seconds", None, late_tolerance="10 seconds")
    from kestrel.streaming.windows import run_updates
    run_updates(counts, out, cp)
    # an hour later, then a line far behind the watermark and one within it
    _add(spark, [(t + dt.timedelta(hours=1), "b")], LINES, src, "2")
    run_updates(socket_jobs.window_word_counts(_stream(spark, src, LINES), "5 seconds", None,
                                               late_tolerance="10 seconds"), out, cp)
    _add(spark, [(t, "late"), (t + dt.timedelta(hours=1, seconds=-5), "ok")], LINES, src, "3")
    run_updates(socket_jobs.window_word_counts(_stream(spark, src, LINES), "5 seconds", None,
                                               late_tolerance="10 seconds"), out, cp)
    words = {r.word for r in current_counts(spark, out, ["window_start", "word"]).collect()}
    assert words == {"a", "b", "ok"}          # "late" is older than the watermark and dropped


def test_interrupted_batch_is_written_once(spark, tmp_path):
    from kestrel.streaming.batch_tables import read_batch_table, write_batch, write_once
    path, lines = str(tmp_path / "out"), str(tmp_path / "lines")
    batch = spark.createDataFrame([(1,), (2,), (3,)], "n int").repartition(3, "n")
    for _ in range(2):
        write_batch(batch, path, 0)
        write_once(batch.selectExpr("string(n) AS line"), f"{lines}/batch_id=0", "text")
        assert sorted(r.n for r in read_batch_table(spark, path).collect()) == [1, 2, 3]
        assert sorted(r.value for r in spark.read.text(lines).collect()) == ["1", "2", "3"]
        # as if Spark had ended after moving the part files, before marking the batch as complete
        (tmp_path / "out" / "batch_id=0" / "_SUCCESS").unlink()
        (tmp_path / "lines" / "batch_id=0" / "_SUCCESS").unlink()
