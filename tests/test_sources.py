import json
import time

from kestrel.sources import live
from kestrel.sources.http_feed import http_lines


def test_kafka_assign_options():
    opts = live.assign_options("b:9092", {("orders", 1): 1000, ("orders", 0): 1000})
    assert json.loads(opts["assign"]) == {"orders": [0, 1]}
    assert json.loads(opts["startingOffsets"]) == {"orders": {"0": 1000, "1": 1000}}
    sub = live.subscribe_options("b:9092", ["a", "b"])
    assert sub["subscribe"] == "a,b" and sub["startingOffsets"] == "earliest"
    assert "failOnDataLoss" not in opts and "failOnDataLoss" not in sub


def test_kafka_starts_after_saved_positions(spark, tmp_path):
    from kestrel.streaming.position_store import PositionStore
    store = PositionStore(spark, str(tmp_path)).ensure()
    batch = spark.createDataFrame([("orders", 1, 41)], "topic string, partition int, offset bigint")
    store.save(batch, "c", 0, str(tmp_path / "positions"), store.positions("c"))
    starts = live.starts_after(store.positions("c"), {"orders": 3})
    assert json.loads(live.assign_options("b:9092", starts)["startingOffsets"]) == {"orders": {"0": -2, "1": 42, "2": -2}}


def test_http_lines_from_file_url(spark, tmp_path):
    # made-up feed lines for the test
    lines = ['{"rsvp_id": 1}', "", "{broken", '{"rsvp_id": 2}']
    p = tmp_path / "feed.txt"
    p.write_text("\n".join(lines) + "\n")
    stream = http_lines(spark, p.as_uri(), max_reconnects=0, backoff_seconds=0.1)
    q = (stream.writeStream.format("memory").queryName("http_feed_test")
         .trigger(processingTime="200 milliseconds").start())
    deadline = time.time() + 60
    while time.time() < deadline:
        if spark.sql("SELECT count(*) FROM http_feed_test").first()[0] >= len(lines):
            break
        time.sleep(0.5)
    q.stop()
    got = [r.line for r in spark.sql("SELECT line FROM http_feed_test").collect()]
    assert sorted(got) == sorted(lines)


def test_numbered_lines_across_many_splits(spark, tmp_path):
    from kestrel.sources.text_files import numbered_lines
    a = tmp_path / "texts" / "a.txt"
    a.parent.mkdir()
    a.write_text("".join(f"line {i} of a\r\n" for i in range(1, 20001)))
    (tmp_path / "texts" / "b.txt").write_text("first\n\nthird")
    (tmp_path / "texts" / "c.txt").write_text("")
    old = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "16k")
    try:
        df = numbered_lines(spark, str(tmp_path / "texts"))
        rows = df.collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", old)
    got_a = {r.line_no: r.value for r in rows if r.file_path.endswith("a.txt")}
    assert len(got_a) == 20000
    assert all(got_a[i] == f"line {i} of a" for i in range(1, 20001))
    got_b = sorted((r.line_no, r.value) for r in rows if r.file_path.endswith("b.txt"))
    assert got_b == [(1, "first"), (2, ""), (3, "third")]


def test_follow_text_log_and_ship(spark, tmp_path):
    from kestrel.sources.live import follow_text_log
    from kestrel.streaming import feed_streams as fs
    logs = tmp_path / "logs"
    logs.mkdir()
    # made-up log events for the test
    (logs / "a.log").write_text('{"event": 1}\n{broken\n\n')
    out, topic = str(tmp_path / "events"), str(tmp_path / "topic")
    fs.run_ship(follow_text_log(spark, str(logs)), out, "events", topic, str(tmp_path / "cp"), show_rows=0)
    (logs / "b.log").write_text('"just a string"\n')
    fs.run_ship(follow_text_log(spark, str(logs)), out, "events", topic, str(tmp_path / "cp"), show_rows=0)
    got = sorted((r.line, r.is_valid) for r in fs.read_shipped(spark, out).collect())
    assert got == [("", False), ('"just a string"', True), ('{"event": 1}', True), ("{broken", False)]
    assert spark.read.parquet(topic).count() == 4


def test_line_archive_reader(spark, tmp_path):
    from kestrel.sources.text_files import read_line_archive
    d = tmp_path / "arch"
    d.mkdir()
    (d / "part-0.txt").write_text("(a,b)\r\n(c,d)\n")
    assert [r.value for r in read_line_archive(spark, str(d)).collect()] == ["(a,b)", "(c,d)"]


def test_stream_table_follows_a_table_folder(spark, tmp_path):
    from kestrel.sources.tables import stream_table
    from kestrel.streaming.runner import run
    folder = str(tmp_path)
    spark.range(10).selectExpr("id", "cast(id as string) as s").repartition(3).write.parquet(f"{folder}/t.parquet")
    out = str(tmp_path / "out")
    run(stream_table(spark, folder, "t", max_files_per_trigger=1).writeStream.format("parquet")
        .option("path", out), str(tmp_path / "cp"))
    assert sorted(r.id for r in spark.read.parquet(out).collect()) == list(range(10))


def test_json_values_with_nested_schema(spark, small_tables_dir):
    from pyspark.sql import functions as F

    from kestrel.sources.live import json_values
    from kestrel.sources.tables import read_table
    posts = read_table(spark, small_tables_dir, "social_posts")
    micros = {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"}
    as_json = posts.select(F.to_json(F.struct(*posts.columns), micros).alias("value"))
    back = json_values(as_json, posts.schema, options=micros)
    assert back.exceptAll(posts).count() == 0 and posts.exceptAll(back).count() == 0


def test_socket_stream_shape_without_connecting(spark):
    # building the stream does not connect; nothing listens on the port and no query is started
    from kestrel.sources.live import socket_lines
    from kestrel.streaming import socket_jobs
    lines = socket_lines(spark, "localhost", 1)
    assert lines.isStreaming and lines.schema.simpleString() == "struct<arrived_at:timestamp,line:string>"
    counts = socket_jobs.window_word_counts(lines)
    assert counts.isStreaming
    assert counts.columns == ["window_start", "window_end", "word", "n"]
    assert socket_jobs.first_two_fields(lines).columns == ["arrived_at", "first", "second"]


def test_numbered_lines_with_a_compressed_file(spark, tmp_path):
    import gzip

    from kestrel.sources.text_files import numbered_lines
    d = tmp_path / "mixed"
    d.mkdir()
    with gzip.open(d / "z.txt.gz", "wt") as f:
        f.write("".join(f"z{i}\n" for i in range(1, 3001)))
    (d / "p.txt").write_text("".join(f"p{i}\n" for i in range(1, 3001)))
    old = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4k")
    try:
        rows = numbered_lines(spark, str(d), str(tmp_path / "work")).collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", old)
    for prefix in ("z", "p"):
        got = {r.line_no: r.value for r in rows if r.value.startswith(prefix)}
        assert got == {i: f"{prefix}{i}" for i in range(1, 3001)}
