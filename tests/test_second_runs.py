"""Jobs run twice: on one position store they go on, on one output folder a second checkpoint is an error."""

import datetime as dt

import pytest

from kestrel.streaming import feed_streams, log_consumers as lc, socket_jobs
from kestrel.streaming.position_store import PositionStore

LOG = "topic string, partition int, offset bigint, key string, value string, ts timestamp"
LINES = "arrived_at timestamp, line string"
T = dt.datetime(2026, 3, 2)


def _add(spark, rows, schema, folder, name):
    spark.createDataFrame(rows, schema).coalesce(1).write.parquet(f"{folder}/{name}")


def _stream(spark, folder, schema):
    return (spark.readStream.schema(spark.createDataFrame([], schema).schema)
            .option("recursiveFileLookup", "true").parquet(folder))


def _messages(offsets, partition=0):
    return [("t", partition, o, None, f"v{o}", T) for o in offsets]


def test_counter_with_a_new_checkpoint_adds_nothing_twice(spark, tmp_path):
    src, store = str(tmp_path / "log"), PositionStore(spark, str(tmp_path / "store"))
    _add(spark, _messages(range(5)), LOG, src, "a")
    lc.run_message_counter(_stream(spark, src, LOG), store, "m", str(tmp_path / "w1"))
    lc.run_message_counter(_stream(spark, src, LOG), store, "m", str(tmp_path / "w2"))
    assert lc.topic_totals(store, "m").first().n_messages == 5
    _add(spark, _messages([5, 6]), LOG, src, "b")
    lc.run_message_counter(_stream(spark, src, LOG), store, "m", str(tmp_path / "w3"))
    assert lc.topic_totals(store, "m").first().n_messages == 7


def test_resume_from_own_count(spark, tmp_path):
    src, store = str(tmp_path / "log"), PositionStore(spark, str(tmp_path / "store"))
    # offsets of partition 1 begin at 3, so its count never agrees with its last offset
    _add(spark, _messages(range(5)) + _messages([3, 4], 1), LOG, src, "a")
    lc.run_resume_from_count(_stream(spark, src, LOG), store, "w", str(tmp_path / "w1"))
    _add(spark, _messages([5, 6]) + _messages([5], 1), LOG, src, "b")
    lc.run_resume_from_count(_stream(spark, src, LOG), store, "w", str(tmp_path / "w2"))
    second = lc.consumed(spark, str(tmp_path / "w2" / "out")).collect()
    assert sorted((r.partition, r.offset) for r in second) == [(0, 5), (0, 6)]
    assert {(r.partition, r.n_read) for r in store.positions("w").collect()} == {(0, 7), (1, 2)}


def test_refused_partitions_are_reported(spark, tmp_path, capfd):
    saves = spark.createDataFrame([("w", "t", 0, 41, 99, T)], "consumer string, topic string, partition int, "
                                  "last_offset bigint, n_read bigint, saved_at timestamp")
    _add(spark, _messages(range(3)), LOG, str(tmp_path / "log"), "a")
    lc.run_resume_from_count(_stream(spark, str(tmp_path / "log"), LOG),
                             PositionStore(spark, str(tmp_path / "store"), seed=saves), "w", str(tmp_path / "w"))
    shown = capfd.readouterr().out
    assert "refused" in shown and "|41" in shown and "|99" in shown


def test_output_folder_belongs_to_one_checkpoint(spark, tmp_path):
    src, out = str(tmp_path / "src"), str(tmp_path / "out")
    _add(spark, [(T, "x")], LINES, src, "1")
    socket_jobs.run_window_word_counts(_stream(spark, src, LINES), out, str(tmp_path / "cp1"))
    with pytest.raises(ValueError, match="choose a new output folder"):
        socket_jobs.run_window_word_counts(_stream(spark, src, LINES), out, str(tmp_path / "cp2"))


def test_shipping_with_a_new_checkpoint_is_an_error(spark, tmp_path):
    _add(spark, [(T, "x")], LINES, str(tmp_path / "src"), "1")
    lines = _stream(spark, str(tmp_path / "src"), LINES).withColumnRenamed("arrived_at", "received_at")
    out, topic = str(tmp_path / "out"), str(tmp_path / "topic")
    feed_streams.run_ship(lines, out, "events", topic, str(tmp_path / "cp1"))
    with pytest.raises(ValueError, match="checkpoint"):
        feed_streams.run_ship(lines, out, "events", topic, str(tmp_path / "cp2"))
    assert feed_streams.read_shipped(spark, out).count() == 1


def test_batch_counts_have_no_running_total(spark, tmp_path):
    src = str(tmp_path / "src")
    for name, line in (("1", "a a b"), ("2", "a"), ("3", "b b")):
        _add(spark, [(T, line)], LINES, src, name)
    lines = (spark.readStream.schema(spark.createDataFrame([], LINES).schema).option("recursiveFileLookup", "true")
             .option("maxFilesPerTrigger", "1").parquet(src))
    socket_jobs.run_batch_word_counts(lines, str(tmp_path / "out"), str(tmp_path / "cp"))
    got = spark.read.parquet(str(tmp_path / "out")).collect()
    assert len({r.batch_id for r in got}) == 3
    assert sorted((r.word, r.n) for r in got) == [("a", 1), ("a", 2), ("b", 1), ("b", 2)]
