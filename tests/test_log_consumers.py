import datetime as dt


from kestrel.streaming import log_consumers as lc
from kestrel.streaming.position_store import PositionStore
from tests.oracle import assert_matches_sql


def test_against_sql(spark, tables_dir):
    for job, sql in [
        (lc.log_consume_job, lc.LOG_CONSUME_SQL),
        (lc.log_replay_from_offsets_job, lc.LOG_REPLAY_FROM_OFFSETS_SQL),
        (lc.log_resume_after_last_job, lc.LOG_RESUME_AFTER_LAST_SQL),
        (lc.log_resume_from_count_job, lc.LOG_RESUME_FROM_COUNT_SQL),
        (lc.message_counter_job, lc.MESSAGE_COUNTER_SQL),
        (lc.chat_sliding_word_count_job, lc.CHAT_SLIDING_WORD_COUNT_SQL),
    ]:
        assert assert_matches_sql(job(spark, tables_dir), sql, tables_dir) > 0, job.__name__


LOG = "topic string, partition int, offset bigint, key string, value string, ts timestamp"


def _write_log(spark, folder, name, offsets, dup=()):
    t = dt.datetime(2026, 3, 2)
    rows = [("t", 0, o, None, f"v{o}", t) for o in offsets] + [("t", 0, o, None, f"v{o}", t) for o in dup]
    spark.createDataFrame(rows, LOG).coalesce(1).write.parquet(f"{folder}/{name}")


def _stream(spark, folder):
    schema = spark.createDataFrame([], LOG).schema
    return spark.readStream.schema(schema).option("recursiveFileLookup", "true").parquet(folder)


def test_resume_after_last_restarts_without_gap(spark, tmp_path):
    src = str(tmp_path / "log")
    _write_log(spark, src, "a", range(0, 5))
    store = PositionStore(spark, str(tmp_path / "store"))
    work1 = str(tmp_path / "w1")
    lc.run_resume_after_last(_stream(spark, src), store, "c", work1)
    assert [r.last_offset for r in store.positions("c").collect()] == [4]
    # new messages, one redelivered; a new run resumes from the saved position
    _write_log(spark, src, "b", range(5, 8), dup=[3])
    work2 = str(tmp_path / "w2")
    lc.run_resume_after_last(_stream(spark, src), store, "c", work2)
    first = {r.offset for r in lc.consumed(spark, f"{work1}/out").collect()}
    second = {r.offset for r in lc.consumed(spark, f"{work2}/out").collect()}
    assert first == set(range(5)) and second == {5, 6, 7}
    assert [r.last_offset for r in store.positions("c").collect()] == [7]


def test_resume_same_checkpoint_adds_nothing_twice(spark, tmp_path):
    src = str(tmp_path / "log")
    _write_log(spark, src, "a", range(0, 3), dup=[1])
    store = PositionStore(spark, str(tmp_path / "store"))
    cp = str(tmp_path / "cp")
    lc.run_message_counter(_stream(spark, src), store, "m", cp)
    lc.run_message_counter(_stream(spark, src), store, "m", cp)   # restart: nothing new
    _write_log(spark, src, "b", [3, 4], dup=[2])
    lc.run_message_counter(_stream(spark, src), store, "m", cp)
    assert lc.topic_totals(store, "m").first().n_messages == 5


def test_retried_batch_counts_once(spark, tmp_path):
    store = PositionStore(spark, str(tmp_path / "store")).ensure()
    batch = spark.createDataFrame([("t", 0, 0), ("t", 0, 1), ("t", 0, 2)], "topic string, partition int, offset bigint")
    start = spark.createDataFrame([], "topic string, partition int, last_offset bigint, n_read bigint")
    for _ in range(2):    # the same batch delivered twice
        store.save(batch, "m", 0, str(tmp_path / "positions"), start)
    assert [(r.last_offset, r.n_read) for r in store.positions("m").collect()] == [(2, 3)]


def test_resume_from_count_refuses_disagreeing_partitions(spark, tmp_path):
    t = dt.datetime(2026, 3, 2)
    saves = spark.createDataFrame(
        [("w", "t", 0, 2, 3, t), ("w", "t", 1, 2, 5, t)],
        "consumer string, topic string, partition int, last_offset bigint, n_read bigint, saved_at timestamp")
    rows = [("t", p, o, None, "x", t) for p in (0, 1, 2) for o in range(5)]
    src = str(tmp_path / "log")
    spark.createDataFrame(rows, LOG).write.parquet(f"{src}/a")
    store = PositionStore(spark, str(tmp_path / "store"), seed=saves)
    work = str(tmp_path / "w")
    lc.run_resume_from_count(_stream(spark, src), store, "w", work)
    got = sorted((r.partition, r.offset) for r in lc.consumed(spark, f"{work}/out").collect())
    assert got == [(0, 3), (0, 4)] + [(2, o) for o in range(5)]
    assert {(r.partition, r.n_read) for r in store.positions("w").collect()} == {(0, 5), (1, 5), (2, 5)}


def test_resume_same_folder_restarts(spark, tmp_path):
    src = str(tmp_path / "log")
    _write_log(spark, src, "a", [3, 1, 0])
    store = PositionStore(spark, str(tmp_path / "store"))
    work = str(tmp_path / "w")
    lc.run_resume_after_last(_stream(spark, src), store, "c", work)
    # lower offsets arrive after higher ones: the saved position never moves back
    _write_log(spark, src, "b", [2], dup=[1])
    lc.run_resume_after_last(_stream(spark, src), store, "c", work)
    _write_log(spark, src, "c", [5, 4])
    lc.run_resume_after_last(_stream(spark, src), store, "c", work)
    assert sorted(r.offset for r in lc.consumed(spark, f"{work}/out").collect()) == [0, 1, 2, 3, 4, 5]
    assert [r.last_offset for r in store.positions("c").collect()] == [5]


def test_stop_between_output_and_save_loses_and_repeats_nothing(spark, tmp_path):
    import pytest
    src = str(tmp_path / "log")
    _write_log(spark, src, "a", range(0, 4), dup=[2])
    store = PositionStore(spark, str(tmp_path / "store"))
    work = str(tmp_path / "w")
    real_save = PositionStore.save
    crashes = []

    def crash_once(self, *args, **kwargs):
        if not crashes:
            crashes.append(1)
            raise RuntimeError("stopped after the output was written")
        return real_save(self, *args, **kwargs)

    PositionStore.save = crash_once
    try:
        with pytest.raises(Exception):
            lc.run_resume_after_last(_stream(spark, src), store, "c", work)
        assert store.positions("c").count() == 0                 # output written, nothing saved
        assert spark.read.parquet(f"{work}/out").count() == 4
        lc.run_resume_after_last(_stream(spark, src), store, "c", work)   # restart: the batch replays
    finally:
        PositionStore.save = real_save
    assert spark.read.parquet(f"{work}/out").count() == 4           # the replay left the folder as it was
    assert sorted(r.offset for r in lc.consumed(spark, f"{work}/out").collect()) == [0, 1, 2, 3]
    assert [r.last_offset for r in store.positions("c").collect()] == [3]


def test_position_snapshot_reads_the_same(spark, tmp_path):
    t = dt.datetime(2026, 3, 2)
    seed = spark.createDataFrame([("c", "t", 0, 1, None, t), ("c", "t", 1, 9, None, t), ("o", "t", 0, 5, None, t)],
                                 "consumer string, topic string, partition int, last_offset bigint, "
                                 "n_read bigint, saved_at timestamp")
    store = PositionStore(spark, str(tmp_path / "store"), seed=seed).ensure()
    batch = spark.createDataFrame([("t", 0, 4), ("t", 0, 3)], "topic string, partition int, offset bigint")
    start = store.positions("c").select("topic", "partition", "last_offset", "n_read")
    store.save(batch, "c", 0, str(tmp_path / "snaps"), start)
    before = sorted((r.partition, r.last_offset) for r in store.positions("c").collect())
    assert before == [(0, 4), (1, 9)]
    assert store.compact("c") is not None
    assert sorted((r.partition, r.last_offset) for r in store.positions("c").collect()) == before
    later = spark.createDataFrame([("t", 1, 12)], "topic string, partition int, offset bigint")
    store.save(later, "c", 1, str(tmp_path / "snaps"), start)
    assert sorted((r.partition, r.last_offset) for r in store.positions("c").collect()) == [(0, 4), (1, 12)]
    assert [r.last_offset for r in store.positions("o").collect()] == [5]
