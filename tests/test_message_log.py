import datetime as dt

from kestrel.plans import message_log as ml
from kestrel.sources.tables import read_table
from tests.oracle import assert_matches_sql

SAVES = "consumer string, topic string, partition int, last_offset bigint, n_read bigint, saved_at timestamp"


def test_latest_save_ties(spark):
    t = dt.datetime(2026, 3, 2)
    rows = [("a", "x", 0, 5, None, t), ("a", "x", 0, 5, 6, t), ("a", "x", 0, 4, 9, t),
            ("a", "x", 0, 1, 2, t - dt.timedelta(hours=1)), ("a", "x", 0, 5, 6, t)]
    got = ml.current_positions(spark.createDataFrame(rows, SAVES)).collect()
    assert [(r.last_offset, r.n_read) for r in got] == [(5, 6)]


def test_against_sql(spark, tables_dir):
    log = read_table(spark, tables_dir, "log_messages")
    saves = read_table(spark, tables_dir, "saved_offsets")
    for df, sql in [
        (ml.current_positions(saves), ml.CURRENT_POSITIONS_SQL),
        (ml.start_offsets(log, saves, "archiver"), ml.START_OFFSETS_WITH_DEFAULT_SQL),
        (ml.partition_bounds(log), ml.LAST_OFFSET_LEDGER_SQL),
        (ml.consumer_lag(log, saves), ml.CONSUMER_LAG_SQL),
        (ml.redelivered_messages(log), ml.REDELIVERED_MESSAGES_SQL),
        (ml.sensor_value_fields(log), ml.SENSOR_VALUE_FIELDS_SQL),
        (ml.topic_counts_per_minute(log), ml.TOPIC_COUNTS_PER_MINUTE_SQL),
        (ml.top_keys_per_topic(log), ml.TOP_KEYS_PER_TOPIC_SQL),
        (ml.message_counts(log), ml.MESSAGE_COUNTER_SQL),
    ]:
        assert assert_matches_sql(df, sql, tables_dir) > 0


def test_gaps(spark, tables_dir):
    log = read_table(spark, tables_dir, "log_messages")
    assert assert_matches_sql(ml.partition_gaps(log), ml.LOG_PARTITION_GAPS_SQL, tables_dir) > 0
    gaps = {r.topic for r in ml.partition_gaps(log).where("n_missing > 0").collect()}
    assert gaps <= {"user-profiles"}
