"""Plan shape: built-in expressions only, no unpartitioned windows, partial top-k, pushed filters."""

import pytest

from kestrel.plans import feed, medals, message_log
from kestrel.sources.tables import read_table
from kestrel.streaming import posts


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_top_k_is_limited_before_shuffle(spark, tables_dir):
    for job in (medals.games_leaders_job, message_log.top_keys_per_topic_job,
                posts.post_word_frequency_by_lang_job):
        plan = _plan(job(spark, tables_dir))
        assert plan.count("WindowGroupLimit") >= 1, job.__name__


def test_filters_reach_the_scan(spark, tables_dir):
    log = read_table(spark, tables_dir, "log_messages")
    plan = _plan(message_log.sensor_value_fields(log))
    assert "EqualTo(topic,sensor-readings)" in plan and "IsNotNull(value)" in plan
    plan = _plan(message_log.current_positions(read_table(spark, tables_dir, "saved_offsets"), "archiver"))
    assert "EqualTo(consumer,archiver)" in plan


def test_scan_reads_only_needed_columns(spark, tables_dir):
    log = read_table(spark, tables_dir, "log_messages")
    plan = _plan(message_log.redelivered_messages(log))
    assert "ReadSchema: struct<topic:string,partition:int,offset:bigint>" in plan


def test_no_sort_or_expansion_to_drop_copies(spark, tables_dir):
    for job in (message_log.top_keys_per_topic_job, message_log.sensor_value_fields_job, message_log.topic_counts_per_minute_job,
                posts.post_word_frequency_by_lang_job):
        assert "SortAggregate" not in _plan(job(spark, tables_dir)), job.__name__
    assert "Expand" not in _plan(feed.feed_replies_per_event_job(spark, tables_dir))


def test_reading_updates_back_needs_no_sort(spark, tmp_path):
    from kestrel.streaming.batch_tables import read_updates, write_batch
    counts = spark.createDataFrame([("a", 1)], "word string, n bigint").selectExpr("timestamp'2026-03-02' AS window_start", "*")
    write_batch(counts, str(tmp_path), 0)
    assert "SortAggregate" not in _plan(read_updates(spark, str(tmp_path), ["window_start", "word"]))
