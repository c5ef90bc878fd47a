"""Visits, profiles, events and revenue from a message log, read at once or in pieces and in any order."""

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from kestrel.plans import page_revenue
from kestrel.sources.tables import read_table
from kestrel.streaming import event_table, profiles, visits
from tests.oracle import assert_matches_sql

LOG = "topic string, partition int, offset bigint, key string, value string, ts timestamp"
T = dt.datetime(2026, 3, 2, 12)


def _at(minutes, **more):
    return T + dt.timedelta(minutes=minutes, **more)


def _follow(spark, rows, folder):
    """A stream that delivers each list of rows as a batch of its own."""
    for i, batch in enumerate(rows):
        spark.createDataFrame(batch, LOG).coalesce(1).write.parquet(f"{folder}/{i:03}")
    return (spark.readStream.schema(spark.createDataFrame([], LOG).schema).option("recursiveFileLookup", "true")
            .option("maxFilesPerTrigger", "1").parquet(folder))


@pytest.mark.parametrize("job, sql", [
    (visits.page_view_sessions_job, visits.PAGE_VIEW_SESSIONS_SQL),
    (profiles.user_profiles_current_job, profiles.USER_PROFILES_CURRENT_SQL),
    (event_table.log_event_table_job, event_table.LOG_EVENT_TABLE_SQL),
    (page_revenue.page_order_revenue_job, page_revenue.PAGE_ORDER_REVENUE_SQL),
], ids=lambda x: getattr(x, "__name__", ""))
def test_jobs_match_their_sql(spark, tables_dir, job, sql):
    assert assert_matches_sql(job(spark, tables_dir), sql, tables_dir) > 0


def _view(offset, user, at, page="/a"):
    return ("page-views", 0, offset, user, f'{{"page": "{page}"}}', at)


def test_a_late_view_joins_two_visits(spark, tmp_path):
    first = [_view(0, "u", _at(0)), _view(1, "u", _at(50), "/b"), _view(2, "v", _at(0)), _view(3, None, _at(0))]
    # exactly half an hour later is a new visit, a microsecond less is not
    pause = [_view(4, "v", _at(30)), _view(5, "v", _at(60, microseconds=-1), "/c")]
    log = _follow(spark, [first, pause, [_view(0, "u", _at(0)), _view(6, "u", _at(25))]], str(tmp_path / "log"))
    visits.run_page_views(log, str(tmp_path / "out"), str(tmp_path / "cp"))
    got = sorted(tuple(r) for r in visits.visits(spark, str(tmp_path / "out")).collect())
    assert got == [("u", _at(0), _at(50), 3, 2), ("v", _at(0), _at(0), 1, 1), ("v", _at(30), _at(60, microseconds=-1), 2, 2)]


def test_visits_do_not_depend_on_batches(spark, tmp_path):
    rng = random.Random(2)
    views = [_view(i, rng.choice("ab"), _at(rng.randrange(3000)), rng.choice("xyz")) for i in range(150)]
    results = []
    for n in (1, 4):
        rng.shuffle(views)
        out = str(tmp_path / f"out-{n}")
        visits.run_page_views(_follow(spark, [views[i::n] for i in range(n)], str(tmp_path / f"log-{n}")), out, str(tmp_path / f"cp-{n}"))
        results.append(sorted(tuple(r) for r in visits.visits(spark, out).collect()))
    assert results[0] == results[1] and sum(v[3] for v in results[0]) == 150


def test_profiles_from_messages_in_reverse_order(spark, tmp_path):
    def change(offset, user, value, minute, partition=0):
        return ("user-profiles", partition, offset, user, value, _at(minute))
    # made-up profiles for the test; one is no valid JSON
    changes = [change(0, "a", "a1", 0), change(1, "b", "b1", 1), change(2, "a", None, 2), change(3, "b", '{"x": ', 3), change(4, "c", "c1", 4),
               change(5, "c", None, 5), change(6, "c", "c2", 6), change(0, "d", "low", 7), change(0, "d", "high", 7, 1), change(7, None, "nobody", 9)]
    table = str(tmp_path / "table")
    for i, rows in enumerate([changes[5:], changes[:5] + changes]):
        log = _follow(spark, [[row] for row in reversed(rows)] if not i else [rows], str(tmp_path / f"log-{i}"))
        profiles.run_profiles(log, table + str(i), str(tmp_path / f"cp-{i}"))
    latest = sorted(tuple(r) for r in profiles.current_profiles(spark, table + "1").collect())
    assert latest == [("b", '{"x": ', _at(3)), ("c", "c2", _at(6)), ("d", "high", _at(7))]
    assert sorted(r.user for r in profiles.current_profiles(spark, table + "0").collect()) == ["c", "d"]


def test_compacted_profiles_stay_deleted(spark, tmp_path):
    from kestrel.streaming.batch_tables import merging_sink
    table = str(tmp_path)
    add = merging_sink(spark, table, "checkpoint", profiles._latest, compact_every=2)
    versions = "key string, ts timestamp, partition int, offset bigint, value string"
    for i, row in enumerate([("a", _at(5), 0, 5, None), ("b", _at(1), 0, 1, "b1"), ("b", _at(2), 0, 2, "b2"), ("a", _at(4), 0, 4, "old")]):
        add(spark.createDataFrame([row], versions), i)
    assert (tmp_path / "_snapshots").exists()
    assert [r.profile for r in profiles.current_profiles(spark, table).collect()] == ["b2"]


def test_events_and_quarantine_add_up(spark, tmp_path):
    # made-up messages for the test, some of them broken
    values = ['{"user": "u", "at": 1000, "n": 7, "items": [1, "2", 3.5, null]}', '{"n": "7", "amount": 3, "page": 1}', '{"n": 1} x', "[1]", "", None,
              '{"at": 99999999999999999, "n": 12345678901234567890}']
    rows = [("orders", 0, i, "k", v, T) for i, v in enumerate(values)]
    table = tmp_path / "table"
    event_table.run_loader(_follow(spark, [rows[:4] + rows[:2], rows[2:] + [("chat-lines", 0, 9, None, "hi", T)]], str(tmp_path / "log")), str(table), str(tmp_path / "cp"))
    got = {r.offset: tuple(r)[3:] for r in event_table.loaded_events(spark, str(table)).collect()}
    assert got == {0: ("u", dt.datetime(1970, 1, 1, 0, 0, 1), 7, None, None, [1, None, None, None]), 1: (None, None, None, None, 3.0, None), 6: (None,) * 6}
    assert {(r.offset, r.value) for r in event_table.quarantined_messages(spark, str(table)).collect()} == {(2, '{"n": 1} x'), (3, "[1]"), (4, "")}
    # while a batch is unfinished, none of its outcomes is seen
    (table / "batch_id=1" / "_SUCCESS").unlink()
    assert event_table.loaded_events(spark, str(table)).count() + event_table.quarantined_messages(spark, str(table)).count() == 4


def test_orders_are_credited_to_the_latest_view(spark):
    def order(offset, user, at, amount):
        return ("orders", 0, offset, user, f'{{"amount": {amount}}}', at)
    rows = [_view(0, "u", _at(0), "/old"), _view(1, "u", _at(100), "/same"), ("page-views", 1, 0, "u", '{"page": "/higher"}', _at(100)), _view(2, "u", _at(101), "/later"),
            order(0, "u", _at(100), 2), order(1, "u", _at(99), 3.5), order(2, "u", _at(100_000), 1), order(3, "u", _at(-1), 10), order(4, "U", _at(200), 20),
            order(5, "u", _at(5), '"7"'), order(6, None, _at(5), 7), order(0, "u", _at(100), 2)]
    got = {r.page: (r.n_orders, r.revenue) for r in page_revenue.page_order_revenue(spark.createDataFrame(rows, LOG)).collect()}
    assert got == {"/higher": (1, 2.0), "/old": (1, 3.5), "/later": (1, 1.0), None: (2, 30.0)}


def test_no_join_of_views_with_orders(spark, tables_dir):
    """The one join carries a row for each user and hour, so it makes no row more than there are events."""
    log = read_table(spark, tables_dir, "log_messages").where(F.col("topic").isin("page-views", "orders"))
    plan = page_revenue.page_order_revenue(log)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Join") - plan.count("LeftAnti") <= 2 and "NestedLoop" not in plan and "Cartesian" not in plan
