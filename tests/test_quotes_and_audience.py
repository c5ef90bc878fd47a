"""Quotes joined live, accounts by period, and the positions of log consumers."""

import datetime as dt
import random

import pytest

from kestrel.plans import audience, backlog
from kestrel.streaming import quotes
from tests.oracle import assert_matches_sql, duck

POSTS = "post_id bigint, received_at timestamp, text string, user struct<id:bigint>, quoted_status struct<id:bigint,text:string>"
T = dt.datetime(2026, 3, 2)


def _post(post, hours, quoted=None):
    # made-up posts for the test
    return (post, T + dt.timedelta(hours=hours), f"text {post}", (post * 10,), quoted and (quoted, "as quoted"))


def _joined(spark, batches, folder):
    """Run the join once for each batch, always on the same checkpoint."""
    def follow():
        return (spark.readStream.schema(spark.createDataFrame([], POSTS).schema).option("recursiveFileLookup", "true")
                .option("maxFilesPerTrigger", "1").parquet(f"{folder}/posts"))
    for i, rows in enumerate(batches):
        spark.createDataFrame(rows, POSTS).coalesce(1).write.parquet(f"{folder}/posts/{i}")
        quotes.run_quotes(follow(), follow(), f"{folder}/out", f"{folder}/checkpoint")
    got = quotes.joined_quotes(spark, f"{folder}/out", f"{folder}/checkpoint").collect()
    return sorted((r.post_id, r.quoted_id, r.matched, r.quoted_user_id, r.quoted_text) for r in got)


def test_quotes_match_sql(spark, tables_dir):
    assert_matches_sql(quotes.quotes_joined_live_job(spark, tables_dir), quotes.QUOTES_JOINED_LIVE_SQL, tables_dir)


def test_quotes_meet_in_either_order_and_any_batches(spark, tmp_path):
    rows = [_post(1, 0), _post(2, 1, 1), _post(3, 2, 9), _post(3, 2, 9), _post(4, 3, 404), _post(9, 26), _post(5, 27, 1), _post(6, 60, 7), _post(7, 61), _post(7, 61)]
    expected = [(2, 1, True, 10, "text 1"), (3, 9, True, 90, "text 9"), (4, 404, False, None, None), (5, 1, False, None, None), (6, 7, True, 70, "text 7")]
    assert _joined(spark, [rows], tmp_path / "once") == expected
    assert _joined(spark, [rows[:2], rows[2:5], rows[5:8], rows[8:]], tmp_path / "parts") == expected


def test_posts_leave_the_state_after_the_wait(spark, tmp_path):
    _joined(spark, [[_post(i, 0, 100 + i) for i in range(1, 9)], [_post(50, 100)], [_post(51, 101)]], tmp_path)
    state = spark.read.format("statestore").option("joinSide", "left").load(f"{tmp_path}/checkpoint")
    assert state.count() == 0


def test_estimates_are_close_and_read_summaries_only(spark, tables_dir):
    result = audience.distinct_users_any_period_job(spark, tables_dir)
    exact = {r[:2]: r[2] for r in duck(tables_dir).execute(audience.EXACT_USERS_ANY_PERIOD_SQL).fetchall()}
    got = {(r.period_start, r.period_end): r.n_users for r in result.collect()}
    assert got.keys() == exact.keys() and len(got) == 406
    assert all(abs(got[p] - n) <= max(1, n / 20) for p, n in exact.items())
    assert "social_posts" not in result._jdf.queryExecution().optimizedPlan().toString() and all("hours" in f for f in result.inputFiles())


def test_backlog_matches_sql(spark, tables_dir):
    assert assert_matches_sql(backlog.consumer_backlog_history_job(spark, tables_dir), backlog.CONSUMER_BACKLOG_HISTORY_SQL, tables_dir) > 0


@pytest.mark.parametrize("offsets, seconds", [(100_000, 3600), (3, 2)])
def test_backlog_equals_a_count_of_messages(spark, monkeypatch, offsets, seconds):
    monkeypatch.setattr(backlog, "OFFSETS", offsets)
    monkeypatch.setattr(backlog, "HOUR", seconds * 1_000_000)
    rng = random.Random(4)
    log = [("t", p, o, T + dt.timedelta(seconds=rng.randrange(60))) for p in (0, 1) for o in sorted(rng.sample(range(5, 90), 40))]
    saves = [("c", "t", rng.randrange(3), rng.randrange(100), T + dt.timedelta(seconds=rng.randrange(-5, 65))) for _ in range(60)]
    df = backlog.backlog_history(spark.createDataFrame(log + log[:9], "topic string, partition int, offset bigint, ts timestamp"),
                                 spark.createDataFrame(saves + saves[:5], "consumer string, topic string, partition int, last_offset bigint, saved_at timestamp"))
    expected = set()
    for c, t, p, last, at in saves:
        end = max((o for _, q, o, ts in log if q == p and ts <= at), default=None)
        expected.add((c, t, p, at, last, end, 0 if end is None else sum(q == p and last < o <= end for _, q, o, _ in log)))
    got = [tuple(r) for r in df.collect()]
    assert len(got) == len(expected) and set(got) == expected
