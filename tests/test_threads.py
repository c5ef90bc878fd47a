"""Quote threads: chains of any length, circles, and quoted posts that are not in the table."""

from kestrel.operators.chains import chain_ends
from kestrel.plans import threads
from tests.oracle import assert_matches_sql

POST = "post_id bigint, quoted_status struct<id:bigint,text:string>"


def _threads(spark, quotes, folder):
    posts = spark.createDataFrame([(post, None if up is None else (up, "")) for post, up in quotes], POST)
    return sorted(tuple(r) for r in threads.quote_threads(posts, str(folder)).collect())


def test_matches_sql(spark, tables_dir):
    assert_matches_sql(threads.quote_threads_job(spark, tables_dir), threads.QUOTE_THREADS_SQL, tables_dir)


def test_branches_circles_and_unknown_roots(spark, tmp_path):
    tree = [(1, None), (2, 1), (3, 2), (4, 1), (4, 1)]
    circles = [(10, 11), (11, 10), (12, 10), (13, 13)]
    unknown = [(20, 99), (21, 20), (30, None)]
    assert _threads(spark, tree + circles + unknown, tmp_path) == [(1, True, 4, 2), (99, False, 2, 2)]


def test_long_chain_takes_few_rounds(spark, tmp_path):
    chain = [(i, i - 1 if i else None) for i in range(10_001)] + [(-2, -3), (-3, -2)]
    assert _threads(spark, chain, tmp_path) == [(0, True, 10_001, 10_000)]
    assert len(list(tmp_path.glob("round-*"))) <= 16


def test_no_quotes(spark, tmp_path):
    assert _threads(spark, [(1, None)], tmp_path) == []
    assert chain_ends(spark.createDataFrame([], "id bigint, up bigint"), str(tmp_path / "empty")).count() == 0
