from pyspark.sql import functions as F

from kestrel.plans import medals as md
from kestrel.sources.tables import read_table
from tests.oracle import assert_matches_sql

COLS = "athlete string, age int, country string, games int, ceremony_date string, sport string, " \
       "gold int, silver int, bronze int"


def _rows(spark, rows):
    return spark.createDataFrame(rows, COLS)


def test_best_score_edge(spark):
    df = _rows(spark, [("a", 20, "Peru", 2000, "", "x", 1, 0, 0), ("b", 20, "Peru", 2000, "", "x", 0, 1, 0),
                       ("c", 20, "Peru", 2004, "", "x", 1, 0, 1)])
    assert [tuple(r) for r in md.best_games_score(df).collect()] == [("Peru", 5)]


def test_leaders_ties_cut(spark):
    df = _rows(spark, [("d", 1, "X", 2000, "", "s", 5, 0, 0), ("c", 1, "X", 2000, "", "s", 3, 0, 0),
                       ("b", 1, "X", 2000, "", "s", 3, 0, 0), ("a", 1, "X", 2000, "", "s", 3, 0, 0)])
    got = [r.athlete for r in md.games_leaders(df).collect()]
    assert got == ["d", "a", "b"]
    lists = md.games_leader_lists(df.repartition(3)).first().leaders
    assert [(e.athlete, e.medals) for e in lists] == [("d", 5), ("a", 3), ("b", 3)]


def test_case_filter_keeps_spellings(spark):
    df = _rows(spark, [("a", 1, "China", 2000, "", "s", 1, 0, 0), ("b", 1, "CHINA", 2000, "", "s", 1, 0, 0),
                       ("c", 1, "Peru", 2000, "", "s", 1, 0, 0), ("d", 1, "china ", 2000, "", "s", 1, 0, 0)])
    got = md.country_medal_totals(df, ["china", "chile"]).collect()
    assert sorted(r.country for r in got) == ["CHINA", "China"]


def test_against_sql(spark, tables_dir):
    medals = read_table(spark, tables_dir, "medal_entries")
    for df, sql in [
        (md.country_medal_totals(medals), md.COUNTRY_MEDAL_TOTALS_SQL),
        (md.country_medals_by_games(medals), md.COUNTRY_MEDALS_BY_GAMES_SQL),
        (md.country_points_by_games(medals), md.COUNTRY_POINTS_BY_GAMES_SQL),
        (md.best_games_score(medals), md.BEST_GAMES_SCORE_SQL),
        (md.games_leaders(medals), md.GAMES_LEADERS_SQL),
        (md.games_leader_lists(medals), md.GAMES_LEADER_LISTS_SQL),
        (md.games_top_athletes(medals), md.GAMES_TOP_ATHLETES_SQL),
        (md.medal_report(medals), md.MEDAL_REPORT_SQL),
    ]:
        assert assert_matches_sql(df, sql, tables_dir) > 0


def test_laws(spark, tables_dir):
    medals = read_table(spark, tables_dir, "medal_entries")
    rep = md.medal_report(medals)
    assert rep.where("best_score > 3 * gold + 2 * silver + bronze").count() == 0
    by_games = md.country_medals_by_games(medals).groupBy("country").agg(
        *[F.sum(c).alias(c) for c in ("gold", "silver", "bronze")])
    assert by_games.exceptAll(md.country_medal_totals(medals)).count() == 0
    flat = md.games_leader_lists(medals).select("games", F.posexplode("leaders").alias("p", "e")).select(
        "games", (F.col("p") + 1).cast("int").alias("rank"), "e.athlete", "e.medals")
    assert flat.exceptAll(md.games_leaders(medals)).count() == 0


def test_top_k_plan_limits_before_shuffle(spark, tables_dir):
    plan = md.games_leaders(read_table(spark, tables_dir, "medal_entries"))._jdf.queryExecution() \
        .executedPlan().toString()
    assert "WindowGroupLimit" in plan
