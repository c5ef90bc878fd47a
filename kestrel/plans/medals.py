"""Medal results: country totals and comparisons, best single-games points, per-games leaders.

Country and athlete values are grouped exactly as written (case and spaces
kept).  Entries are rows: the same athlete in two sports, or a repeated row,
are separate entries unless a query adds them up first.
"""

from __future__ import annotations

import argparse
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.operators.ranking import in_ignore_case, ranked_lists, top_k_per_group
from kestrel.session import build_session, scratch_dir
from kestrel.sources.tables import read_table

DEFAULT_COUNTRIES = ("Kelmar", "Vesteria")
# Points per medal: gold, silver, bronze.
POINT_WEIGHTS = (3, 2, 1)


def points(weights: Sequence[int] = POINT_WEIGHTS) -> Column:
    g, s, b = weights
    return F.col("gold") * g + F.col("silver") * s + F.col("bronze") * b


def medal_count() -> Column:
    return F.col("gold") + F.col("silver") + F.col("bronze")


def _sums() -> list[Column]:
    return [F.sum(c).cast("bigint").alias(c) for c in ("gold", "silver", "bronze")]


def country_medal_totals(medals: DataFrame, countries: Sequence[str] = DEFAULT_COUNTRIES) -> DataFrame:
    """Medal sums of the chosen countries (matched ignoring case), per spelling as written."""
    return medals.where(in_ignore_case("country", countries)).groupBy("country").agg(*_sums())


def country_medals_by_games(medals: DataFrame,
                            countries: Sequence[str] = DEFAULT_COUNTRIES) -> DataFrame:
    return (medals.where(in_ignore_case("country", countries))
            .groupBy("games", "country").agg(*_sums())
            .orderBy(F.desc("games"), F.asc("country")))


def country_points_by_games(medals: DataFrame, weights: Sequence[int] = POINT_WEIGHTS) -> DataFrame:
    """Weighted points (3, 2, 1 per gold, silver, bronze by default) of every country in every games."""
    return medals.groupBy("games", "country").agg(F.sum(points(weights)).cast("bigint").alias("points"))


def best_games_score(medals: DataFrame, weights: Sequence[int] = POINT_WEIGHTS) -> DataFrame:
    """Each country's largest points total in one games, lowest first; the games is not kept."""
    return (country_points_by_games(medals, weights)
            .groupBy("country").agg(F.max("points").alias("best_score"))
            .orderBy(F.asc("best_score"), F.asc("country")))


def _ranked_entries(medals: DataFrame, k: int) -> DataFrame:
    entries = medals.select("games", "athlete", medal_count().cast("int").alias("medals"))
    return top_k_per_group(entries, ["games"], [F.desc("medals"), F.asc("athlete")], k)


def games_leaders(medals: DataFrame, k: int = 3) -> DataFrame:
    """The k entries (rows) with most medals per games, ties cut by athlete; oldest games first."""
    return (_ranked_entries(medals, k).select("games", "rank", "athlete", "medals")
            .orderBy("games", "rank"))


def games_leader_lists(medals: DataFrame, k: int = 3) -> DataFrame:
    """Per games, the list of its k leading (athlete, medals) entries in rank order."""
    return ranked_lists(_ranked_entries(medals, k), ["games"], ["athlete", "medals"],
                        list_col="leaders")


def games_top_athletes(medals: DataFrame, k: int = 3) -> DataFrame:
    """The k athletes with most medals per games, adding up all their rows and sports."""
    per_athlete = medals.groupBy("games", "athlete").agg(
        F.sum(medal_count()).cast("bigint").alias("medals"))
    return (top_k_per_group(per_athlete, ["games"], [F.desc("medals"), F.asc("athlete")], k)
            .select("games", "rank", "athlete", "medals"))


def medal_report(medals: DataFrame, output_dir: str | None = None,
                 countries: Sequence[str] = DEFAULT_COUNTRIES) -> DataFrame:
    """Per country: medal sums and best single-games points; side tables written to ``output_dir``.

    Country totals, the two-country comparisons and best scores all derive
    from one (country, games) aggregate, which is written once (it has one
    row per country and games) and read back; only the per-games leaders need
    the entries themselves.  So the medal rows are read twice, not four times.
    """
    per_games = medals.groupBy("country", "games").agg(
        *[F.sum(c).cast("bigint").alias(c) for c in ("gold", "silver", "bronze")],
        F.sum(points()).cast("bigint").alias("points"))
    if output_dir:
        per_games.write.mode("errorifexists").parquet(f"{output_dir}/country_games")
        per_games = medals.sparkSession.read.parquet(f"{output_dir}/country_games")
        kept = per_games.where(in_ignore_case("country", countries))
        (kept.groupBy("country").agg(*_sums())
         .write.mode("errorifexists").parquet(f"{output_dir}/country_medal_totals"))
        (kept.select("games", "country", "gold", "silver", "bronze")
         .orderBy(F.desc("games"), F.asc("country"))
         .write.mode("errorifexists").parquet(f"{output_dir}/country_medals_by_games"))
        games_leaders(medals).write.mode("errorifexists").parquet(f"{output_dir}/games_leaders")
    return per_games.groupBy("country").agg(
        *_sums(), F.max("points").cast("bigint").alias("best_score"))


# --- jobs over a folder of tables ---

def _medals(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "medal_entries")


def country_medal_totals_job(spark, folder):
    return country_medal_totals(_medals(spark, folder))


def country_medals_by_games_job(spark, folder):
    return country_medals_by_games(_medals(spark, folder))


def country_points_by_games_job(spark, folder):
    return country_points_by_games(_medals(spark, folder))


def best_games_score_job(spark, folder):
    return best_games_score(_medals(spark, folder))


def games_leaders_job(spark, folder):
    return games_leaders(_medals(spark, folder))


def games_leader_lists_job(spark, folder):
    return games_leader_lists(_medals(spark, folder))


def games_top_athletes_job(spark, folder):
    return games_top_athletes(_medals(spark, folder))


def medal_report_job(spark, folder):
    return medal_report(_medals(spark, folder), scratch_dir(spark, "medal_report"))


def main(argv: list[str] | None = None) -> None:
    """``python -m kestrel.plans.medals --csv FILE_OR_DIR --output DIR``: medal report from a headerless CSV."""
    from kestrel.sources.delimited import read_medal_file
    parser = argparse.ArgumentParser(description=main.__doc__)
    parser.add_argument("--csv", help="headerless medal CSV file or folder, read by position")
    parser.add_argument("--table", help="folder holding medal_entries.parquet (instead of --csv)")
    parser.add_argument("--output", required=True)
    parser.add_argument("--countries", nargs=2, default=list(DEFAULT_COUNTRIES))
    args = parser.parse_args(argv)
    spark = build_session(app_name="medal_report")
    medals = read_medal_file(spark, args.csv) if args.csv else _medals(spark, args.table)
    report = medal_report(medals, args.output, args.countries)
    report.write.mode("errorifexists").parquet(f"{args.output}/countries")
    report.orderBy("country").show(50, truncate=False)


# Reference SQL (DuckDB).
_KEPT = "lower(country) IN ('kelmar', 'vesteria')"
_SUMS = "CAST(sum(gold) AS BIGINT) AS gold, CAST(sum(silver) AS BIGINT) AS silver, CAST(sum(bronze) AS BIGINT) AS bronze"
COUNTRY_MEDAL_TOTALS_SQL = f"SELECT country, {_SUMS} FROM medal_entries WHERE {_KEPT} GROUP BY country"
COUNTRY_MEDALS_BY_GAMES_SQL = (f"SELECT games, country, {_SUMS} FROM medal_entries WHERE {_KEPT} "
                               "GROUP BY games, country ORDER BY games DESC, country")
COUNTRY_POINTS_BY_GAMES_SQL = """SELECT games, country, CAST(sum(3 * gold + 2 * silver + bronze) AS BIGINT) AS points
  FROM medal_entries GROUP BY games, country"""
BEST_GAMES_SCORE_SQL = f"""SELECT country, max(points) AS best_score FROM ({COUNTRY_POINTS_BY_GAMES_SQL})
  GROUP BY country ORDER BY best_score, country"""
GAMES_LEADERS_SQL = """SELECT games, CAST(rank AS INTEGER) AS rank, athlete, medals FROM (
  SELECT games, athlete, gold + silver + bronze AS medals,
         row_number() OVER (PARTITION BY games ORDER BY gold + silver + bronze DESC, athlete) AS rank
  FROM medal_entries) WHERE rank <= 3 ORDER BY games, rank"""
GAMES_LEADER_LISTS_SQL = f"""SELECT games, list({{'athlete': athlete, 'medals': medals}} ORDER BY rank) AS leaders
  FROM ({GAMES_LEADERS_SQL}) GROUP BY games"""
GAMES_TOP_ATHLETES_SQL = """SELECT games, CAST(rank AS INTEGER) AS rank, athlete, medals FROM (
  SELECT games, athlete, medals, row_number() OVER (PARTITION BY games ORDER BY medals DESC, athlete) AS rank
  FROM (SELECT games, athlete, CAST(sum(gold + silver + bronze) AS BIGINT) AS medals
        FROM medal_entries GROUP BY games, athlete)) WHERE rank <= 3"""
MEDAL_REPORT_SQL = f"""SELECT country, {_SUMS}, max(points) AS best_score FROM (
  SELECT country, games, sum(gold) AS gold, sum(silver) AS silver, sum(bronze) AS bronze,
         CAST(sum(3 * gold + 2 * silver + bronze) AS BIGINT) AS points
  FROM medal_entries GROUP BY country, games) GROUP BY country"""

if __name__ == "__main__":
    main()
