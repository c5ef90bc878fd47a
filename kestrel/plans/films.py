"""Film-list analytics on a table whose cells are all text, some of them unparsable.

Each measure parses only the cells it needs and ignores the ones it cannot
read, so a bad cell never drops the whole row.  The ``*_as_coded`` variants
reproduce a simpler original computation (bad cells as 0, the header line in
the row count, only the last title word tested, mean and variance over n + 1)
for comparing numbers with it.
"""

from __future__ import annotations

import argparse

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.functions.cells import int_cell, int_or_zero, number_cell
from kestrel.functions.text import words
from kestrel.session import build_session, scratch_dir
from kestrel.sources.tables import read_table


# --- measures as aggregate expressions, so several can share one scan ---

def mean_of_good_cells(cell: str) -> Column:
    return F.avg(int_cell(cell))


def mean_with_header_counted(cell: str) -> Column:
    """sum(cell or 0) / (rows + 1): bad cells count as 0 and the header line is in the divisor."""
    return (F.sum(int_or_zero(cell)).cast("double") / (F.count(F.lit(1)) + 1)).cast("double")


def any_title_word_in(title: str, body: str) -> Column:
    return F.exists(words(title), lambda w: F.col(body).contains(w))


def last_title_word_in(title: str, body: str) -> Column:
    return F.col(body).contains(F.try_element_at(words(title), F.lit(-1)))


def all_title_words_in(title: str, body: str) -> Column:
    return F.forall(words(title), lambda w: F.coalesce(F.col(body), F.lit("")).contains(w))


def rating_stddev_since(first_year: int = 2001) -> Column:
    year = int_cell("year")
    return F.stddev_pop(F.when(year >= first_year, number_cell("rating")))


def spread_over_n_plus_one(x: Column) -> Column:
    """sqrt(sum((x - m)^2) / (n + 1)) with m = sum(x) / (n + 1), from stable central moments.

    With M2 = n * var_pop(x) and mean = sum(x) / n,
    sum((x - m)^2) = M2 + n * (mean - m)^2.
    """
    n = F.count(x)
    total = F.sum(x)
    m2 = F.var_pop(x) * n
    shift = total / n - total / (n + 1)
    return F.when(n > 0, F.sqrt((m2 + n * shift * shift) / (n + 1)))


# --- queries ---

def mean_nominations(films: DataFrame) -> DataFrame:
    """Mean of the nominations cells that are integers; bad cells are left out; null when none."""
    return films.agg(mean_of_good_cells("nominations").alias("mean_nominations"))


def mean_nominations_as_coded(films: DataFrame) -> DataFrame:
    """sum(nominations, bad cells as 0) / (rows + 1), as the original computation did."""
    return films.agg(mean_with_header_counted("nominations").alias("mean_nominations"))


def metacritic_mean_by_genre(films: DataFrame) -> DataFrame:
    """Per genre1 exactly as written: mean of integer metacritic cells and how many there are."""
    score = int_cell("metacritic")
    return films.groupBy("genre1").agg(F.avg(score).alias("mean_metacritic"),
                                       F.count(score).alias("n_scored"))


def metacritic_mean_as_coded(films: DataFrame) -> DataFrame:
    """One global sum(metacritic, bad cells as 0) / (rows + 1), as the original computation did."""
    return films.agg(mean_with_header_counted("metacritic").alias("mean_metacritic"))


def duration_by_decade(films: DataFrame) -> DataFrame:
    """Mean duration per decade (year minus its remainder by 10), newest decade first."""
    typed = films.select(int_cell("year").alias("year"), int_cell("duration").alias("duration"))
    return (typed.where(F.col("year").isNotNull() & F.col("duration").isNotNull())
            .groupBy((F.col("year") - F.col("year") % 10).cast("int").alias("decade"))
            .agg(F.avg("duration").alias("mean_duration"))
            .orderBy(F.desc("decade")))


def films_any_title_word(films: DataFrame) -> DataFrame:
    """Films whose synopsis holds some title word (case-sensitive substring)."""
    return films.agg(F.count_if(any_title_word_in("name", "synopsis")).alias("n"))


def films_last_title_word_as_coded(films: DataFrame) -> DataFrame:
    """Films whose synopsis holds the last title word, as the original loop decided."""
    return films.agg(F.count_if(last_title_word_in("name", "synopsis")).alias("n"))


def films_all_title_words(films: DataFrame) -> DataFrame:
    """Films whose synopsis (null read as empty) holds every title word; a title with no word matches."""
    return films.agg(F.count_if(all_title_words_in("name", "synopsis")).alias("n"))


def rating_spread_since_2001(films: DataFrame) -> DataFrame:
    """Population standard deviation of good ratings of films from 2001 on; null when none."""
    return films.agg(rating_stddev_since(2001).alias("stddev"))


def rating_spread_as_coded(films: DataFrame) -> DataFrame:
    """Deviation over all years with mean and variance divided by n + 1, as the original did."""
    return films.agg(spread_over_n_plus_one(number_cell("rating")).alias("stddev"))


def _report_groups(films: DataFrame) -> DataFrame:
    """Headline, decade and genre measures from one scan, as grouping sets over (decade), (genre1), ().

    ``_set`` tells the sets apart (1: decade, 2: genre, 3: all rows).  Rows
    whose year or duration is bad have no decade and form a decade group of
    their own, which readers skip.
    """
    year, duration = int_cell("year"), int_cell("duration")
    decade = F.when(year.isNotNull() & duration.isNotNull(), (year - year % 10).cast("int"))
    base = films.select(
        decade.alias("decade"), "genre1",
        F.when(decade.isNotNull(), duration).alias("_duration"),
        int_cell("metacritic").alias("_score"),
        int_cell("nominations").alias("_nominations"),
        any_title_word_in("name", "synopsis").alias("_any"),
        all_title_words_in("name", "synopsis").alias("_all"),
        F.when(year >= 2001, number_cell("rating")).alias("_rating"))
    return base.groupingSets([["decade"], ["genre1"], []], "decade", "genre1").agg(
        F.grouping_id().alias("_set"),
        F.count(F.lit(1)).alias("n_films"),
        F.avg("_nominations").alias("mean_nominations"),
        F.count_if("_any").alias("n_any_word"),
        F.count_if("_all").alias("n_all_words"),
        F.stddev_pop("_rating").alias("rating_stddev"),
        F.avg("_duration").alias("mean_duration"),
        F.avg("_score").alias("mean_metacritic"),
        F.count("_score").alias("n_scored"))


def film_report(films: DataFrame, output_dir: str | None = None) -> DataFrame:
    """Headline statistics; with ``output_dir`` the decade and genre tables are written too.

    With an output folder the film list is read once: all three results come
    from one grouping-sets aggregate, written as a small table and split.
    """
    if not output_dir:
        return films.agg(
            F.count(F.lit(1)).alias("n_films"),
            mean_of_good_cells("nominations").alias("mean_nominations"),
            F.count_if(any_title_word_in("name", "synopsis")).alias("n_any_word"),
            F.count_if(all_title_words_in("name", "synopsis")).alias("n_all_words"),
            rating_stddev_since(2001).alias("rating_stddev"))
    _report_groups(films).write.mode("errorifexists").parquet(f"{output_dir}/groups")
    groups = films.sparkSession.read.parquet(f"{output_dir}/groups")
    (groups.where((F.col("_set") == 1) & F.col("decade").isNotNull())
     .select("decade", "mean_duration").orderBy(F.desc("decade"))
     .write.mode("errorifexists").parquet(f"{output_dir}/duration_by_decade"))
    (groups.where(F.col("_set") == 2).select("genre1", "mean_metacritic", "n_scored")
     .write.mode("errorifexists").parquet(f"{output_dir}/metacritic_mean_by_genre"))
    # an aggregate gives a row for an empty film list too
    return groups.where(F.col("_set") == 3).agg(
        *[F.coalesce(F.max(c), F.lit(0)).cast("bigint").alias(c) if c.startswith("n_") else F.max(c).alias(c)
          for c in ("n_films", "mean_nominations", "n_any_word", "n_all_words", "rating_stddev")])


# --- jobs over a folder of tables ---

def _films(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "film_records")


def mean_nominations_job(spark, folder):
    return mean_nominations(_films(spark, folder))


def mean_nominations_as_coded_job(spark, folder):
    return mean_nominations_as_coded(_films(spark, folder))


def metacritic_mean_by_genre_job(spark, folder):
    return metacritic_mean_by_genre(_films(spark, folder))


def metacritic_mean_as_coded_job(spark, folder):
    return metacritic_mean_as_coded(_films(spark, folder))


def duration_by_decade_job(spark, folder):
    return duration_by_decade(_films(spark, folder))


def films_any_title_word_job(spark, folder):
    return films_any_title_word(_films(spark, folder))


def films_last_title_word_as_coded_job(spark, folder):
    return films_last_title_word_as_coded(_films(spark, folder))


def films_all_title_words_job(spark, folder):
    return films_all_title_words(_films(spark, folder))


def rating_spread_since_2001_job(spark, folder):
    return rating_spread_since_2001(_films(spark, folder))


def rating_spread_as_coded_job(spark, folder):
    return rating_spread_as_coded(_films(spark, folder))


def film_report_job(spark, folder):
    return film_report(_films(spark, folder), scratch_dir(spark, "film_report"))


def main(argv: list[str] | None = None) -> None:
    """``python -m kestrel.plans.films --csv FILE_OR_DIR --output DIR``: film report from a headed CSV."""
    from kestrel.sources.delimited import FILM_COLUMNS, read_quoted_csv
    parser = argparse.ArgumentParser(description=main.__doc__)
    parser.add_argument("--csv", help="headed, quoted CSV film file or folder")
    parser.add_argument("--table", help="folder holding film_records.parquet (instead of --csv)")
    parser.add_argument("--output", required=True)
    args = parser.parse_args(argv)
    spark = build_session(app_name="film_report")
    films = (read_quoted_csv(spark, args.csv, FILM_COLUMNS, header=True) if args.csv
             else _films(spark, args.table))
    report = film_report(films, args.output)
    report.write.mode("errorifexists").parquet(f"{args.output}/headline")
    report.show(truncate=False)


# Reference SQL (DuckDB).
_INT = "CASE WHEN regexp_full_match(trim({c}), '[+-]?[0-9]+') THEN TRY_CAST(trim({c}) AS INTEGER) END"
_STRICT0 = "coalesce(CASE WHEN regexp_full_match({c}, '[+-]?[0-9]+') THEN TRY_CAST({c} AS INTEGER) END, 0)"
_NUM = ("CASE WHEN regexp_full_match(trim({c}), '[+-]?[0-9]+') THEN CAST(TRY_CAST(trim({c}) AS INTEGER) AS DOUBLE)"
        " WHEN regexp_full_match(trim({c}), '[0-9]+\\.[0-9]+') THEN TRY_CAST(trim({c}) AS DOUBLE) END")
_WORDS = "regexp_extract_all(name, '[A-Za-z0-9_]+')"
MEAN_NOMINATIONS_SQL = f"SELECT avg({_INT.format(c='nominations')}) AS mean_nominations FROM film_records"
MEAN_NOMINATIONS_AS_CODED_SQL = (f"SELECT CAST(sum({_STRICT0.format(c='nominations')}) AS DOUBLE) / (count(*) + 1)"
                                 " AS mean_nominations FROM film_records")
METACRITIC_MEAN_BY_GENRE_SQL = f"""SELECT genre1, avg({_INT.format(c='metacritic')}) AS mean_metacritic,
  count({_INT.format(c='metacritic')}) AS n_scored FROM film_records GROUP BY genre1"""
METACRITIC_MEAN_AS_CODED_SQL = (f"SELECT CAST(sum({_STRICT0.format(c='metacritic')}) AS DOUBLE) / (count(*) + 1)"
                                " AS mean_metacritic FROM film_records")
DURATION_BY_DECADE_SQL = f"""SELECT CAST(y - y % 10 AS INTEGER) AS decade, avg(d) AS mean_duration
  FROM (SELECT {_INT.format(c='year')} AS y, {_INT.format(c='duration')} AS d FROM film_records)
  WHERE y IS NOT NULL AND d IS NOT NULL GROUP BY 1 ORDER BY 1 DESC"""
FILMS_ANY_TITLE_WORD_SQL = f"""SELECT count(*) AS n FROM film_records
  WHERE len(list_filter({_WORDS}, lambda w: contains(synopsis, w))) > 0"""
FILMS_LAST_TITLE_WORD_AS_CODED_SQL = f"""SELECT count(*) AS n FROM film_records
  WHERE contains(synopsis, {_WORDS}[-1])"""
FILMS_ALL_TITLE_WORDS_SQL = f"""SELECT count(*) AS n FROM film_records
  WHERE len(list_filter({_WORDS}, lambda w: contains(coalesce(synopsis, ''), w))) = len({_WORDS})"""
RATING_SPREAD_SINCE_2001_SQL = f"""SELECT stddev_pop(CASE WHEN {_INT.format(c='year')} >= 2001
  THEN {_NUM.format(c='rating')} END) AS stddev FROM film_records"""
RATING_SPREAD_AS_CODED_SQL = f"""WITH x AS (SELECT {_NUM.format(c='rating')} AS r FROM film_records),
  m AS (SELECT sum(r) / (count(r) + 1) AS m, count(r) AS n FROM x)
  SELECT CASE WHEN n > 0 THEN sqrt((SELECT sum((r - m) * (r - m)) FROM x, m WHERE r IS NOT NULL) / (n + 1)) END
  AS stddev FROM m"""
FILM_REPORT_SQL = f"""SELECT count(*) AS n_films, ({MEAN_NOMINATIONS_SQL}) AS mean_nominations,
  ({FILMS_ANY_TITLE_WORD_SQL}) AS n_any_word, ({FILMS_ALL_TITLE_WORDS_SQL}) AS n_all_words,
  ({RATING_SPREAD_SINCE_2001_SQL}) AS rating_stddev FROM film_records"""

if __name__ == "__main__":
    main()
