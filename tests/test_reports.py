"""Stand-alone report entry points write their side tables."""

import os

from kestrel.plans import films, medals, text_stats


def test_text_report_cli(spark, small_tables_dir, tmp_path):
    out = str(tmp_path / "text")
    text_stats.main(["--input", small_tables_dir, "--output", out])
    lines = spark.read.parquet(f"{out}/line_counts")
    freq = spark.read.parquet(f"{out}/word_frequency")
    summary = spark.read.parquet(f"{out}/file_summary")
    assert lines.columns == ["file_id", "line_no", "n_words", "n_letters"]
    total = summary.groupBy().sum("n_words").first()[0]
    assert freq.groupBy().sum("n").first()[0] == total == lines.groupBy().sum("n_words").first()[0]


def test_film_and_medal_reports_cli(spark, small_tables_dir, tmp_path):
    films.main(["--table", small_tables_dir, "--output", str(tmp_path / "f")])
    for side in ("duration_by_decade", "metacritic_mean_by_genre", "headline"):
        assert os.path.isdir(tmp_path / "f" / side)
    medals.main(["--table", small_tables_dir, "--output", str(tmp_path / "m")])
    for side in ("country_medal_totals", "country_medals_by_games", "games_leaders", "countries"):
        assert os.path.isdir(tmp_path / "m" / side)


def test_report_side_tables_match_queries(spark, tables_dir, tmp_path):
    from kestrel.sources.tables import read_table
    from tests.oracle import assert_matches_sql
    f = read_table(spark, tables_dir, "film_records")
    head = films.film_report(f, str(tmp_path / "f"))
    assert head.collect() == films.film_report(f).collect()
    assert_matches_sql(spark.read.parquet(str(tmp_path / "f" / "duration_by_decade")),
                       films.DURATION_BY_DECADE_SQL, tables_dir)
    assert_matches_sql(spark.read.parquet(str(tmp_path / "f" / "metacritic_mean_by_genre")),
                       films.METACRITIC_MEAN_BY_GENRE_SQL, tables_dir)
    m = read_table(spark, tables_dir, "medal_entries")
    assert_matches_sql(medals.medal_report(m, str(tmp_path / "m")), medals.MEDAL_REPORT_SQL, tables_dir)
    assert_matches_sql(spark.read.parquet(str(tmp_path / "m" / "country_medal_totals")),
                       medals.COUNTRY_MEDAL_TOTALS_SQL, tables_dir)
    assert_matches_sql(spark.read.parquet(str(tmp_path / "m" / "country_medals_by_games")),
                       medals.COUNTRY_MEDALS_BY_GAMES_SQL, tables_dir)
    assert_matches_sql(spark.read.parquet(str(tmp_path / "m" / "games_leaders")),
                       medals.GAMES_LEADERS_SQL, tables_dir)
    t = read_table(spark, tables_dir, "text_files")
    assert_matches_sql(text_stats.text_file_report(t, str(tmp_path / "t")), text_stats.FILE_SUMMARY_SQL,
                       tables_dir)
    assert_matches_sql(spark.read.parquet(str(tmp_path / "t" / "word_frequency")),
                       text_stats.WORD_FREQUENCY_SQL, tables_dir)


def test_reports_from_csv_files(spark, tmp_path, capsys):
    # made-up film and medal files for the test
    films_csv = tmp_path / "films.csv"
    films_csv.write_text(
        "name,year,nominations,rating,duration,genre1,genre2,release,metacritic,synopsis\n"
        ' red fox,2005,4,2,100,Drama,,May,70,"a red hen, quietly"\n'
        ' art,2007,-,4,121,Drama,War,June,,party time\n'
        ' Zz,n/a,8,7.5,90,War,,,81,\n')
    films.main(["--csv", str(films_csv), "--output", str(tmp_path / "f")])
    head = spark.read.parquet(str(tmp_path / "f" / "headline")).first()
    assert (head.n_films, head.mean_nominations, head.n_any_word, head.n_all_words) == (3, 6.0, 2, 1)
    assert abs(head.rating_stddev - 1.0) < 1e-9
    decades = [tuple(r) for r in spark.read.parquet(str(tmp_path / "f" / "duration_by_decade")).collect()]
    assert decades == [(2000, 110.5)]
    medals_csv = tmp_path / "medals.csv"
    medals_csv.write_text("Ann,20,Kelmar,2000,,Judo,1,0,0\nBo,,KELMAR,2000,08/01/2000,Judo,0,1,0\n"
                          "Cy,31,Kelmar,2004,,Rowing,1,0,1\n")
    medals.main(["--csv", str(medals_csv), "--output", str(tmp_path / "m")])
    rows = {r.country: (r.gold, r.silver, r.bronze, r.best_score)
            for r in spark.read.parquet(str(tmp_path / "m" / "countries")).collect()}
    assert rows == {"Kelmar": (2, 0, 1, 4), "KELMAR": (0, 1, 0, 2)}
