import pytest

from kestrel.plans import films as fm
from kestrel.sources.tables import read_table
from tests.oracle import assert_matches_sql

COLS = "name string, year string, nominations string, rating string, duration string, " \
       "genre1 string, genre2 string, release string, metacritic string, synopsis string"


def _films(spark, rows):
    full = [(r + (None,) * 10)[:10] for r in rows]
    return spark.createDataFrame(full, COLS)


def test_mean_nominations_edge(spark):
    df = _films(spark, [(" a", "2000", "4"), (" b", "2000", "-"), (" c", "2000", "8")])
    assert fm.mean_nominations(df).first()[0] == 6.0
    assert fm.mean_nominations_as_coded(df).first()[0] == 3.0


def test_decades_edge(spark):
    df = _films(spark, [(" a", "1990", "", "", "100"), (" b", "1999", "", "", "121"),
                        (" c", "2001", "", "", "90"), (" d", "n/a", "", "", "1")])
    rows = [tuple(r) for r in fm.duration_by_decade(df).collect()]
    assert rows == [(2000, 90.0), (1990, 110.5)]


def test_title_words_edge(spark):
    rows = [(" red fox", "", "", "", "", "", "", "", "", "a red hen"),
            (" art", "", "", "", "", "", "", "", "", "party"),
            (" Art", "", "", "", "", "", "", "", "", "party"),
            (" !!", "", "", "", "", "", "", "", "", None)]
    df = _films(spark, rows)
    assert fm.films_any_title_word(df).first().n == 2
    assert fm.films_last_title_word_as_coded(df).first().n == 1
    assert fm.films_all_title_words(df).first().n == 2   # 'art' and the title with no word


def test_spread_edge(spark):
    df = _films(spark, [(" a", "2005", "", "2"), (" b", "2005", "", "4"), (" c", "1990", "", "7,5")])
    assert fm.rating_spread_since_2001(df).first()[0] == pytest.approx(1.0)
    assert fm.rating_spread_as_coded(df).first()[0] == pytest.approx(1.154701, abs=1e-6)
    one = _films(spark, [(" a", "2005", "", "3")])
    assert fm.rating_spread_since_2001(one).first()[0] == 0.0
    none = _films(spark, [(" a", "1999", "", "3")])
    assert fm.rating_spread_since_2001(none).first()[0] is None


def test_against_sql(spark, tables_dir):
    films = read_table(spark, tables_dir, "film_records")
    for df, sql in [
        (fm.mean_nominations(films), fm.MEAN_NOMINATIONS_SQL),
        (fm.mean_nominations_as_coded(films), fm.MEAN_NOMINATIONS_AS_CODED_SQL),
        (fm.metacritic_mean_by_genre(films), fm.METACRITIC_MEAN_BY_GENRE_SQL),
        (fm.metacritic_mean_as_coded(films), fm.METACRITIC_MEAN_AS_CODED_SQL),
        (fm.duration_by_decade(films), fm.DURATION_BY_DECADE_SQL),
        (fm.films_any_title_word(films), fm.FILMS_ANY_TITLE_WORD_SQL),
        (fm.films_last_title_word_as_coded(films), fm.FILMS_LAST_TITLE_WORD_AS_CODED_SQL),
        (fm.films_all_title_words(films), fm.FILMS_ALL_TITLE_WORDS_SQL),
        (fm.rating_spread_since_2001(films), fm.RATING_SPREAD_SINCE_2001_SQL),
        (fm.rating_spread_as_coded(films), fm.RATING_SPREAD_AS_CODED_SQL),
        (fm.film_report(films), fm.FILM_REPORT_SQL),
    ]:
        assert assert_matches_sql(df, sql, tables_dir) > 0


def test_decades_newest_first(spark, tables_dir):
    decades = [r.decade for r in fm.duration_by_decade(read_table(spark, tables_dir, "film_records")).collect()]
    assert decades == sorted(decades, reverse=True)
