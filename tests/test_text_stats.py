from pyspark.sql import functions as F

from kestrel.functions.text import content_lines, letter_count, split_token_count, word_count
from kestrel.plans import text_stats as ts
from kestrel.sources.tables import read_table
from tests.oracle import assert_matches_sql


def test_edge_lines(spark):
    rows = [("",), ("...",), (" a b",), ("a b.",), ("año nuevo",), ("a_b 12",)]
    df = spark.createDataFrame(rows, "v string")
    got = df.select("v", word_count("v").alias("w"), split_token_count("v").alias("s"),
                    letter_count("v").alias("l")).collect()
    assert [(r.w, r.s, r.l) for r in got] == [(0, 1, 0), (0, 0, 0), (2, 3, 2), (2, 2, 2),
                                               (3, 3, 7), (2, 2, 5)]


def test_content_lines(spark):
    rows = [("",), ("a",), ("a\n",), ("a\r\nb\r\n",), ("\n",), ("a\n\nb",), ("a\r\r\n",)]
    got = [r[0] for r in spark.createDataFrame(rows, "c string")
           .select(content_lines("c")).collect()]
    assert got == [[], ["a"], ["a"], ["a", "b"], [""], ["a", "", "b"], ["a\r"]]


def test_report_laws(spark, tables_dir):
    files = read_table(spark, tables_dir, "text_files")
    per_file = ts.file_summary(files)
    total = ts.total_words(files).first().n_words
    assert per_file.agg(F.sum("n_words")).first()[0] == total
    assert ts.word_frequency(files).agg(F.sum("n")).first()[0] == total
    assert ts.words_per_line(files).agg(F.sum("n_words")).first()[0] == total
    assert per_file.where("n_letters < n_words").count() == 0
    lines = ts.line_count(files).first().n_lines
    assert ts.file_lines(files).count() == lines


def test_against_sql(spark, tables_dir):
    files = read_table(spark, tables_dir, "text_files")
    cases = [
        (ts.line_count(files), ts.LINE_COUNT_SQL),
        (ts.words_per_line(files), ts.WORDS_PER_LINE_SQL),
        (ts.letters_per_line(files), ts.LETTERS_PER_LINE_SQL),
        (ts.total_words(files), ts.TOTAL_WORDS_SQL),
        (ts.total_letters(files), ts.TOTAL_LETTERS_SQL),
        (ts.word_frequency(files), ts.WORD_FREQUENCY_SQL),
        (ts.top_word(files), ts.TOP_WORD_SQL),
        (ts.words_per_line_as_split(files), ts.WORDS_PER_LINE_AS_SPLIT_SQL),
        (ts.total_words_as_split(files), ts.TOTAL_WORDS_AS_SPLIT_SQL),
        (ts.file_lines(files), ts.LINE_NUMBERING_SQL),
        (ts.file_summary(files), ts.FILE_SUMMARY_SQL),
    ]
    for df, sql in cases:
        assert assert_matches_sql(df, sql, tables_dir) > 0


def test_vocabulary_estimate(spark, tables_dir):
    files = read_table(spark, tables_dir, "text_files")
    exact = ts.word_frequency(files).count()
    est = ts.vocabulary_size_approx(files).first().n_distinct
    assert abs(est - exact) <= 0.05 * exact
    # the estimate does not depend on how the input is split
    est2 = ts.vocabulary_size_approx(files.repartition(7)).first().n_distinct
    assert est2 == est


def test_words_are_lowered_after_extraction(spark):
    # the dotted capital I and the Kelvin sign lower-case to ASCII letters; they still separate words
    files = spark.createDataFrame([(1, "p", "İstanbul Kelvin The the")], "file_id bigint, path string, content string")
    got = {r.word: r.n for r in ts.word_frequency(files).collect()}
    assert got == {"stanbul": 1, "elvin": 1, "the": 2}
