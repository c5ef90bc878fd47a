"""Text statistics over whole files: lines, words, letters and word frequencies.

Input is a DataFrame of files with ``file_id`` and ``content`` (one row per
file, copies counted separately).  Words are maximal runs of ASCII letters,
digits and underscore.  Totals never split content into lines, since a line
break is never inside a word; per-line results use ``posexplode`` on each
file's own row, so numbering needs no shuffle and no global window.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.functions.text import (content_lines, letter_count, split_token_count, word_count,
                                    words)
from kestrel.operators.ranking import top_k_per_group
from kestrel.session import build_session, scratch_dir
from kestrel.sources.tables import read_table


def file_lines(files: DataFrame) -> DataFrame:
    """One row per line of every file: file_id, line_no (from 1 in file order), value."""
    return (files
            .select("file_id", F.posexplode(content_lines("content")).alias("pos", "value"))
            .select("file_id", (F.col("pos") + 1).cast("bigint").alias("line_no"), "value"))


def _lower_words(files: DataFrame) -> DataFrame:
    """One row per word occurrence, lower-cased after extraction."""
    return files.select(F.explode(words("content")).alias("w")).select(F.lower("w").alias("word"))


def line_count(files: DataFrame) -> DataFrame:
    """Lines of all files, blank ones included (empty content has none)."""
    return files.agg(
        F.coalesce(F.sum(F.size(content_lines("content"))), F.lit(0)).cast("bigint").alias("n_lines"))


def words_per_line(files: DataFrame) -> DataFrame:
    """file_id, line_no and the words in that line."""
    return file_lines(files).select("file_id", "line_no", word_count("value").alias("n_words"))


def letters_per_line(files: DataFrame) -> DataFrame:
    """file_id, line_no and the word characters (letters, digits, underscore) in that line."""
    return file_lines(files).select("file_id", "line_no", letter_count("value").alias("n_letters"))


def total_words(files: DataFrame) -> DataFrame:
    """Words in all files (0 when there are none)."""
    return files.agg(F.coalesce(F.sum(word_count("content")), F.lit(0)).cast("bigint").alias("n_words"))


def total_letters(files: DataFrame) -> DataFrame:
    """Word characters in all files."""
    return files.agg(
        F.coalesce(F.sum(letter_count("content")), F.lit(0)).cast("bigint").alias("n_letters"))


def word_frequency(files: DataFrame) -> DataFrame:
    """(word, n) for every lower-cased word; the count is combined map-side before the shuffle."""
    return (_lower_words(files).groupBy("word").agg(F.count(F.lit(1)).alias("n")))


def top_word(files: DataFrame) -> DataFrame:
    """The most frequent word; ties go to the first word in code-point order."""
    return word_frequency(files).orderBy(F.desc("n"), F.asc("word")).limit(1)


def words_per_line_as_split(files: DataFrame) -> DataFrame:
    """Token count per line as Java's ``String.split("\\\\W+")`` gives it (see ``split_token_count``)."""
    return file_lines(files).select("file_id", "line_no", split_token_count("value").alias("n_words"))


def total_words_as_split(files: DataFrame) -> DataFrame:
    per_file = F.aggregate(F.transform(content_lines("content"), split_token_count),
                           F.lit(0).cast("bigint"), lambda acc, n: acc + n)
    return files.agg(F.coalesce(F.sum(per_file), F.lit(0)).cast("bigint").alias("n_words"))


def vocabulary_size_approx(files: DataFrame, rsd: float = 0.015) -> DataFrame:
    """HyperLogLog++ estimate of the distinct lower-cased words; sketches merge, so splits do not matter.

    A relative standard error of 1.5% (8192 registers) keeps a 5% error bound
    more than four standard errors away.
    """
    return _lower_words(files).agg(F.approx_count_distinct("word", rsd).cast("double").alias("n_distinct"))


def file_keywords(files: DataFrame, k: int = 5, folder: str | None = None) -> DataFrame:
    """The ``k`` words of each file with the highest n * ln(N / d): n times in the file, in d of all N files.

    Scores that agree to six decimals are ties, which go to the first word in code-point order.  The texts
    are read once: counts by file and word are written to ``folder``, by default a new one under the
    checkpoint folder, and both n and d come from there.
    """
    folder = folder or scratch_dir(files.sparkSession, "file_keywords")
    counts = (files.select("file_id", F.explode(words("content")).alias("w")).groupBy("file_id", F.lower("w").alias("word"))
              .agg(F.count(F.lit(1)).alias("n")))
    counts.write.parquet(folder)
    counts = files.sparkSession.read.parquet(folder)
    found_in = counts.groupBy("word").agg(F.count(F.lit(1)).alias("d"))
    scored = counts.join(found_in, "word").withColumn("score", F.col("n") * F.ln(F.lit(files.count()) / F.col("d")))
    return (top_k_per_group(scored, ["file_id"], [F.desc(F.round("score", 6)), F.asc("word")], k)
            .select("file_id", "rank", "word", "score"))


def file_summary(files: DataFrame) -> DataFrame:
    """One row per file: file_id, path, n_lines, n_words, n_letters."""
    return files.select(
        "file_id", "path",
        F.size(content_lines("content")).cast("bigint").alias("n_lines"),
        word_count("content").alias("n_words"),
        letter_count("content").alias("n_letters"))


def text_file_report(files: DataFrame, output_dir: str | None = None) -> DataFrame:
    """Per-file summary; with ``output_dir`` also writes per-line counts and the word-frequency table.

    With an output folder the file contents are read twice (per-line counts,
    word frequencies); the summary is then derived from the written per-line
    table and the files' ids and paths, which Parquet reads without contents.
    """
    if not output_dir:
        return file_summary(files)
    lines = file_lines(files).select(
        "file_id", "line_no", word_count("value").alias("n_words"),
        letter_count("value").alias("n_letters"))
    lines.write.mode("errorifexists").parquet(f"{output_dir}/line_counts")
    word_frequency(files).write.mode("errorifexists").parquet(f"{output_dir}/word_frequency")
    per_file = (files.sparkSession.read.parquet(f"{output_dir}/line_counts").groupBy("file_id")
                .agg(F.count(F.lit(1)).alias("n_lines"), F.sum("n_words").alias("n_words"),
                     F.sum("n_letters").alias("n_letters")))
    return (files.select("file_id", "path").join(per_file, "file_id", "left")
            .select("file_id", "path",
                    *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c)
                      for c in ("n_lines", "n_words", "n_letters")]))


# Jobs over a folder of tables: each takes (spark, folder) and returns a DataFrame.

def _files(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "text_files")


def line_count_job(spark: SparkSession, folder: str) -> DataFrame:
    return line_count(_files(spark, folder))


def words_per_line_job(spark: SparkSession, folder: str) -> DataFrame:
    return words_per_line(_files(spark, folder))


def total_words_job(spark: SparkSession, folder: str) -> DataFrame:
    return total_words(_files(spark, folder))


def letters_per_line_job(spark: SparkSession, folder: str) -> DataFrame:
    return letters_per_line(_files(spark, folder))


def total_letters_job(spark: SparkSession, folder: str) -> DataFrame:
    return total_letters(_files(spark, folder))


def word_frequency_job(spark: SparkSession, folder: str) -> DataFrame:
    return word_frequency(_files(spark, folder))


def top_word_job(spark: SparkSession, folder: str) -> DataFrame:
    return top_word(_files(spark, folder))


def words_per_line_as_split_job(spark: SparkSession, folder: str) -> DataFrame:
    return words_per_line_as_split(_files(spark, folder))


def total_words_as_split_job(spark: SparkSession, folder: str) -> DataFrame:
    return total_words_as_split(_files(spark, folder))


def vocabulary_size_approx_job(spark: SparkSession, folder: str) -> DataFrame:
    return vocabulary_size_approx(_files(spark, folder))


def line_numbering_job(spark: SparkSession, folder: str) -> DataFrame:
    return file_lines(_files(spark, folder))


def file_keywords_job(spark: SparkSession, folder: str) -> DataFrame:
    return file_keywords(_files(spark, folder))


def text_file_report_job(spark: SparkSession, folder: str) -> DataFrame:
    """Report with side tables written under a new scratch folder of the checkpoint root."""
    return text_file_report(_files(spark, folder), scratch_dir(spark, "text_file_report"))


def main(argv: list[str] | None = None) -> None:
    """``python -m kestrel.plans.text_stats --input DIR --output DIR``: run the text report."""
    parser = argparse.ArgumentParser(description=main.__doc__)
    parser.add_argument("--input", required=True, help="folder holding text_files.parquet")
    parser.add_argument("--output", required=True, help="folder for the report tables")
    args = parser.parse_args(argv)
    spark = build_session(app_name="text_file_report")
    report = text_file_report(read_table(spark, args.input, "text_files"), args.output)
    report.write.mode("errorifexists").parquet(f"{args.output}/file_summary")
    report.orderBy("file_id").show(20, truncate=False)


# Reference SQL (DuckDB) over the table views, used by the tests.
_LINES_SQL = """
  SELECT file_id, unnest(generate_series(1, len(ls))) AS line_no, unnest(ls) AS value
  FROM (SELECT file_id,
               CASE WHEN content = '' THEN []::VARCHAR[]
                    ELSE list_transform(string_split(regexp_replace(content, '\\n$', ''), chr(10)),
                                        lambda x: regexp_replace(x, '\\r$', '')) END AS ls
        FROM text_files)"""
LINE_COUNT_SQL = f"SELECT CAST(count(*) AS BIGINT) AS n_lines FROM ({_LINES_SQL})"
WORDS_PER_LINE_SQL = f"""SELECT file_id, CAST(line_no AS BIGINT) AS line_no,
  CAST(len(regexp_extract_all(value, '[A-Za-z0-9_]+')) AS BIGINT) AS n_words FROM ({_LINES_SQL})"""
LETTERS_PER_LINE_SQL = f"""SELECT file_id, CAST(line_no AS BIGINT) AS line_no,
  CAST(length(regexp_replace(value, '[^A-Za-z0-9_]', '', 'g')) AS BIGINT) AS n_letters FROM ({_LINES_SQL})"""
TOTAL_WORDS_SQL = """SELECT CAST(coalesce(sum(len(regexp_extract_all(content, '[A-Za-z0-9_]+'))), 0) AS BIGINT)
  AS n_words FROM text_files"""
TOTAL_LETTERS_SQL = """SELECT CAST(coalesce(sum(length(regexp_replace(content, '[^A-Za-z0-9_]', '', 'g'))), 0)
  AS BIGINT) AS n_letters FROM text_files"""
WORD_FREQUENCY_SQL = """SELECT lower(w) AS word, count(*) AS n
  FROM (SELECT unnest(regexp_extract_all(content, '[A-Za-z0-9_]+')) AS w FROM text_files)
  GROUP BY 1"""
FILE_KEYWORDS_SQL = """WITH c AS (SELECT file_id, lower(w) AS word, count(*) AS n FROM (
    SELECT file_id, unnest(regexp_extract_all(content, '[A-Za-z0-9_]+')) AS w FROM text_files) GROUP BY ALL),
  s AS (SELECT file_id, word, n * ln((SELECT count(*) FROM text_files) / count(*) OVER (PARTITION BY word)) AS score FROM c)
  SELECT file_id, CAST(r AS INTEGER) AS rank, word, score FROM (SELECT *, row_number() OVER (
    PARTITION BY file_id ORDER BY round(score, 6) DESC, word) AS r FROM s) WHERE r <= 5"""
TOP_WORD_SQL = f"SELECT word, n FROM ({WORD_FREQUENCY_SQL}) ORDER BY n DESC, word LIMIT 1"
_SPLIT_TOKENS = """CASE WHEN value = '' THEN 1
       WHEN NOT regexp_matches(value, '[A-Za-z0-9_]') THEN 0
       ELSE len(regexp_split_to_array(regexp_replace(value, '[^A-Za-z0-9_]+$', ''), '[^A-Za-z0-9_]+')) END"""
WORDS_PER_LINE_AS_SPLIT_SQL = f"""SELECT file_id, CAST(line_no AS BIGINT) AS line_no,
  CAST({_SPLIT_TOKENS} AS BIGINT) AS n_words FROM ({_LINES_SQL})"""
TOTAL_WORDS_AS_SPLIT_SQL = f"""SELECT CAST(coalesce(sum({_SPLIT_TOKENS}), 0) AS BIGINT) AS n_words
  FROM ({_LINES_SQL})"""
LINE_NUMBERING_SQL = f"SELECT file_id, CAST(line_no AS BIGINT) AS line_no, value FROM ({_LINES_SQL})"
FILE_SUMMARY_SQL = """SELECT file_id, path,
  CAST(CASE WHEN content = '' THEN 0 ELSE len(string_split(regexp_replace(content, '\\n$', ''), chr(10))) END
       AS BIGINT) AS n_lines,
  CAST(len(regexp_extract_all(content, '[A-Za-z0-9_]+')) AS BIGINT) AS n_words,
  CAST(length(regexp_replace(content, '[^A-Za-z0-9_]', '', 'g')) AS BIGINT) AS n_letters
FROM text_files"""

if __name__ == "__main__":
    main()
