"""Plain-text files read line by line, with line numbers in file order however the files are split.

``spark.read.text`` gives no row index, and a global window would put every
line in one task.  Instead each line gets ``monotonically_increasing_id()`` at
the scan, which rises by one per row within a task, and a split is one
contiguous run of rows inside one task.  A small table of split sizes
(one row per file split) gives each split's first line number by a running
sum per file, and is joined back by split.  Only that table is shuffled and
sorted; the lines themselves are never repartitioned.  Row ids depend only on
how the files are split, which is the same for both reads of the input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """One row per line (``value``); lines end at line feeds, one trailing carriage return is dropped."""
    return (spark.read.option("lineSep", "\n").text(path)
            .select(F.regexp_replace("value", "\r\\z", "").alias("value")))


def numbered_lines(spark: SparkSession, path: str, work_dir: str | None = None) -> DataFrame:
    """file_path, line_no (from 1 in file order) and value for every line of every file under ``path``.

    The table of split offsets is written once under ``work_dir`` (a new
    folder of the checkpoint root by default), so the input is read twice:
    once to size the splits and once for the numbered lines.
    """
    def scan() -> DataFrame:
        return (spark.read.option("lineSep", "\n").text(path)
                .select(F.col("_metadata.file_path").alias("file_path"),
                        F.col("_metadata.file_block_start").alias("split_start"),
                        F.monotonically_increasing_id().alias("_row"),
                        F.regexp_replace("value", "\r\\z", "").alias("value")))

    splits = scan().groupBy("file_path", "split_start").agg(
        F.min("_row").alias("_first_row"), F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy("file_path").orderBy("split_start").rowsBetween(
        Window.unboundedPreceding, -1)
    offsets = splits.select("file_path", "split_start", "_first_row",
                            F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_lines_before"))
    if work_dir is None:
        from kestrel.session import scratch_dir
        work_dir = scratch_dir(spark, "numbered_lines")
    offsets.write.mode("errorifexists").parquet(f"{work_dir}/split_offsets")
    table = spark.read.parquet(f"{work_dir}/split_offsets")
    joined = scan().join(table, ["file_path", "split_start"])
    return joined.select(
        "file_path",
        (F.col("_row") - F.col("_first_row") + F.col("_lines_before") + 1).alias("line_no"),
        "value")


def read_line_archive(spark: SparkSession, path: str) -> DataFrame:
    """Lines of the text part files written by a streaming text sink (its log hides uncommitted files)."""
    return read_lines(spark, path)
