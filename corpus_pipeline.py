"""Turns raw documents into packed training sequences.

Junk is rejected, one document of each group of near duplicates stays, documents that hold benchmark
questions go, credentials are blanked out, and the rest is packed.  Each stage is written and read again
by the next, so that a lost executor never repeats more than one stage.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kestrel.llm.decontamination import find_contamination
from kestrel.llm.ngram_join import one_of_each_group, row_key
from kestrel.llm.packing import pack_documents
from kestrel.llm.quality import judge_quality
from kestrel.llm.secrets import grow_ledger, redacted, with_secrets
from kestrel.session import scratch_dir


def keep_sound_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass the base rules and are no outliers in their language and source."""
    kept = judge_quality(docs.select("doc_id", "text", "lang", "source")).where("kept").select("doc_id", "text_hash").distinct()
    same = docs["doc_id"].eqNullSafe(kept["doc_id"]) & (F.xxhash64(docs["text"]) == kept["text_hash"])
    return docs.join(kept, same, "left_semi")


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The document with the least doc_id of each group of near duplicates; of repeated rows, one."""
    copies = Window.partitionBy("_row").orderBy(F.lit(1))
    kept = docs.withColumn("_row", row_key()).join(one_of_each_group(docs).withColumnRenamed("row", "_row"), "_row", "left_semi")
    return kept.withColumn("_copy", F.row_number().over(copies)).where("_copy = 1").select(docs.columns)


def drop_benchmark_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without a benchmark question, also with changed numbers, names and units."""
    keyed = docs.withColumn("_row", row_key())
    found = find_contamination(keyed.select(F.col("_row").alias("doc_id"), "text"), spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
    return keyed.join(found.select(F.col("doc_id").alias("_row")).distinct(), "_row", "left_anti").select(docs.columns)


def blank_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with their credentials replaced by a mark.

    The setting ``spark.kestrel.secretLedger`` may name a folder that keeps the ledger for later runs.
    """
    ledger = spark.conf.get("spark.kestrel.secretLedger", None) or scratch_dir(spark, "secret-ledger")
    others = [c for c in docs.columns if c != "text"]
    rows = docs.select("text", F.struct(*others).alias("record"))
    found = with_secrets(rows, grow_ledger(rows, ledger)).withColumn("text", redacted("text", "secrets"))
    changed = {"text": F.col("text"), "n_chars": F.length("text").cast("bigint")}
    return found.select(*[changed.get(c, F.col("record")[c]).alias(c) for c in docs.columns])


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The training sequences, one row for each piece of a document."""
    return pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


STAGES = [
    ("quality rules", keep_sound_texts),
    ("n-gram Jaccard join", keep_one_of_each_group),
    ("benchmark decontamination", drop_benchmark_texts),
    ("secret scans", blank_secrets),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents; every result is written below the checkpoint folder."""
    docs, folder = spark.read.parquet(f"{sf_dir}/documents.parquet"), scratch_dir(spark, "corpus-pipeline")
    for i, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{i}")
        docs = spark.read.parquet(f"{folder}/{i}")
    return docs
