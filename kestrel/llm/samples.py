"""Bounded, repeatable samples of labelled rows for fitting models."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

SLICE = 500  # Spark cuts a ranking before the shuffle for limits up to 1,000


def held_out(doc_id) -> F.Column:
    """Whether a document is kept from every fit: one in five, by a checksum of its id."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % 5 == 0, F.lit(False))


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, per_label: int) -> DataFrame:
    """Up to ``per_label`` documents of each value of ``label``, chosen by a hash of their id.

    Only rows that are not held out count.  Texts are whole; the number of documents is bounded for any corpus.
    A label's documents are ranked in slices, each short enough that every task sends only its first ones on.
    Columns: doc_id, text and the label.
    """
    slices = -(-per_label // SLICE)
    order = Window.partitionBy(label, F.pmod(F.crc32(F.hex("doc_id")), F.lit(slices))).orderBy(F.xxhash64("doc_id"), "doc_id")
    chosen = (labels.where(F.col(label).isNotNull() & F.col("doc_id").isNotNull() & ~held_out("doc_id"))
              .select("doc_id", label)
              .withColumn("place", F.row_number().over(order))
              .where(F.col("place") <= per_label // slices)
              .groupBy("doc_id").agg(F.max(label).alias(label)))
    texts = docs.where(F.col("text").isNotNull()).select("doc_id", "text")
    return texts.join(F.broadcast(chosen), "doc_id")
