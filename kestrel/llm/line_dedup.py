"""Drops lines that an earlier document already holds, such as banners, licences and menus.

A line is known by its key: without white space at its ends and with A-Z in lower case.  Every line's
128-bit hash goes, with its document and position, into ranges sorted by hash, document and position.
A range is read once as a stream: the first row of a hash names the document that keeps the line, and later
documents lose it.  The ranges split the lines of a common hash too; what such a line's first document is
then follows from one row that each range returns for its last hash.

The result is one compressed bitmap for each document, with a bit for each line to keep.  Texts move only
where they are cut by it.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, StringType

from kestrel.session import scratch_dir

LEAST_CHARS = 10
HASHES_AT_ONCE = 500_000

_DOC = ["unnamed", "doc", "text_hash"]
_KEY = ["high", "low"]
_DROP, _OPEN, _LAST = range(3)


def line_key(line: bytes) -> bytes | None:
    """What lines are compared by; None for lines that are too short to count."""
    key = line.strip().lower()  # on bytes, both follow ASCII only
    return key if len(key) >= 4 * LEAST_CHARS or len(key) >= LEAST_CHARS and len(key.decode()) >= LEAST_CHARS else None


def _saved(df: DataFrame, folder: str) -> DataFrame:
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def _identity() -> list[Column]:
    """What tells documents apart and orders them: those without a doc_id come last, each text on its own."""
    text_hash = F.xxhash64(F.col("text").cast("string"))
    return [F.col("doc_id").isNull().alias("unnamed"), F.coalesce(F.col("doc_id").cast("bigint"), text_hash).alias("doc"), text_hash.alias("text_hash")]


def _hashed(docs: DataFrame) -> DataFrame:
    """A row for each line that counts, and one without a hash for each document, where ``line`` is the number of lines."""
    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def rows() -> pa.RecordBatch:
            halves = np.frombuffer(b"".join(digests), np.int64).reshape(-1, 2)
            none = pa.nulls(len(texts), pa.int64())
            owners = pa.array(np.concatenate([np.repeat(texts, counts), texts]).astype(np.int64))
            own = [batch[c].take(owners) for c in _DOC]
            keys = [pa.concat_arrays([pa.array(halves[:, k]), none]) for k in range(2)]
            return pa.record_batch([*own, *keys, pa.array([*lines, *totals], pa.int32())], names=[*_DOC, *_KEY, "line"])

        for batch in batches:
            texts, counts, totals, digests, lines = [], [], [], [], []
            for i, text in enumerate(batch["text"]):
                parts = (text.as_py() or b"").split(b"\n")
                before = len(lines)
                for at, part in enumerate(parts):
                    if (key := line_key(part)) is not None:
                        digests.append(xxhash.xxh3_128_digest(key))
                        lines.append(at)
                texts.append(i)
                counts.append(len(lines) - before)
                totals.append(len(parts))
                if len(lines) >= HASHES_AT_ONCE:
                    yield rows()
                    texts, counts, totals, digests, lines = [], [], [], [], []
            if texts:
                yield rows()

    return docs.select(*_identity(), F.col("text").cast("binary").alias("text")).mapInArrow(
        split, "unnamed boolean, doc bigint, text_hash bigint, high bigint, low bigint, line int")


def _repeats(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Read a range in order and return the rows to drop.

    Rows of the range's first hash may follow an earlier range: those of its first document are returned as
    open.  The last hash is returned with its first document, for the ranges after this one.
    """
    names, last = ["kind", *_KEY, *_DOC, "line"], None  # last: hash and first document of the run so far
    opening = True
    for batch in batches:
        if not len(batch):
            continue
        high, low, unnamed, doc = (batch[c].to_numpy(zero_copy_only=False) for c in (*_KEY, "unnamed", "doc"))
        starts = np.append(last is None or last[:2] != (high[0], low[0]), (high[1:] != high[:-1]) | (low[1:] != low[:-1]))
        if last is not None and starts[0]:
            opening = False
        first, run = np.flatnonzero(starts), np.cumsum(starts) - 1
        owners = [column[first][run] if len(first) else column for column in (unnamed, doc)]
        if not starts[0]:
            until = first[0] if len(first) else len(doc)
            for k, owner in enumerate(owners):
                owners[k] = np.append(np.full(until, last[2 + k]), owner[until:])
        later = (unnamed != owners[0]) | (doc != owners[1])
        kinds = np.where(later, _DROP, -1)
        if opening:
            second = first[last is None:][:1]
            until = second[0] if len(second) else len(doc)
            kinds[:until][~later[:until]] = _OPEN
            opening = not len(second)
        last = high[-1], low[-1], owners[0][-1], owners[1][-1]
        kept = np.flatnonzero(kinds >= 0)
        yield pa.record_batch([pa.array(kinds[kept], pa.int32()), *[batch[c].take(pa.array(kept)) for c in names[1:]]], names=names)
    if last is not None:
        yield pa.record_batch([pa.array([v], t) for v, t in zip((_LAST, *last, None, None), (pa.int32(), pa.int64(), pa.int64(), pa.bool_(), pa.int64(), pa.int64(), pa.int32()), strict=True)], names=names)


@F.arrow_udf(BinaryType())
def _bitmap(n_lines: pa.Array, dropped: pa.Array) -> pa.Array:
    maps = []
    for n, lines in zip(n_lines.to_pylist(), dropped, strict=True):
        keep = np.ones(n, bool)
        keep[lines.values.to_numpy(zero_copy_only=False)] = False
        maps.append(zlib.compress(np.packbits(keep).tobytes(), 1))
    return pa.array(maps, pa.binary())


@F.arrow_udf(StringType())
def kept_text(text: pa.Array, keep: pa.Array) -> pa.Array:
    """The lines of a text that its bitmap keeps."""
    texts = []
    for own, packed in zip(text, keep, strict=True):
        lines = (own.as_py() or "").split("\n")
        bits = np.unpackbits(np.frombuffer(zlib.decompress(packed.as_py()), np.uint8), count=len(lines))
        texts.append("\n".join(lines[i] for i in np.flatnonzero(bits).tolist()))
    return pa.array(texts, pa.string())


def _marked(docs: DataFrame) -> DataFrame:
    """unnamed, doc, text_hash, n_lines, n_dropped and keep of each document; repeated rows have one in common."""
    folder = scratch_dir(docs.sparkSession, "line-dedup")
    lines = _saved(_hashed(docs), f"{folder}/lines")
    order = [*_KEY, *_DOC, "line"]
    ordered = lines.where("high is not null").select(*order).repartitionByRange(*order).sortWithinPartitions(*order)
    found = _saved(ordered.mapInArrow(_repeats, "kind int, high bigint, low bigint, unnamed boolean, doc bigint, text_hash bigint, line int"), f"{folder}/found")
    owners = found.where(F.col("kind") == _LAST).groupBy(*_KEY).agg(F.min(F.struct("unnamed", "doc")).alias("owner"))
    late = found.where(F.col("kind") == _OPEN).join(owners, _KEY).where(F.struct("unnamed", "doc") > F.col("owner"))
    dropped = found.where(F.col("kind") == _DROP).select(*_DOC, "line").unionByName(late.select(*_DOC, "line"))
    totals = lines.where("high is null").select(*_DOC, F.lit(None).cast("int").alias("line"), F.col("line").alias("n_lines"))
    both = totals.unionByName(dropped, allowMissingColumns=True).groupBy(*_DOC).agg(F.max("n_lines").alias("n_lines"), F.collect_set("line").alias("dropped"))
    return both.select(*_DOC, F.col("n_lines").cast("bigint").alias("n_lines"), F.size("dropped").cast("bigint").alias("n_dropped"), _bitmap("n_lines", "dropped").alias("keep"))


def mark_repeated_lines(docs: DataFrame) -> DataFrame:
    """doc_id, n_lines, n_dropped and ``keep`` of every row of ``docs`` (doc_id, text).

    ``keep`` is a bitmap compressed by zlib, the first line in the highest bit.  Keys of LEAST_CHARS characters
    or more that several documents hold lose all their lines but those in the least doc_id.  Rows of one
    doc_id are one document.  Rows without a doc_id come after all others, and each text of theirs is a
    document of its own.  A null or empty text is one empty line, which stays.  No rows give none.
    """
    return _with_marks(docs).select("record.doc_id", "n_lines", "n_dropped", "keep")


def _with_marks(docs: DataFrame) -> DataFrame:
    rows = docs.select(F.struct("*").alias("record"), *_identity())
    return rows.join(_marked(docs), _DOC).drop(*_DOC)


def without_repeated_lines(docs: DataFrame) -> DataFrame:
    """``docs`` with the lines cut from ``text`` that ``mark_repeated_lines`` doesn't keep."""
    text = F.when(F.col("n_dropped") > 0, kept_text("record.text", "keep")).otherwise(F.col("record.text"))
    return _with_marks(docs).select(*[text.alias(c) if c == "text" else F.col("record")[c].alias(c) for c in docs.columns])


def document_lines(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Lines of each document before and after repeated ones were dropped, with a digest of what stays."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    kept = F.sha2(kept_text("record.text", "keep"), 256)
    return _with_marks(docs).select("record.doc_id", "n_lines", "n_dropped", kept.alias("kept_sha256"))
