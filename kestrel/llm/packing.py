"""Packs tokenised documents into training sequences of several context sizes.

Every document (its ids and an end id) is routed to the tier of the smallest context size that
holds it.  Longer ones first fill whole windows of the largest size.  Each tier's windows start
with one of its own documents; the gap behind it is filled with the longest documents of shorter
tiers that fit, and its last tokens with the head of one that does not.  What is left over in the
end fills windows of smaller powers of two exactly, so no sequence needs padding.  Windows are then
dealt to step groups of equal token counts.

Packing works on pools of documents inside each task: nothing is shuffled, memory is bounded by the
pool and the longest document, and a lost task is simply run again.
"""

from __future__ import annotations

import heapq
import os
from bisect import bisect_right, insort
from collections.abc import Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.llm.word_tokens import chunk_tokens

WINDOW = 4096
TIERS = (4096, 2048, 1024, 512)
STEP_TOKENS = 16 * WINDOW
POOL_TOKENS = 512 * WINDOW
END_ID = 2

PACKED = ("doc_id bigint, start bigint, ids binary, doc_tokens bigint, sequence_id bigint, "
          "offset bigint, window int, step_group bigint")

Piece = tuple[int, int, int]  # document's place in the pool, first id, number of ids


def fill_windows(lengths: list[int], tiers: tuple[int, ...] = TIERS) -> list[tuple[int, list[Piece]]]:
    """Windows (size, pieces) that hold every id of documents with these lengths, without gaps.

    Sizes are those of ``tiers`` (powers of two, descending) and, for the rest, smaller powers of two.
    """
    windows: list[tuple[int, list[Piece]]] = []
    waiting: list[tuple[int, int, int]] = []  # (ids left, document, first id), ascending
    largest = tiers[0]
    for doc, length in enumerate(lengths):
        whole = length - length % largest
        windows += [(largest, [(doc, at, largest)]) for at in range(0, whole, largest)]
        if length > whole:
            waiting.append((length - whole, doc, whole))
    waiting.sort()
    left = sum(w[0] for w in waiting)
    while waiting:
        longest = waiting[-1][0]
        size = next((t for t in reversed(tiers) if t >= longest), largest)
        if size > left:
            size = 1 << (left.bit_length() - 1)
        gap, pieces = size, []
        while gap:
            at = bisect_right(waiting, (gap, len(lengths), 0)) - 1
            count, doc, start = waiting.pop(at if at >= 0 else 0)
            taken = min(count, gap)
            pieces.append((doc, start, taken))
            if taken < count:
                insort(waiting, (count - taken, doc, start + taken))
            gap -= taken
        left -= size
        windows.append((size, pieces))
    return windows


def deal_steps(sizes: list[int], step_tokens: int = STEP_TOKENS) -> list[int]:
    """A step group for each window: the largest go first, each to the group with the fewest tokens."""
    groups = [(0, g) for g in range(max(1, -(-sum(sizes) // step_tokens)))]
    step = [0] * len(sizes)
    for i in sorted(range(len(sizes)), key=lambda i: -sizes[i]):
        tokens, g = groups[0]
        step[i] = g
        heapq.heapreplace(groups, (tokens + sizes[i], g))
    return step


def pack_documents(docs: DataFrame, tokenizer_path: str, tiers: tuple[int, ...] = TIERS,
                   step_tokens: int = STEP_TOKENS, end_id: int = END_ID) -> DataFrame:
    """One row for each piece of a document in a sequence, with its ids.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored.  A null or empty text is a
    document of the end id alone.  Repeated rows are packed as often as they occur; a null ``doc_id``
    stays null.  An empty table gives no rows.  ``window`` is the sequence's length, always a power
    of two; ``step_group`` names the optimiser step that the sequence belongs to.
    """
    end = end_id.to_bytes(4, "little")
    schema = pa.schema([("doc_id", pa.int64()), ("start", pa.int64()), ("ids", pa.binary()),
                        ("doc_tokens", pa.int64()), ("sequence_id", pa.int64()), ("offset", pa.int64()),
                        ("window", pa.int32()), ("step_group", pa.int64())])

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = chunk_tokens(tokenizer_path)
        first = TaskContext.get().partitionId() << 32
        next_sequence = next_step = first
        pool: list[tuple[int | None, bytes]] = []
        pooled = 0

        def packed() -> Iterator[pa.RecordBatch]:
            nonlocal next_sequence, next_step
            windows = fill_windows([len(ids) // 4 for _, ids in pool], tiers)
            steps = deal_steps([size for size, _ in windows], step_tokens)
            rows = []
            for (size, pieces), step in zip(windows, steps, strict=True):
                offset = 0
                for doc, start, count in pieces:
                    doc_id, ids = pool[doc]
                    rows.append((doc_id, start, ids[4 * start:4 * (start + count)], len(ids) // 4,
                                 next_sequence, offset, size, next_step + step))
                    offset += count
                next_sequence += 1
            next_step += max(steps, default=-1) + 1
            for at in range(0, len(rows), 2000):
                columns = zip(*rows[at:at + 2000], strict=True)
                yield pa.record_batch([pa.array(c, f.type) for c, f in zip(columns, schema, strict=True)],
                                      schema=schema)

        for batch in batches:
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"], strict=True):
                ids = tokens.ids(text.as_py() or "") + end
                pool.append((doc_id, ids))
                pooled += len(ids) // 4
                if pooled >= POOL_TOKENS:
                    yield from packed()
                    pool, pooled = [], 0
        yield from packed()

    rows = docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string"))
    return rows.mapInArrow(pack, PACKED)


def packed_sequences(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Where every piece of every document lies in the packed sequences, with a checksum of its ids."""
    packed = pack_documents(spark.read.parquet(f"{sf_dir}/documents.parquet"),
                            os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    return packed.select("doc_id", "start", (F.length("ids") / 4).cast("bigint").alias("length"),
                         F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset",
                         "window", "step_group")
