"""Deals documents into shards of equal bytes in the order of a key, by histogram sort.

The boundaries between shards are found before any text moves.  Candidate boundaries (probes) are sent
to all partitions, which count the exact bytes and rows below each; the counts add up to a histogram,
and the interval around each wanted boundary gets finer probes until the bytes below it are near enough
or no key lies between.  Then all rows are exchanged once.

Shards are cut further into pieces that one task can sort.  As the histogram also counts rows, each
piece knows its first slot, and slots stay gapless without numbering a shard in a single task.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kestrel.session import scratch_dir

SHARDS = 8
PIECE_BYTES = 32 << 20
MAX_PIECES = 20_000
TOLERANCE = 0.001  # of a piece's bytes
PROBES = 48  # in each interval and round

_LOW = 1 << 63


def _join(high: int, low: int) -> int:
    """Both parts of a key as one number that sorts the same."""
    return ((high + _LOW) << 64) | (low + _LOW)


def _split(key: int) -> tuple[int, int]:
    return (key >> 64) - _LOW, (key & ((1 << 64) - 1)) - _LOW


class Boundaries:
    """Sorted keys; tells how many of them are at or below each row's key."""

    def __init__(self, keys: list[int]):
        parts = np.array([_split(k) for k in keys], np.int64).reshape(-1, 2)
        self.high, self.low = parts[:, 0], parts[:, 1]

    def at_or_below(self, high: np.ndarray, low: np.ndarray) -> np.ndarray:
        first = np.searchsorted(self.high, high, "left")
        last = np.searchsorted(self.high, high, "right")
        for at in np.unique(first[first < last]):
            rows = np.flatnonzero((first == at) & (last > at))
            same = self.low[at:last[rows[0]]]
            last[rows] = at + np.searchsorted(same, low[rows], "right")
        return last


def histogram(keys: DataFrame, probes: list[int]) -> tuple[np.ndarray, np.ndarray]:
    """Exact bytes and rows below each probe; every partition sends at most one row for each gap."""
    schema = pa.schema([("gap", pa.int32()), ("bytes", pa.int64()), ("n", pa.int64())])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bounds = Boundaries(probes)
        total = np.zeros((2, len(probes) + 1), np.int64)
        for batch in batches:
            gap = bounds.at_or_below(batch["high"].to_numpy(), batch["low"].to_numpy())
            np.add.at(total[0], gap, batch["size"].to_numpy())
            total[1] += np.bincount(gap, minlength=len(probes) + 1)
        used = np.flatnonzero(total[1])
        yield pa.record_batch([pa.array(used, pa.int32()), total[0][used], total[1][used]], schema=schema)

    rows = keys.mapInArrow(count, "gap int, bytes bigint, n bigint").groupBy("gap").agg(F.sum("bytes"), F.sum("n")).collect()
    gaps = np.zeros((2, len(probes) + 1), np.int64)
    for gap, size, n in rows:
        gaps[:, gap] = size, n
    below = gaps.cumsum(axis=1)[:, :-1]
    return below[0], below[1]


def find_boundaries(keys: DataFrame, pieces: int, low: int, high: int, total: tuple[int, int],
                    tolerance: float = TOLERANCE) -> tuple[list[int], list[int]]:
    """Keys that cut the rows into ``pieces`` of equal bytes, and the exact number of rows below each."""
    # for each boundary: the interval that holds it, as (key, bytes below, rows below) at both ends
    open_at = {i: ((low, 0, 0), (high + 1, *total)) for i in range(1, pieces)}
    found: dict[int, tuple[int, int, int]] = {}
    near = tolerance * total[0] / pieces
    while open_at:
        probes = sorted({a[0] + (b[0] - a[0]) * j // (PROBES + 1) for a, b in open_at.values() for j in range(1, PROBES + 1)})
        size, rows = histogram(keys, probes)
        known = list(zip(probes, size.tolist(), rows.tolist(), strict=True))
        for i, (a, b) in list(open_at.items()):
            want = total[0] * i / pieces
            at = int(np.searchsorted(size, want, "right"))
            a = max(a, known[at - 1]) if at else a
            b = min(b, known[at]) if at < len(known) else b
            best = min(a, b, key=lambda p: abs(p[1] - want))
            if abs(best[1] - want) <= near or b[0] - a[0] <= 1:
                found[i] = best
                del open_at[i]
            else:
                open_at[i] = (a, b)
    order = [found[i] for i in range(1, pieces)]
    return [k for k, _, _ in order], [n for _, _, n in order]


def shard_documents(docs: DataFrame, shards: int = SHARDS, key: str = "doc_id") -> DataFrame:
    """``docs`` with size, shard and slot; shards follow the order of ``key`` (a whole number).

    The size is the text's bytes plus one.  Rows with equal keys are ordered by a hash of their text, so
    that one key may be cut between shards; only repeated rows always stay together.  A null key sorts
    first and a null text has size 1.  An empty table gives no rows.  Existing columns with these names
    are replaced.
    """
    spark = docs.sparkSession
    size = F.coalesce(F.octet_length("text"), F.lit(0)).cast("bigint") + 1
    high = F.coalesce(F.col(key).cast("bigint"), F.lit(-(1 << 63)))
    low = F.xxhash64("text")
    folder = scratch_dir(spark, "shard-keys")
    docs.select(high.alias("high"), low.alias("low"), size.alias("size")).write.parquet(folder)
    keys = spark.read.schema("high bigint, low bigint, size bigint").parquet(folder)
    least, most, total, n = keys.agg(F.min("high"), F.max("high"), F.sum("size"), F.count("*")).first()
    cuts, below = [], []
    per_shard = 1
    if n:
        per_shard = max(1, min(MAX_PIECES // shards, -(-total // (shards * PIECE_BYTES))))
        cuts, below = find_boundaries(keys, shards * per_shard, _join(least, -_LOW), _join(most, _LOW - 1), (total, n))
    first_slots = np.array([0, *below], np.int64)
    shard_starts = first_slots[::per_shard]

    @F.pandas_udf("struct<piece: int, shard: int, first: bigint>")
    def place(high: pd.Series, low: pd.Series) -> pd.DataFrame:
        piece = Boundaries(cuts).at_or_below(high.to_numpy(), low.to_numpy())
        shard = piece // per_shard
        return pd.DataFrame({"piece": piece, "shard": shard, "first": first_slots[piece] - shard_starts[shard]})

    order = Window.partitionBy("_at.piece").orderBy("_high", "_low")
    return (docs.withColumns({"size": size, "_high": high, "_low": low})
            .withColumn("_at", place("_high", "_low"))
            .withColumn("slot", F.col("_at.first") + F.row_number().over(order) - 1)
            .withColumn("shard", F.col("_at.shard")).drop("_high", "_low", "_at"))


def document_shards(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Where each document lies in eight shards of nearly equal bytes."""
    dealt = shard_documents(spark.read.parquet(f"{sf_dir}/documents.parquet"))
    return dealt.select("doc_id", "size", F.crc32(F.coalesce("text", F.lit("")).cast("binary")).alias("text_crc32"),
                        F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))
