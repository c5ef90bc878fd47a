"""Mines hard negatives: vectors of another label that score nearly as high for an anchor as its positives.

Scores are exact integer inner products.  The candidates lie on a Hilbert curve through all dimensions, cut
into blocks of BLOCK vectors: one row of a Parquet table each, with the least and the greatest value of
every dimension (its zone map).  These bounds alone, read without the vectors, limit the score of an anchor
with anything in a block.  Only blocks whose scores may fall into a wanted window are then read for it:

1. An anchor's own block, where its neighbours are, gives a first bound for the score of its positives.
2. Blocks that may hold better ones are read, which gives the positives.
3. Each positive opens a window of scores for its negatives; blocks that reach into one are read.

Anchors form groups that meet one block at a time, so neither all anchors nor all vectors come together.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kestrel.operators.ranking import top_k_per_group
from kestrel.session import scratch_dir, setting

SCALE = 256
POSITIVES = 5
NEGATIVES = 3
WINDOW = (50, 95)        # scores of negatives, in percent of the positive's
BLOCK = 512              # vectors in a block
PAGE = 128               # zone maps that are tested at once, about
ANCHORS = 1024           # anchors in a group
CURVE_BITS = 4           # cells of the curve in each dimension, as a power of two
LARGEST = 1 << 31        # scaled components stay below
WIDE_ROWS = "8"          # rows with whole blocks that Spark hands over at once
HELD_GROUPS = 64         # groups whose best scores a task holds

_MOST = np.iinfo(np.int64).max
_GROUP = "ids binary, labels binary, vectors binary, owners binary, tags binary, tag_scores binary, low binary, high binary"
_ROW = ("label", "vector", "anchor")


def hilbert_keys(cells: np.ndarray, bits: int) -> np.ndarray:
    """Place of each row of ``cells`` (integers of so many bits) on the Hilbert curve, as bytes that sort like it."""
    x = cells.T.astype(np.uint32)
    for bit in reversed(range(1, bits)):
        low = np.uint32((1 << bit) - 1)
        for i in range(len(x)):
            # the cell's upper half is passed backwards, its lower half with two dimensions exchanged
            upper = (x[i] >> np.uint32(bit) & np.uint32(1)).astype(bool)
            exchanged = np.where(upper, np.uint32(0), (x[0] ^ x[i]) & low)
            x[0] ^= np.where(upper, low, exchanged)
            x[i] ^= exchanged
    x = np.bitwise_xor.accumulate(x, axis=0)
    turned = np.zeros(x.shape[1], np.uint32)
    for bit in range(1, bits):
        turned ^= np.where(x[-1] >> np.uint32(bit) & np.uint32(1), np.uint32((1 << bit) - 1), np.uint32(0))
    x ^= turned
    return np.packbits(np.concatenate([x >> np.uint32(bit) & np.uint32(1) for bit in reversed(range(bits))]).T.astype(np.uint8), axis=1)


def products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact inner products of the rows of two integer matrices."""
    largest = int(np.abs(a).max(initial=0)) * int(np.abs(b).max(initial=0)) * a.shape[1]
    if largest < 1 << 53:
        return (a.astype(np.float64) @ b.T.astype(np.float64)).astype(np.int64)
    return a.astype(np.int64) @ b.T.astype(np.int64)


def score_bounds(anchors: np.ndarray, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Least and greatest score of each anchor with anything between the corners ``low`` and ``high`` of each block."""
    above, below = np.maximum(anchors, 0), np.minimum(anchors, 0)
    return products(above, low) + products(below, high), products(above, high) + products(below, low)


def first_of_each(owners: np.ndarray, scores: np.ndarray, ids: np.ndarray, k: int) -> np.ndarray:
    """Where the k highest scores of each owner are, ties by smaller id."""
    order = np.lexsort((ids, -scores, owners))
    sorted_owners = owners[order]
    return order[np.arange(len(order)) - np.searchsorted(sorted_owners, sorted_owners) < k]


def _saved(df: DataFrame, folder: str) -> DataFrame:
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def _saved_wide(df: DataFrame, folder: str) -> DataFrame:
    """As ``_saved``, for steps whose rows hold whole blocks or groups."""
    with setting(df.sparkSession, "spark.sql.execution.arrow.maxRecordsPerBatch", WIDE_ROWS):
        return _saved(df, folder)


def _numbers(stored: pa.Scalar, kind: type = np.int64) -> np.ndarray:
    return np.frombuffer(stored.as_buffer(), kind)


def _sound(vectors: DataFrame, anchor: Column) -> DataFrame:
    """vec_id, label, scaled vector and whether it is an anchor, once for each vec_id."""
    usable = F.forall("embedding", lambda x: x.isNotNull() & (F.abs(x.cast("double")) * SCALE < LARGEST))
    scaled = F.transform("embedding", lambda x: F.floor(x.cast("double") * SCALE).cast("int"))
    rows = vectors.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & usable).select(
        F.col("vec_id").cast("bigint").alias("vec_id"),
        F.struct(F.col("label").cast("bigint").alias("label"), scaled.alias("vector"), F.coalesce(anchor, F.lit(False)).alias("anchor")).alias("row"))
    return rows.groupBy("vec_id").agg(F.min("row").alias("row")).select("vec_id", "row.*")


def _blocks(rows: DataFrame, folder: str) -> DataFrame:
    """The vectors in blocks along the curve: block, ids, labels, vectors, anchors, low and high corner, and kinds (labels in it)."""
    rows = _saved(rows, f"{folder}/rows")
    size, least, most = rows.agg(F.max(F.size("vector")), F.min(F.array_min("vector")), F.max(F.array_max("vector"))).first()
    size, least, cell = max(size or 0, 1), least or 0, max(1, -(-((most or 0) - (least or 0) + 1) // (1 << CURVE_BITS)))

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            matrix = np.zeros((len(batch), size), np.int32)
            lists = batch["vector"]
            lengths = np.diff(lists.offsets.to_numpy())
            matrix[np.arange(size) < lengths[:, None]] = lists.flatten().to_numpy()
            keys = hilbert_keys((matrix.astype(np.int64) - least).clip(0) // cell, CURVE_BITS)
            yield pa.record_batch([batch["vec_id"], batch["label"], pa.array([row.tobytes() for row in matrix], pa.binary()), batch["anchor"],
                                   pa.array([key.tobytes() for key in keys], pa.binary())], names=["vec_id", *_ROW, "place"])

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None
        for batch in batches:
            held = pa.Table.from_batches([batch] if held is None else [*held.to_batches(), batch])
            while len(held) >= BLOCK:
                yield packed(held[:BLOCK])
                held = held[BLOCK:]
        if held is not None and len(held):
            yield packed(held)

    def packed(rows: pa.Table) -> pa.RecordBatch:
        ids, labels, anchors = (rows[c].to_numpy() for c in ("vec_id", "label", "anchor"))
        vectors = np.frombuffer(b"".join(rows["vector"].to_pylist()), np.int32).reshape(-1, size)
        stored = [x.tobytes() for x in (ids, labels, vectors, anchors, vectors.min(0), vectors.max(0))]
        return pa.record_batch([*[pa.array([x], pa.binary()) for x in stored], pa.array([np.unique(labels)], pa.list_(pa.int64()))],
                               names=["ids", "labels", "vectors", "anchors", "low", "high", "kinds"])

    placed = _saved(rows.mapInArrow(place, "vec_id bigint, label bigint, vector binary, anchor boolean, place binary"), f"{folder}/placed")
    ordered = placed.repartitionByRange("place", "vec_id").sortWithinPartitions("place", "vec_id")
    blocks = ordered.mapInArrow(pack, "ids binary, labels binary, vectors binary, anchors binary, low binary, high binary, kinds array<bigint>")
    return _saved(blocks.withColumn("block", F.monotonically_increasing_id()), f"{folder}/blocks")


def _anchor_groups(blocks: DataFrame, folder: str) -> DataFrame:
    """Anchors in groups along the curve, each asking for scores no lower than its fifth positive's in its own block."""
    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, count = [], 0
        for batch in batches:
            for row in batch.to_pylist():
                ids, labels, anchors = (np.frombuffer(row[c], t) for c, t in (("ids", np.int64), ("labels", np.int64), ("anchors", bool)))
                vectors, at = np.frombuffer(row["vectors"], np.int32).reshape(len(ids), -1), np.flatnonzero(anchors)
                if not len(at):
                    continue
                scores = products(vectors[at], vectors)
                alike = (labels[at][:, None] == labels) & (at[:, None] != np.arange(len(ids)))
                ranked = -np.sort(-np.where(alike, scores, -_MOST), axis=1)
                low = ranked[:, POSITIVES - 1] if len(ids) >= POSITIVES else np.full(len(at), -_MOST)
                held.append((ids[at], labels[at], vectors[at], low))
                count += len(at)
                if count >= ANCHORS:
                    yield group(held)
                    held, count = [], 0
        if held:
            yield group(held)

    def group(held: list) -> pa.RecordBatch:
        ids, labels, vectors, low = (np.concatenate(c) for c in zip(*held, strict=True))
        return _asking(ids, labels, vectors, np.arange(len(ids)), ids, low, low, np.full(len(ids), _MOST))

    groups = blocks.select("ids", "labels", "vectors", "anchors").mapInArrow(gather, _GROUP)
    return _saved_wide(groups.withColumn("group", F.monotonically_increasing_id()), f"{folder}/anchors")


def _asking(ids, labels, vectors, owners, tags, tag_scores, low, high) -> pa.RecordBatch:
    """A group of anchors with its requests: the request's anchor, a tag with its score, and the window of scores."""
    stored = (ids, labels, vectors, owners.astype(np.int64), tags, tag_scores, low, high)
    return pa.record_batch([pa.array([x.tobytes()], pa.binary()) for x in stored], names=[c.split()[0] for c in _GROUP.split(", ")])


def _wanted(group: dict, vectors: np.ndarray, low: np.ndarray, high: np.ndarray, kinds: list, same: bool) -> np.ndarray:
    """For each request and block, whether the zone map leaves room for a score in the window and for a fitting label."""
    least, most = score_bounds(vectors, low, high)
    fits = np.stack([np.isin(group["labels"], k) if same else np.array([bool(set(k) - {own}) for own in group["labels"].tolist()], bool) for k in kinds], axis=1)
    owners = group["owners"]
    return fits[owners] & (most[owners] >= group["low"][:, None]) & (least[owners] <= group["high"][:, None])


def _search(groups: DataFrame, blocks: DataFrame, same: bool, k: int, folder: str) -> DataFrame:
    """The k best vectors of each request, among those of the anchor's label or of all others.

    group, owner (the anchor's place there), anchor_id, tag, tag_score, id and score.
    """
    names = [c.split()[0] for c in _GROUP.split(", ")]

    def unpacked(row: dict) -> tuple[dict, np.ndarray]:
        group = {c: np.frombuffer(row[f"group_{c}"], np.int32 if c == "vectors" else np.int64) for c in names}
        return group, group["vectors"].reshape(len(group["ids"]), -1)

    def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                group, vectors = unpacked(row)
                low, high = (np.frombuffer(b"".join(z[c] for z in row["zones"]), np.int32).reshape(len(row["zones"]), -1) for c in ("low", "high"))
                found = np.flatnonzero(_wanted(group, vectors, low, high, [z["kinds"] for z in row["zones"]], same).any(0))
                chosen = [row["zones"][i]["block"] for i in found.tolist()]
                yield pa.record_batch([pa.array([row[c]] * len(chosen), pa.int64()) for c in ("group", "page")] + [pa.array(chosen, pa.int64())], names=["group", "page", "block"])

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = {}  # by group: the group, and request, id and score of the best so far
        for batch in batches:
            for row in batch.to_pylist():
                if row["group"] not in held:
                    if len(held) >= HELD_GROUPS:
                        yield from map(best, held, held.values())
                        held = {}
                    none = np.zeros(0, np.int64)
                    held[row["group"]] = *unpacked(row), none, none, none
                group, vectors, *known = held[row["group"]]
                ids, labels = (np.frombuffer(row[c], np.int64) for c in ("ids", "labels"))
                found = matches(group, vectors, known, ids, labels, np.frombuffer(row["vectors"], np.int32).reshape(len(ids), -1))
                requests, others, scores = (np.concatenate(both) for both in zip(known, found, strict=True))
                kept = first_of_each(requests, scores, others, k)
                held[row["group"]] = group, vectors, requests[kept], others[kept], scores[kept]
        yield from map(best, held, held.values())

    def matches(group, vectors, known, ids, labels, others):
        """Request, id and score of what may still be among the best."""
        requests, _, scores = known
        full = np.bincount(requests, minlength=len(group["low"])) >= k
        worst = np.full(len(full), _MOST)
        np.minimum.at(worst, requests, scores)
        floor = np.where(full, np.maximum(worst, group["low"]), group["low"])
        owners = group["owners"]
        table = products(vectors, others)
        fits = ((group["labels"][:, None] == labels) == same) & (group["ids"][:, None] != ids)
        own = table[owners]
        at, column = np.nonzero(fits[owners] & (own >= floor[:, None]) & (own <= group["high"][:, None]))
        return at, ids[column], own[at, column]

    def best(number: int, held: tuple) -> pa.RecordBatch:
        group, _, requests, ids, scores = held
        owners = group["owners"][requests]
        columns = (np.full(len(ids), number), owners, group["ids"][owners], group["tags"][requests], group["tag_scores"][requests], ids, scores)
        return pa.record_batch([pa.array(c, pa.int64()) for c in columns], names=["group", "owner", "anchor_id", "tag", "tag_score", "id", "score"])

    pages = -(-blocks.count() // PAGE)
    page = F.pmod(F.xxhash64("block"), F.lit(max(pages, 1))).cast("bigint")
    zones = blocks.select("block", "low", "high", "kinds").groupBy(page.alias("page")).agg(F.collect_list(F.struct("block", "low", "high", "kinds")).alias("zones"))
    asking = groups.withColumnsRenamed({c: f"group_{c}" for c in names}).withColumn("page", F.explode(F.sequence(F.lit(0).cast("bigint"), F.lit(max(pages, 1) - 1).cast("bigint"))))
    chosen = _saved_wide(asking.join(zones, "page").mapInArrow(choose, "group bigint, page bigint, block bigint"), f"{folder}/chosen")
    met = chosen.join(blocks.select("block", "ids", "labels", "vectors"), "block").join(asking, ["group", "page"])
    found = met.mapInArrow(score, "group bigint, owner bigint, anchor_id bigint, tag bigint, tag_score bigint, id bigint, score bigint")
    found = _saved_wide(found, f"{folder}/found")
    return top_k_per_group(found, ["anchor_id", "tag"], [F.desc("score"), F.asc("id")], k)


def _windows(groups: DataFrame, positives: DataFrame, folder: str) -> DataFrame:
    """The groups of anchors, now asking for the negatives of each positive."""
    def ask(group: pa.Table, found: pa.Table) -> pa.Table:
        owners, tags, scores = (found[c].to_numpy() for c in ("owner", "id", "score"))
        ids, labels, vectors = (_numbers(group[c][0], t) for c, t in (("ids", np.int64), ("labels", np.int64), ("vectors", np.int32)))
        low, high = -(-WINDOW[0] * scores // 100), WINDOW[1] * scores // 100
        return pa.Table.from_batches([_asking(ids, labels, vectors, owners, tags, scores, low, high)]).append_column("group", group["group"])

    asked = groups.join(positives.select("group").distinct(), "group", "left_semi")
    return _saved_wide(asked.groupBy("group").cogroup(positives.groupBy("group")).applyInArrow(ask, f"{_GROUP}, group bigint"), f"{folder}/windows")


def mine_hard_negatives(vectors: DataFrame, anchor: Column) -> DataFrame:
    """anchor_id, positive_id, rank, negative_id, positive_score and negative_score.

    ``vectors`` has vec_id, label and embedding; ``anchor`` says which of them are anchors.  Components are
    scaled by SCALE and rounded down.  Positives are the POSITIVES best other vectors of the anchor's label.
    For each, the NEGATIVES best vectors of other labels follow whose score lies in WINDOW, in percent of the
    positive's.  Higher scores come first, ties by smaller vec_id.  Fewer are returned where there are no more.

    Rows without vec_id, label or vector, or with a component that is null, not finite or over 8 million,
    take no part.  Of rows with one vec_id, the least label and vector count.  Shorter vectors are filled up
    with zeros.  No anchors, or no vectors, give no rows.
    """
    folder = scratch_dir(vectors.sparkSession, "hard-negatives")
    blocks = _blocks(_sound(vectors, anchor), folder)
    groups = _anchor_groups(blocks, folder)
    positives = _saved(_search(groups, blocks, True, POSITIVES, f"{folder}/near"), f"{folder}/positives")
    negatives = _search(_windows(groups, positives, folder), blocks, False, NEGATIVES, f"{folder}/far")
    return negatives.select("anchor_id", F.col("tag").alias("positive_id"), "rank", F.col("id").alias("negative_id"),
                            F.col("tag_score").alias("positive_score"), F.col("score").alias("negative_score"))
