"""Exact join of texts whose sets of five-word shingles have a Jaccard similarity of at least 0.75.

Two such sets share a token among the first quarter of each, in any order of all tokens (the prefix).
Rare tokens come first in the order, frequent ones last, so that a passage which many texts share is
indexed only for texts that consist of little else.  Rare tokens are indexed singly.  Frequent ones are
indexed in pairs where the text is short: with a prefix one token longer, two similar texts share two of
its tokens.  Long texts would have too many pairs and index their frequent tokens singly.  Which tokens
are taken for frequent changes the cost, never the result.

A prefix is filled from the lower half of all hashes, unless most of them are frequent.  Tokens are
therefore counted exactly in that half, in ranges of hashes, and in the other half only where several texts
of one task share them.

Texts with equal sets are one node.  In each block of nodes with a common key, first only the least node
is compared with the others, then the few greatest ones, which connects large groups of near copies with
few comparisons.  Last, all pairs of a block that are not connected yet are compared, so no link between
components is lost.
A pair counts in the block of its first common token only if enough tokens follow there in both sets.

Before whole sets move, a pair is tested by sketches of about a bit for each token.  A sketch tells which
places an odd number of tokens falls on.  Where two sketches differ, so do the sets, hence a pair whose
sketches differ too much can't be similar.  Nodes of a block also carry their sketch folded to BRIEF
words of 64 bits, which rules out most pairs of short texts before they are formed.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from operator import add

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kestrel.llm.components import connected_components, in_few_files
from kestrel.llm.memo import Memo
from kestrel.session import scratch_dir, setting

SHINGLE = 5
FREQUENT_IN_TASK = 3      # a task reports tokens that so many of its texts share
FREQUENT = 24             # texts that make a token frequent
FREQUENT_TOKENS = 1_000_000  # the most frequent ones that tasks are told of
RANGE_DOCS = 20_000       # a range of hashes holds as many tokens as so many texts, about
LEAST_RANGES = 8          # ranges of hashes, as a power of two
PAIRED_PREFIX = 12        # longest prefix that is indexed in pairs
PARTS = 16                # parts of a block with a frequent key
LEADERS = 16              # greatest nodes of a block that are compared with all others first
BRIEF = 4                 # 64-bit words of a folded sketch
BITMAP_BITS = 26
COUNTED_TOKENS = 4_000_000
POSTED_KEYS = 100_000     # keys that a task hands over at once
BATCH_BYTES = 4 << 20     # of texts or sets that a task works on at once

_MIX = np.uint64(0x9E3779B97F4A7C15)


class WordHashes(Memo):
    LIMIT = 50_000  # holds the common words; to hash a rare one again costs as much as to remember it

    def __missing__(self, word: bytes) -> int:
        self.make_room()
        self[word] = found = xxhash.xxh64_intdigest(word)
        return found


_hashes = WordHashes()


def _mixed(values: np.ndarray) -> np.ndarray:
    values = (values ^ (values >> np.uint64(31))) * _MIX
    return values ^ (values >> np.uint64(29))


def shingles(text: str | None) -> np.ndarray:
    """Sorted hashes of a text's distinct shingles; a text of fewer words is one shingle."""
    words = (text or "").encode().lower().split()  # on bytes, both follow ASCII only
    codes = np.fromiter(map(_hashes.__getitem__, words), np.uint64, len(words))
    size = min(SHINGLE, len(codes))
    if not size:
        return codes
    found = np.full(len(codes) - size + 1, size, np.uint64)
    for k in range(size):
        found = _mixed(found ^ codes[k:k + len(found)])
    return np.unique(found)


def node_of(tokens: np.ndarray) -> int:
    """Texts with equal sets have the same node."""
    return xxhash.xxh64_intdigest(tokens.tobytes()) - (1 << 63)


def sketch(tokens: np.ndarray) -> np.ndarray:
    """Bits at the places where an odd number of tokens falls, of a power of two that fills BRIEF words or more."""
    places = max(64 * BRIEF, 1 << (len(tokens) - 1).bit_length())
    return np.packbits(np.bincount((tokens & np.uint64(places - 1)).astype(np.int64), minlength=places) & 1)


def brief(tokens_sketch: np.ndarray) -> np.ndarray:
    """A sketch folded to BRIEF words."""
    return np.bitwise_xor.reduce(tokens_sketch.view(np.int64).reshape(-1, BRIEF), axis=0)


def least_difference(a: np.ndarray, b: np.ndarray) -> int:
    """Tokens by which the sets behind two sketches differ at least."""
    while len(a) > len(b):
        a = a[:len(a) // 2] ^ a[len(a) // 2:]
    while len(b) > len(a):
        b = b[:len(b) // 2] ^ b[len(b) // 2:]
    return int(np.bitwise_count(a ^ b).sum())


def upper_bits(tokens: np.ndarray) -> np.ndarray:
    """The upper 40 bits of each token; in the sets of two texts they tell tokens apart as well as all 64."""
    return tokens >> np.uint64(24)


def packed(upper: np.ndarray) -> bytes:
    return (upper >> np.uint64(8)).astype(np.uint32).tobytes() + upper.astype(np.uint8).tobytes()


def unpacked(stored: bytes | memoryview) -> np.ndarray:
    n = len(stored) // 5
    return np.frombuffer(stored, np.uint32, n).astype(np.uint64) << np.uint64(8) | np.frombuffer(stored, np.uint8, n, 4 * n)


def prefix_length(n: int) -> int:
    return n - -(-3 * n // 4) + 1


def keys_of(tokens: np.ndarray, frequent: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Index keys of a set, whether each comes from frequent tokens, and the number of tokens from there on.

    ``frequent`` is sorted and holds upper bits.
    """
    prefix, upper = prefix_length(len(tokens)), upper_bits(tokens)
    at = np.searchsorted(frequent, upper)
    common = frequent[np.minimum(at, len(frequent) - 1)] == upper if len(frequent) else np.zeros(len(tokens), bool)
    rare, often = tokens[~common], tokens[common]
    keys, places = [rare[:prefix]], [np.arange(min(prefix, len(rare)))]
    left = prefix - len(keys[0])
    if left > 0:
        # partners may be a third longer: around the limit a text is indexed both ways
        if prefix <= PAIRED_PREFIX:
            if len(tokens) == 1:
                keys.append(often)
                places.append(np.zeros(1, np.int64))
            first, second = np.triu_indices(min(left + 1, len(often)), 1)
            keys.append(_mixed(often[first]) ^ often[second])
            places.append(len(rare) + first)
        if 4 * prefix >= 3 * PAIRED_PREFIX - 4:
            keys.append(often[:left])
            places.append(len(rare) + np.arange(len(keys[-1])))
    found = np.concatenate(keys)
    return found, np.arange(len(found)) >= len(keys[0]), len(tokens) - np.concatenate(places)


def _saved(df: DataFrame, folder: str, few: bool = True) -> DataFrame:
    (in_few_files(df) if few else df).write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def row_key() -> F.Column:
    """A hash of doc_id and text, which tells rows apart unless both are equal."""
    return F.xxhash64("text", "doc_id")


def _rows(docs: DataFrame) -> DataFrame:
    """doc_id, text and ``row``, the row's key."""
    return docs.select(F.col("doc_id").cast("bigint"), row_key().alias("row"), F.col("text").cast("string"))


def _measure(docs: DataFrame, folder: str) -> tuple[DataFrame, np.ndarray]:
    """(doc_id, row, n, node, sketch, brief) of every row, and the sorted upper bits of the frequent tokens."""
    schema = pa.schema([*[(n, pa.int64()) for n in ("doc_id", "row", "n", "node", "token", "texts", "range")], ("sketch", pa.binary()),
                        ("brief", pa.list_(pa.int64())), ("tokens", pa.binary())])
    ranges = max(LEAST_RANGES, (docs.count() // RANGE_DOCS).bit_length())

    def filled(**columns: list | np.ndarray | pa.Array) -> pa.RecordBatch:
        length = len(next(iter(columns.values())))
        return pa.record_batch([pa.array(columns[f.name], f.type) if f.name in columns else pa.nulls(length, f.type) for f in schema], schema=schema)

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen, held, size = set(), [], 0

        def counted() -> Iterator[pa.RecordBatch]:
            tokens = np.concatenate(held)
            held.clear()
            tokens.sort()
            lower = tokens[:np.searchsorted(tokens, 1 << 39)]
            bounds = np.searchsorted(lower, np.arange((1 << ranges) + 1, dtype=np.uint64) << np.uint64(39 - ranges))
            found = np.flatnonzero(np.diff(bounds))
            for some in np.array_split(found, LEAST_RANGES):
                yield filled(range=some, tokens=[packed(lower[bounds[i]:bounds[i + 1]]) for i in some.tolist()])
            token, texts = np.unique(tokens[len(lower):], return_counts=True)
            often = texts >= FREQUENT_IN_TASK
            yield filled(token=token[often].astype(np.int64), texts=texts[often])

        for batch in batches:
            n, nodes, sketches, briefs = [], [], [], []
            for text in batch["text"]:
                tokens = shingles(text.as_py())
                node = node_of(tokens) if len(tokens) else None
                n.append(len(tokens))
                nodes.append(node)
                bits = None if node is None else sketch(tokens)
                sketches.append(None if bits is None else bits.tobytes())
                briefs.append(None if bits is None else brief(bits))
                if node is not None and node not in seen:
                    seen.add(node)
                    held.append(upper_bits(tokens))
                    size += len(tokens)
                if size >= COUNTED_TOKENS:
                    yield from counted()
                    size = 0
            yield filled(doc_id=batch["doc_id"], row=batch["row"], n=n, node=nodes, sketch=sketches, brief=briefs)
        if held:
            yield from counted()

    def count_range(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        at, held = None, []

        def frequent_ones() -> pa.RecordBatch:
            token, texts = np.unique(np.concatenate(held), return_counts=True)
            often = texts >= FREQUENT
            return pa.record_batch([pa.array(token[often].astype(np.int64)), pa.array(texts[often])], names=["token", "texts"])

        for batch in batches:
            for number, tokens in zip(batch["range"].to_pylist(), batch["tokens"], strict=True):
                if number != at and held:
                    yield frequent_ones()
                    held = []
                at = number
                held.append(unpacked(tokens.as_buffer()))
        if held:
            yield frequent_ones()

    both = _saved(_rows(docs).mapInArrow(measure, "doc_id bigint, row bigint, n bigint, node bigint, token bigint, texts bigint, range bigint, "
                                         "sketch binary, brief array<bigint>, tokens binary"), f"{folder}/measured", few=False)
    upper_half = both.where("token is not null").groupBy("token").agg(F.sum("texts").alias("texts")).where(F.col("texts") >= FREQUENT)
    in_ranges = both.where("range is not null").select("range", "tokens").repartition("range").sortWithinPartitions("range")
    counts = upper_half.unionByName(in_ranges.mapInArrow(count_range, "token bigint, texts bigint"))
    frequent = counts.orderBy(F.desc("texts"), "token").limit(FREQUENT_TOKENS).toArrow()["token"].to_numpy()
    return both.where("n is not null").select("doc_id", "row", "n", "node", "sketch", "brief"), np.sort(frequent.astype(np.uint64))


def _blocks(docs: DataFrame, frequent: np.ndarray, folder: str) -> DataFrame:
    """(key, often, node, n, rest, least, ...) for keys with several nodes; ``least`` leads its part of the block.

    ``rest`` is the number of the node's tokens from the key on.
    """
    sent = docs.sparkSession.sparkContext.broadcast(frequent)
    index = pa.schema([("key", pa.int64()), ("part", pa.int32()), ("node", pa.int64()), ("n", pa.int32()), ("rest", pa.int32())])
    block = pa.schema([("key", pa.int64()), ("often", pa.bool_()), ("node", pa.int64()), ("n", pa.int32()), ("rest", pa.int32()),
                       ("least", pa.int64()), ("least_n", pa.int32()), ("least_rest", pa.int32())])

    def post(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = set()
        for batch in batches:
            columns, size = [], 0
            for text in batch["text"]:
                tokens = shingles(text.as_py())
                if not len(tokens) or (node := node_of(tokens)) in seen:
                    continue
                seen.add(node)
                keys, often, rest = keys_of(tokens, sent.value)
                columns.append((keys.view(np.int64), np.where(often, 1 + node % PARTS, 0), np.full(len(keys), node), np.full(len(keys), len(tokens)), rest))
                size += len(keys)
                if size > POSTED_KEYS:
                    yield pa.record_batch([pa.array(np.concatenate(c), f.type) for c, f in zip(zip(*columns, strict=True), index, strict=True)], schema=index)
                    columns, size = [], 0
            if columns:
                yield pa.record_batch([pa.array(np.concatenate(c), f.type) for c, f in zip(zip(*columns, strict=True), index, strict=True)], schema=index)

    def lead(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last = None  # the row before this batch: key, part, node, n, rest, those of its least node and whether it was sent
        for batch in batches:
            key, part, *own = (batch[c].to_numpy() for c in ("key", "part", "node", "n", "rest"))
            if not len(key):
                continue
            starts = np.append(True, (key[1:] != key[:-1]) | (part[1:] != part[:-1]))
            goes_on = last is not None and last[:2] == (key[0], part[0])
            run = np.cumsum(starts) - 1
            first = np.flatnonzero(starts)
            least = [c[first][run] for c in own]
            if goes_on:
                for column, value in zip(least, last[5:8], strict=True):
                    column[run == 0] = value
            kept = (own[0] != least[0]) | (part > 0)
            # a run's first node is sent when another follows
            kept[first] |= np.append(np.diff(first), len(key) - first[-1]) > 1
            out = [key[kept], part[kept] > 0, *[c[kept] for c in own + least]]
            if goes_on and not last[8]:
                out = [np.append(c, [v]) for c, v in zip(out, (last[0], False, *last[2:8]), strict=True)]
            yield pa.record_batch([pa.array(c, f.type) for c, f in zip(out, block, strict=True)], schema=block)
            last = (key[-1], part[-1], *[c[-1] for c in own + least], bool(kept[-1]))

    posted = docs.select(F.col("text").cast("string")).mapInArrow(post, "key bigint, part int, node bigint, n int, rest int")
    ordered = posted.repartition("key", "part").sortWithinPartitions("key", "part", "node")
    return _saved(ordered.mapInArrow(lead, "key bigint, often boolean, node bigint, n int, rest int, least bigint, least_n int, least_rest int"), f"{folder}/blocks")


def _may_link(n: str, rest: str, other_n: str, other_rest: str):
    """Whether sets of these sizes can be similar when their first common token has so many after it."""
    return 7 * F.least(rest, other_rest) >= 3 * (F.col(n) + F.col(other_n))


def _briefs_allow(n: str, words: str, other_n: str, other_words: str):
    """Whether the folded sketches leave room for a similarity of 3/4, with at most a seventh for differences."""
    differ = reduce(add, [F.bit_count(F.col(words)[i].bitwiseXOR(F.col(other_words)[i])) for i in range(BRIEF)])
    return 7 * differ <= F.col(n) + F.col(other_n)


def _verified(pairs: DataFrame, docs: DataFrame, nodes: DataFrame, folder: str) -> DataFrame:
    """The pairs (a, b) of nodes that are similar enough, by their whole sets."""
    def may_link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            differ = [least_difference(*(np.frombuffer(s.as_buffer(), np.uint8) for s in both))
                      for both in zip(batch["sketch_a"], batch["sketch_b"], strict=True)]
            sizes = batch["n_a"].to_numpy() + batch["n_b"].to_numpy()
            kept = 7 * np.array(differ, np.int64) <= sizes  # a similarity of 3/4 leaves a seventh for differences
            yield batch.select(["a", "b", "row_a", "row_b"]).filter(pa.array(kept))

    for side in ("a", "b"):
        pairs = pairs.join(nodes.drop("brief").withColumnsRenamed({"node": side} | {c: f"{c}_{side}" for c in ("n", "row", "sketch")}), side)
    pairs = _saved(pairs.mapInArrow(may_link, "a bigint, b bigint, row_a bigint, row_b bigint"), f"{folder}/pairs")
    wanted = pairs.select(F.col("row_a").alias("row")).unionByName(pairs.select(F.col("row_b").alias("row")))
    bits = wanted.select(F.shiftrightunsigned("row", 64 - BITMAP_BITS).cast("int").alias("bit")).distinct().toArrow()["bit"].to_numpy()
    bitmap = np.zeros(1 << BITMAP_BITS - 3, np.uint8)
    np.bitwise_or.at(bitmap, bits >> 3, np.uint8(1) << (bits & 7).astype(np.uint8))
    sent = docs.sparkSession.sparkContext.broadcast(bitmap)
    schema = pa.schema([("row", pa.int64()), ("tokens", pa.binary())])

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bit = batch["row"].to_numpy().view(np.uint64) >> np.uint64(64 - BITMAP_BITS)
            found = np.flatnonzero(sent.value[bit >> np.uint64(3)] >> (bit & np.uint64(7)).astype(np.uint8) & 1)
            if len(found):
                tokens = [packed(upper_bits(shingles(batch["text"][i].as_py()))) for i in found.tolist()]
                yield pa.record_batch([batch["row"].take(pa.array(found)), pa.array(tokens, pa.binary())], schema=schema)

    def similar(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kept = []
            for both in zip(batch["tokens_a"], batch["tokens_b"], strict=True):
                x, y = (unpacked(t.as_buffer()) for t in both)
                common = int((y[np.minimum(np.searchsorted(y, x), len(y) - 1)] == x).sum())
                kept.append(100 * common >= 75 * (len(x) + len(y) - common))
            yield batch.select(["a", "b"]).filter(pa.array(kept, pa.bool_()))

    read = _rows(docs).select("row", "text").mapInArrow(sets, "row bigint, tokens binary")
    tokens = _saved(read.withColumn("id", F.monotonically_increasing_id()), f"{folder}/sets", few=False)
    # of repeated rows, one set is compared
    chosen = tokens.groupBy("row").agg(F.min("id").alias("id"))
    for side in ("a", "b"):
        pairs = pairs.join(chosen.withColumnsRenamed({"row": f"row_{side}", "id": f"id_{side}"}), f"row_{side}")
    pairs = _saved(pairs.select("a", "b", "id_a", "id_b"), f"{folder}/chosen")
    for side in ("b", "a"):
        own = tokens.join(pairs.select(F.col(f"id_{side}").alias("id")).distinct(), "id", "left_semi").select("id", "tokens")
        joined = (pairs if side == "b" else joined).join(own.withColumnsRenamed({"id": f"id_{side}", "tokens": f"tokens_{side}"}), f"id_{side}")
    return _saved(joined.mapInArrow(similar, "a bigint, b bigint"), f"{folder}/links")


def _unconnected(blocks: DataFrame, groups: DataFrame, nodes: DataFrame, folder: str) -> DataFrame:
    """Nodes of blocks that several components share, without those too far behind in their order to link there."""
    grouped = blocks.select("key", "node", "n", "rest").join(groups, "node", "left").select("key", "node", "n", "rest", F.coalesce("root", "node").alias("root"))
    split = (grouped.groupBy("key").agg(F.min("root").alias("low"), F.max("root").alias("high"), F.min("n").alias("least_n"), F.max("rest").alias("most"))
             .where("low < high").select("key", "least_n", "most"))
    near = grouped.join(split, "key").where(_may_link("n", "rest", "least_n", "most")).drop("least_n", "most")
    return _saved(near.join(nodes.select("node", "brief"), "node"), folder)


def _linked(docs: DataFrame, folder: str) -> DataFrame:
    measured, frequent = _measure(docs, folder)
    nodes = _saved(measured.where("node is not null").select("node", "n", "row", "sketch", "brief").dropDuplicates(["node"]), f"{folder}/nodes")
    blocks = _blocks(docs, frequent, folder)
    parts = blocks.where("often").select("key", F.col("least").alias("node"), F.col("least_n").alias("n"), F.col("least_rest").alias("rest")).distinct()
    heads = parts.groupBy("key").agg(F.min(F.struct("node", "n", "rest")).alias("head"))
    first = (blocks.drop("key", "often")
             .unionByName(parts.join(heads, "key").select("node", "n", "rest", F.col("head.node").alias("least"), F.col("head.n").alias("least_n"),
                                                          F.col("head.rest").alias("least_rest")))
             .where((F.col("node") != F.col("least")) & _may_link("n", "rest", "least_n", "least_rest"))
             .select(F.least("node", "least").alias("a"), F.greatest("node", "least").alias("b")).distinct())
    links = _verified(first, docs, nodes, f"{folder}/first")
    groups = _saved(connected_components(links, f"{folder}/first/components"), f"{folder}/first/groups")

    tested, left = [f"{folder}/first/pairs"], blocks
    for stage in ("leaders", "rest"):
        # what is connected now stays so: the second time, only blocks left by the first are looked at
        left = _unconnected(left, groups, nodes, f"{folder}/{stage}/blocks")
        other = left.withColumnsRenamed({"node": "b", "n": "b_n", "rest": "b_rest", "root": "b_root", "brief": "b_brief"})
        if stage == "leaders":
            place = F.row_number().over(Window.partitionBy("key").orderBy(F.desc("b")))
            other = other.withColumn("place", place).where(F.col("place") <= LEADERS).drop("place")
        pairs = (left.join(other, "key")
                 .where((F.col("root") != F.col("b_root")) & _may_link("n", "rest", "b_n", "b_rest") & _briefs_allow("n", "brief", "b_n", "b_brief"))
                 .select(F.least("node", "b").alias("a"), F.greatest("node", "b").alias("b")).distinct())
        done = docs.sparkSession.read.schema("a bigint, b bigint").parquet(*tested)
        more = _verified(pairs.join(done, ["a", "b"], "left_anti"), docs, nodes, f"{folder}/{stage}")
        tested.append(f"{folder}/{stage}/pairs")
        if not more.isEmpty():
            links = links.unionByName(more)
            groups = _saved(connected_components(links, f"{folder}/{stage}/components"), f"{folder}/{stage}/groups")

    return measured.join(groups, "node", "left").select("doc_id", "row", "n", F.coalesce("root", "node").alias("root"))


def _grouped(docs: DataFrame) -> DataFrame:
    """doc_id, row, n (shingles) and root of every row; linked texts share a root, those without shingles have none."""
    # a batch is held by the JVM and by its Python worker; Spark's own limit is 64 MB of each for every task
    with setting(docs.sparkSession, "spark.sql.execution.arrow.maxBytesPerBatch", str(BATCH_BYTES)):
        return _linked(docs, scratch_dir(docs.sparkSession, "ngram-join"))


def near_duplicates(docs: DataFrame) -> DataFrame:
    """doc_id, n_shingles and component_id of every row.

    Similar texts are linked; ``component_id`` is the least doc_id that links reach.  Null, empty and blank
    texts have no shingles and are linked with nothing.  Repeated rows are copies of each other.  A null
    doc_id never names a component unless all its members lack one.  An empty table gives no rows.
    """
    rooted = _grouped(docs)
    least = rooted.where("root is not null").groupBy("root").agg(F.min("doc_id").alias("component_id"))
    return rooted.join(least, "root", "left").select("doc_id", F.col("n").alias("n_shingles"), F.coalesce("component_id", "doc_id").alias("component_id"))


def one_of_each_group(docs: DataFrame) -> DataFrame:
    """``row``: the key of one row of each group of near duplicates, that with the least doc_id.

    Rows without a doc_id come last; the key decides between equal ones.  Each text without shingles is a
    group of its own.
    """
    alone = F.when(F.col("root").isNull(), F.col("row")).alias("alone")
    order = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "row")
    return _grouped(docs).groupBy("root", alone).agg(F.min(order).alias("least")).select("least.row")


def document_near_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The group of near duplicates that each document belongs to."""
    return near_duplicates(spark.read.parquet(f"{sf_dir}/documents.parquet"))
