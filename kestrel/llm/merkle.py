"""Merkle tree over the records of a dataset: a root to sign, and a short proof for each record.

A node is the SHA-256 of its up to eight children, whose digests stand together as one run.  Records are
leaves, in order within their group; the roots of the groups are the leaves of a last tree.

Trees are stored in blocks of BLOCK_HEIGHT levels of runs.  A block's runs lie in van Emde Boas order: the
upper half of its levels first, then one after another the parts below, each again split at half its
height.  A path from a leaf upwards so stays within few stretches of memory, whatever their size.  Only
address arithmetic (``run_places``) finds a run, both to store it and to read its siblings back.  The roots
of the blocks are the leaves of the next tier of blocks, until one is left.  No task holds more than a block.
"""

from __future__ import annotations

from functools import cache
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType

from kestrel.session import scratch_dir

FANOUT = 8
BLOCK_HEIGHT = 4
BLOCK_LEAVES = FANOUT ** BLOCK_HEIGHT
DIGEST = 32
RUN = FANOUT * DIGEST
TEXTS = ArrayType(StringType())


@cache
def run_places(height: int) -> tuple[np.ndarray, ...]:
    """For each level of a block, from the top, the place of each of its runs."""
    if height < 2:
        return (np.zeros(1, np.int64),) * height
    upper, lower = run_places(height // 2), run_places(height - height // 2)
    runs = [sum(map(len, half)) for half in (upper, lower)]
    starts = runs[0] + runs[1] * np.arange(FANOUT ** len(upper))
    return upper + tuple((starts[:, None] + places).ravel() for places in lower)


def height_of(leaves: int) -> int:
    """Levels of runs above so many leaves, in a block."""
    height = 0
    while FANOUT ** height < min(leaves, BLOCK_LEAVES):
        height += 1
    return height


def stored_block(leaves: list[bytes], height: int) -> tuple[bytes, bytes]:
    """The runs of a block in their places, and its root."""
    runs, places = {}, run_places(height)
    for level in reversed(range(height)):
        joined = [b"".join(leaves[i:i + FANOUT]) for i in range(0, len(leaves), FANOUT)]
        runs.update(zip(places[level].tolist(), joined, strict=False))
        leaves = [sha256(run.hex().encode()).digest() for run in joined]
    last = max(runs, default=-1)
    return b"".join(runs.get(at, b"").ljust(RUN, b"\0") for at in range(last + 1)), leaves[0]


def siblings(block: bytes, height: int, n_leaves: int, leaf: int) -> tuple[list[str], list[str]]:
    """From the leaf upwards, the digests before and after the own one in each run, as hex text."""
    before, after = [], []
    for level in reversed(range(height)):
        run, slot = divmod(leaf, FANOUT)
        start, filled = int(run_places(height)[level][run]) * RUN, min(FANOUT, n_leaves - run * FANOUT)
        before.append(block[start:start + slot * DIGEST].hex())
        after.append(block[start + (slot + 1) * DIGEST:start + filled * DIGEST].hex())
        leaf, n_leaves = run, -(-n_leaves // FANOUT)
    return before, after


def record_hash(*columns: str) -> Column:
    """Digest of a record as hex text; each value is marked by its length, so no two records read alike."""
    text = [F.col(c).cast("string") for c in columns]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in text]), 256)


def siblings_hash(before: str, after: str) -> Column:
    """Digest of all siblings on the way to the root, from below and from the left."""
    return F.sha2(F.array_join(F.zip_with(before, after, lambda left, right: F.concat(left, right)), ""), 256)


def folded_root(leaf: str, before: str, after: str) -> Column:
    """The root that follows from a leaf and its siblings."""
    return F.aggregate(F.arrays_zip(F.col(before).alias("before"), F.col(after).alias("after")), F.col(leaf),
                       lambda digest, run: F.sha2(F.concat(run["before"], digest, run["after"]), 256))


def _saved(df: DataFrame, folder: str) -> DataFrame:
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def _numbered(rows: DataFrame, order: list[str], folder: str) -> DataFrame:
    """``rows`` with ``at``, the place in their ``group`` from 0, and ``n``, the rows of the group.

    Sorted in ranges that split groups of any size; only counts of the ranges meet.
    """
    ordered = rows.repartitionByRange("group", *order).sortWithinPartitions("group", *order)
    ordered = _saved(ordered.withColumn("id", F.monotonically_increasing_id()), folder)
    part = F.shiftright("id", 33)
    earlier = Window.partitionBy("group").orderBy("part")
    starts = (ordered.groupBy("group", part.alias("part")).agg(F.min("id").alias("first"), F.count("*").alias("rows"))
              .select("group", "part", (F.sum("rows").over(earlier) - F.col("rows") - F.col("first")).alias("shift"),
                      F.sum("rows").over(Window.partitionBy("group")).alias("n")))
    return ordered.withColumn("part", part).join(starts, ["group", "part"]).withColumn("at", F.col("id") + F.col("shift")).drop("id", "part", "shift")


def _stored(nodes: DataFrame, folder: str) -> DataFrame:
    """The blocks above ``nodes`` (group, at, digest, n): group, block, n, runs and root."""
    def store(key: tuple, rows: pa.Table) -> pa.Table:
        rows = rows.sort_by("at")
        n = rows["n"][0].as_py()
        runs, root = stored_block([bytes.fromhex(d) for d in rows["digest"].to_pylist()], height_of(n))
        return pa.table([pa.array([k], f.type) for k, f in zip((key[0].as_py(), key[1].as_py(), n, runs, root.hex()), schema, strict=True)], schema=schema)

    schema = pa.schema([("group", pa.string()), ("block", pa.int64()), ("n", pa.int64()), ("runs", pa.binary()), ("root", pa.string())])
    blocks = nodes.select("group", "at", "digest", "n", F.expr(f"at div {BLOCK_LEAVES}").alias("block"))
    return _saved(blocks.groupBy("group", "block").applyInArrow(store, "group string, block bigint, n bigint, runs binary, root string"), folder)


def _tree(leaves: DataFrame, folder: str) -> list[DataFrame]:
    """The tiers of blocks, from the leaves upwards; ``n`` counts the group's nodes below the tier."""
    tiers, nodes = [], leaves
    while not tiers or not nodes.isEmpty():
        tiers.append(_stored(nodes, f"{folder}/tier-{len(tiers)}"))
        nodes = (tiers[-1].where(F.col("n") > BLOCK_LEAVES)
                 .select("group", F.col("block").alias("at"), F.col("root").alias("digest"), F.expr(f"(n - 1) div {BLOCK_LEAVES} + 1").alias("n")))
    return tiers


def _roots(tiers: list[DataFrame]) -> DataFrame:
    """group and root of each tree."""
    tops = [tier.where(F.col("n") <= BLOCK_LEAVES).select("group", "root") for tier in tiers]
    for more in tops[1:]:
        tops[0] = tops[0].unionByName(more)
    return tops[0]


def _proved(leaves: DataFrame, tiers: list[DataFrame], above: DataFrame, folder: str) -> DataFrame:
    """``leaves`` (group, at, ...) with ``before`` and ``after``, their siblings up to the root.

    ``above`` has the siblings of each tree's root: group, before, after.
    """
    def prove(rows: pa.Table, block: pa.Table) -> pa.Table:
        n, runs, *rest = (block[c][0].as_py() for c in ("n", "runs", "before", "after"))
        here = min(BLOCK_LEAVES, n - rows["block"][0].as_py() * BLOCK_LEAVES)
        own = [siblings(runs, height_of(n), here, at % BLOCK_LEAVES) for at in rows["at"].to_pylist()]
        for name, side, more in zip(("before", "after"), zip(*own, strict=True), rest, strict=True):
            rows = rows.append_column(name, pa.array([texts + more for texts in side], pa.list_(pa.string())))
        return rows.drop_columns("block")

    known = None
    for k, tier in reversed(list(enumerate(tiers))):
        top = tier.where(F.col("n") <= BLOCK_LEAVES).join(above, "group")
        if known is not None:
            top = top.unionByName(tier.where(F.col("n") > BLOCK_LEAVES).join(known.withColumnRenamed("at", "block"), ["group", "block"]))
        nodes = leaves if not k else tiers[k - 1].where(F.col("n") > BLOCK_LEAVES).select("group", F.col("block").alias("at"))
        nodes = nodes.withColumn("block", F.expr(f"at div {BLOCK_LEAVES}"))
        schema = nodes.drop("block").schema.add("before", TEXTS).add("after", TEXTS)
        known = nodes.groupBy("group", "block").cogroup(top.groupBy("group", "block")).applyInArrow(prove, schema)
        if k:
            known = _saved(known, f"{folder}/paths-{k}")
    return known


def prove_records(records: DataFrame, group: str, key: str, folder: str | None = None) -> DataFrame:
    """Build the tree over ``records`` and return each with ``subroot``, ``root`` and its siblings, ``before`` and ``after``.

    ``records`` has the column ``leaf`` (``record_hash``) besides the two named ones and any that are to be
    kept.  Within a group, records stand by ``key``, nulls first, then by ``leaf``; groups stand by name,
    null first.  Repeated records are leaves of their own.  No records give no rows.  The blocks stay in
    ``folder``, by default a new one under the checkpoint folder.
    """
    folder = folder or scratch_dir(records.sparkSession, "merkle")
    named = F.coalesce(F.concat(F.lit("="), F.col(group).cast("string")), F.lit(""))
    rows = _saved(records.select(named.alias("group"), F.col(key).alias("key"), F.col("leaf").alias("digest"), F.struct("*").alias("record"),
                                 F.monotonically_increasing_id().alias("row")), f"{folder}/records")
    leaves = _numbered(rows, ["key", "digest", "row"], f"{folder}/leaves").select("group", "at", "digest", "n", "record")
    trees = _tree(leaves, f"{folder}/groups")
    roots = _roots(trees).select(F.lit("").alias("group"), F.col("group").alias("name"), F.col("root").alias("digest"))
    groups = _saved(_numbered(roots, ["name"], f"{folder}/names"), f"{folder}/roots")
    last = _tree(groups, f"{folder}/top")
    none = F.array().cast(TEXTS)
    above = _saved(_proved(groups.select("group", "at", "name", "digest"), last, _roots(last).select("group", none.alias("before"), none.alias("after")), f"{folder}/top")
                   .join(_roots(last), "group").select(F.col("name").alias("group"), "before", "after", F.col("digest").alias("subroot"), "root"), f"{folder}/above")
    proved = _proved(leaves.select("group", "at", "record"), trees, above.select("group", "before", "after"), f"{folder}/groups")
    return proved.join(above.select("group", "subroot", "root"), "group").select("record.*", "subroot", "root", "before", "after")
