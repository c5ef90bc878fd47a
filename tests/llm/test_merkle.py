"""Proofs of records against a tree built level by level in plain Python."""

from hashlib import sha256

from pyspark.sql import functions as F

from kestrel.llm.merkle import folded_root, prove_records, record_hash, run_places, siblings_hash

SCHEMA = "doc_id bigint, lang string, text string"


def _hash(*parts):
    return sha256("".join(parts).encode()).hexdigest()


def _value(v):
    return "-" if v is None else f"{len(str(v).encode())}:{v}"


def _climb(nodes):
    """The root above some digests and, for each, the siblings met on the way, from below."""
    paths, at = [""] * len(nodes), list(range(len(nodes)))
    while len(nodes) > 1:
        for i, place in enumerate(at):
            first = place - place % 8
            paths[i] += "".join(nodes[first:place] + nodes[place + 1:first + 8])
            at[i] = place // 8
        nodes = [_hash(*nodes[i:i + 8]) for i in range(0, len(nodes), 8)]
    return nodes[0], paths


def _expected(rows):
    groups = {}
    for row in rows:
        groups.setdefault(row[1], []).append((row[0] is not None, row[0] or 0, _hash(*map(_value, row))))
    names = sorted(groups, key=lambda name: (name is not None, (name or "").encode()))
    trees = {name: _climb([leaf for *_, leaf in sorted(groups[name])]) for name in names}
    root, above = _climb([trees[name][0] for name in names])
    return sorted((leaf, trees[name][0], root, _hash(path + up)) for name, up in zip(names, above, strict=True)
                  for (*_, leaf), path in zip(sorted(groups[name]), trees[name][1], strict=True))


def _proved(spark, rows):
    docs = spark.createDataFrame(rows, SCHEMA)
    leaves = docs.withColumn("leaf", record_hash(*docs.columns)).withColumn("at", F.lit("own column"))
    return prove_records(leaves, "lang", "doc_id").withColumn("found", folded_root("leaf", "before", "after"))


def test_equals_a_tree_built_level_by_level(spark):
    rows = [(i, "en", f"text {i}") for i in range(4700)] + [(i, "dé", None) for i in range(9000, 9065)]
    rows += [(1, None, ""), (None, None, "x"), (None, None, "x"), (None, "zh", "一" * 3000), (7, "", "empty name")]
    proved = _proved(spark, rows)
    got = proved.select("leaf", "subroot", "root", siblings_hash("before", "after").alias("proof"), "found").collect()
    assert sorted(tuple(r)[:4] for r in got) == _expected(rows)
    assert all(r.found == r.root for r in got)


def test_a_changed_record_leads_to_another_root(spark):
    proved = _proved(spark, [(i, "en", "Text") for i in range(20)])
    other = proved.withColumn("leaf", F.when(F.col("doc_id") == 3, F.sha2(F.lit("changed"), 256)).otherwise(F.col("leaf")))
    assert [r.doc_id for r in other.where(folded_root("leaf", "before", "after") != F.col("root")).collect()] == [3]


def test_one_record_and_none(spark):
    alone = _proved(spark, [(1, None, None)]).first()
    assert alone.leaf == alone.subroot == alone.root == alone.found and alone.before == alone.after == []
    assert _proved(spark, []).count() == 0


def test_runs_of_a_block_lie_by_halves():
    assert sorted(sum((p.tolist() for p in run_places(4)), [])) == list(range(585))
    top, second, third, last = run_places(4)
    assert top[0] == 0 and second.tolist() == list(range(1, 9))
    # each part below the upper half is one stretch: a run and its eight children
    assert third[:3].tolist() == [9, 18, 27] and last[:9].tolist() == [*range(10, 18), 19]
