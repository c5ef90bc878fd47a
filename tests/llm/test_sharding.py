from collections import defaultdict

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from kestrel.llm import sharding
from kestrel.llm.sharding import Boundaries, _join, shard_documents

PARTS = st.tuples(st.integers(-3, 3), st.integers(-2, 2) | st.sampled_from([-(1 << 63), (1 << 63) - 1]))


@settings(max_examples=100, deadline=None)
@given(st.lists(PARTS), st.lists(PARTS, min_size=1))
def test_places_match_plain_comparison(cuts, rows):
    keys = sorted(_join(*c) for c in cuts)
    high, low = np.array(rows, np.int64).T
    expected = [sum(k <= _join(*r) for k in keys) for r in rows]
    assert Boundaries(keys).at_or_below(high, low).tolist() == expected


def check(rows, shards):
    load, slots = defaultdict(int), defaultdict(list)
    for r in rows:
        load[r.shard] += r.size
        slots[r.shard].append((r.slot, r.doc_id if r.doc_id is not None else -10**9))
    for places in slots.values():
        places.sort()
        assert [s for s, _ in places] == list(range(len(places)))
        assert [k for _, k in places] == sorted(k for _, k in places)
    most = max(r.size for r in rows)
    assert max(load.values()) - min(load[i] for i in range(shards)) <= 2 * most + 2
    return load


def test_shards_are_even_with_odd_rows(spark, monkeypatch):
    monkeypatch.setattr(sharding, "PIECE_BYTES", 200)
    rows = [(i % 50 - 20, "é" * (i % 17)) for i in range(400)] + [(None, None), (3, None), (3, None), (7, "z" * 900)]
    rows += [(5, f"one key holds a third of all rows {i}") for i in range(200)]
    docs = spark.createDataFrame([(i, t, -1) for i, t in rows], "doc_id bigint, text string, size int")
    got = shard_documents(docs, 4).collect()
    assert sorted((str(r.doc_id), str(r.text)) for r in got) == sorted((str(i), str(t)) for i, t in rows)
    check(got, 4)


def test_empty_table(spark):
    assert shard_documents(spark.createDataFrame([], "doc_id bigint, text string")).count() == 0


def test_documents(spark, tables_dir):
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    assert len(check(shard_documents(docs).collect(), 8)) == 8
