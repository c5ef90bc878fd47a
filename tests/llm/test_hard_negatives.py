"""Hard negatives against a search through all pairs."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from kestrel.llm import hard_negatives
from kestrel.llm.hard_negatives import hilbert_keys, mine_hard_negatives, score_bounds

SCHEMA = "vec_id bigint, embedding array<float>, label int"


def _expected(rows, every):
    sound = [(i, [math.floor(256 * float(np.float32(x))) for x in v], label) for i, v, label in rows
             if label is not None and v is not None and all(x is not None and math.isfinite(x) for x in v)]
    for anchor, own, label in sound:
        if anchor % every:
            continue
        scored = sorted((-sum(a * b for a, b in zip(own, v)), i, other) for i, v, other in sound if i != anchor)
        for positive, pid, _ in [s for s in scored if s[2] == label][:5]:
            fits = [s for s in scored if s[2] != label and 50 * -positive <= 100 * -s[0] <= 95 * -positive]
            yield from ((anchor, pid, rank, nid, -positive, -score) for rank, (score, nid, _) in enumerate(fits[:3], 1))


def _mined(spark, rows, every):
    return sorted(tuple(r) for r in mine_hard_negatives(spark.createDataFrame(rows, SCHEMA), F.col("vec_id") % every == 0).collect())


@pytest.fixture(scope="module")
def clusters():
    """Vectors around a few centres; the coarse values give many ties."""
    rng = np.random.default_rng(3)
    centres = rng.normal(size=(12, 6))
    values = np.round(centres[rng.integers(0, 12, 1500)] + rng.normal(scale=0.15, size=(1500, 6)), 1)
    return [(i, v.tolist(), int(rng.integers(0, 4))) for i, v in enumerate(values)]


def test_equals_a_search_through_all_pairs(spark, clusters, monkeypatch):
    monkeypatch.setattr(hard_negatives, "BLOCK", 64)
    monkeypatch.setattr(hard_negatives, "ANCHORS", 10)
    monkeypatch.setattr(hard_negatives, "PAGE", 5)
    odd = [(2000, None, 1), (2020, [1.0, None, 0.0, 0.0, 0.0, 0.0], 1), (2040, [math.nan] * 6, 1), (2060, [math.inf] * 6, 1), (2080, clusters[0][1], None), (2100, [0.0] * 6, 1)]
    assert _mined(spark, clusters + odd, 20) == sorted(_expected(clusters + odd, 20))


def test_few_rows_and_none(spark):
    rows = [(0, [1.0, 0.0], 1), (1, [1.0, 0.0], 1), (2, [0.75, 0.5], 2), (2, [0.75, 0.5], 2)]
    assert _mined(spark, rows, 50) == [(0, 1, 1, 2, 65536, 49152)]
    assert _mined(spark, rows[1:], 50) == _mined(spark, [], 50) == []


def test_neighbours_on_the_curve_are_neighbours_in_space():
    cells = np.stack(np.meshgrid(*[np.arange(8)] * 3, indexing="ij"), -1).reshape(-1, 3)
    order = np.lexsort(hilbert_keys(cells, 3).T[::-1])
    assert (np.abs(np.diff(cells[order], axis=0)).sum(1) == 1).all()


def test_bounds_hold_for_all_vectors_of_a_block():
    rng = np.random.default_rng(1)
    anchors, block = rng.integers(-99, 99, (20, 5)), rng.integers(-99, 99, (50, 5))
    least, most = score_bounds(anchors, block.min(0)[None], block.max(0)[None])
    scores = anchors @ block.T
    assert (least <= scores).all() and (scores <= most).all()


def test_far_blocks_are_not_read(spark, monkeypatch, tmp_path):
    monkeypatch.setattr(hard_negatives, "BLOCK", 20)
    monkeypatch.setattr(hard_negatives, "scratch_dir", lambda *_: str(tmp_path))
    # two labels at each of ten corners
    rows = [(i, [float(k == i % 10) + i % 7 / 100 for k in range(10)], i % 2) for i in range(1, 401)]
    _mined(spark, rows, 40)
    blocks, groups = (spark.read.parquet(str(tmp_path / name)).count() for name in ("blocks", "anchors"))
    assert spark.read.parquet(str(tmp_path / "near" / "chosen")).count() < blocks * groups / 2
