import random
import re
from itertools import combinations

import numpy as np

from kestrel.llm import ngram_join
from kestrel.llm.components import connected_components
from kestrel.llm.ngram_join import document_near_duplicates, keys_of, near_duplicates, upper_bits
from kestrel.session import setting


def plain_set(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def plain_components(rows):
    sets = [plain_set(t) for _, t in rows]
    root = list(range(len(rows)))

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    holders = {}
    for i, s in enumerate(sets):
        for shingle in s:
            holders.setdefault(shingle, []).append(i)
    for i, j in {p for h in holders.values() for p in combinations(h, 2)}:
        common = len(sets[i] & sets[j])
        if 100 * common >= 75 * (len(sets[i]) + len(sets[j]) - common):
            root[find(j)] = find(i)
    least = {}
    for i, (doc, _) in enumerate(rows):
        least[find(i)] = min(least.get(find(i), doc), doc)
    return sorted((doc, len(sets[i]), least[find(i)]) for i, (doc, _) in enumerate(rows))


def test_similar_sets_share_a_key():
    rng = np.random.default_rng(5)
    for _ in range(3000):
        n = int(rng.integers(1, 90))
        x = np.unique(rng.integers(0, 1 << 62, n).astype(np.uint64))
        kept = x[rng.random(len(x)) < rng.choice([0.85, 0.95, 1])]
        y = np.unique(np.append(kept, rng.integers(0, 1 << 62, int(rng.integers(0, 1 + n // 6))).astype(np.uint64)))
        frequent = np.unique(upper_bits(x[rng.random(len(x)) < rng.choice([0, 0.5, 0.9, 1])]))
        common = len(np.intersect1d(x, y))
        if len(y) and 4 * common >= 3 * (len(x) + len(y) - common):
            assert set(keys_of(x, frequent)[0].tolist()) & set(keys_of(y, frequent)[0].tolist())


def test_matches_all_pairs_with_hot_groups_and_odd_rows(spark, monkeypatch):
    monkeypatch.setattr(ngram_join, "FREQUENT", 6)
    rng = random.Random(3)
    words = [f"w{i}" for i in range(500)]
    base = rng.choices(words, k=60)
    passage = rng.choices(words, k=55)
    texts = [None, "", " \n", "One two", "one TWO", "one two three", "É a b c d e", "é a b c d e"]
    for _ in range(80):  # near copies of one text, further and further apart
        edited = list(base)
        for _ in range(rng.randrange(4)):
            edited[rng.randrange(60)] = rng.choice(words)
        texts.append(" ".join(edited))
    texts += [" ".join(passage + rng.choices(words, k=rng.randrange(60))) for _ in range(60)]
    texts += [" ".join(rng.choices(words, k=12))] * 40 + [" ".join(rng.choices(words, k=3000))] * 2
    rows = [(i * 7 % 1009, t) for i, t in enumerate(texts)]
    docs = spark.createDataFrame([(i, t, 1, 2) for i, t in rows], "doc_id bigint, text string, node int, n int").repartition(5)
    assert sorted(tuple(r) for r in near_duplicates(docs).collect()) == plain_components(rows)


def test_long_texts_that_share_passages(spark, monkeypatch):
    monkeypatch.setattr(ngram_join, "FREQUENT", 6)
    rng = random.Random(8)
    words = [f"w{i}" for i in range(5000)]
    passages = [rng.choices(words, k=90) for _ in range(12)]
    texts = []
    for _ in range(150):
        parts = rng.sample(passages, rng.randrange(1, 6)) + [rng.choices(words, k=rng.choice([5, 60, 200]))]
        while sum(map(len, parts)) < 300:
            parts.append(rng.choices(words, k=50) if rng.random() < 0.5 else rng.choice(passages))
        texts.append(sum(parts, []))
    # copies with changes on both sides of the limit
    texts += [[rng.choice(words) if rng.random() < share else w for w in rng.choice(texts)] for share in (0.01, 0.025, 0.03, 0.035, 0.04) for _ in range(20)]
    rows = [(i, " ".join(t)) for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string").repartition(6)
    assert sorted(tuple(r) for r in near_duplicates(docs).collect()) == plain_components(rows)


def test_a_task_holds_few_long_texts_at_once(spark, monkeypatch):
    def bounded(batches):
        for batch in batches:
            assert batch.nbytes < 6_000_000
            yield batch

    rows = ngram_join._rows
    monkeypatch.setattr(ngram_join, "_rows", lambda docs: rows(docs).mapInArrow(bounded, "doc_id bigint, row bigint, text string"))
    docs = spark.range(40, numPartitions=1).selectExpr("id AS doc_id", "repeat('x', 500000) || id % 30 AS text")
    assert sorted(map(tuple, near_duplicates(docs).collect())) == [(i, 1, i % 30) for i in range(40)]


def test_links_are_written_in_few_files(spark, tmp_path):
    links = spark.range(300).selectExpr("2 * id AS a", "2 * id + 1 AS b")
    with setting(spark, "spark.sql.shuffle.partitions", "40"), setting(spark, "spark.sql.adaptive.coalescePartitions.enabled", "false"):
        found = connected_components(links, str(tmp_path)).collect()
    assert sorted(map(tuple, found)) == [(i, i - i % 2) for i in range(600)]
    assert max(len(list(step.glob("*.parquet"))) for step in tmp_path.iterdir()) <= 2 * spark.sparkContext.defaultParallelism


def test_few_words_are_remembered(monkeypatch):
    monkeypatch.setattr(ngram_join, "_hashes", ngram_join.WordHashes())
    ngram_join.shingles(" ".join(map(str, range(120_000))))
    assert len(ngram_join._hashes) <= 50_000


def test_no_rows(spark):
    assert near_duplicates(spark.createDataFrame([], "doc_id bigint, text string")).count() == 0


def test_documents(spark, tables_dir):
    rows = [(r.doc_id, r.text) for r in spark.read.parquet(f"{tables_dir}/documents.parquet").collect()]
    assert sorted(tuple(r) for r in document_near_duplicates(spark, tables_dir).collect()) == plain_components(rows)
