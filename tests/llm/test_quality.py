import re
from collections import Counter

import pytest

from kestrel.llm import quality
from kestrel.llm.quality import document_quality, judge_quality

WORDS = re.compile(r"[^\x20\x09-\x0D]+")


def plain_statistics(text):
    words = WORDS.findall(text or "")
    windows = Counter(zip(words, words[1:], words[2:], strict=False))
    repeated = {i + k for i in range(len(words) - 2) if windows[tuple(words[i:i + 3])] > 1 for k in range(3)}
    lines = [line for line in (text or "").split("\n") if WORDS.search(line)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")),
            len(lines) - len(set(lines)), len(repeated))


def measured(row):
    return (row.n_words, row.word_chars, row.n_symbols, row.n_dup_lines, row.n_repeat_words)


def prose(i):
    return " ".join(f"word{(i * 37 + k * k) % 9973}{'.' if k % 9 == 8 else ''}" for k in range(80))


def test_statistics_and_outliers(spark):
    junk = " ".join(f"w{k}###$$$***" for k in range(80))  # made-up symbol junk
    rows = [(i, prose(i), "en", "a") for i in range(150)] + [(1000, junk, "en", "a"), (1001, None, "en", "a"), (1002, "", None, None),
            (1003, "a b c a b c\n\n x\n x\n é\x0b", "en", None), (None, prose(7), "en", "a"), (5, prose(5), "en", "a"),
            (1004, "same words again " * 20_000, "de", "b"), (1005, prose(3), "fr", "rare")]
    docs = spark.createDataFrame([(*r, True, 1.0) for r in rows],
                                 "doc_id bigint, text string, lang string, source string, kept boolean, distance double")
    got = judge_quality(docs).collect()
    assert sorted((str(r.doc_id), measured(r)) for r in got) == sorted((str(i), plain_statistics(t)) for i, t, _, _ in rows)
    kept = {r.doc_id: r.kept for r in got}
    assert {i for i, k in kept.items() if not k} == {1000, 1001, 1002, 1003, 1004}
    assert judge_quality(docs.limit(0)).count() == 0


@pytest.mark.parametrize("broadcast", [0, 100_000])
def test_small_groups_are_judged_like_large_ones(spark, monkeypatch, broadcast):
    monkeypatch.setattr(quality, "BROADCAST_GROUPS", broadcast)
    junk = " ".join(f"w{k}###$$$***" for k in range(80))  # made-up symbol junk
    rows = [(i, prose(i), "en", "large") for i in range(120)] + [(200 + i, prose(i + 500), "en", "small") for i in range(5)]
    rows += [(300, junk, "en", "small"), (301, junk, "en", "alone"), (302, junk, "xx", "alone"), (303, prose(303), "yy", "alone")]
    docs = spark.createDataFrame([(*r, "own", 7) for r in rows], "doc_id bigint, text string, lang string, source string, symbols string, n_lines int")
    got = judge_quality(docs).collect()
    assert {r.doc_id for r in got if not r.kept} == {300, 301, 302}
    assert {(r.symbols, r.n_lines) for r in got} == {("own", 7)}


def test_documents(spark, tables_dir):
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{tables_dir}/documents.parquet").collect()}
    rows = document_quality(spark, tables_dir).collect()
    assert {r.doc_id: measured(r) for r in rows} == {i: plain_statistics(t) for i, t in texts.items()}
    quality = {r.doc_id: r.quality for r in spark.read.parquet(f"{tables_dir}/labels.parquet").collect()}
    judged = [(r.kept, quality[r.doc_id]) for r in rows if r.doc_id in quality and not r.base_failed]
    assert sum(k for k, q in judged if q == 0) == 0
    assert sum(not k for k, q in judged if q == 1) <= 0.01 * len(judged)
