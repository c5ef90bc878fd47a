"""Repeated lines against a plain search through all documents."""

import random
from hashlib import sha256

import pytest

from kestrel.llm.line_dedup import document_lines, mark_repeated_lines, without_repeated_lines
from kestrel.session import setting

SPACE = " \t\n\r\x0b\x0c"


def _key(line):
    return "".join(c.lower() if c < "\x80" else c for c in line.strip(SPACE))


def _expected(docs):
    """(doc_id, lines, dropped lines, kept text); docs: (doc_id, text) with unique ids."""
    least = {}
    for doc, text in docs:
        for line in (text or "").split("\n"):
            if len(_key(line)) >= 10:
                least[_key(line)] = min(doc, least.get(_key(line), doc))
    for doc, text in docs:
        lines = (text or "").split("\n")
        kept = [line for line in lines if least.get(_key(line), doc) == doc]
        yield doc, len(lines), len(lines) - len(kept), "\n".join(kept)


@pytest.fixture(scope="module")
def documents():
    rng = random.Random(5)
    lines = ["All rights reserved.", " all RIGHTS reserved.\t", "short", "ÄÖÜ äöü ßß", "ÄÖÜ ÄÖÜ ßß", "", "  ", "neun neun", "zehn  zehn", " ten chars", "日本語日本語日本語日"]
    lines += [f"line number {i}" for i in range(60)]
    docs = [(i, "\n".join(rng.choices(lines, k=rng.randrange(1, 12)))) for i in range(1, 400)]
    return docs + [(0, None), (-5, ""), (1000, "one\r\nline number 7\r\n"), (1001, "All rights reserved.\n" * 3000), (1002, "x" * 300_000)]


@pytest.mark.parametrize("ranges", ["1", "8", "97"])
def test_equals_a_plain_search(spark, documents, ranges, tmp_path):
    docs = spark.createDataFrame(documents, "doc_id bigint, text string").repartition(5)
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    with setting(spark, "spark.sql.shuffle.partitions", ranges), setting(spark, "spark.sql.adaptive.coalescePartitions.enabled", "false"):
        got = sorted(tuple(r) for r in document_lines(spark, str(tmp_path)).collect())
    assert got == sorted((doc, n, dropped, sha256(text.encode()).hexdigest()) for doc, n, dropped, text in _expected(documents))


def test_rows_without_id_repeated_rows_and_clashing_names(spark):
    rows = [(None, "a common line", 1), (None, "a common line\nown line here", 2), (7, "a common line", 3), (7, "a common line\nagain", 4), (7, "a common line", 3)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, keep int").withColumnRenamed("keep", "n_lines")
    got = sorted(((r.doc_id or 0, r.text, r.n_lines) for r in without_repeated_lines(docs).collect()), key=str)
    # the rows of document 7 keep the line, those without an id lose it
    assert got == [(0, "", 1), (0, "own line here", 2), (7, "a common line", 3), (7, "a common line", 3), (7, "a common line\nagain", 4)]


def test_no_documents(spark):
    assert mark_repeated_lines(spark.createDataFrame([], "doc_id bigint, text string")).count() == 0
