import re
from zlib import crc32

import numpy as np
from pyspark.sql import functions as F

from kestrel.llm import toxicity
from kestrel.llm.toxicity import _labelled_words, document_toxicity, fit_toxicity, score_toxicity, train, word_ids
from kestrel.session import setting


def small_model():
    rng = np.random.default_rng(1)
    plain = ["river", "stone", "walks", "green", "house", "music"]
    texts, labels = [], []
    for i in range(200):
        words = list(rng.choice(plain, 20))
        if i % 2:
            words[int(rng.integers(20))] = "nastyword"  # stands for an insult; made up for the test
        texts.append(word_ids(" ".join(words)))
        labels.append(i % 2)
    return train(texts, np.array(labels, float), ["en"] * 200)


def test_one_word_anywhere_decides_and_odd_rows_are_scored(spark):
    rows = [(1, "green river " * 4000 + "Nastyword! " + "stone " * 4000), (2, "green river stone"), (3, None),
            (4, ""), (2, "green river stone"), (None, "music")]
    docs = spark.createDataFrame([(i, t, 3.0) for i, t in rows], "doc_id bigint, text string, score double")
    got = [(r.doc_id, r.score >= 0.5) for r in score_toxicity(docs, small_model()).collect()]
    assert got == [(1, True), (2, False), (3, False), (4, False), (2, False), (None, False)]
    assert score_toxicity(docs.limit(0), small_model()).count() == 0


def test_no_labelled_rows_give_a_model():
    net = train([], np.array([]), [])
    assert net.score([word_ids("a b")], net.tables()).shape == (1,)


def test_held_out_accuracy(spark, tables_dir):
    labels = spark.read.parquet(f"{tables_dir}/labels.parquet")
    rows = document_toxicity(spark, tables_dir).where("held_out").join(labels, "doc_id").collect()
    assert sum(r.predicted == r.toxic for r in rows) >= 0.9 * len(rows)


def test_every_labelled_document_counts(spark):
    # "seldomword" stands for an insult in a few of many toxic documents; made up for the test
    docs = spark.range(16000).selectExpr("id AS doc_id", "'en' AS lang",
                                         "concat('green river ', if(id % 800 = 1, 'seldomword', 'stone')) AS text")
    net = fit_toxicity(docs, docs.selectExpr("doc_id", "CAST(doc_id % 2 AS int) AS toxic"))
    word = word_ids("seldomword")[0]
    assert net.common[word] == word
    plain, insult = net.score([word_ids("green river stone"), word_ids("green river seldomword")], net.tables())
    assert insult > plain


def test_words_and_not_texts_are_shuffled_to_their_labels(spark, capsys):
    docs = spark.createDataFrame([(i, "en", "green river") for i in (*range(40), 7)], "doc_id bigint, lang string, text string")
    labels = spark.createDataFrame([(i, i % 2) for i in range(0, 60, 3)], "doc_id bigint, toxic int")
    with setting(spark, "spark.sql.autoBroadcastJoinThreshold", "-1"):
        found = _labelled_words(docs, labels)
        found.explain("formatted")
        got = {r.doc_id: (r.toxic, len(r.words)) for r in found.collect()}
    shuffled = re.findall(r"\) Exchange\nInput[^:]*: (.*)", capsys.readouterr().out)
    assert shuffled and not any("text#" in columns for columns in shuffled)
    assert got == {i: (i % 2, 2) for i in range(0, 40, 3) if crc32(str(i).encode()) % 5}


def test_documents_are_shuffled_once_for_all_rounds(spark, capsys, monkeypatch):
    monkeypatch.setattr(toxicity, "PART_DOCS", 50)
    ids = [*range(300), 7, 7, None]
    docs = spark.createDataFrame([(i, "en", "green river") for i in ids], "doc_id bigint, lang string, text string")
    labels = spark.createDataFrame([(i, i % 2) for i in (*range(0, 400, 3), 7)] + [(3, None), (6, 1), (None, 1)], "doc_id bigint, toxic int")
    rows = _labelled_words(docs, labels).persist()
    groups = rows.groupBy("part").applyInArrow(lambda part: part.select(["doc_id", "toxic"]), "doc_id bigint, toxic double")
    got = sorted((r.doc_id, r.toxic) for r in groups.collect())
    groups.explain()
    places = rows.select("part", F.spark_partition_id()).distinct().collect()
    assert sorted(map(tuple, places)) == [(0, 0), (1, 1)]  # each task holds one part
    rows.unpersist()
    assert "Exchange" not in capsys.readouterr().out.split("InMemoryTableScan")[0]
    known = {i: i % 2 for i in (*range(0, 400, 3), 7)} | {6: 1}
    assert got == sorted((i, known[i]) for i in ids if i in known and crc32(str(i).encode()) % 5)
