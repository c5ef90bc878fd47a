import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from kestrel.llm.language_id import (SEGMENT, CrossParser, count_phrases, document_languages, identify_languages,
                                     suffix_automaton)


@settings(max_examples=80, deadline=None)
@given(st.text("abc", min_size=1, max_size=60), st.text("abcd", min_size=1, max_size=60))
def test_phrases_match_a_search_by_substrings(train, text):
    code = {c: i + 1 for i, c in enumerate("abcd")}
    tables = [suffix_automaton(np.array([code[c] for c in train]), n) for n in (5, 3)]
    phrases, current = 1, ""
    for c in text:
        if current + c in train:
            current += c
        else:
            phrases += 1
            current = c if c in train else ""
    lanes = np.array([[code[c]] for c in text] + [[0]] * 3)
    assert [count_phrases(t, lanes).tolist() for t in tables] == [[phrases]] * 2


def test_scripts_with_many_letters_are_told_apart():
    han = [chr(0x4E00 + i) for i in range(2000)]
    training = {"en": "the cat and the dog went with this and that " * 200, "ru": "кошка и собака пошли вместе с этим " * 200,
                "xx": "".join(han[:1000]) * 2, "yy": "".join(han[1000:]) * 3, "zz": "".join(reversed(han[:1000])) * 2}
    texts = ["".join(han[300:340]), "".join(han[1300:1340]), "".join(reversed(han[300:340])), "собака и кошка", "the dog"]
    assert CrossParser(training).predict(texts)[0] == ["xx", "yy", "zz", "ru", "en"]


def test_odd_rows(spark):
    training = {"en": "the cat and the dog went with this and that " * 5,
                "de": "der hund und die katze gehen nicht mit einem " * 5}
    rows = [(1, "The dog and the cat"), (2, "Die Katze und der Hund"), (3, None), (4, ""), (5, "12 !? 3"),
            (5, "12 !? 3"), (None, "und die katze " * SEGMENT)]
    docs = spark.createDataFrame([(i, t, "x", 0.5) for i, t in rows],
                                 "doc_id bigint, text string, lang_pred string, score double")
    got = [(r.doc_id, r.lang_pred) for r in identify_languages(docs, training).collect()]
    assert got == [(1, "en"), (2, "de"), (3, "und"), (4, "und"), (5, "und"), (5, "und"), (None, "de")]
    assert identify_languages(docs.limit(0), training).count() == 0
    assert {r.lang_pred for r in identify_languages(docs, {}).collect()} == {"und"}


def test_held_out_accuracy(spark, tables_dir):
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "lang")
    rows = document_languages(spark, tables_dir).where("held_out").join(docs, "doc_id").collect()
    assert len(rows) > 100
    assert sum(r.lang == r.lang_pred for r in rows) >= 0.98 * len(rows)
