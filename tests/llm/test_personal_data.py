import hashlib
import re

from kestrel.llm.personal_data import RULES, document_personal_data, find_personal_data

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def valid(kind, text):
    digits = [int(d) for d in text if d in "0123456789"]
    if kind == "ip":
        return all(int(p) <= 255 for p in text.split("."))
    if kind == "card":
        luhn = sum(sum(divmod(2 * d, 10)) if i % 2 else d for i, d in enumerate(reversed(digits)))
        return 14 <= len(digits) <= 19 and luhn % 10 == 0
    return kind == "email" or 10 <= len(digits) <= 15


def plain(text):
    found = [(m.start(), place, m.end(), kind) for place, kind in enumerate(PATTERNS)
             for m in re.finditer(PATTERNS[kind], text or "") if valid(kind, m[0])]
    return [(kind, start, end) for start, _, end, kind in sorted(found)]


# all addresses and numbers are made up for the test
ODD = ["a@b.cc_d@e.ff x@y", "1.2.3.4.5.6.7.8 300.1.1.1 0001.02.3.255", "4111 1111 1111 1111 and 4111111111111112", None, "",
       "é +1 (555) 010-9999. +12", "9" * 30_000 + " a@b.c", "x" * 30_000 + "@", "-@-.- 4111-1111-1111-1111@x.yz", "+1+15550109999 1 2 3",
       "phone 555 010 9999 jane (at) example (dot) org", "a.b@c.d.@e.f"]


def test_rules_match_plain_patterns_on_odd_texts(spark):
    rows = [(i, t) for i, t in enumerate(ODD)] + [(0, ODD[0]), (None, ODD[2])]
    docs = spark.createDataFrame([(i, t, "own") for i, t in rows], "doc_id bigint, text string, base string")
    got = find_personal_data(docs).collect()
    assert sorted((str(r.doc_id), [tuple(s) for s in r.base]) for r in got) == sorted((str(i), plain(t)) for i, t in rows)
    assert find_personal_data(docs.limit(0)).count() == 0


def test_personal_data_without_telling_words_is_added(spark):
    # all numbers and addresses are made up for the test
    planted = ["(743) 555-3824", "743-555-3824", "01 99 00 12 34", "0491 570 1562", "DE89 3704 0044 0532 0130 00", "GB82WEST12345698765432",
               "jane [at] example [dot] com", "jo.doe (at) example.org"]
    others = ["2021-03-04 12", "1,234,567,890", "12, 14, 16, 18, 20", "DE88 3704 0044 0532 0130 00"]
    docs = spark.createDataFrame([(i, f"so it says {t}, as we know") for i, t in enumerate(planted + others)], "doc_id bigint, text string")
    added = {r.doc_id: {(s.start, s.end) for s in r.added} for r in find_personal_data(docs).collect()}
    assert [t for i, t in enumerate(planted) if (11, 11 + len(t)) not in added[i]] == []
    assert [t for i, t in enumerate(others, len(planted)) if (11, 11 + len(t)) in added[i]] == []


def test_candidates_that_overlap_known_spans_are_marked(spark):
    # all numbers are made up for the test
    text = "555 210 9999 then +1 555 210 9998, 10.0.0.1 and 555 210 9997 " * 3
    docs = spark.createDataFrame([(1, text), (1, text), (2, "call 555 210 9999"), (3, "")], "doc_id bigint, text string")
    for row in find_personal_data(docs).collect():
        base, added = [(s.start, s.end) for s in row.base], {(s.start, s.end) for s in row.added}
        assert not [1 for a, b in base for c, d in added if a < d and c < b]
        known = {m.span() for m in re.finditer("(?<!1 )555 210 999[79]", text if row.doc_id == 1 else "call 555 210 9999" * (row.doc_id == 2))}
        assert known <= added


def test_documents(spark, tables_dir):
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{tables_dir}/documents.parquet").collect()}
    rows = document_personal_data(spark, tables_dir).collect()
    assert len(rows) == len(texts)
    for r in rows:
        spans = plain(texts[r.doc_id])
        assert r.base_sha256 == hashlib.sha256(",".join(f"{k}:{a}:{b}" for k, a, b in spans).encode()).hexdigest()
        assert [r.n_email, r.n_ip, r.n_card, r.n_phone] == [sum(s[0] == k for s in spans) for k in RULES]
        assert {f"{k}:{a}:{b}" for k, a, b in spans} <= set(r.spans.split(",")) | {""}
