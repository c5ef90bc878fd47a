import hashlib
import re

from pyspark.sql import functions as F

from kestrel.llm.secrets import GATE, RULES, document_secrets, find_secrets, grow_ledger, may_hold_secret, redacted, scan_unseen, with_secrets

# all credentials here are made up for the test
ROWS = [(1, 'a token = "abcdef123456" b'), (2, 'a token = "abcdef123456" b'), (3, None), (4, ""), (5, "nothing here"),
        (None, "AKIA" + "B" * 16), (6, "x" * 50_000 + " 0123456789abcdef01234567"), (7, "password: abc secret=longenough"),
        (7, "password: abc secret=longenough"), (8, "é PassWord='ff00ff00ff00ff00ff00ff00'"), (9, "ghp_" + "a" * 36)]


def docs_of(spark, rows=ROWS):
    return spark.createDataFrame([(i, t, "own", "mine") for i, t in rows], "doc_id bigint, text string, blob string, secrets string").withColumn("found", F.lit(1))


def test_findings_reach_every_copy_and_are_redacted(spark, tmp_path):
    docs = docs_of(spark)
    rows = with_secrets(docs, grow_ledger(docs, f"{tmp_path}/ledger")).withColumn("clean", redacted("text", "secrets")).collect()
    assert sorted(map(str, ((r.doc_id, r.text) for r in rows))) == sorted(map(str, ROWS))
    assert {r.blob for r in rows} == {"own"}
    clean = {r.doc_id: r.clean for r in rows}
    assert clean[1] == clean[2] == 'a [SECRET]" b'
    assert clean[3] is None and clean[4] == "" and clean[None] == "[SECRET]"
    assert clean[6] == "x" * 50_000 + " [SECRET]"
    assert clean[7] == "password: abc [SECRET]"
    assert clean[8] == "é [SECRET]'"
    assert clean[9] == "[SECRET]"


def test_private_keys_are_found_with_their_body():
    lines = ["MIIE" + c * 60 for c in "abc"] + ["Zz09+/Q="]
    begin, end = "-----BEGIN RSA PRIVATE KEY-----", "-----END RSA PRIVATE KEY-----"
    for gap in ("\n", "\r\n", "\\n", "\n    ", '\\n" +\n  "'):
        for key in ([begin, *lines, end], [begin, *lines], [begin, "Proc-Type: 4,ENCRYPTED", "DEK-Info: AES-128-CBC,00FF", "", *lines], [begin, lines[-1]]):
            text = gap.join(key)
            for after in ("", "\nThe text goes on."):
                assert find_secrets("see " + text + after, "private_key") == [("private_key", 4, 4 + len(text))], (gap, key, after)
    both = "\n".join([begin, *lines, "A text between.", begin, *lines, end])
    assert len(find_secrets(both, "private_key")) == 2
    assert find_secrets(f"Look for {begin} in all files.", "private_key") == [("private_key", 9, 9 + len(begin))]
    assert len(find_secrets((begin + "\n") * 20_000, "private_key")) == 20_000


def test_separate_searches_agree_with_the_gate(spark):
    # all credentials here are made up for the test
    held = ["AKIA" + "B2" * 8, "0123456789abcdef01234567", "-----BEGIN ", "xoxb-", "AIza", "sk_live_", "rk_live_", "eyJ", *(f"gh{c}_" for c in "pousr")]
    for word in ("password", "PassWd", "SECRET", "Token", "apikey", "API_Key"):
        held += [word + "=", f"{word}' :", f'{word}"   =']
    others = [h[:-1] for h in held] + ["tk_live_", "xoxc-", "akia" + "B2" * 8, "pass word:", "api-key=", "", None]
    texts = [t and f"été {t}﷽" for t in held + others]
    rows = spark.createDataFrame([(t,) for t in texts], "text string").select("text", may_hold_secret("text").alias("held")).collect()
    assert [r.held for r in rows] == [None if t is None else bool(re.search(GATE, t)) for t in texts]
    assert all(r.held for r in rows[:len(held)]) and not any(r.held for r in rows[len(held):])


def test_a_second_run_scans_only_what_is_new(spark, tmp_path):
    docs = docs_of(spark)
    ledger = grow_ledger(docs, f"{tmp_path}/ledger")
    assert scan_unseen(docs, ledger).count() == 0
    more = docs_of(spark, [*ROWS, (20, "token: another1")])
    assert scan_unseen(more, ledger).select("blob").distinct().count() == 1
    grown = grow_ledger(more, f"{tmp_path}/ledger")
    assert grown.count() == ledger.count() + len(RULES)
    assert {r.doc_id: len(r.secrets) for r in with_secrets(more, grown).collect()}[20] == 1
    older = ledger.where("kind != 'hex'")
    assert {r.kind for r in scan_unseen(docs, older).collect()} == {"hex"}


def test_empty_table(spark, tmp_path):
    docs = docs_of(spark, [])
    assert with_secrets(docs, grow_ledger(docs, f"{tmp_path}/ledger")).count() == 0


def test_every_document_agrees_with_plain_patterns(spark, tables_dir):
    assign = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)
    texts = {r.doc_id: r.text or "" for r in spark.read.parquet(f"{tables_dir}/documents.parquet").collect()}
    rows = document_secrets(spark, tables_dir).collect()
    assert len(rows) == len(texts)
    for r in rows:
        text = texts[r.doc_id]
        spans = [(m.start(), 0, f"assign:{m.start()}:{m.end()}") for m in assign.finditer(text) if len(m[2]) >= 6]
        spans += [(m.start(), 1, f"access:{m.start()}:{m.end()}") for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 20]
        spans += [(m.start(), 2, f"hex:{m.start()}:{m.end()}") for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 24]
        joined = ",".join(s for _, _, s in sorted(spans))
        assert r.base_sha256 == hashlib.sha256(joined.encode()).hexdigest()
