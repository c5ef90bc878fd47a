"""Finds credentials in every version of a text, scanning each distinct content once per rule version.

A text is addressed by its SHA-256.  A ledger keeps which rule versions have scanned which content and
what they found.  A run scans only the pairs that the ledger lacks, then joins the findings back to
every row that holds the content.  Texts that no rule can match are recognised without Python, so only
the others are gathered by content.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import reduce
from operator import or_

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.session import scratch_dir

KEYWORD = r"(?:[Pp][Aa][Ss][Ss][Ww][Oo][Rr][Dd]|[Pp][Aa][Ss][Ss][Ww][Dd]|[Ss][Ee][Cc][Rr][Ee][Tt]|[Tt][Oo][Kk][Ee][Nn]|[Aa][Pp][Ii]_?[Kk][Ee][Yy])"

_GAP = r"""(?:[\s"',>|]|\\[nr]|\+\s)*+"""  # between the lines of a key, also when it is quoted in code
#: A key's lines up to its END line.  Where that is missing: header lines, long lines of base64 and a shorter last one.
KEY_BODY = (r"(?:(?:(?!-----BEGIN )[\s\S])*?-----END [A-Z ]*PRIVATE KEY-----"
            rf"|(?:{_GAP}(?:Proc-Type|DEK-Info):[^\n\\\"]*+)*+(?:{_GAP}[A-Za-z0-9+/=]{{16,}}+)*+"
            rf"(?:(?=[^\nA-Za-z0-9]*(?:\n|\\[nr])){_GAP}[A-Za-z0-9+/=]++(?=[^\S\n]*+(?:[\n\\\"']|\Z)))?+)")

#: kind -> (version, pattern, least length of its first group or else of the match).  Raise the version with the pattern.
RULES = {
    "assign": (1, KEYWORD + r"""["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 6),
    "access": (1, r"AKIA[A-Z0-9]+", 20),
    "hex": (1, r"[0-9a-f]{24,}", 24),
    "private_key": (2, r"-----BEGIN [A-Z ]*PRIVATE KEY-----" + KEY_BODY, 0),
    "github": (1, r"gh[pousr]_[A-Za-z0-9]{36,}", 0),
    "slack": (1, r"xox[abprs]-[A-Za-z0-9-]{10,}", 0),
    "google": (1, r"AIza[A-Za-z0-9_-]{35}", 0),
    "stripe": (1, r"[sr]k_live_[A-Za-z0-9]{16,}", 0),
    "web_token": (1, r"eyJ[A-Za-z0-9_-]{10,}\.eyJ[A-Za-z0-9_-]{10,}\.[A-Za-z0-9_-]+", 0),
}
#: A keyword of the rule "assign" with its mark.  Only places with a pair of letters that some keyword begins with are compared with all of them.
ASSIGNED = r"(?=[APSTapst][AEOPaeop])" + KEYWORD + r"""["']?\x20*[:=]"""
#: Every text that a rule matches holds one of these.
GATE = ASSIGNED + r"|AKIA[A-Z0-9]{16}|[0-9a-f]{24}|-----BEGIN |gh[pousr]_|xox[abprs]-|AIza|[sr]k_live_|eyJ"
#: Every text that GATE matches holds one of these, 24 hexadecimal digits or what ASSIGNED matches.
SIGNS = ("AKIA", "-----BEGIN ", "ghp_", "gho_", "ghu_", "ghs_", "ghr_", "xox", "AIza", "k_live_", "eyJ")
BASE_KINDS = ("assign", "access", "hex")

SPANS = "array<struct<kind: string, start: bigint, end: bigint>>"
LEDGER = f"blob binary, kind string, version int, spans {SPANS}"


def find_secrets(text: str, kind: str) -> list[tuple[str, int, int]]:
    """Leftmost non-overlapping matches of one rule, without those that are too short."""
    _, pattern, least = RULES[kind]
    return [(kind, m.start(), m.end()) for m in re.finditer(pattern, text)
            if len(m[m.re.groups]) >= least]


def may_hold_secret(text: str) -> F.Column:
    """Whether GATE matches the column ``text``.

    At every letter, GATE tries all of its parts.  Most texts hold none, and searches for one part each tell that sooner.
    """
    text = F.col(text)
    signs = [text.contains(sign) for sign in SIGNS]
    return reduce(or_, [*signs, text.rlike("[0-9a-f]{24}"), text.rlike(ASSIGNED)]) & text.rlike(GATE)


def _gated(docs: DataFrame) -> DataFrame:
    """The rows that may hold a secret, with their content's address in ``_blob``."""
    return docs.where(may_hold_secret("text")).withColumn("_blob", F.unhex(F.sha2("text", 256)))


def scan_unseen(docs: DataFrame, ledger: DataFrame | None = None) -> DataFrame:
    """Ledger rows (blob, kind, version, spans) for the contents and rule versions that ``ledger`` lacks.

    Repeated texts are scanned once.  Only texts that may hold a secret get ledger rows: the others
    are recognised again faster than they would be looked up.
    """
    rules = F.array(*[F.struct(F.lit(k).alias("kind"), F.lit(v).alias("version")) for k, (v, _, _) in RULES.items()])
    wanted = _gated(docs.select("text")).groupBy(F.col("_blob").alias("blob")).agg(F.first("text").alias("text")).withColumn("rules", rules)
    if ledger is not None:
        seen = ledger.groupBy("blob").agg(F.collect_set(F.struct("kind", "version")).alias("seen"))
        left = F.array_except("rules", F.coalesce("seen", F.array().cast("array<struct<kind:string,version:int>>")))
        wanted = wanted.join(seen, "blob", "left").withColumn("rules", left).where(F.size("rules") > 0)

    schema = pa.schema([("blob", pa.binary()), ("kind", pa.string()), ("version", pa.int32()),
                        ("spans", pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())])))])

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for blob, text, todo in zip(batch["blob"], batch["text"], batch["rules"], strict=True):
                content = text.as_py()
                for rule in todo.as_py():
                    spans = [dict(zip(("kind", "start", "end"), s, strict=True)) for s in find_secrets(content, rule["kind"])]
                    rows.append({"blob": blob.as_py(), **rule, "spans": spans})
            yield pa.RecordBatch.from_pylist(rows, schema=schema)

    return wanted.select("blob", "text", "rules").mapInArrow(scan, LEDGER)


def with_secrets(docs: DataFrame, ledger: DataFrame) -> DataFrame:
    """``docs`` with a column ``secrets``: all spans by start, those that begin together in the order of RULES.

    Rows of older rule versions in the ledger don't count.  A null or empty text has no secrets.  Every
    row keeps its place, repeated ones too; an existing column ``secrets`` is replaced.
    """
    current = F.create_map(*[F.lit(x) for k, (v, _, _) in RULES.items() for x in (k, v)])
    place = F.create_map(*[F.lit(x) for i, k in enumerate(RULES) for x in (k, i)])
    keyed = F.transform("spans", lambda s: F.struct(s["start"].alias("start"), place[s["kind"]].alias("place"),
                                                    s["end"].alias("end"), s["kind"].alias("kind")))
    found = (ledger.where((F.col("version") == current[F.col("kind")]) & (F.size("spans") > 0))
             .dropDuplicates(["blob", "kind"])
             .groupBy(F.col("blob").alias("_blob")).agg(F.sort_array(F.flatten(F.collect_list(keyed))).alias("_found")))
    secrets = F.transform("_found", lambda s: F.struct(s["kind"].alias("kind"), s["start"].alias("start"), s["end"].alias("end")))
    docs = docs.drop("secrets")
    none = F.array().cast(SPANS)
    clean = docs.where(~F.coalesce(may_hold_secret("text"), F.lit(False))).withColumn("secrets", none)
    held = _gated(docs).join(found, "_blob", "left").withColumn("secrets", F.coalesce(secrets, none)).drop("_blob", "_found")
    return clean.unionByName(held)


def redacted(text: str, secrets: str) -> F.Column:
    """The column ``text`` with every secret replaced by ``[SECRET]``; secrets that overlap share one mark."""
    text, secrets = F.col(text), F.col(secrets)
    start = F.struct(F.lit(0).cast("bigint").alias("at"), F.lit("").alias("text"))
    done = F.aggregate(secrets, start, lambda done, s: F.when(s["end"] <= done["at"], done).otherwise(F.struct(
        s["end"].alias("at"),
        F.when(s["start"] < done["at"], done["text"]).otherwise(F.concat(
            done["text"], F.substring(text, (done["at"] + 1).cast("int"), (s["start"] - done["at"]).cast("int")),
            F.lit("[SECRET]"))).alias("text"))))
    return F.when(F.size(secrets) == 0, text).otherwise(
        F.concat(done["text"], F.substring(text, (done["at"] + 1).cast("int"), F.lit(2**31 - 1))))


def span_list(spans) -> F.Column:
    """Spans as ``kind:start:end``, comma-joined."""
    return F.concat_ws(",", F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])))


def grow_ledger(docs: DataFrame, folder: str) -> DataFrame:
    """The ledger kept in ``folder``, after adding what ``docs`` hold that it hasn't seen.

    The folder is made by the first run; later runs only add files.  A run that was interrupted has added all
    of its rows or none, or some that are right by themselves, so it can simply be repeated.
    """
    spark = docs.sparkSession
    spark.createDataFrame([], LEDGER).write.mode("append").parquet(folder)
    scan_unseen(docs, spark.read.schema(LEDGER).parquet(folder)).write.mode("append").parquet(folder)
    return spark.read.schema(LEDGER).parquet(folder)


def document_secrets(spark: SparkSession, sf_dir: str, ledger_folder: str | None = None) -> DataFrame:
    """Counts and places of the secrets in every document.

    ``ledger_folder`` keeps the ledger for later runs, which then scan only new contents and changed rules.
    """
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    found = with_secrets(docs, grow_ledger(docs, ledger_folder or scratch_dir(spark, "secret-ledger")))
    kinds = F.transform("secrets", lambda s: s["kind"])
    counts = [(F.size(kinds) - F.size(F.array_remove(kinds, k))).cast("bigint").alias(f"n_{k}") for k in BASE_KINDS]
    base = F.filter("secrets", lambda s: s["kind"].isin(*BASE_KINDS))
    return found.select("doc_id", *counts, F.sha2(span_list(base), 256).alias("base_sha256"),
                        span_list(F.col("secrets")).alias("spans"))
