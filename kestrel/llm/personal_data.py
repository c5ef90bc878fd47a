"""Finds personal data: exact rules, and candidates that boosted trees select.

The rules find e-mail addresses, IP addresses, payment cards and phone numbers.  Generators with high
recall propose further spans, which may overlap: number groups, national phone numbers, spelled-out
addresses and account numbers.  Those that their own form confirms are added: a number plan, an address's
last label, or a bank account's checksum.  Form also rules some out: dates, amounts, lists of numbers and wrong
checksums.  Gradient-boosted trees judge the rest by format and the words around.  They learn from the
corpus itself, from what is confirmed or ruled out; all others are unlabelled and take no part in the
fit.  The threshold is the lowest that keeps its precision on labelled candidates left out of the fit.

Everything is DataFrame operations and Spark's own trees.  The texts are read once; what follows works
on the candidates.
"""

from __future__ import annotations

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kestrel.session import scratch_dir

SAMPLE_PER_LABEL = 4000
PRECISION = 0.98
TREES, DEPTH = 8, 3
AROUND = 24  # characters of context

_LOCAL, _DIGIT = "A-Za-z0-9._%+-", "0-9"


def _at_run_start(letters: str) -> str:
    """Start at the first letter of a run or right after the last match: no other start can match more."""
    return rf"(?:(?<![{letters}])|\G)"


RULES = {
    "email": _at_run_start(_LOCAL) + rf"[{_LOCAL}]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": _at_run_start(_DIGIT) + r"[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?+[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
GENERATORS = {
    "number": r"[+(]?[0-9](?:[\x20().,/-]{0,2}+[0-9])++",
    "address": r"[A-Za-z0-9._%+-]{1,64}\x20?[(\[]at[)\]]\x20?[A-Za-z0-9-]{1,63}(?:(?:\.|\x20?[(\[]dot[)\]]\x20?)[A-Za-z0-9-]{1,63}){1,8}",
    "account": r"\b[A-Z]{2}[0-9]{2}(?:\x20?[A-Z0-9]{4}){2,7}(?:[A-Z0-9]{1,3}|\x20[0-9]{1,3})?\b",
    "national": (r"(?<![0-9+.,/-])(?:(?:1[\x20.-])?(?:\([2-9][0-8][0-9]\)\x20?|[2-9][0-8][0-9][\x20.-])[2-9][0-9]{2}[\x20.-][0-9]{4}"
                 r"|0[1-9](?:[\x20.-][0-9]{2}){4}"
                 r"|(?:\(0[1-9][0-9]{1,3}\)\x20?|0[1-9][0-9]{1,3}[\x20/-])[0-9]{3,4}[\x20-]?[0-9]{3,4})(?![0-9])"),
}
#: Numbers that are dates, amounts or lists.
NO_PERSON = (r"^(?:(?:1[0-9]|20)[0-9]{2}([./-])[0-9]{1,2}\1[0-9]{1,2}\b.*|[0-9]{1,2}([./-])[0-9]{1,2}\2(?:1[0-9]|20)[0-9]{2}\b.*"
             r"|[0-9]{1,3}(?:,[0-9]{3})+(?:\.[0-9]+)?|[0-9]{1,3}(?:\.[0-9]{3})+(?:,[0-9]+)?|[0-9]+[.,][0-9]+|[0-9]{1,4}(?:,\x20[0-9]{1,4})+"
             r"|(?:1[0-9]|20)[0-9]{2}\x20?-\x20?(?:1[0-9]|20)[0-9]{2})$")
#: Words that introduce personal data, in the languages of the corpus.
CUES = (r"(?i)\b(phone|telephone|tel|call|mobile|cell|fax|contact|ssn|passport|iban|account|visa|mastercard|email|e-mail|"
        r"telefon|anrufen|konto|ausweis|téléphone|appelez|compte|teléfono|llame|cuenta)\b[\s:.#-]*$")
FEATURES = ("length", "digits", "groups", "letters", "plus", "brackets", "dots", "hyphens", "luhn", "first", "cue", "glued", "generator")
SPAN = "array<struct<kind: string, start: bigint, end: bigint, text: string>>"


def _digits(text: Column) -> Column:
    return F.regexp_replace(text, "[^0-9]", "")


def _passes_luhn(text: Column) -> Column:
    doubled = F.transform(F.split(F.reverse(_digits(text)), ""), lambda d, i: F.coalesce(d.try_cast("int"), F.lit(0)) * (1 + i % 2))
    total = F.aggregate(doubled, F.lit(0), lambda s, d: s + d - F.when(d > 9, 9).otherwise(0))
    return total % 10 == 0


def _passes_account_check(text: Column) -> Column:
    """Whether the remainder by 97 is 1, with the first four characters last and letters as 10 to 35."""
    plain = F.replace(text, F.lit(" "), F.lit(""))
    turned = F.filter(F.split(F.concat(F.substring(plain, 5, 99), F.substring(plain, 1, 4)), ""), lambda c: c != "")
    return F.aggregate(turned, F.lit(0), lambda rest, c: F.when(c.rlike("[0-9]"), rest * 10 + F.ascii(c) - 48).otherwise(rest * 100 + F.ascii(c) - 55) % 97) == 1


def _confirmed(kind: Column, text: Column) -> Column:
    """Whether a candidate's form proves it (true) or rules it out (false); null if it tells neither."""
    return (F.when(kind == "national", True)
            .when(kind == "account", _passes_account_check(text))
            .when(kind == "address", text.rlike(r"(?:\.|[)\]]\x20?)[a-z]{2,24}$"))
            .when(text.rlike(NO_PERSON), False))


def _valid(kind: str, text: Column) -> Column:
    if kind == "ip":
        return F.forall(F.split(text, r"\."), lambda part: part.rlike("^0*([0-9]{1,2}|1[0-9]{2}|2[0-4][0-9]|25[0-5])$"))
    count = F.length(_digits(text))
    if kind == "card":
        return F.when(count.between(14, 19), _passes_luhn(text)).otherwise(False)
    if kind == "phone":
        return count.between(10, 15)
    return F.lit(True)


def _spans(kind: str, pattern: str) -> Column:
    """Leftmost non-overlapping matches with their places: the text between matches gives the offsets."""
    found = F.regexp_extract_all("_text", F.lit(pattern), F.lit(0))
    between = F.slice(F.split("_text", pattern, -1), 1, F.size(found))
    pairs = F.zip_with(between, found, lambda gap, text: F.struct(F.length(gap).alias("gap"), text.alias("text")))
    none = F.struct(F.lit(0).cast("bigint").alias("at"), F.array().cast(SPAN).alias("spans"))

    def place(done: Column, pair: Column) -> Column:
        start = done["at"] + pair["gap"]
        end = start + F.length(pair["text"])
        span = F.struct(F.lit(kind).alias("kind"), start.alias("start"), end.alias("end"), pair["text"].alias("text"))
        return F.struct(end.alias("at"), F.concat(done["spans"], F.array(span)).alias("spans"))

    return F.when(F.size(found) > 0, F.aggregate(pairs, none, place, lambda done: done["spans"])).otherwise(F.array().cast(SPAN))


def rule_spans(kind: str) -> Column:
    """The spans of one rule in column ``_text``; matches that fail its check are dropped, not retried."""
    sign = {"email": "@", "phone": "+", "ip": "."}.get(kind)
    spans = F.filter(_spans(kind, RULES[kind]), lambda s: _valid(kind, s["text"]))
    return F.when(F.contains("_text", F.lit(sign)), spans).otherwise(F.array().cast(SPAN)) if sign else spans


def _marked(read: DataFrame) -> DataFrame:
    """One row for each proposed span; ``known`` tells whether it overlaps a span of the rules.

    Both kinds are sorted together, so a text with many spans takes no longer for each of them.
    """
    base = F.transform("base", lambda s: F.struct(s["kind"].alias("kind"), s["start"].alias("start"), s["end"].alias("end"),
                                                  F.lit("").alias("text"), F.lit("").alias("before"), F.lit(True).alias("rule")))
    proposed = F.transform("proposed", lambda s: s.withField("rule", F.lit(False)))
    rows = read.where(F.size("proposed") > 0).select("_doc", "_hash", F.explode(F.concat(base, proposed)).alias("span"))
    text = Window.partitionBy("_doc", "_hash")
    last_end = F.max(F.when(F.col("span.rule"), F.col("span.end"))).over(text.orderBy(F.col("span.start")))
    next_start = F.min(F.when(F.col("span.rule"), F.col("span.start"))).over(text.orderBy(F.col("span.start").desc()))
    known = F.coalesce(last_end > F.col("span.start"), F.lit(False)) | F.coalesce(next_start < F.col("span.end"), F.lit(False))
    return rows.withColumn("known", known).where(~F.col("span.rule"))


def _candidates(read: DataFrame) -> DataFrame:
    """One row for each proposed span, with its features and, where a rule or its form tells, its label."""
    text = F.col("span.text")
    count = lambda letters: F.length(text) - F.length(F.translate(text, letters, ""))
    rows = _marked(read)
    cue = F.col("span.before").rlike(CUES)
    rows = rows.withColumns({
        "length": F.length(text), "digits": F.length(_digits(text)), "groups": F.size(F.split(text, "[^0-9A-Za-z]+")),
        "letters": F.length(F.regexp_replace(text, "[^A-Za-z]", "")), "plus": count("+"), "brackets": count("()[]"),
        "dots": count("."), "hyphens": count("-"), "luhn": F.coalesce(_passes_luhn(text), F.lit(False)),
        "first": F.ascii(text), "cue": cue, "glued": F.col("span.before").rlike(r"[\w.]$"),
        "generator": F.array_position(F.array(*map(F.lit, GENERATORS)), F.col("span.kind"))})
    return rows.select("_doc", "_hash", "span.kind", "span.start", "span.end", "known",
                       F.when(F.col("known"), True).otherwise(_confirmed(F.col("span.kind"), text)).cast("double").alias("label"), *[F.col(f).cast("double") for f in FEATURES])


def _selected(rows: DataFrame) -> DataFrame:
    """The candidates outside known spans that their form confirms, and the unlabelled ones that the trees accept."""
    order = F.xxhash64("_doc", "_hash", "start", "end")
    fit = rows.where(F.pmod(order, F.lit(5)) != 0)
    parts = [fit.where(F.col("label") == y).orderBy(order).limit(SAMPLE_PER_LABEL) for y in (0.0, 1.0)]
    proven = rows.where((F.col("label") == 1) & ~F.col("known"))
    if any(p.isEmpty() for p in parts):
        return proven
    assemble = VectorAssembler(inputCols=list(FEATURES), outputCol="_features")
    trees = GBTClassifier(featuresCol="_features", labelCol="label", maxIter=TREES, maxDepth=DEPTH, seed=1, stepSize=0.3)
    model = trees.fit(assemble.transform(parts[0].unionByName(parts[1]).coalesce(2)))
    scored = (model.transform(assemble.transform(rows)).withColumn("score", vector_to_array("probability")[1])
              .select(*rows.columns, "score"))
    checked = (scored.where(F.col("label").isNotNull() & (F.pmod(order, F.lit(5)) == 0)).groupBy(F.floor(F.col("score") * 100).alias("cut"))
               .agg(F.sum("label").alias("right"), F.count("*").alias("n")).orderBy(F.desc("cut")).collect())
    threshold, right, n = None, 0.0, 0
    for row in checked:
        right, n = right + row.right, n + row.n
        if right >= PRECISION * n and row.cut >= 50:
            threshold = row.cut / 100
    if threshold is None:
        return proven
    return proven.unionByName(scored.where(F.col("label").isNull() & (F.col("score") >= threshold)).drop("score"))


def find_personal_data(docs: DataFrame) -> DataFrame:
    """``docs`` without its text, with ``base`` (spans of the rules) and ``added`` (selected candidates).

    Both are ordered by start, then by kind as listed; offsets are characters, the end is exclusive.  A
    null or empty text has no spans.  Repeated rows get equal spans; an empty table gives no rows.  In a corpus
    without confirmed candidates, or without any that are ruled out, only confirmed ones are added.  Existing columns with these names are replaced.
    """
    read = docs.drop("base", "added").withColumn("_text", F.coalesce(F.col("text"), F.lit("")))
    order = list(RULES)
    keyed = F.transform(F.concat(*[rule_spans(k) for k in order]), lambda s: F.struct(
        s["start"].alias("start"), F.array_position(F.array(*map(F.lit, order)), s["kind"]).alias("place"), s["end"].alias("end"), s["kind"].alias("kind")))
    spans = lambda column: F.transform(F.sort_array(column), lambda s: F.struct(s["kind"].alias("kind"), s["start"].alias("start"), s["end"].alias("end")))
    digits = F.length("_text") - F.length(F.translate("_text", "0123456789", ""))
    empty = F.array().cast(SPAN)
    proposed = F.concat(
        F.when(digits >= 7, F.filter(_spans("number", GENERATORS["number"]), lambda s: F.length(_digits(s["text"])) >= 7)).otherwise(empty),
        F.when(F.col("_text").rlike(r"[(\[]at[)\]]"), _spans("address", GENERATORS["address"])).otherwise(empty),
        *[F.when(digits >= 7, _spans(k, GENERATORS[k])).otherwise(empty) for k in ("account", "national")])
    context = lambda s: F.substring("_text", F.greatest(s["start"] - AROUND + 1, F.lit(1)).cast("int"), F.least(s["start"], F.lit(AROUND)).cast("int"))
    read = read.select(*[c for c in docs.columns if c not in ("text", "base", "added")],
                       F.coalesce(F.col("doc_id").cast("bigint"), F.lit(-(1 << 63))).alias("_doc"), F.xxhash64("text").alias("_hash"),
                       spans(keyed).alias("base"), F.transform(proposed, lambda s: s.withField("before", context(s))).alias("proposed"))
    folder = scratch_dir(docs.sparkSession, "personal-data")
    read.write.parquet(f"{folder}/read")
    read = docs.sparkSession.read.schema(read.schema).parquet(f"{folder}/read")
    rows = _candidates(read)
    rows.write.parquet(f"{folder}/candidates")
    rows = docs.sparkSession.read.schema(rows.schema).parquet(f"{folder}/candidates")
    added = (_selected(rows).groupBy("_doc", "_hash")
             .agg(F.collect_set(F.struct("start", F.col("generator").alias("place"), "end", "kind")).alias("added")))
    none = F.array().cast("array<struct<kind: string, start: bigint, end: bigint>>")
    return (read.drop("proposed").join(added, ["_doc", "_hash"], "left")
            .withColumn("added", F.coalesce(spans(F.col("added")), none)).drop("_doc", "_hash"))


def document_personal_data(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Counts and places of personal data in every document."""
    found = find_personal_data(spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text"))
    kinds = F.transform("base", lambda s: s["kind"])
    place = F.array(*map(F.lit, [*RULES, *GENERATORS]))
    written = lambda spans: F.concat_ws(",", F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])))
    merged = F.sort_array(F.transform(F.concat("base", "added"), lambda s: F.struct(
        s["start"].alias("start"), F.array_position(place, s["kind"]).alias("place"), s["end"].alias("end"), s["kind"].alias("kind"))))
    return found.select("doc_id", *[(F.size(kinds) - F.size(F.array_remove(kinds, k))).cast("bigint").alias(f"n_{k}") for k in RULES],
                        F.sha2(written(F.col("base")), 256).alias("base_sha256"), written(merged).alias("spans"))
