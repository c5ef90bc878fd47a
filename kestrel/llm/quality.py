"""Rejects documents whose statistics are far from those of their language and source.

Each text gives a vector of transformed statistics.  For every language and source, the centre and
covariance come from the subset of documents with the smallest covariance determinant: starting from
medians and quartile ranges, each step keeps the documents nearest to the last estimate and estimates
again, which never raises the determinant.  Junk therefore can't hide by being frequent.  A document is
rejected by its Mahalanobis distance.  The fewer documents a source has, the more its estimate leans on that
of its language, and a rare language's on that of all documents, so that groups of any size are judged alike.

Everything is DataFrame operations.  Only sums and quantile sketches of each group are shuffled, so a
source may hold any share of the rows.  The covariance is factored in columns of the group's row.
"""

from __future__ import annotations

from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.session import scratch_dir

MIN_WORDS = 50
SYMBOLS = "#*$%&|<>"
SPACES = " \t\n\x0b\x0c\r"
#: Statistic -> its spread by chance in a sound text, on the transformed scale.  One repeated line is chance.
NOISE = {"word_length": 0.05, "symbols": 0.05, "repeats": 0.12, "lines": 0.15, "capitals": 0.05, "marks": 0.05}
FEATURES = tuple(NOISE)
GROUP = ["_lang", "_source"]
KEPT_SHARE = 0.6      # of a group's documents make up its estimate
STEPS = 3
PRIOR_DOCS = 100      # a source's estimate weighs as much as that of its language when it has so many documents
BROADCAST_GROUPS = 100_000  # with some 30 numbers each
SPREAD = 64
MAX_DISTANCE = 40.0   # squared; a normal vector of six exceeds it once in two million times


def _count(text: str, letters: str) -> Column:
    return F.length(text) - F.length(F.translate(text, letters, ""))


def text_statistics(docs: DataFrame) -> DataFrame:
    """``docs`` with n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, n_lines, n_capitals and n_marks.

    Words are separated by ASCII white space.  A null text counts as empty.
    """
    spaced = F.translate("_text", SPACES[1:], " " * (len(SPACES) - 1))
    lines = F.filter(F.split("_text", "\n"), lambda line: F.translate(line, SPACES, "") != "")
    read = docs.withColumn("_text", F.coalesce(F.col("text"), F.lit("")))
    read = read.withColumns({"_words": F.filter(F.split(spaced, " "), lambda w: w != ""), "_lines": lines})

    def window(word: Column, i: Column) -> Column:
        return F.struct(F.xxhash64(word, F.get("_words", i + 1), F.get("_words", i + 2)).alias("hash"), i.alias("at"))

    # equal windows lie side by side when sorted by hash
    read = read.withColumn("_windows", F.sort_array(F.slice(F.transform("_words", window), 1, F.greatest(F.size("_words") - 2, F.lit(0)))))
    repeated = F.filter("_windows", lambda w, i: F.coalesce(w["hash"] == F.get("_windows", i - 1)["hash"], F.lit(False))
                        | F.coalesce(w["hash"] == F.get("_windows", i + 1)["hash"], F.lit(False)))
    read = read.withColumn("_repeated", F.sort_array(F.transform(repeated, lambda w: w["at"])))
    covered = F.aggregate("_repeated", F.struct(F.lit(0).alias("n"), F.lit(-3).alias("last")), lambda done, at: F.struct(
        (done["n"] + F.least(at - done["last"], F.lit(3))).alias("n"), at.alias("last")))["n"]
    return read.withColumns({
        "n_words": F.size("_words").cast("bigint"),
        "word_chars": F.length(F.translate("_text", SPACES, "")).cast("bigint"),
        "n_symbols": _count("_text", SYMBOLS).cast("bigint"),
        "n_dup_lines": (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("bigint"),
        "n_repeat_words": covered.cast("bigint"),
        "n_lines": F.size("_lines"),
        "n_capitals": _count("_text", "ABCDEFGHIJKLMNOPQRSTUVWXYZ"),
        "n_marks": _count("_text", "!?.,;:"),
    }).drop("_text", "_words", "_lines", "_windows", "_repeated")


def base_failed() -> Column:
    """Too short, or more than half of the words in repeated phrases."""
    return (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))


def _share(part: str, whole: str) -> Column:
    """Arcsine of the root of a share: its spread by chance is the same for small and large shares."""
    return F.asin(F.sqrt(F.least(F.col(part) / F.greatest(F.col(whole), F.lit(1)), F.lit(1.0))))


def _sum(terms: list[Column]) -> Column:
    return reduce(add, terms)


def _saved(df: DataFrame, folder: str) -> DataFrame:
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def _factored(moments: DataFrame) -> DataFrame:
    """Group rows with means and covariances -> with the Cholesky factor of the covariance in columns l_i_j."""
    p = len(FEATURES)
    for j in range(p):
        rest = [F.col(f"l_{j}_{k}") for k in range(j)]
        floor = F.lit(NOISE[FEATURES[j]] ** 2)
        own = F.col(f"c_{j}_{j}") + floor
        moments = moments.withColumn(f"l_{j}_{j}", F.sqrt(F.greatest(own - _sum([x * x for x in rest]) if rest else own, floor)))
        below = {f"l_{i}_{j}": (F.col(f"c_{j}_{i}") - _sum([F.col(f"l_{i}_{k}") * F.col(f"l_{j}_{k}") for k in range(j)])
                                if j else F.col(f"c_{j}_{i}")) / F.col(f"l_{j}_{j}") for i in range(j + 1, p)}
        moments = moments.withColumns(below) if below else moments
    return moments.select(*GROUP, *[f"m_{i}" for i in range(p)], *[f"l_{i}_{j}" for i in range(p) for j in range(i + 1)])


def _with_group(rows: DataFrame, groups: DataFrame, few: bool, how: str = "inner") -> DataFrame:
    """Every row with the estimates of its group; no task gets all rows of one.

    A ``few`` groups are broadcast.  Otherwise each group is repeated SPREAD times, and its rows are dealt among these.
    """
    if few:
        return rows.join(F.broadcast(groups), GROUP, how)
    spread = groups.withColumn("_part", F.explode(F.sequence(F.lit(0), F.lit(SPREAD - 1))))
    dealt = rows.withColumn("_part", (F.monotonically_increasing_id() % SPREAD).cast("int"))
    return dealt.join(spread, [*GROUP, "_part"], how).drop("_part")


def _distances(vectors: DataFrame, groups: DataFrame, few: bool) -> DataFrame:
    """Squared Mahalanobis distance ``d`` of each vector, by forward substitution; null without a group."""
    joined = _with_group(vectors, groups, few, "left")
    for i in range(len(FEATURES)):
        centred = F.col(FEATURES[i]) - F.col(f"m_{i}")
        known = [F.col(f"l_{i}_{k}") * F.col(f"z_{k}") for k in range(i)]
        joined = joined.withColumn(f"z_{i}", (centred - _sum(known) if known else centred) / F.col(f"l_{i}_{i}"))
    return joined.withColumn("d", _sum([F.col(f"z_{i}") * F.col(f"z_{i}") for i in range(len(FEATURES))])).select(*vectors.columns, "d")


def _estimate(near: DataFrame) -> DataFrame:
    p = len(FEATURES)
    return near.groupBy(*GROUP).agg(
        *[F.avg(f).alias(f"m_{i}") for i, f in enumerate(FEATURES)],
        *[F.covar_pop(FEATURES[i], FEATURES[j]).alias(f"c_{i}_{j}") for i in range(p) for j in range(i, p)])


def _leaning(groups: DataFrame, wider: dict[str, Column]) -> DataFrame:
    """Estimates drawn towards those of the wider group, the more so the fewer documents (``n``) they have."""
    own = F.col("n") / (F.col("n") + PRIOR_DOCS)
    return groups.withColumns({name: own * F.col(name) + (1 - own) * value for name, value in wider.items()})


def judge_quality(docs: DataFrame) -> DataFrame:
    """``docs`` with text_hash (``xxhash64``) in place of its text, its statistics, base_failed, distance and kept.

    A document is kept unless it fails the base rules or its squared distance exceeds MAX_DISTANCE.
    Missing languages and sources count as groups of their own.  Documents that fail the base rules take
    no part in the estimates and have no distance.
    Repeated rows are judged alike; an empty table gives none.  Existing columns with these names are replaced.
    """
    folder = scratch_dir(docs.sparkSession, "quality")
    statistics = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed"]
    others = [c for c in docs.columns if c not in {*statistics, "text", "text_hash", "distance", "kept"}]
    group = {name: F.concat(F.lit("="), F.coalesce(F.col(c), F.lit(""))).alias(name) for name, c in zip(GROUP, ("lang", "source"), strict=True)}
    measured = text_statistics(docs.select(F.struct(*others).alias("_record"), "text", *group.values())).withColumn("base_failed", base_failed())
    features = {
        "word_length": F.log(F.greatest(F.col("word_chars") / F.greatest("n_words", F.lit(1)), F.lit(1.0))),
        "symbols": _share("n_symbols", "word_chars"), "repeats": _share("n_repeat_words", "n_words"),
        "lines": _share("n_dup_lines", "n_lines"), "capitals": _share("n_capitals", "word_chars"),
        "marks": _share("n_marks", "word_chars")}
    measured = measured.withColumns({k: F.round(v, 6) for k, v in features.items()})
    table = _saved(measured.select("_record", F.xxhash64("text").alias("text_hash"), *GROUP, *statistics, *FEATURES), f"{folder}/measured")
    return _judged(table, folder).select(*[F.col("_record")[c].alias(c) for c in others], "text_hash", *statistics, "distance", "kept")


def _judged(table: DataFrame, folder: str) -> DataFrame:
    levels = F.array(*[F.struct(lang.alias("_lang"), source.alias("_source")) for lang, source in (
        (F.lit(""), F.lit("")), (F.col("_lang"), F.lit("")), (F.col("_lang"), F.col("_source")))])
    vectors = (table.where(~F.col("base_failed")).select(F.explode(levels).alias("level"), *FEATURES)
               .select("level._lang", "level._source", *FEATURES))

    quartiles = vectors.groupBy(*GROUP).agg(*[F.percentile_approx(f, [0.25, 0.5, 0.75], 1000).alias(f"q_{i}") for i, f in enumerate(FEATURES)])
    start = _saved(quartiles, f"{folder}/start")
    spread = [((F.col(f) - F.col(f"q_{i}")[1]) / (F.col(f"q_{i}")[2] - F.col(f"q_{i}")[0] + NOISE[f])) for i, f in enumerate(FEATURES)]
    few = start.count() <= BROADCAST_GROUPS
    measured = _with_group(vectors, start, few).withColumn("d", _sum([x * x for x in spread])).select(*vectors.columns, "d")
    for step in range(STEPS):
        limits = _saved(measured.groupBy(*GROUP).agg(F.percentile_approx("d", KEPT_SHARE, 1000).alias("limit")), f"{folder}/limits-{step}")
        near = _with_group(measured, limits, few).where(F.col("d") <= F.col("limit"))
        groups = _saved(_estimate(near), f"{folder}/groups-{step}")
        measured = _distances(vectors, _factored(groups), few)
    # the nearest documents spread less than all: scale so that the median is that of a normal vector
    median = len(FEATURES) - 2 / 3
    scales = measured.groupBy(*GROUP).agg(
        F.greatest(F.percentile_approx("d", 0.5, 1000) / median, F.lit(1.0)).alias("scale"), F.count("*").alias("n"))
    spreads = [c for c in groups.columns if c.startswith("c_")]
    moments = [c for c in groups.columns if c not in GROUP]
    groups = _saved(groups.join(scales, GROUP).withColumns({c: F.col(c) * F.col("scale") for c in spreads}).drop("scale"), f"{folder}/scaled")
    whole = groups.where("_lang = ''").first()  # one row, or none without sound documents
    languages = _leaning(groups.where("_lang != '' AND _source = ''"), {c: F.lit(whole[c] if whole else 0.0) for c in moments})
    languages = languages.select("_lang", *[F.col(c).alias(f"of_{c}") for c in moments])
    sources = _leaning(groups.where("_source != ''").join(languages, "_lang"), {c: F.col(f"of_{c}") for c in moments})
    judged = _distances(table, _saved(_factored(sources), f"{folder}/factors"), few)
    judged = judged.withColumn("distance", F.when(~F.col("base_failed"), F.col("d")))
    return judged.withColumn("kept", ~F.col("base_failed") & (F.coalesce("distance", F.lit(0.0)) <= MAX_DISTANCE))


def document_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Statistics of every document and whether it is kept."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text", "lang", "source")
    return judge_quality(docs).select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines",
                                      "n_repeat_words", "base_failed", "kept", "distance")
