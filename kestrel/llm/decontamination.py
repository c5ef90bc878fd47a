"""Finds benchmark questions in documents, also with other numbers, names and units in them.

Numbers, units and names become typed placeholders.  Windows of the resulting template are hashed and
joined between benchmark and documents.  The benchmark's capitals tell which words are names; a document may
have any word there, so that copies in lower case are found too.  A match with other values counts only if most of its
slots agree: a value that the question repeats stands for one value in the document, which a copy with new
parameters fulfils and a chance match of common phrases does not.  Windows with equal values always count.
A template of little but placeholders would match anything, so such windows are compared by their values.

Bitmaps of fixed size over the benchmark's words and window hashes travel to the documents, so that only
windows that probably match are shuffled; the join then decides exactly.
"""

from __future__ import annotations

import re
import string
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.llm.memo import Memo
from kestrel.session import scratch_dir

WINDOW = 8
LEAST_WORDS = 4       # shorter benchmark texts are phrases: only a document of nothing else is a copy
LEAST_COVERED = 0.5   # share of a benchmark text's words that matching windows must cover
BITMAP_BITS = 24
VOCABULARY_SHIFT = 42  # of the 63 bits of a word's code
BATCH_WORDS = 100_000
PASSAGE = ("doc_id", "item_id", "size", "n_words")

WORD, NUMBER, UNIT, NAME = 0, 1, 2, 3
EXACT, EXACT_MARK = -1, np.uint64(0x5851F42D4C957F2D)
FACTORS = [np.uint64(pow(0x9E3779B97F4A7C15, k + 1, 1 << 64)) for k in range(WINDOW)]
_NUMBER = re.compile(r"[+-]?[$€£]?[0-9][0-9.,:/]*%?")
#: Units of length, weight, volume, time, money, temperature and share.
UNITS = frozenset("""mm cm m km ft yd mi inch inches foot feet yard yards mile miles meter meters metre metres
kilometer kilometers kilometre kilometres mg g kg lb lbs oz gram grams kilogram kilograms pound pounds ounce ounces
ton tons ml l liter liters litre litres gallon gallons second seconds minute minutes hour hours day days week weeks
month months year years cent cents dollar dollars euro euros percent degree degrees""".split())


class WordCodes(Memo):
    """Maps a word to a hash whose two lowest bits tell its kind."""

    def __missing__(self, word: str) -> int:
        self.make_room()
        core = word.strip(string.punctuation) or word
        if _NUMBER.fullmatch(core):
            kind = NUMBER
        elif core.lower() in UNITS:
            kind = UNIT
        else:
            kind = NAME if core.istitle() else WORD
        self[word] = code = (xxhash.xxh64_intdigest(core.lower()) >> 3 << 2) | kind
        return code


_codes = WordCodes()


def _hashed(values: np.ndarray, size: int) -> np.ndarray:
    """A hash of every window: a sum with one factor for each place, so that single places can be exchanged."""
    n = max(len(values) - size + 1, 0)
    hashes = np.zeros(n, np.uint64)
    for k in range(size):
        hashes += values[k:k + n] * FACTORS[k]
    return hashes


def _values(codes: np.ndarray) -> np.ndarray:
    return (codes >> 2 << 2).astype(np.uint64)


def _template(codes: np.ndarray) -> np.ndarray:
    """Numbers and units as their kind, all other words as themselves."""
    kind = codes & 3
    return np.where((kind == NUMBER) | (kind == UNIT), kind.astype(np.uint64), _values(codes))


def item_windows(codes: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash and name slots of every window of a benchmark text.

    The slots have a bit for each place of a name, where a document may have any word.  A window of which
    fewer than a third are plain words would match anything: its slots are EXACT and all its values count.
    """
    kind, n = codes & 3, max(len(codes) - size + 1, 0)
    names, plain = np.zeros(n, np.int64), np.zeros(n, np.int64)
    for k in range(size):
        names |= (kind[k:k + n] == NAME).astype(np.int64) << k
        plain += kind[k:k + n] == WORD
    exact = (3 * plain < size) | (size < LEAST_WORDS)
    template = _hashed(np.where(kind == NAME, np.uint64(NAME), _template(codes)), size)
    return np.where(exact, _hashed(_values(codes), size) + EXACT_MARK, template), np.where(exact, EXACT, names)


def document_windows(codes: np.ndarray, size: int, slots: list[int], vocabulary: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each choice of name slots, places and hashes of the windows whose other words all occur in the benchmark."""
    template, n = _template(codes), max(len(codes) - size + 1, 0)
    hashes, strange = _hashed(template, size), np.zeros(n, np.uint8)
    unknown = (~vocabulary[codes >> VOCABULARY_SHIFT] & (template > NAME)).astype(np.uint8)
    for k in range(size):
        strange |= unknown[k:k + n] << k
    for names in slots:
        if names == EXACT:
            yield np.arange(n), _hashed(_values(codes), size) + EXACT_MARK
            continue
        at = np.flatnonzero(strange & np.uint8(~names & 255) == 0)
        found = hashes[at]
        for k in range(size):
            if names >> k & 1:
                found += (np.uint64(NAME) - template[at + k]) * FACTORS[k]
        yield at, found


def _codes_of(text: str | None) -> np.ndarray:
    return np.fromiter(map(_codes.__getitem__, (text or "").split()), np.int64)


def _benchmark_windows(benchmark: DataFrame) -> DataFrame:
    """item_id, n_words, size, slots, window (hash), item_at (first word) and item_words (their codes)."""
    schema = pa.schema([("item_id", pa.int64()), ("n_words", pa.int32()), ("size", pa.int32()), ("slots", pa.int32()),
                        ("window", pa.int64()), ("item_at", pa.int32()), ("item_words", pa.list_(pa.int64()))])

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, text in zip(batch["item_id"], batch["text"], strict=True):
                codes = _codes_of(text.as_py())
                size = min(WINDOW, len(codes))
                if size:
                    hashes, slots = item_windows(codes, size)
                    found = [(row.as_py(), len(codes), size, names, window, at, codes[at:at + size]) for at, (names, window)
                             in enumerate(zip(slots.tolist(), hashes.view(np.int64).tolist(), strict=True))]
                    yield _record_batch(found, schema)

    return (benchmark.select(F.col("item_id").cast("bigint"), F.col("text").cast("string"))
            .mapInArrow(find, "item_id bigint, n_words int, size int, slots int, window bigint, item_at int, item_words array<bigint>"))


def _record_batch(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    return pa.record_batch([pa.array(c, f.type) for c, f in zip(zip(*rows, strict=True), schema, strict=True)], schema=schema)


def _document_windows(docs: DataFrame, slots: dict[int, list[int]], bitmaps) -> DataFrame:
    """doc_id, window (hash), at (first word) and words (their codes) of the windows that the bitmaps hold."""
    schema = pa.schema([("doc_id", pa.int64()), ("window", pa.int64()), ("at", pa.int32()), ("words", pa.list_(pa.int64()))])

    def look(ids: list[int | None], texts: list[np.ndarray]) -> Iterator[pa.RecordBatch]:
        (wanted, vocabulary), codes = bitmaps.value, np.concatenate(texts)
        lengths = np.array([len(t) for t in texts])
        first, owner = np.cumsum(lengths) - lengths, np.repeat(np.arange(len(texts)), lengths)
        for size, choices in slots.items():
            for at, hashes in document_windows(codes, size, choices, vocabulary):
                bits = hashes >> np.uint64(64 - BITMAP_BITS)
                kept = np.flatnonzero(wanted[bits >> np.uint64(3)] >> (bits & np.uint64(7)).astype(np.uint8) & 1)
                kept = kept[owner[at[kept]] == owner[at[kept] + size - 1]]
                if size < LEAST_WORDS:
                    kept = kept[lengths[owner[at[kept]]] == size]
                for part in np.split(kept, range(20_000, len(kept), 20_000)) if len(kept) else []:
                    yield _record_batch([(ids[owner[a]], window, a - first[owner[a]], codes[a:a + size]) for a, window
                                         in zip(at[part].tolist(), hashes[part].view(np.int64).tolist(), strict=True)], schema)

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, texts, size = [], [], 0
        for batch in batches:
            for row, text in zip(batch["doc_id"], batch["text"], strict=True):
                ids.append(row.as_py())
                texts.append(_codes_of(text.as_py()))
                size += len(texts[-1])
                if size >= BATCH_WORDS:
                    yield from look(ids, texts)
                    ids, texts, size = [], [], 0
        if size:
            yield from look(ids, texts)

    return (docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string"))
            .mapInArrow(find, "doc_id bigint, window bigint, at int, words array<bigint>"))


def matching_places(windows: list[tuple[int, list[int], list[int]]]) -> tuple[list[int], bool]:
    """Places of the windows that count, and whether all values are equal.

    A window is its place in the benchmark text, the words there and those of the document.  A slot agrees if
    its value is unchanged, or if most slots with this value changed alike.  A value that occurs once and
    was changed says nothing.  Where fewer slots agree than not, only windows with equal values count.
    """
    slots = {at + k: (a >> 2, b >> 2) for at, item, own in windows for k, (a, b) in enumerate(zip(item, own, strict=True)) if a & 3 != WORD}
    changes, repeats = Counter(slots.values()), Counter(a for a, _ in slots.values())
    agree = sum(n for (a, b), n in changes.items() if a == b or n > 1 and 2 * n > repeats[a])
    silent = sum(n for (a, b), n in changes.items() if a != b and repeats[a] == 1)
    if 2 * agree >= len(slots) - silent:
        places = {at for at, _, _ in windows}
    else:
        places = {at for at, item, own in windows if all(a >> 2 == b >> 2 for a, b in zip(item, own, strict=True))}
    return sorted(places), all(a == b for a, b in slots.values())


def _matching(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = [matching_places([(w["item_at"], w["item_words"], w["words"]) for w in windows.as_py()]) for windows in batch["windows"]]
        columns = [pa.array([places for places, _ in found], pa.list_(pa.int32())), pa.array([same for _, same in found], pa.bool_())]
        yield pa.record_batch([*(batch[c] for c in PASSAGE), *columns], names=[*PASSAGE, "places", "same"])


def _covered(places, size) -> F.Column:
    """Words under windows of this size that begin at these places."""
    ordered = F.sort_array(places)
    gaps = F.zip_with(F.slice(ordered, 2, F.size(ordered)), F.slice(ordered, 1, F.size(ordered) - 1),
                      lambda b, a: F.least(b - a, size))
    return F.aggregate(gaps, F.lit(0), lambda total, gap: total + gap) + size


def find_contamination(docs: DataFrame, benchmark: DataFrame, least_covered: float = LEAST_COVERED) -> DataFrame:
    """One row for each document and benchmark text in it: doc_id, item_id, covered (share of its words)
    and same_values (false if numbers, names or units were changed).

    Texts are compared by words, without case and the punctuation around them.  Null and empty texts match
    nothing.  Benchmark texts shorter than a window must match whole; those under LEAST_WORDS words only match
    documents of these words alone.
    Rows with the same doc_id, null included, count as one document.  Empty tables give no rows.
    """
    spark, folder = docs.sparkSession, scratch_dir(docs.sparkSession, "benchmark-windows")
    items = _benchmark_windows(benchmark)
    items.write.parquet(folder)
    items = spark.read.schema(items.schema).parquet(folder)
    slots: dict[int, list[int]] = {}
    for row in items.select("size", "slots").distinct().orderBy("size", "slots").collect():  # at most 2 ** WINDOW + 1 for each size
        slots.setdefault(row.size, []).append(row.slots)
    bits = items.select(F.shiftrightunsigned("window", 64 - BITMAP_BITS).cast("int").alias("bit")).distinct().toArrow()["bit"].to_numpy()
    bitmap = np.zeros(1 << BITMAP_BITS - 3, np.uint8)
    np.bitwise_or.at(bitmap, bits >> 3, np.uint8(1) << (bits & 7).astype(np.uint8))
    plain = items.select(F.explode("item_words").alias("word")).where(F.col("word").bitwiseAND(F.lit(3)) != NAME)
    vocabulary = np.zeros(1 << 63 - VOCABULARY_SHIFT, bool)
    vocabulary[plain.select(F.shiftright("word", VOCABULARY_SHIFT).cast("int").alias("at")).distinct().toArrow()["at"].to_numpy()] = True
    windows = _document_windows(docs, slots, spark.sparkContext.broadcast((bitmap, vocabulary)))

    passages = (windows.join(items, "window")
                .groupBy(*PASSAGE, (F.col("at") - F.col("item_at")).alias("shift"))
                .agg(F.collect_set(F.struct("item_at", "item_words", "words")).alias("windows"))
                .mapInArrow(_matching, "doc_id bigint, item_id bigint, size int, n_words int, places array<int>, same boolean"))
    return (passages.where(F.size("places") > 0)
            .groupBy(*PASSAGE)
            .agg(F.array_distinct(F.flatten(F.collect_list("places"))).alias("places"), F.bool_and("same").alias("same_values"))
            .withColumn("covered", _covered(F.col("places"), F.col("size")) / F.col("n_words"))
            .where(F.col("covered") >= least_covered)
            .select("doc_id", "item_id", "covered", "same_values"))


def document_contamination(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every benchmark text that a document holds, with equal or changed parameters."""
    return find_contamination(spark.read.parquet(f"{sf_dir}/documents.parquet"),
                              spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
