"""Language identification by cross-parsing.

A text is cut greedily into the longest phrases that occur somewhere in a language's training text.
The closer the language, the longer the phrases and the fewer of them.  Phrase counts are normalised
as a cross-entropy: phrases per character times the logarithm of the training length.  The language
with the least wins.

The longest phrases come from a suffix automaton of each language's training text.  Texts are parsed
in segments of a fixed length, so that numpy walks thousands of segments one character at a time.
Steps on common letters are looked up in a dense table, those on all others among sorted keys, so that
scripts with thousands of letters need no more memory.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kestrel.llm.samples import held_out, labelled_sample

TRAIN_DOCS = 100
TRAIN_CHARS = 50_000  # a language's documents are added whole until they reach this
COMMON = 61  # letters with a column in the dense tables
SEGMENT = 256
BATCH_CHARS = 4_000_000
UNDETERMINED = "und"

SKIPPED, SPACE, UNKNOWN = 0, 1, 2  # classes of characters; letters of the training texts follow, common ones first


class Transitions(NamedTuple):
    """Steps of an automaton: ``common`` (state, symbol) -> state, and those of higher symbols by sorted keys."""

    common: np.ndarray
    keys: np.ndarray
    targets: np.ndarray

    def after(self, state: np.ndarray, symbols: np.ndarray, all_common: bool) -> np.ndarray:
        n = self.common.shape[1]
        if all_common:
            return self.common.ravel()[state * n + symbols]
        found = self.common.ravel()[state * n + np.where(symbols < n, symbols, 0)]
        other = np.flatnonzero(symbols >= n)
        wanted = state[other] << 32 | symbols[other].astype(np.int64)
        at = np.searchsorted(self.keys, wanted)
        found[other] = np.where(self.keys[at] == wanted, self.targets[at], 0)
        return found


def suffix_automaton(symbols: np.ndarray, n_common: int) -> Transitions:
    """The automaton that accepts every substring; symbols under ``n_common`` get the dense table.

    State 0 is the start; no transition leads there, so 0 marks a missing one.
    """
    step: list[dict[int, int]] = [{}]
    link, length, last = [-1], [0], 0
    for c in symbols.tolist():
        new = len(step)
        step.append({})
        link.append(0)
        length.append(length[last] + 1)
        p = last
        while p >= 0 and c not in step[p]:
            step[p][c] = new
            p = link[p]
        if p >= 0:
            q = step[p][c]
            if length[q] == length[p] + 1:
                link[new] = q
            else:
                copy = len(step)
                step.append(dict(step[q]))
                link.append(link[q])
                length.append(length[p] + 1)
                while p >= 0 and step[p].get(c) == q:
                    step[p][c] = copy
                    p = link[p]
                link[q] = link[new] = copy
        last = new
    common = np.zeros((len(step), n_common), np.int32)
    others = [(np.iinfo(np.int64).max, 0)]  # ends the search for keys
    for state, row in enumerate(step):
        for c, target in row.items():
            if c < n_common:
                common[state, c] = target
            else:
                others.append((state << 32 | c, target))
    keys, targets = np.array(sorted(others), np.int64).T.copy()
    return Transitions(common, keys, targets)


def count_phrases(table: Transitions, lanes: np.ndarray) -> np.ndarray:
    """Phrases in each column of ``lanes`` (position, segment); SKIPPED at the end is padding."""
    start = np.zeros(lanes.shape[1], np.int64)
    state, phrases = start, start.copy()
    for symbols, all_common in zip(lanes, (lanes < table.common.shape[1]).all(axis=1).tolist(), strict=True):
        found = table.after(state, symbols, all_common)
        ended = found == 0
        phrases += ended
        again = table.common[0][symbols] if all_common else table.after(start, symbols, False)
        state = np.where(ended, again, found).astype(np.int64)
    return phrases - (lanes == SKIPPED).sum(axis=0) + 1


class CrossParser:
    """Automata of several languages over the letters of all their training texts."""

    def __init__(self, training: dict[str, str]):
        self.languages = sorted(training)
        texts = [training[name].lower() for name in self.languages]
        letters = [c for c, _ in Counter(c for t in texts for c in t if c.isalpha()).most_common()]
        self.classes = np.fromiter((UNKNOWN if chr(c).isalpha() else SPACE if chr(c).isspace() else SKIPPED
                                    for c in range(0x110000)), np.min_scalar_type(UNKNOWN + len(letters)), 0x110000)
        for i, letter in enumerate(letters):
            self.classes[ord(letter)] = UNKNOWN + 1 + i
        coded = [self.symbols(t) for t in texts]
        self.tables = [suffix_automaton(c, UNKNOWN + 1 + min(COMMON, len(letters))) for c in coded]
        self.weights = np.array([np.log2(len(c) + 2) for c in coded])

    def symbols(self, text: str) -> np.ndarray:
        codes = self.classes[np.frombuffer(text.lower().encode("utf-32-le"), np.uint32)]
        return codes[codes != SKIPPED]

    def entropies(self, coded: list[np.ndarray]) -> np.ndarray:
        """Bits per character of each text (row) under each language (column)."""
        sizes = np.array([len(c) for c in coded])
        segments = -(-sizes // SEGMENT)
        lanes = np.zeros((int(segments.sum()), SEGMENT), self.classes.dtype)
        flat, firsts = lanes.ravel(), np.cumsum(segments) - segments
        for symbols, first in zip(coded, firsts.tolist(), strict=True):
            flat[first * SEGMENT:first * SEGMENT + len(symbols)] = symbols
        columns = np.ascontiguousarray(lanes.T)
        owner = np.repeat(np.arange(len(coded)), segments)
        phrases = [np.bincount(owner, count_phrases(t, columns), len(coded)) for t in self.tables]
        return np.stack(phrases, axis=1) * self.weights / np.maximum(sizes, 1)[:, None]

    def predict(self, texts: list[str | None]) -> tuple[list[str], list[float]]:
        if not self.languages:
            return [UNDETERMINED] * len(texts), [0.0] * len(texts)
        coded = [self.symbols(t or "") for t in texts]
        bits = self.entropies(coded)
        names, scores = [], []
        for symbols, row in zip(coded, bits, strict=True):
            if not (symbols > SPACE).any():
                names.append(UNDETERMINED)
                scores.append(0.0)
                continue
            best = int(row.argmin())
            rival = np.delete(row, best).min(initial=np.inf)
            names.append(self.languages[best])
            scores.append(1.0 if np.isinf(rival) else float(rival / (row[best] + rival)))
        return names, scores


_built: dict[tuple, CrossParser] = {}


def _parser(training: dict[str, str]) -> CrossParser:
    """The parser of this Python worker; building it takes about a second."""
    key = tuple(sorted(training.items()))
    if key not in _built:
        _built.clear()
        _built[key] = CrossParser(training)
    return _built[key]


def training_texts(docs: DataFrame, per_language: int = TRAIN_DOCS, enough_chars: int = TRAIN_CHARS) -> dict[str, str]:
    """Text of each language: whole documents that are not held out, until they have ``enough_chars`` together.

    At most ``per_language`` documents are looked at.  Those longer than ``enough_chars`` come last, the shortest first.
    """
    order = Window.partitionBy("lang").orderBy(F.greatest(F.length("text"), F.lit(enough_chars)), F.xxhash64("doc_id"), "doc_id", "text")
    before = F.sum(F.length("text").cast("bigint")).over(order.rowsBetween(Window.unboundedPreceding, -1))
    sample = (labelled_sample(docs, docs, "lang", per_language).withColumn("before", F.coalesce(before, F.lit(0)))
              .where(F.col("before") < enough_chars))
    rows = sample.groupBy("lang").agg(F.concat_ws("\n", F.sort_array(F.collect_list("text"))).alias("text"))
    return {r.lang: r.text for r in rows.collect()}


def identify_languages(docs: DataFrame, training: dict[str, str]) -> DataFrame:
    """doc_id, lang_pred and score of every row, from its whole text alone.

    ``training`` holds a text for each language.  A text that is null or has no letter, or an empty
    ``training``, gives ``und`` with score 0.  The score is 0.5 when two languages fit equally well
    (the first in alphabetical order wins) and nears 1 as the runner-up needs more phrases.
    """
    schema = pa.schema([("doc_id", pa.int64()), ("lang_pred", pa.string()), ("score", pa.float64())])

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parser = _parser(training)
        for batch in batches:
            ids, texts, size = [], [], 0
            for doc_id, text in zip(batch["doc_id"], batch["text"], strict=True):
                ids.append(doc_id.as_py())
                texts.append(text.as_py())
                size += len(texts[-1] or "")
                if size >= BATCH_CHARS:
                    yield pa.record_batch([ids, *parser.predict(texts)], schema=schema)
                    ids, texts, size = [], [], 0
            if ids:
                yield pa.record_batch([ids, *parser.predict(texts)], schema=schema)

    rows = docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string"))
    return rows.mapInArrow(predict, "doc_id bigint, lang_pred string, score double")


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The predicted language of every document, learned from those that are not held out."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    found = identify_languages(docs, training_texts(docs))
    return found.select("doc_id", held_out("doc_id").alias("held_out"), "lang_pred", "score")
