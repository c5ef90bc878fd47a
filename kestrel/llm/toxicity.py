"""A convolutional classifier of toxic texts over hashed word embeddings.

Words are hashed to buckets with a small embedding each.  Filters of several widths slide over the
words, each filter keeps its maximum over the whole text, and a logistic layer weighs the maxima.
The network learns from every labelled document.  They are dealt into parts of a bounded size; every
part trains a copy of the network, and the copies are averaged between rounds.  One document in five
is kept from this and sets a decision threshold for each language, which moves to 0.5 in the score.
When scoring, a text's language is guessed from its words, so that the score depends on nothing but
the text.

A convolution is a sum of one product per place in the window, so its products with every embedding
are tabulated once and scoring only adds rows of these tables.
"""

from __future__ import annotations

import string
from collections.abc import Iterable, Iterator
from copy import deepcopy
from dataclasses import dataclass
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kestrel.llm.memo import Memo
from kestrel.llm.samples import held_out
from kestrel.session import scratch_dir

BUCKETS = 1 << 15
STEM = 5
MIN_DOCS = 8  # rarer words share bucket 0
DIM, WIDTHS, FILTERS = 8, (1, 2, 3), 8
ROUNDS, BATCH_DOCS, RATE, DECAY = 2, 64, 0.02, 1e-4
PART_DOCS = 4000  # documents that one task trains on
EMBEDDING_RATE = 0.2  # share of RATE: a few labelled documents must not be learned by heart
PRIOR_DOCS = 3.0
OTHER_LANGUAGES = 0.2  # weight of their documents in a language's threshold
CALIBRATION_SHARE = 5  # one labelled document in so many sets the thresholds
FEW_DOCS = 50  # with fewer, all train the network and the thresholds stay at 0
LOGIT_STEPS = 200  # thresholds are found to this fraction of a logit
BATCH_WORDS = 1_000_000
BITMAP_BITS = 24  # of the bitmap that tells which documents may have a label
PAD = max(WIDTHS) - 1


class WordBuckets(Memo):
    """Maps a word to the buckets (1 and above) of itself and of its stem, as one number.

    Case and punctuation around the word don't count.  The stem is the first letters of a longer word,
    so that inflected and compound forms share what is learned.
    """

    def __missing__(self, word: str) -> int:
        self.make_room()
        core = word.strip(string.punctuation).lower()
        self[word] = found = _bucket(core) * BUCKETS + _bucket(core[:STEM] + "-" if len(core) > STEM else "")
        return found


def _bucket(key: str) -> int:
    return 1 + crc32(key.encode()) % (BUCKETS - 1) if key else 0


_buckets = WordBuckets()


def word_pairs(text: str | None) -> np.ndarray:
    """For each word in order, the buckets of itself and of its stem as one number."""
    return np.fromiter(map(_buckets.__getitem__, (text or "").split()), np.int32)


def _ids(pairs: np.ndarray) -> np.ndarray:
    return np.concatenate([pairs // BUCKETS, np.zeros(PAD, np.int32), pairs % BUCKETS])


def word_ids(text: str | None) -> np.ndarray:
    """The buckets of a text's words in order, a gap, and the buckets of their stems in order."""
    return _ids(word_pairs(text))


@dataclass
class Batch:
    """Texts laid end to end, each followed by PAD zeros; ``real`` marks the places of words."""

    ids: np.ndarray
    starts: np.ndarray
    real: np.ndarray

    @staticmethod
    def of(texts: list[np.ndarray]) -> Batch:
        sizes = np.array([max(1, len(t)) + PAD for t in texts])
        starts = np.cumsum(sizes) - sizes
        ids = np.zeros(int(sizes.sum()) + PAD, np.int32)
        real = np.zeros(int(sizes.sum()), bool)
        for start, text in zip(starts.tolist(), texts, strict=True):
            ids[start:start + len(text)] = text
            real[start:start + max(1, len(text))] = True
        return Batch(ids, starts, real)


@dataclass
class TextFilters:
    """The trained network: what scoring needs, small enough to travel with every task."""

    embedding: np.ndarray       # bucket x dim
    filters: list[np.ndarray]   # for each width: place x dim x filter
    bias: np.ndarray            # width x filter
    weights: np.ndarray         # width x filter
    base: float
    common: np.ndarray          # bucket -> itself, or 0 for words too rare to learn from
    languages: list[str]
    language_words: np.ndarray  # bucket x language: log-likelihoods
    thresholds: np.ndarray      # of each language, as a logit

    def parameters(self) -> np.ndarray:
        """What training changes, in rows of DIM numbers: the embedding's, then all others."""
        rest = np.concatenate([np.ravel(a) for a in (*self.filters, self.bias, self.weights, self.base)])
        return np.vstack([self.embedding, np.append(rest, np.zeros(-len(rest) % DIM)).reshape(-1, DIM)])

    def set_parameters(self, rows: np.ndarray) -> None:
        self.embedding[:] = rows[:BUCKETS]
        rest = rows[BUCKETS:].ravel()
        for a in (*self.filters, self.bias, self.weights):
            a[:] = rest[:a.size].reshape(a.shape)
            rest = rest[a.size:]
        self.base = float(rest[0])

    def tables(self) -> list[list[np.ndarray]]:
        return [[self.embedding @ place for place in width] for width in self.filters]

    def maxima(self, batch: Batch, tables: list[list[np.ndarray]]) -> np.ndarray:
        """text x width x filter: the strongest response of each filter anywhere in the text."""
        n, found = len(batch.real), []
        for places in tables:
            response = np.take(places[0], batch.ids[:n], axis=0)
            for k in range(1, len(places)):
                response += np.take(places[k], batch.ids[k:n + k], axis=0)
            response[~batch.real] = -np.inf
            found.append(np.maximum.reduceat(response, batch.starts, axis=0))
        return np.stack(found, axis=1) + self.bias

    def logits(self, batch: Batch, tables: list[list[np.ndarray]]) -> np.ndarray:
        return (np.maximum(self.maxima(batch, tables), 0) * self.weights).sum(axis=(1, 2)) + self.base

    def language(self, batch: Batch) -> np.ndarray:
        votes = np.take(self.language_words, batch.ids[:len(batch.real)], axis=0)
        return np.add.reduceat(votes, batch.starts, axis=0).argmax(axis=1)

    def score(self, texts: list[np.ndarray], tables: list[list[np.ndarray]]) -> np.ndarray:
        batch = Batch.of([self.common[t] for t in texts])
        z = self.logits(batch, tables) - self.thresholds[self.language(batch)]
        return 1 / (1 + np.exp(-np.clip(z, -30, 30)))


def _gradient_step(net: TextFilters, batch: Batch, labels: np.ndarray, weights: np.ndarray, moments: dict, step: int) -> None:
    """One Adam step; only the window behind each maximum has a gradient."""
    tables, n = net.tables(), len(batch.real)
    grads = {"embedding": np.zeros_like(net.embedding), "bias": np.zeros_like(net.bias),
             "weights": np.zeros_like(net.weights)}
    ends = np.append(batch.starts[1:], n)
    windows, maxima = [], []
    for places in tables:
        response = sum(np.take(p, batch.ids[k:n + k], axis=0) for k, p in enumerate(places))
        response[~batch.real] = -np.inf
        at = np.stack([a + response[a:b].argmax(axis=0) for a, b in zip(batch.starts, ends, strict=True)])
        windows.append(at)
        maxima.append(np.take_along_axis(response, at, axis=0))
    active = np.stack(maxima, axis=1) + net.bias
    hidden = np.maximum(active, 0)
    error = 1 / (1 + np.exp(-np.clip((hidden * net.weights).sum(axis=(1, 2)) + net.base, -30, 30))) - labels
    error *= weights / len(labels)
    grads["weights"] = np.einsum("t,twf->wf", error, hidden)
    back = error[:, None, None] * net.weights * (active > 0)
    grads["bias"] = back.sum(axis=0)
    for w, (at, filters) in enumerate(zip(windows, net.filters, strict=True)):
        grads[w] = np.zeros_like(filters)
        for k in range(len(filters)):
            words = batch.ids[at + k]
            grads[w][k] = np.einsum("tfd,tf->df", net.embedding[words], back[:, w])
            np.add.at(grads["embedding"], words, back[:, w, :, None] * filters[k].T)
    grads["embedding"][0] = 0
    net.base -= RATE * error.sum()
    for name, grad in grads.items():
        value = net.filters[name] if isinstance(name, int) else getattr(net, name)
        first, second = moments.setdefault(name, (np.zeros_like(value), np.zeros_like(value)))
        first += 0.1 * (grad - first)
        second += 0.001 * (grad * grad - second)
        rate = RATE * np.sqrt(1 - 0.999 ** step) / (1 - 0.9 ** step)
        rate *= EMBEDDING_RATE if name == "embedding" else 1
        value -= rate * first / (np.sqrt(second) + 1e-8) + RATE * DECAY * value


def _threshold(logits: np.ndarray, labels: np.ndarray, weights: np.ndarray) -> float:
    """The cut with the least weight of errors, midway between its neighbours; 0 where one label is missing."""
    if not len(labels) or labels.min() == labels.max():
        return 0.0
    z, at = np.unique(logits, return_inverse=True)
    toxic, clean = np.bincount(at, labels * weights), np.bincount(at, (1 - labels) * weights)
    errors = np.append(0, np.cumsum(toxic)) + np.append(np.cumsum(clean[::-1])[::-1], 0)
    best = np.flatnonzero(errors <= errors.min() + 1e-9)
    low, high = best[0], best[-1]
    return float((z[max(low - 1, 0)] + z[min(high, len(z) - 1)]) / 2)


@dataclass
class WordCounts:
    """What the labelled documents say about each bucket; ``spoken`` has the occurrences in each language."""

    clean: np.ndarray
    toxic: np.ndarray
    spoken: dict[str, np.ndarray]

    @staticmethod
    def of(texts: Iterable[np.ndarray], labels: Iterable[float], languages: Iterable[str]) -> WordCounts:
        counts = WordCounts(np.zeros(BUCKETS), np.zeros(BUCKETS), {})
        for t, label, language in zip(texts, labels, languages, strict=True):
            words = np.bincount(t, minlength=BUCKETS)
            (counts.toxic if label else counts.clean)[words > 0] += 1
            counts.spoken[language] = counts.spoken.get(language, 0) + words
        return counts


def _new_network(counts: WordCounts, n_clean: int, n_toxic: int, seed: int) -> TextFilters:
    """An untrained network that knows the words' counts and guesses languages."""
    rng = np.random.default_rng(seed)
    seen = counts.clean + counts.toxic
    kept = seen >= MIN_DOCS
    kept[0] = True
    names = sorted(counts.spoken) or [""]
    words = np.stack([counts.spoken.get(name, np.zeros(BUCKETS)) for name in names], axis=1)
    words[0] += words[~kept].sum(axis=0)
    words[~kept] = 0
    spoken = np.log((words + 0.1) / (words + 0.1).sum(axis=0))
    spoken[0] = 0
    net = TextFilters(rng.normal(0, 0.1, (BUCKETS, DIM)).astype(np.float32),
                      [rng.normal(0, 0.3, (w, DIM, FILTERS)).astype(np.float32) for w in WIDTHS],
                      np.zeros((len(WIDTHS), FILTERS), np.float32),
                      rng.normal(0, 0.3, (len(WIDTHS), FILTERS)).astype(np.float32), 0.0,
                      np.where(kept, np.arange(BUCKETS), 0).astype(np.int32),
                      names, spoken.astype(np.float32), np.zeros(len(names)))
    if n_clean + n_toxic:
        # the first dimension starts as what single words tell, and one narrow filter starts by reading it:
        # the log-odds that a labelled document with a word of the bucket is toxic, against the average
        rate = (n_toxic + 1) / (n_clean + n_toxic + 2)
        toxic = (counts.toxic + PRIOR_DOCS * rate) / (seen + PRIOR_DOCS)
        net.embedding[:, 0] = np.log(toxic / (1 - toxic)) - np.log(rate / (1 - rate))
        net.filters[0][0, 0, 0] = net.weights[0, 0] = 1
    net.embedding[0] = 0
    return net


def _label_weights(n_clean: int, n_toxic: int) -> np.ndarray:
    """Weights of a clean and a toxic document with which both labels count the same."""
    return (n_clean + n_toxic) / (2 * np.maximum([n_clean, n_toxic], 1))


def _fit(net: TextFilters, texts: list[np.ndarray], labels: np.ndarray, weights: np.ndarray, seed: int) -> None:
    """Train on each text once."""
    rng, moments = np.random.default_rng(seed), {}
    texts = [net.common[t] for t in texts]
    for step, rows in enumerate(np.array_split(rng.permutation(len(texts)), -(-len(texts) // BATCH_DOCS)), 1):
        _gradient_step(net, Batch.of([texts[i] for i in rows]), labels[rows], weights[rows], moments, step)


def _logits(net: TextFilters, texts: list[np.ndarray]) -> np.ndarray:
    tables = net.tables()
    return np.concatenate([net.logits(Batch.of([net.common[t] for t in texts[i:i + BATCH_DOCS]]), tables)
                           for i in range(0, len(texts), BATCH_DOCS)])


def _set_thresholds(net: TextFilters, logits: np.ndarray, labels: np.ndarray, languages: np.ndarray, weights: np.ndarray) -> None:
    for i, name in enumerate(net.languages):
        # the other languages steady the cut where one has few labelled documents
        net.thresholds[i] = _threshold(logits, labels, weights * np.where(languages == name, 1, OTHER_LANGUAGES))


def train(texts: list[np.ndarray], labels: np.ndarray, languages: list[str], seed: int = 7) -> TextFilters:
    """Fit a network to texts in memory; one in five of them, by its place, sets the thresholds."""
    labels, languages = np.asarray(labels), np.array(languages, object)
    checked = (np.arange(len(texts)) % CALIBRATION_SHARE == 0) & (len(texts) >= FEW_DOCS)
    fitting = [texts[i] for i in np.flatnonzero(~checked)]
    n_toxic = int(labels[~checked].sum())
    net = _new_network(WordCounts.of(fitting, labels[~checked], languages[~checked]), len(fitting) - n_toxic, n_toxic, seed)
    weights = _label_weights(len(fitting) - n_toxic, n_toxic)[labels.astype(int)]
    for i in range(ROUNDS if fitting else 0):
        _fit(net, fitting, labels[~checked], weights[~checked], seed + i)
    if checked.any():
        _set_thresholds(net, _logits(net, [texts[i] for i in np.flatnonzero(checked)]), labels[checked], languages[checked], weights[checked])
    return net


def _labelled_words(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Every labelled document that is not held out: doc_id, lang, checked, its words' numbers, toxic and part.

    No text is shuffled.  A bitmap of fixed size tells which documents may have a label, and their words are
    numbered where they are read.  Words are shuffled once: they meet their labels in the part that trains on them.
    """
    doc_id = F.col("doc_id").cast("bigint").alias("doc_id")
    bit = F.pmod(F.xxhash64(doc_id), F.lit(1 << BITMAP_BITS)).cast("int").alias("bit")
    known = (labels.where(F.col("toxic").isNotNull() & F.col("doc_id").isNotNull() & ~held_out("doc_id"))
             .groupBy(doc_id).agg((F.max("toxic") > 0).cast("double").alias("toxic")))
    labelled = np.zeros(1 << BITMAP_BITS, bool)
    labelled[known.select(bit).distinct().toArrow()["bit"].to_numpy()] = True
    sent = docs.sparkSession.sparkContext.broadcast(np.packbits(labelled))

    def number(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bits = batch["bit"].to_numpy()
            found = np.flatnonzero(sent.value[bits >> 3] << (bits & 7) & 128)
            words = pa.array([word_pairs(batch["text"][i].as_py()) for i in found.tolist()], pa.list_(pa.int32()))
            own = batch.select(["doc_id", "lang", "checked"]).take(pa.array(found))
            yield pa.record_batch([*own.columns, words], [*own.schema.names, "words"])

    texts = (docs.where(F.col("text").isNotNull() & F.col("doc_id").isNotNull() & ~held_out("doc_id"))
             .select(doc_id, F.coalesce("lang", F.lit("")).alias("lang"),
                     (F.pmod(F.xxhash64("doc_id"), F.lit(CALIBRATION_SHARE)) == 0).alias("checked"), bit, "text"))
    folder = f"{scratch_dir(docs.sparkSession, 'toxicity')}/words"
    texts.mapInArrow(number, "doc_id bigint, lang string, checked boolean, words array<int>").write.parquet(folder)
    words = docs.sparkSession.read.parquet(folder)
    parts = _parts(words.where("not checked").select("doc_id").join(known, "doc_id").count())
    dealt = (words.unionByName(known, allowMissingColumns=True)
             .withColumn("part", F.pmod(F.xxhash64("doc_id", F.lit("part")), F.lit(parts)).cast("int")).repartitionById(parts, F.col("part")))
    # the label is the only row of a doc_id with a value in toxic
    return (dealt.withColumn("toxic", F.max("toxic").over(Window.partitionBy("part", "doc_id")))
            .where(F.col("words").isNotNull() & F.col("toxic").isNotNull()))


def _parts(n: int) -> int:
    """How many parts ``n`` documents are dealt into for training."""
    return max(1, -(-n // PART_DOCS))


def _texts(rows: pa.RecordBatch | pa.Table) -> Iterator[np.ndarray]:
    return (_ids(words.values.to_numpy()) for words in rows["words"])


def _count_words(rows: DataFrame) -> WordCounts:
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: dict[str, np.ndarray] = {}
        for batch in batches:
            for t, toxic, lang in zip(_texts(batch), batch["toxic"].to_pylist(), batch["lang"].to_pylist(), strict=True):
                words = np.bincount(t, minlength=BUCKETS)
                found = total.setdefault(lang, np.zeros((3, BUCKETS), np.int64))
                found[int(toxic)] += words > 0
                found[2] += words
        for lang, found in total.items():
            at = np.flatnonzero(found[2])
            yield pa.record_batch([pa.array([lang] * len(at), pa.string()), at, *found[:, at]], ["lang", "bucket", "clean", "toxic", "words"])

    found = (rows.mapInArrow(count, "lang string, bucket bigint, clean bigint, toxic bigint, words bigint")
             .groupBy("lang", "bucket").agg(*(F.sum(c).alias(c) for c in ("clean", "toxic", "words"))).toPandas())
    return WordCounts(*(np.bincount(found["bucket"], found[c], BUCKETS) for c in ("clean", "toxic")),
                      {lang: np.bincount(part["bucket"], part["words"], BUCKETS) for lang, part in found.groupby("lang")})


def _fit_parts(net: TextFilters, rows: DataFrame, weights: np.ndarray, seed: int) -> None:
    """One round: each part of the documents trains a copy of the network; the copies' mean replaces it.

    A bucket's embedding is averaged over the documents with the bucket, all else over all documents.
    """
    sent = rows.sparkSession.sparkContext.broadcast(net)

    def fit(key: tuple[pa.Scalar], part: pa.Table) -> pa.Table:
        own, part = deepcopy(sent.value), part.sort_by("doc_id")
        texts, labels = list(_texts(part)), part["toxic"].to_numpy()
        _fit(own, texts, labels, weights[labels.astype(int)], seed + key[0].as_py())
        found = own.parameters()
        docs = np.full(len(found), float(len(texts)))
        docs[:BUCKETS] = sum(np.bincount(np.unique(own.common[t]), minlength=BUCKETS) for t in texts)
        at = np.flatnonzero(docs)
        return pa.table([at, docs[at], *found[at].astype(float).T], ["row", "docs", *columns])

    columns = [f"v{i}" for i in range(DIM)]
    means = (rows.groupBy("part").applyInArrow(fit, "row bigint, docs double, " + ", ".join(f"{c} double" for c in columns))
             .groupBy("row").agg(*((F.sum(F.col(c) * F.col("docs")) / F.sum("docs")).alias(c) for c in columns)).toPandas())
    found = net.parameters()
    found[means["row"]] = means[columns]
    net.set_parameters(found)


def _check_logits(net: TextFilters, rows: DataFrame, weights: np.ndarray) -> None:
    """Set the thresholds from how many documents of each label and language get which logit."""
    sent = rows.sparkSession.sparkContext.broadcast(net)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                z = np.clip(_logits(sent.value, list(_texts(batch))), -30, 30)
                yield pa.record_batch([batch["lang"], batch["toxic"], np.rint(z * LOGIT_STEPS).astype(int)], ["lang", "toxic", "place"])

    found = rows.mapInArrow(place, "lang string, toxic double, place bigint").groupBy("lang", "toxic", "place").count().toPandas()
    labels = found["toxic"].to_numpy()
    _set_thresholds(net, found["place"].to_numpy() / LOGIT_STEPS, labels, found["lang"].to_numpy(),
                    found["count"].to_numpy() * weights[labels.astype(int)])


def fit_toxicity(docs: DataFrame, labels: DataFrame, seed: int = 7) -> TextFilters:
    """Train on every labelled document that is not held out."""
    rows = _labelled_words(docs, labels).persist(StorageLevel.DISK_ONLY)  # the later steps find each part in place
    sizes = {(r.checked, r.toxic): r["count"] for r in rows.groupBy("checked", "toxic").count().collect()}
    few = sum(sizes.values()) < FEW_DOCS
    n_clean, n_toxic = (sizes.get((False, label), 0) + few * sizes.get((True, label), 0) for label in (0, 1))
    fitting, weights = rows if few else rows.where("not checked"), _label_weights(n_clean, n_toxic)
    net = _new_network(_count_words(fitting), n_clean, n_toxic, seed)
    if n_clean + n_toxic:
        parts = _parts(n_clean + n_toxic)
        for i in range(ROUNDS):
            _fit_parts(net, fitting, weights, seed + i * parts)
    if not few:
        _check_logits(net, rows.where("checked"), weights)
    rows.unpersist()
    return net


def score_toxicity(docs: DataFrame, model: TextFilters) -> DataFrame:
    """doc_id and score (0 to 1, 0.5 and above: toxic) of every row, from its whole text.

    A null or empty text is scored as a text without known words.  Repeated rows give repeated
    results; an empty table gives none.
    """
    schema = pa.schema([("doc_id", pa.int64()), ("score", pa.float64())])
    sent = docs.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        net = sent.value
        tables = net.tables()
        for batch in batches:
            ids, texts, size = [], [], 0
            for doc_id, text in zip(batch["doc_id"], batch["text"], strict=True):
                ids.append(doc_id.as_py())
                texts.append(word_ids(text.as_py()))
                size += len(texts[-1])
                if size >= BATCH_WORDS:
                    yield pa.record_batch([ids, net.score(texts, tables)], schema=schema)
                    ids, texts, size = [], [], 0
            if ids:
                yield pa.record_batch([ids, net.score(texts, tables)], schema=schema)

    rows = docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string"))
    return rows.mapInArrow(score, "doc_id bigint, score double")


def document_toxicity(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Toxicity of every document, learned from the labelled ones that are not held out."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    model = fit_toxicity(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    return score_toxicity(docs, model).select(
        "doc_id", held_out("doc_id").alias("held_out"), "score",
        F.when(F.col("score") >= 0.5, 1).otherwise(0).alias("predicted"))
