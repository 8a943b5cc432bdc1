"""Toxicity scores from a small convolutional text classifier.

Words and their beginnings are hashed into a table of embeddings.  Filters over one, two and three
neighbouring words slide over the whole text, the largest response of each is
kept, and a logistic layer weighs them.  The network learns from every labelled
text: in each pass, tasks train copies of it on their own texts with NumPy, and
the mean of what they changed goes into the next pass.  Texts that took no part
in this then set a threshold for each language.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass, field
from functools import reduce
from pickle import dumps, loads

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tansaku.llm import arrays
from tansaku.sources.tables import table_path

WIDTHS = (1, 2, 3)
FILTERS = 8
SIZE = 16
BUCKET_BITS = 16
# A task trains on about so many texts, or on fewer long ones.
PART = 5000
PART_BYTES = 64 << 20
DIRECT = 16  # sums of up to so many cores are sent to the driver without meeting elsewhere before
EPOCHS = 12
BATCH = 64
BATCH_WORDS = 1 << 18  # a batch with more words ends early
RATE = 0.01
MIN_TEXTS = 4  # words in fewer labelled texts say nothing
STEM_BYTES = 5
DENSITY = 20.0  # scale of the average response
DECAY = 1e-4
DROPPED = 0.2  # words hidden from the network at random while it trains
CALIBRATION = 5  # one labelled text in so many sets thresholds instead of weights
THRESHOLD = 0.7
SCORE_STEPS = 10_000  # thresholds are as fine as this part of 1


def word_buckets(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Embedding rows of each word and of its beginning, from 1 on, and the texts' bounds among the words."""
    start, end = arrays.spans(arrays.ALPHANUMERIC[data], bounds)
    codes = arrays.byte_codes(data, lower=True)
    whole, stem = arrays.span_hashes(codes, start, end), arrays.span_hashes(codes, start, np.minimum(end, start + STEM_BYTES))
    rows = np.stack([whole, stem * np.uint64(0xD6E8FEB86659FD93)], 1) >> np.uint64(64 - BUCKET_BITS)
    return rows.astype(np.int32) + 1, np.searchsorted(start, bounds)


def _padded(words: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Put blanks (row 0) behind each text, so that every filter fits; returns starts and ends of the places to look at."""
    blank = max(WIDTHS)
    shift = np.arange(len(first) - 1) * blank
    out = np.zeros((len(words) + blank * len(first), 2), np.int32)
    out[np.arange(len(words)) + shift[arrays.row_of(first)]] = words
    return out, first[:-1] + shift, np.maximum(first[1:], first[:-1] + 1) + shift


@dataclass
class Network:
    """Embeddings, filters (one column for each width, place and filter) and output weights.

    The output weighs the largest response of every filter, and how dense the
    responses of the one-word filters are.
    """

    embedding: np.ndarray
    filters: np.ndarray
    weights: np.ndarray
    bias: float = 0.0
    thresholds: dict[str, float] = field(default_factory=dict)

    def responses(self, each: np.ndarray) -> np.ndarray:
        """Response of every filter at every place, from the words' own products with the filters."""
        out = np.zeros((len(each), len(WIDTHS) * FILTERS), np.float32)
        column = 0
        for k, width in enumerate(WIDTHS):
            for place in range(width):
                out[:len(each) - place, k * FILTERS:(k + 1) * FILTERS] += each[place:, column:column + FILTERS]
                column += FILTERS
        return np.maximum(out, 0)

    def output(self, found: np.ndarray, start: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        cut = np.stack([start, end], 1).ravel()
        dense = np.add.reduceat(found[:, :FILTERS], cut)[::2] * (DENSITY / (end - start))[:, None]
        pooled = np.concatenate([np.maximum.reduceat(found, cut)[::2], dense], 1)
        return pooled, 1 / (1 + np.exp(-np.clip(pooled @ self.weights + self.bias, -30, 30).astype(float)))

    def scores(self, table: np.ndarray, words: np.ndarray, first: np.ndarray) -> np.ndarray:
        """Scores of texts, from the table of embedding times filters."""
        padded, start, end = _padded(words, first)
        return self.output(self.responses(table[padded[:, 0]] + table[padded[:, 1]]), start, end)[1]

    def values(self) -> np.ndarray:
        """All that is learned, in one row."""
        return np.concatenate([self.embedding.ravel(), self.filters.ravel(), self.weights, [self.bias]]).astype(float)

    def with_values(self, values: np.ndarray) -> "Network":
        parts = np.split(values.astype(np.float32), np.cumsum([self.embedding.size, self.filters.size, self.weights.size]))
        return Network(parts[0].reshape(self.embedding.shape), parts[1].reshape(self.filters.shape), parts[2], float(parts[3][0]))


@dataclass
class Texts:
    """Labelled texts that one task trains on, as word buckets; ``seen`` counts the texts with each bucket."""

    words: np.ndarray
    first: np.ndarray
    toxic: np.ndarray
    seen: np.ndarray

    def counts(self) -> np.ndarray:
        """Texts with each bucket, all texts, and toxic ones."""
        return np.append(self.seen, [len(self.toxic), self.toxic.sum()])


def value_weights(seen: np.ndarray, texts: int) -> np.ndarray:
    """How many texts speak for each of a network's values: for a word, those that have it."""
    return np.append(np.repeat(seen, SIZE), np.full(SIZE * sum(WIDTHS) * FILTERS + (len(WIDTHS) + 1) * FILTERS + 1, texts))


def joined(words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Word buckets of several texts, and the texts' bounds."""
    words = [np.frombuffer(x, np.int32) for x in words]
    return np.concatenate(words).reshape(-1, 2), np.append(0, np.cumsum([len(x) // 2 for x in words]))


def untrained(seed: int = 7) -> Network:
    rng = np.random.default_rng(seed)
    pooled = (len(WIDTHS) + 1) * FILTERS
    net = Network(*(rng.normal(0, scale, shape).astype(np.float32) for scale, shape in (
        (0.1, (2**BUCKET_BITS + 1, SIZE)), (0.3, (SIZE, sum(WIDTHS) * FILTERS)), (0.1, pooled))))
    net.embedding[0] = 0
    return net


def _batches(order: np.ndarray, size: np.ndarray) -> Iterator[np.ndarray]:
    """``order`` in runs of BATCH texts, or fewer when these have BATCH_WORDS words."""
    begin = words = 0
    for at, text in enumerate(order):
        if at > begin and (at - begin == BATCH or words + size[text] > BATCH_WORDS):
            yield order[begin:at]
            begin, words = at, 0
        words += size[text]
    yield order[begin:]


def train(net: Network, part: Texts, frequent: np.ndarray, share: tuple[float, float], seed: list[int]) -> Network:
    """``net`` after one pass over the texts of ``part``, with Adam over shuffled batches.

    Only ``frequent`` buckets are learned.  ``share`` is the weight of a clean and of a toxic text.
    """
    net, rng = net.with_values(net.values()), np.random.default_rng(seed)
    moments = {k: (np.zeros_like(getattr(net, k)), np.zeros_like(getattr(net, k))) for k in ("embedding", "filters", "weights")}
    toxic, texts = part.toxic, [part.words[a:b] for a, b in zip(part.first, part.first[1:])]
    share = np.array(share)[toxic]
    step = 0

    def update(name: str, gradient: np.ndarray, rows: np.ndarray | slice = slice(None)) -> None:
        value, (mean, square) = getattr(net, name), moments[name]
        mean[rows] = 0.9 * mean[rows] + 0.1 * gradient
        square[rows] = 0.99 * square[rows] + 0.01 * gradient**2
        value[rows] -= RATE * (mean[rows] / (1 - 0.9**step)) / (np.sqrt(square[rows] / (1 - 0.99**step)) + 1e-6)

    # The columns of a width follow each other, one block of FILTERS for each place.
    own_column = np.tile(np.arange(FILTERS), len(WIDTHS)) + np.repeat(np.cumsum([0, *WIDTHS[:-1]]) * FILTERS, FILTERS)
    for batch in _batches(rng.permutation(len(texts)), np.diff(part.first)):
        step += 1
        some = [texts[k] for k in batch]
        own = np.concatenate(some)
        own = own * (frequent[own] & (rng.random((len(own), 1)) >= DROPPED))
        padded, start, end = _padded(own, np.append(0, np.cumsum([len(x) for x in some])))
        used, inverse = np.unique(padded, return_inverse=True)
        inverse = inverse.reshape(padded.shape)
        embedded = net.embedding[used][inverse].sum(1)
        found = net.responses(embedded @ net.filters)
        pooled, score = net.output(found, start, end)
        off = ((score - toxic[batch]) * share[batch] / len(some)).astype(np.float32)
        by_filter, by_place = np.zeros_like(net.filters), np.zeros_like(embedded)

        top = np.stack([found[a:b].argmax(0) + a for a, b in zip(start, end)])
        largest = pooled[:, :len(own_column)]
        back = off[:, None] * net.weights[:len(own_column)] * (largest > 0)
        for place in range(max(WIDTHS)):
            wide = np.repeat(np.array(WIDTHS) > place, FILTERS)
            column, where = (own_column + place * FILTERS)[wide], top[:, wide] + place
            by_filter[:, column] += np.einsum("nfs,nf->sf", embedded[where], back[:, wide])
            np.add.at(by_place, where, back[:, wide, None] * net.filters[:, column].T)
        inside = np.zeros((len(found), 1), np.float32)
        for k, (a, b) in enumerate(zip(start, end)):
            inside[a:b] = off[k] * DENSITY / (b - a)
        back = inside * net.weights[len(own_column):] * (found[:, :FILTERS] > 0)
        by_filter[:, :FILTERS] += embedded.T @ back
        by_place += back @ net.filters[:, :FILTERS].T

        moved = np.flatnonzero(np.abs(by_place).any(1))
        word, moves = inverse[moved].T.ravel(), np.concatenate([by_place[moved]] * 2)
        by_word = np.stack([np.bincount(word, x, len(used)) for x in moves.T], 1).astype(np.float32)
        changed = np.flatnonzero(np.abs(by_word).any(1) & (used > 0))
        update("weights", pooled.T @ off + DECAY * net.weights)
        update("filters", by_filter + DECAY * net.filters)
        update("embedding", by_word[changed] + DECAY * net.embedding[used[changed]], used[changed])
        net.bias -= RATE * float(off.sum())
    return net


def best_threshold(score: np.ndarray, toxic: np.ndarray, texts: np.ndarray) -> float:
    """The threshold with the highest F1, halfway between the scores around it; THRESHOLD without both classes.

    Each score stands for so many ``texts``, of which some are ``toxic``.
    """
    if not 0 < toxic.sum() < texts.sum():
        return THRESHOLD
    order = np.argsort(-score)
    hit = np.cumsum(toxic[order])
    best = int(np.argmax(2 * hit / (np.cumsum(texts[order]) + toxic.sum())))
    below = score[order[best + 1]] if best + 1 < len(order) else 0.0
    return float((score[order[best]] + below) / 2)


def labelled_texts(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Every usable text with its label, as word buckets (doc_id, words, lang, toxic)."""
    known = labels.where("doc_id is not null and toxic in (0, 1)").groupBy("doc_id").agg(
        F.min("toxic").alias("toxic"), F.max("toxic").alias("most")).where("toxic = most").select("doc_id", F.col("toxic").cast("int"))
    texts = docs.select("doc_id", "text", F.coalesce("lang", F.lit("")).alias("lang")).join(known, "doc_id").groupBy("doc_id").agg(
        F.min(F.struct(F.xxhash64("text", "lang"), "text", "lang", "toxic")).alias("one")).select("doc_id", "one.text", "one.lang", "one.toxic")

    def buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for begin, end, data, bounds in arrays.text_slices(batch.column(1)):
                words, first = word_buckets(data, bounds)
                rows = [words[a:b].tobytes() for a, b in zip(first, first[1:])]
                yield pa.RecordBatch.from_arrays([batch.column(0)[begin:end], pa.array(rows, pa.binary()), *(
                    batch.column(k)[begin:end] for k in (2, 3))], ["doc_id", "words", "lang", "toxic"])

    return texts.mapInArrow(buckets, "doc_id long, words binary, lang string, toxic int")


def _parts(rows: DataFrame, n: int) -> RDD:
    """The labelled texts as ``n`` Texts."""
    def pack(table: pa.Table) -> pa.Table:
        table = table.sort_by("doc_id")
        words, first = joined(table["words"].to_pylist())
        seen = np.zeros(2**BUCKET_BITS + 1, np.int32)
        for a, b in zip(first, first[1:]):
            seen[np.unique(words[a:b])] += 1
        return pa.table({"part": pa.array([dumps(Texts(words, first, table["toxic"].to_numpy(), seen))], pa.binary())})

    # The second value keeps this hash apart from the one that picks texts for calibration.
    return rows.groupBy(F.pmod(F.xxhash64("doc_id", F.lit(1)), F.lit(n)).alias("part")).applyInArrow(pack, "part binary").rdd.map(lambda row: loads(row[0]))


def _total(parts: RDD, values: Callable[[Texts], np.ndarray]) -> np.ndarray:
    """Sum of ``values`` over all parts.

    Each core adds up its own share, so what is sent doesn't grow with the texts.  The shares stay on the
    executors until the driver fetches them one after another, so it never holds those of all cores.
    """
    def share(core: int, own: Iterator[Texts]) -> Iterator[tuple[int, np.ndarray]]:
        for first in own:
            yield core % DIRECT, reduce(np.add, map(values, own), values(first))

    cores = parts.context.defaultParallelism
    shares = parts.coalesce(cores).mapPartitionsWithIndex(share)
    if cores > DIRECT:
        shares = shares.reduceByKey(np.add, DIRECT)
    shares = shares.values().persist(StorageLevel.MEMORY_AND_DISK)
    try:
        shares.count()  # all cores work at once; fetching alone would wait for each
        return reduce(np.add, shares.toLocalIterator())
    finally:
        shares.unpersist()


def fit(docs: DataFrame, labels: DataFrame, part: int = PART) -> Network:
    """Train on all texts from ``docs`` (doc_id, text, lang) with ``labels`` (doc_id, toxic), ``part`` of them in a task.

    A text labelled both ways or with anything but 0 and 1 is left out.  Of several texts with one id,
    the one with the smallest hash is used.  Without any labelled text the network gives every text the score 0.5.
    """
    arrays.bound_batches(docs.sparkSession)
    context, net, parts = docs.sparkSession.sparkContext, untrained(), None
    rows = labelled_texts(docs, labels).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        n, size = rows.agg(F.count("*"), F.sum(F.octet_length("words"))).first()
        if not n:
            net.weights[:] = 0
            return net
        apart = (F.pmod(F.xxhash64("doc_id"), F.lit(CALIBRATION)) == 0) if n > 10 * CALIBRATION else F.lit(False)
        parts = _parts(rows.where(~apart), -(-max(n * PART_BYTES, size * part) // (part * PART_BYTES))).persist(StorageLevel.MEMORY_AND_DISK)
        counts = _total(parts, Texts.counts)
        seen, (texts, toxic) = counts[:-2], counts[-2:]
        weight, frequent = value_weights(seen, texts), seen >= MIN_TEXTS
        net.embedding[~frequent] = 0
        share = tuple(0.5 * texts / max(1, k) for k in (texts - toxic, toxic))
        for epoch in range(EPOCHS):
            shared = context.broadcast((net, frequent))

            def change(x: Texts) -> np.ndarray:
                start, frequent = shared.value
                return (train(start, x, frequent, share, [epoch, len(x.words)]).values() - start.values()) * value_weights(x.seen, len(x.toxic))

            net = net.with_values(net.values() + _total(parts, change) / np.maximum(weight, 1))
            shared.destroy()
        net.thresholds = language_thresholds(rows.where(apart), net)
    finally:
        rows.unpersist()
        if parts is not None:
            parts.unpersist()
    return net


def language_thresholds(rows: DataFrame, net: Network) -> dict[str, float]:
    """The best threshold for each language of the labelled texts ``rows``."""
    shared = rows.sparkSession.sparkContext.broadcast(net)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = shared.value.embedding @ shared.value.filters
        for batch in batches:
            if len(batch):
                found = shared.value.scores(table, *joined(batch.column(0).to_pylist()))
                yield pa.RecordBatch.from_arrays([*batch.columns[1:], pa.array(np.rint(found * SCORE_STEPS).astype(np.int64))], ["lang", "toxic", "step"])

    # One row for each language and step, however many texts there are.
    steps = rows.select("words", "lang", "toxic").mapInArrow(score, "lang string, toxic int, step long").groupBy("lang", "step").agg(
        F.sum("toxic").alias("toxic"), F.count("*").alias("texts")).toPandas()
    return {lang: best_threshold(own["step"].to_numpy() / SCORE_STEPS, own["toxic"].to_numpy(), own["texts"].to_numpy())
            for lang, own in steps.groupby("lang")}


def score_texts(docs: DataFrame, net: Network, threshold: float = THRESHOLD) -> DataFrame:
    """Score every row of ``docs`` (doc_id, text, lang) from its words alone.

    ``predicted`` compares the score with ``threshold``, ``toxic_for_language`` with the
    threshold of the row's language, or ``threshold`` for languages without labelled texts.
    A NULL or empty text gets the score of a text that no filter responds to.  Repeated rows get equal scores;
    other columns are ignored.
    """
    arrays.bound_batches(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(net)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        net = shared.value
        table = net.embedding @ net.filters
        for batch in batches:
            for begin, end, data, bounds in arrays.text_slices(batch.column(1)):
                found = net.scores(table, *word_buckets(data, bounds))
                limits = np.array([net.thresholds.get(x, threshold) for x in batch.column(2)[begin:end].to_pylist()])
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0)[begin:end], pa.array(found), pa.array((found >= threshold).astype(np.int32)), pa.array(found >= limits)],
                    ["doc_id", "score", "predicted", "toxic_for_language"])

    return docs.select(docs["doc_id"].cast("long"), "text", F.coalesce("lang", F.lit("")).alias("lang")).mapInArrow(
        score, "doc_id long, score double, predicted int, toxic_for_language boolean")


def held_out(doc_id: Column) -> Column:
    """The third of the documents whose labels serve for measuring only."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 3 == 1, F.lit(False))


def document_toxicity_job(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity of every document, by a network trained on labels outside the held-out third."""
    docs, labels = (spark.read.parquet(table_path(root, name)) for name in ("documents", "labels"))
    net = fit(docs, labels.where(~held_out(F.col("doc_id"))))
    return score_texts(docs, net).select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", "predicted", "toxic_for_language")
