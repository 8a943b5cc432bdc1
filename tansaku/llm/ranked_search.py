"""Ranked keyword search for a set of items, straight from the texts.

No index of the documents is kept.  The terms of all items go into one
Aho-Corasick automaton, which finds them in a single walk over each text; a
guard on both sides of a term keeps it from matching inside a longer word.  A
first scan counts how many documents hold each term, a second one scores them.
A task keeps only its best documents of every item.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import chain

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tansaku.llm import arrays
from tansaku.sources.tables import table_path

TOP = 50
# Item text whose terms share an automaton; more items are searched block by block, with two scans each.
BLOCK_BYTES = 2 << 20
_SCORES = 1 << 21  # scores held at once
_SALT = 64
# A-Z in lower case, other signs between terms as guards.
_PLAIN = np.where(arrays.ALPHANUMERIC, arrays.LOWER, ord(" ")).astype(np.uint8)


def _guarded(data: np.ndarray, bounds: np.ndarray) -> str:
    """The texts with a guard before and behind each, one sign per byte."""
    return np.insert(_PLAIN[data], bounds, ord(" ")).tobytes().decode("latin-1")


def item_terms(ids: list, texts: list[str]) -> tuple[list, list[str], np.ndarray, np.ndarray]:
    """Distinct ids and terms of items, and which terms each has: (ids, terms, term numbers, item numbers), by term.
    Texts that share an id are one item."""
    number: dict = {}
    pairs = set()
    for key, text in zip(ids, texts):
        item, data = number.setdefault(key, len(number)), np.frombuffer(text.encode(), np.uint8)
        pairs.update((term, item) for term in _guarded(data, np.array([0, len(data)])).split(" ") if term)
    terms = sorted({term for term, _ in pairs})
    place = {term: k for k, term in enumerate(terms)}
    held = np.array(sorted((place[term], item) for term, item in pairs), np.int64).reshape(-1, 2)
    return list(number), terms, held[:, 0], held[:, 1]


def automaton(terms: list[str]) -> ahocorasick.Automaton:
    found = ahocorasick.Automaton()
    for k, term in enumerate(terms):
        found.add_word(f" {term} ", k)
    found.make_automaton()
    return found


def term_counts(found: ahocorasick.Automaton, terms: int, data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, ...]:
    """Terms of any kind in each text, and (row, term number, occurrences) of those in the automaton."""
    start, _ = arrays.spans(arrays.ALPHANUMERIC[data], bounds)
    hits = np.fromiter(chain.from_iterable(found.iter(_guarded(data, bounds))), np.int64).reshape(-1, 2)
    row = np.searchsorted(bounds + np.arange(len(bounds)), hits[:, 0] - 1) - 1
    key, tf = np.unique(row * terms + hits[:, 1], return_counts=True)
    return np.diff(np.searchsorted(start, bounds)), key // terms, key % terms, tf


def _statistics(docs: DataFrame, terms: list[str]) -> tuple[int, int, np.ndarray]:
    """Documents with a term, their terms in all, and how many hold each of ``terms``."""
    size = len(terms)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found, total = automaton(terms), np.zeros(size + 2, np.int64)
        for batch in batches:
            for _, _, data, bounds in arrays.text_slices(batch.column(1)):
                n, _, term, _ = term_counts(found, size, data, bounds)
                total[:size] += np.bincount(term, minlength=size)
                total[size:] += (n > 0).sum(), n.sum()
        held = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(held), pa.array(total[held])], ["term", "n"])

    total = np.zeros(size + 2, np.int64)
    for term, n in docs.mapInArrow(count, "term long, n long").groupBy("term").agg(F.sum("n")).collect():
        total[term] = n
    return int(total[size]), int(total[size + 1]), total[:size]


class Best:
    """The ``top`` highest scores of each item so far, ties to the smaller id."""

    def __init__(self, items: int, top: int):
        self.top, self.least = top, np.ones(items, np.int64)
        self.item, self.doc, self.score = (np.zeros(0, np.int64) for _ in range(3))

    def add(self, docs: np.ndarray, scores: np.ndarray) -> None:
        """Take in ``scores``, a row for each of ``docs`` and a column for each item."""
        row, item = np.nonzero(scores >= self.least)
        item, doc, score = (np.append(*x) for x in ((self.item, item), (self.doc, docs[row]), (self.score, scores[row, item])))
        order = np.lexsort((doc, -score, item))
        item = item[order]
        rank = np.arange(len(item)) - np.searchsorted(item, item)
        order = order[rank < self.top]
        self.item, self.doc, self.score = item[rank < self.top], doc[order], score[order]
        last = rank[rank < self.top] == self.top - 1
        self.least[self.item[last]] = self.score[last]


def _scored(docs: DataFrame, terms: list[str], term: np.ndarray, item: np.ndarray, items: int, top: int) -> DataFrame:
    """The best documents of every item in each task: item number, doc_id and score."""
    n_docs, n_terms, df = _statistics(docs, terms)
    weight = np.array([math.floor(1000 * math.log((2 * n_docs + 2) / (2 * n + 1))) for n in df.tolist()], np.int64)
    first = np.searchsorted(term, np.arange(len(terms) + 1))
    shared = docs.sparkSession.sparkContext.broadcast((terms, weight, first, item))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        terms, weight, first, item = shared.value
        found, best = automaton(terms), Best(items, top)
        for batch in batches:
            for begin, end, data, bounds in arrays.text_slices(batch.column(1)):
                n, row, term, tf = term_counts(found, len(terms), data, bounds)
                length = 50 + 50 * n * n_docs // max(1, n_terms)
                part = weight[term] * (1_000_000_000 * tf // (1000 * tf + 20 * length[row]))
                doc = batch.column(0)[begin:end].to_numpy(zero_copy_only=False)
                step = max(1, _SCORES // items)
                for low in range(0, end - begin, step):
                    a, b = np.searchsorted(row, (low, low + step))
                    held = np.diff(first)[term[a:b]]
                    total = np.zeros((min(step, end - begin - low), items), np.int64)
                    np.add.at(total, (np.repeat(row[a:b] - low, held), item[arrays.ranges(first[term[a:b]], held)]), np.repeat(part[a:b], held))
                    best.add(doc[low:low + step], total)
        yield pa.RecordBatch.from_arrays([pa.array(best.item), pa.array(best.doc), pa.array(best.score)], ["item", "doc_id", "score"])

    return docs.where("doc_id is not null").mapInArrow(score, "item long, doc_id long, score long")


def ranked_documents(docs: DataFrame, items: DataFrame, top: int = TOP, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """The ``top`` documents of ``docs`` (doc_id, text) for every item of ``items`` (item_id, text).

    Terms are runs of ASCII letters, digits and any other characters, without
    regard to A-Z case.  A document scores by the rarity of each distinct term
    of the item that it holds and by how often it holds it for its length, in
    whole numbers, so that results don't depend on the order of sums.  Returns item_id,
    rank (from 1), doc_id and score; ties go to the smaller doc_id.

    A NULL or empty text has no terms: it is never found, and as an item finds
    nothing.  Documents without an id count for the rarity of terms but aren't
    ranked.  Repeated documents are ranked each for itself.  Items that share an
    id are one item with the terms of all.  Other columns are ignored.
    """
    spark = docs.sparkSession
    arrays.bound_batches(spark)
    docs = docs.select(docs["doc_id"].cast("long"), docs["text"])
    items = items.select(items["item_id"], items["text"]).where("text is not null")
    blocks = 1 + (items.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // block_bytes
    out = spark.createDataFrame([], items.select("item_id").schema.add("rank", "integer").add("doc_id", "long").add("score", "long"))
    for k in range(blocks):
        part = items.where(F.pmod(F.xxhash64("item_id"), F.lit(blocks)) == k).toArrow()
        ids, terms, term, item = item_terms(part.column(0).to_pylist(), part.column(1).to_pylist())
        if not terms:
            continue
        best = _scored(docs, terms, term, item, len(ids), top)
        # Every task may send its best, so each item's rows are thinned out in several groups first.
        for group in (["item", F.pmod(F.xxhash64("doc_id"), F.lit(_SALT))], ["item"]):
            best = best.withColumn("rank", F.row_number().over(
                Window.partitionBy(*group).orderBy(F.desc("score"), "doc_id"))).where(F.col("rank") <= top)
        names = spark.createDataFrame(list(enumerate(ids)), items.select(F.lit(0).cast("long").alias("item"), "item_id").schema)
        out = out.union(best.join(F.broadcast(names), "item").select("item_id", "rank", "doc_id", "score"))
    return out


def benchmark_ranking_job(spark: SparkSession, root: str) -> DataFrame:
    """The 50 documents that match each benchmark item best."""
    return ranked_documents(spark.read.parquet(table_path(root, "documents")), spark.read.parquet(table_path(root, "benchmark")))
