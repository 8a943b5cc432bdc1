"""Find and remove documents that quote benchmark texts.

Documents are indexed in shards: each holds a suffix array over the words of
its texts, ordered by the first ``window`` words.  Every suffix of every
benchmark item is looked up in each shard by binary search, which gives the
places where that many words are quoted verbatim; neighbouring places join to
the longest match.  Positions whose opening words no item contains can't begin
a match and stay out of the array.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tansaku.llm import arrays
from tansaku.sources.tables import table_path

WINDOW = 10
SHARD_BYTES = 8 << 20
# Benchmark text sent to the executors at once; a larger benchmark is searched block by block.
# The table of its windows takes some 30 times as much memory, and building it 100 times.
BLOCK_BYTES = 4 << 20
_FILTER_BITS = 22

_STATE = "doc_id long, n_words long, n_hit long, hits binary, items array<string>, longest_match long, longest_item string, longest_at long"


def _word_hashes(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    start, end = arrays.spans(arrays.ALPHANUMERIC[data], bounds)
    return arrays.span_hashes(arrays.byte_codes(data, lower=True), start, end), np.searchsorted(start, bounds)


def _keys(words: np.ndarray, at: np.ndarray, room: np.ndarray, width: int, fill: int = 0) -> np.ndarray:
    """The ``width`` words from each position as one sortable key; places beyond ``room`` are filled."""
    step = np.arange(width)
    key = words[np.minimum(at[:, None] + step, len(words) - 1)]
    key[step >= room[:, None]] = fill
    return key.astype(">u8").view(f"S{8 * width}").ravel()


@dataclass
class Probes:
    """The searched suffixes of a block of benchmark items, in key order."""

    low: np.ndarray
    high: np.ndarray
    length: np.ndarray
    at: np.ndarray
    item: np.ndarray
    names: list[str | None]
    opens: np.ndarray
    alone: np.ndarray


def probes(names: list[str | None], texts: pa.Array, window: int) -> Probes:
    parts, base = [], 0
    for row, _, data, bounds in arrays.text_slices(texts, BLOCK_BYTES):
        words, first = _word_hashes(data, bounds)
        item, count = arrays.row_of(first), np.diff(first)
        length = np.minimum(window, count)[item]
        at = np.arange(len(words))
        use = at + length <= first[1:][item]
        at, length = at[use], length[use]
        parts.append((_keys(words, at, length, window), _keys(words, at, length, window, 2**64 - 1), length, at + base,
                      item[use] + row, words[at], words[np.minimum(at + 1, max(0, len(words) - 1))]))
        base += len(words) + 1
    low, high, length, at, item, word, after = (np.concatenate(x) for x in zip(*parts)) if parts else [np.zeros(0, np.int64)] * 7
    opens, alone = np.zeros(1 << _FILTER_BITS, bool), np.zeros(1 << _FILTER_BITS, bool)
    opens[_slot(word[length > 1], after[length > 1])] = True
    alone[_slot(word[length == 1])] = True
    order = np.argsort(low)
    return Probes(low[order], high[order], length[order], at[order], item[order], names, opens, alone)


def _slot(word: np.ndarray, after: np.ndarray | None = None) -> np.ndarray:
    word = np.asarray(word, np.uint64)
    key = word if after is None else word ^ (np.asarray(after, np.uint64) * np.uint64(0xD6E8FEB86659FD93))
    return (key >> np.uint64(64 - _FILTER_BITS)).astype(np.int64)


def matches(words: np.ndarray, first: np.ndarray, found: Probes, window: int) -> tuple[np.ndarray, np.ndarray]:
    """Every place of a shard where a probe occurs: word positions and probe numbers."""
    nothing = np.zeros(0, np.int64), np.zeros(0, np.int64)
    if not len(words) or not len(found.low):
        return nothing
    may = found.alone[_slot(words)]
    may[:-1] |= found.opens[_slot(words[:-1], words[1:])]
    suffixes = np.flatnonzero(may)
    if not len(suffixes):
        return nothing
    keys = _keys(words, suffixes, first[1:][arrays.row_of(first)[suffixes]] - suffixes, window)
    order = np.argsort(keys)
    suffixes, keys = suffixes[order], keys[order]
    low, high = np.searchsorted(keys, found.low, "left"), np.searchsorted(keys, found.high, "right")
    count = np.maximum(high - low, 0)
    probe = np.repeat(np.arange(len(count)), count)
    place = np.arange(len(probe)) - np.repeat(np.cumsum(count) - count, count) + low[probe]
    return suffixes[place], probe


def _longest(row: np.ndarray, place: np.ndarray, probe: np.ndarray, found: Probes) -> tuple[np.ndarray, ...]:
    """Join matches that continue each other; returns row, start, words and item of each run, longest first."""
    shift = place - found.at[probe]
    order = np.lexsort((place, shift, found.item[probe], row))
    row, place, probe, shift = row[order], place[order], probe[order], shift[order]
    item = found.item[probe]
    new = np.ones(len(row), bool)
    new[1:] = (row[1:] != row[:-1]) | (item[1:] != item[:-1]) | (shift[1:] != shift[:-1]) | (place[1:] != place[:-1] + 1)
    start = np.flatnonzero(new)
    words = np.diff(np.append(start, len(row))) + found.length[probe[start]] - 1
    best = np.lexsort((item[start], place[start], -words, row[start]))
    return row[start][best], place[start][best], words[best], item[start][best]


def _search(docs: DataFrame, names: list[str | None], texts: pa.Array, window: int, last: bool) -> DataFrame:
    shared = docs.sparkSession.sparkContext.broadcast(probes(names, texts, window))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = shared.value
        for batch in batches:
            text = batch.column(batch.num_columns - 1)
            for begin, end, data, bounds in arrays.text_slices(text, SHARD_BYTES):
                words, first = _word_hashes(data, bounds)
                place, probe = matches(words, first, found, window)
                hit = arrays.covered(place, found.length[probe], len(words))
                rows = batch.slice(begin, end - begin)
                if batch.num_columns > 2:  # what the blocks before have found
                    hits, items, longest, its, its_at = (rows.column(k).to_pylist() for k in range(3, 8))
                    for k, bits in enumerate(hits):
                        if bits:
                            hit[first[k]:first[k + 1]] |= np.unpackbits(np.frombuffer(bits, np.uint8), count=first[k + 1] - first[k]) > 0
                else:
                    n = end - begin
                    hits, items, longest, its, its_at = [None] * n, [[] for _ in range(n)], [0] * n, [None] * n, [None] * n
                row = arrays.row_of(first)[place]
                for k, at, size, item in zip(*(x.tolist() for x in _longest(row, place, probe, found))):
                    if found.names[item] is not None:
                        items[k].append(found.names[item])
                    if size > longest[k]:
                        longest[k], its[k], its_at[k] = size, found.names[item], at - int(first[k])
                for k in np.unique(row).tolist():
                    items[k] = sorted(set(items[k]))
                    if not last:
                        hits[k] = np.packbits(hit[first[k]:first[k + 1]]).tobytes()
                columns = [rows.column(0), pa.array(np.diff(first)), pa.array(arrays.per_row(hit, first)),
                           pa.array([None] * len(hits) if last else hits, pa.binary()), pa.array(items, pa.list_(pa.string())),
                           pa.array(longest, pa.int64()), pa.array(its, pa.string()), pa.array(its_at, pa.int64())]
                yield pa.RecordBatch.from_arrays(columns + [rows.column(rows.num_columns - 1)] * (not last),
                                                 [x.split()[0] for x in _STATE.split(", ")] + ["text"] * (not last))

    return docs.mapInArrow(search, _STATE if last else _STATE + ", text string")


def benchmark_matches(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """What each row of ``docs`` (doc_id, text) quotes from ``benchmark`` (item_id, text).

    A quote is a run of ``window`` words, or a whole item that has fewer.
    Returns per row its words, the words inside quotes, the items quoted, and
    length, item and word position of the longest verbatim match.  Texts that
    are NULL or have no words quote nothing and can't be quoted; an item
    without an id marks words but isn't listed.  Repeated rows are judged each
    for itself, and items that share an id count once.  Other columns are ignored.
    """
    arrays.bound_batches(docs.sparkSession)
    items = benchmark.select(benchmark["item_id"].cast("string"), benchmark["text"]).where("text is not null")
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = 1 + size // block_bytes
    out = docs.select(docs["doc_id"].cast("long"), docs["text"])
    for k in range(blocks):
        part = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == k).toArrow()
        out = _search(out, part.column(0).to_pylist(), part.column(1).combine_chunks(), window, k == blocks - 1)
    return out.drop("hits").withColumn("contaminated", F.col("n_hit") > 0)


def decontaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The rows of ``docs`` that quote nothing from the benchmark, with all their columns.

    Rows without a text or an id are judged like all others, and equal rows stay or go together.
    """
    row, key = F.xxhash64("doc_id", "text"), max(docs.columns, key=len) + "_key"
    affected = benchmark_matches(docs.select(row.alias("doc_id"), "text"), benchmark).where("contaminated")
    return (docs.withColumn(key, row)
            .join(affected.select(F.col("doc_id").alias(key)).distinct(), key, "left_anti").drop(key))


def benchmark_matches_job(spark: SparkSession, root: str) -> DataFrame:
    """Words, items and digest of what every document quotes from the benchmark."""
    read = lambda name: spark.read.parquet(table_path(root, name))
    found = benchmark_matches(read("documents"), read("benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.concat_ws(",", "items"), 256).alias("items_sha256"), "contaminated",
                        "longest_match", "longest_item", "longest_at")
