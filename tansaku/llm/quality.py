"""Quality rules on repetition: how much of a text sits in repeated passages.

A text is judged by the share of its word characters that lie inside word
n-grams or lines it has already used.  Rolling hashes of several n-gram lengths
find the repeats; the shares allowed shrink as the n-grams grow.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from tansaku.llm import arrays
from tansaku.sources.tables import table_path

# Largest share of word characters inside repeated n-grams, by n.
REPEATED_SHARE = {5: 0.15, 6: 0.14, 7: 0.13, 8: 0.12, 9: 0.11, 10: 0.10}
REPEATED_LINE_SHARE = 0.20
MIN_WORDS = 20
WINDOW = 8
MAX_REPEATED_WORDS = 30  # percent of the words, in windows found twice or more

SCHEMA = ("doc_id long, n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
          "base_failed boolean, kept boolean, repeated_share double, repeated_line_share double")
_SYMBOL = np.isin(np.arange(256), list(b"#*$%&|<>"))
_FIRST_BYTE = (np.arange(256) & 0xC0) != 0x80


def measure(data: np.ndarray, bounds: np.ndarray, shares: Mapping[int, float]) -> dict[str, np.ndarray]:
    """The rule figures of the texts in ``data``, one value per row."""
    inside = arrays.NOT_SPACE[data]
    codes = arrays.byte_codes(data)
    start, end = arrays.spans(inside, bounds)
    first = np.searchsorted(start, bounds)
    chars = np.zeros(len(data) + 1, np.int64)
    np.cumsum(inside & _FIRST_BYTE[data], out=chars[1:])
    word_chars = chars[bounds[1:]] - chars[bounds[:-1]]
    out = {"n_words": np.diff(first), "word_chars": word_chars, "n_symbols": arrays.per_row(_SYMBOL[data], bounds)}

    line_start, line_end = arrays.spans(data != ord("\n"), bounds)
    with_word = chars[line_end] > chars[line_start]
    line_start, line_end = line_start[with_word], line_end[with_word]
    lines = np.searchsorted(line_start, bounds)
    own = arrays.mixed(np.arange(1, len(bounds), dtype=np.uint64))  # sets the rows' hashes apart
    _, earlier = arrays.repeated(arrays.span_hashes(codes, line_start, line_end) ^ own[arrays.row_of(lines)])
    out["n_dup_lines"] = arrays.per_row(earlier, lines)
    whole = np.maximum(word_chars, 1)
    in_lines = arrays.per_row((chars[line_end] - chars[line_start]) * earlier, lines) / whole

    words, row = arrays.span_hashes(codes, start, end), arrays.row_of(first)
    size = chars[end] - chars[start]
    excess = np.zeros(len(whole))
    failed = in_lines > REPEATED_LINE_SHARE
    out["n_repeat_words"] = np.zeros(len(whole), np.int64)
    at = np.arange(len(words))
    for n in sorted({*shares, WINDOW}):
        # A repeated run of n words begins with a repeated run of fewer.
        at = at[at + n <= len(words)]
        at = at[row[at] == row[at + n - 1]]
        often, earlier = arrays.repeated(arrays.span_hashes(words, at, at + n) ^ own[row[at]])
        at, earlier = at[often], earlier[often]
        if n == WINDOW:
            out["n_repeat_words"] = arrays.per_row(arrays.covered(at, n, len(words)), first)
        if n in shares:
            share = arrays.per_row(arrays.covered(at[earlier], n, len(words)) * size, first) / whole
            excess = np.maximum(excess, share)
            failed |= share > shares[n]
    out["base_failed"] = (out["n_words"] < MIN_WORDS) | (100 * out["n_repeat_words"] > MAX_REPEATED_WORDS * out["n_words"])
    return out | {"kept": ~(out["base_failed"] | failed), "repeated_share": excess, "repeated_line_share": in_lines}


def repetition_quality(docs: DataFrame, shares: Mapping[int, float] = REPEATED_SHARE) -> DataFrame:
    """Judge every row of ``docs`` (doc_id, text) and return its figures and verdict.

    ``shares`` maps n-gram lengths to the largest share of word characters that
    repeats of that length may cover; ``repeated_share`` is the largest share
    found.  A NULL or empty text has no words and is not kept.  Rows are judged
    one by one: repeated rows and NULL ids come back as they are, and other
    columns of ``docs`` are ignored.
    """
    arrays.bound_batches(docs.sparkSession)

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, end, data, bounds in arrays.text_slices(batch.column(1)):
                found = measure(data, bounds, shares)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0)[row:end], *(pa.array(x) for x in found.values())], ["doc_id", *found])

    return docs.select(docs["doc_id"].cast("long"), docs["text"]).mapInArrow(judge, SCHEMA)


def well_written(docs: DataFrame, shares: Mapping[int, float] = REPEATED_SHARE) -> DataFrame:
    """The rows of ``docs`` whose ``text`` the rules keep, with all their columns.

    A NULL text has no words and goes; equal rows stay or go together.
    """
    arrays.bound_batches(docs.sparkSession)
    at = docs.columns.index("text")

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kept = [measure(data, bounds, shares)["kept"] for _, _, data, bounds in arrays.text_slices(batch.column(at))]
            yield batch.filter(pa.array(np.concatenate(kept))) if kept else batch

    return docs.mapInArrow(keep, docs.schema)


def document_quality_job(spark: SparkSession, root: str) -> DataFrame:
    """Repetition figures and verdict of every document."""
    return repetition_quality(spark.read.parquet(table_path(root, "documents")))
