"""Exact similarity join of texts on their sets of word n-grams.

Two texts link when their n-gram sets have a Jaccard similarity of at least a
given percentage.  The join runs in three steps:

* Each set is cut into so many parts, by the hash of its n-grams, that two
  similar sets must agree on a whole part.  Texts meet where a part is equal, so
  unrelated texts hardly ever meet, however common their phrases are.
* Where texts meet, their sets go into a prefix tree in one global order.  A
  probe walks the tree once for all sets that begin alike and leaves a subtree
  as soon as the n-grams left can't reach the similarity.
* A first pass over a few parts links the bulk of near copies.  The second looks
  only at meetings that still hold texts of different components, and there at
  all of them, in blocks, after short sketches have told texts that can't link
  with any other there.  So no link that connects two components is lost, and
  large groups of copies aren't compared pair by pair.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tansaku.llm import arrays
from tansaku.llm.components import connected_components
from tansaku.llm.tables import sized, stored
from tansaku.sources.storage import run_dir
from tansaku.sources.tables import table_path

WORDS = 5
PERCENT = 80
# Texts compared in one task, and the n-grams that they may hold together.
BLOCK = 500
BLOCK_GRAMS = 400_000
_FIRST_PASS = 24  # one in so many parts
SKETCH_BITS = 2048  # of a short text


def ngram_sets(data: np.ndarray, bounds: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct n-gram hashes of each row and the rows they belong to; a text of fewer words is one n-gram."""
    start, end = arrays.spans(arrays.NOT_SPACE[data], bounds)
    words = arrays.span_hashes(arrays.byte_codes(data, lower=True), start, end)
    first = np.searchsorted(start, bounds)
    row = arrays.row_of(first)
    at = np.arange(len(words))
    stop = np.minimum(at + n, first[1:][row])
    use = (stop - at == n) | (at == first[:-1][row])
    grams, row = arrays.span_hashes(words, at[use], stop[use]), row[use]
    own = arrays.mixed(np.arange(1, len(bounds), dtype=np.uint64))
    key = grams ^ own[row]
    order = np.argsort(key)
    new = np.ones(len(key), bool)
    new[1:] = key[order][1:] != key[order][:-1]
    return grams[order[new]], row[order[new]]


def _classes(percent: int, largest: int) -> np.ndarray:
    """Lower bounds of the size classes; similar sets are in one class or in neighbouring ones."""
    bounds = [1]
    while bounds[-1] <= largest:
        bounds.append(max(bounds[-1] + 1, bounds[-1] * 125 // percent))
    return np.array(bounds)


def _parts(grams: np.ndarray, row: np.ndarray, size: np.ndarray, percent: int) -> tuple[np.ndarray, np.ndarray]:
    """Signatures of the parts of every set, and their rows.

    Sets of one class differ in at most ``apart`` n-grams if they link, so of
    ``apart + 1 + spare`` parts more than ``spare`` are equal.  Small parts agree by
    chance, so every set leaves out its ``spare`` smallest.  The largest of the
    equal parts stays in both sets, as all sets order parts alike.
    """
    lower = _classes(percent, int(size.max(initial=1)))
    own = np.searchsorted(lower, size, "right") - 1
    found = []
    for up in (0, 1):
        # A set also takes part in the next class if it can link with the smallest sets there.
        into = own + up
        takes = (size > 0) & ((up == 0) | (100 * size >= percent * lower[into]))
        upper = lower[np.minimum(into + 1, len(lower) - 1)] if not up else np.maximum(lower[into] + 1, lower[into] * 125 // percent)
        apart = (100 - percent) * 2 * (upper - 1) // (100 + percent)
        spare = 2 + apart // 8
        count = np.where(takes & (apart > 0), apart + 1 + spare, 0)
        first = np.append(0, np.cumsum(count))
        use = count[row] > 0
        h, r = arrays.mixed(grams[use]), row[use]
        part = first[r] + ((h >> np.uint64(32)) * count[r].astype(np.uint64) >> np.uint64(32)).astype(np.int64)
        total = np.zeros(first[-1], np.uint64)
        np.add.at(total, part, arrays.mixed(h))
        rows, held = arrays.row_of(first), np.bincount(part, minlength=first[-1])
        place = (np.arange(len(rows)) - first[rows] + (into[rows] << 32)).astype(np.uint64)
        signature = arrays.mixed(total + arrays.mixed(place + np.uint64(1)))
        order = np.lexsort((signature, held, rows))
        order = order[np.arange(len(order)) - first[rows] >= spare[rows]]
        found.append((signature[order], rows[order]))
    return np.concatenate([x for x, _ in found]), np.concatenate([x for _, x in found])


def sketches(grams: np.ndarray, row: np.ndarray, rows: int) -> tuple[np.ndarray, np.ndarray]:
    """For each row, which groups of n-grams it has an odd number of: bytes, and the rows' bounds within them.

    Every bit in which two sketches differ stands for an n-gram at least that only one of the sets has.
    There are about as many groups as n-grams, and always a power of two, so a long sketch folds to a shorter one.
    """
    size = np.maximum(np.bincount(row, minlength=rows), SKETCH_BITS)
    bits = 1 << np.ceil(np.log2(size)).astype(np.int64)
    first = np.append(0, np.cumsum(bits))
    group = (arrays.mixed(grams + np.uint64(2)) & (bits[row] - 1).astype(np.uint64)).astype(np.int64)
    return np.packbits((np.bincount(first[row] + group, minlength=first[-1]) & 1).astype(bool)), first // 8


def may_link(sketch: list[bytes], size: np.ndarray, labels: np.ndarray, percent: int) -> np.ndarray:
    """Which sets may link with any set of another label."""
    width, found = np.array([len(x) for x in sketch]), np.zeros(len(size), bool)
    for w in np.unique(width):
        # Sketches of this width meet their like and all wider ones, folded.
        other, own = np.flatnonzero(width >= w), np.flatnonzero(width == w)
        words = np.array([np.bitwise_xor.reduce(np.frombuffer(sketch[k], np.uint8).reshape(-1, w), axis=0) for k in other]).view(np.uint64)
        place = np.searchsorted(other, own)
        for low in range(0, len(own), 64):
            part, at = own[low:low + 64, None], place[low:low + 64]
            apart = np.bitwise_count(words[at, None] ^ words[None]).sum(axis=2, dtype=np.int64)
            near = (100 + percent) * apart <= (100 - percent) * (size[part] + size[other])
            near &= percent * np.maximum(size[part], size[other]) <= 100 * np.minimum(size[part], size[other])
            near &= labels[part] != labels[other]
            found[part[:, 0]] |= near.any(axis=1)
            found[other] |= near.any(axis=0)
    return found


def _signed(docs: DataFrame, words: int, percent: int) -> DataFrame:
    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for begin, end, data, bounds in arrays.text_slices(batch.column(2)):
                grams, row = ngram_sets(data, bounds, words)
                size = np.bincount(row, minlength=end - begin)
                node = np.zeros(end - begin, np.uint64)
                np.add.at(node, row, arrays.mixed(grams + np.uint64(1)))
                parts, rows = _parts(grams, row, size, percent)
                parts = parts[np.argsort(rows, kind="stable")]
                offsets = np.append(0, np.cumsum(np.bincount(rows, minlength=end - begin))).astype(np.int32)
                bits, ends = sketches(grams, row, end - begin)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0)[begin:end], batch.column(1)[begin:end], pa.array(node.view(np.int64)), pa.array(size),
                     pa.Array.from_buffers(pa.binary(), end - begin, [None, pa.py_buffer(ends.astype(np.int32)), pa.py_buffer(bits)]),
                     pa.ListArray.from_arrays(pa.array(offsets), pa.array(parts.view(np.int64)))],
                    ["doc_id", "text_key", "node", "n_shingles", "sketch", "parts"])
        arrays.release_memory()

    return docs.select(docs["doc_id"].cast("long"), F.xxhash64("text").alias("text_key"), "text").mapInArrow(
        sign, "doc_id long, text_key long, node long, n_shingles long, sketch binary, parts array<long>")


def tree_links(sets: list[np.ndarray], labels: np.ndarray, percent: int) -> list[tuple[int, int]]:
    """Links between ``sets`` (each sorted and distinct) that join different ``labels``, enough to connect
    every pair of labels that any link connects."""
    order = sorted(range(len(sets)), key=lambda k: sets[k].astype(">u8").tobytes())
    sets, label = [sets[k] for k in order], labels[order].copy()
    size = np.array([len(x) for x in sets])

    def shared(a: np.ndarray, b: np.ndarray) -> int:
        k = min(len(a), len(b))
        other = a[:k] != b[:k]
        return int(other.argmax()) if other.any() else k

    common = np.array([0, *(shared(a, b) for a, b in zip(sets, sets[1:]))])
    # A node holds the sets from lo to hi, which are alike up to its depth.
    nodes: list[tuple[int, int, int, int, int, int, list[int]]] = []

    def grow(lo: int, hi: int, above: int) -> int:
        pending, top = [(lo, hi, above, None)], len(nodes)
        while pending:
            lo, hi, above, parent = pending.pop()
            depth = int(common[lo + 1:hi].min()) if hi - lo > 1 else int(size[lo])
            nodes.append((lo, hi, above, depth, int(size[lo:hi].min()), int(size[lo:hi].max()), []))
            if parent is not None:
                nodes[parent][6].append(len(nodes) - 1)
            if hi - lo > 1:
                cuts = [lo, *(lo + 1 + np.flatnonzero(common[lo + 1:hi] == depth)).tolist(), hi]
                pending += [(a, b, depth, len(nodes) - 1) for a, b in zip(cuts, cuts[1:])]
        return top

    root, links = grow(0, len(sets), 0), []
    for k, probe in enumerate(sets):
        if (label[k + 1:] == label[k]).all():
            continue
        pending = [(root, 0)]
        while pending:
            at, overlap = pending.pop()
            lo, hi, above, depth, least, most, below = nodes[at]
            if hi <= k + 1 or (label[max(lo, k + 1):hi] == label[k]).all():
                continue
            left = len(probe)
            if depth > above:
                run = sets[lo][above:depth]
                place = np.searchsorted(probe, run)
                overlap += int((probe[np.minimum(place, len(probe) - 1)] == run).sum())
                left -= int(np.searchsorted(probe, run[-1], "right"))
            elif above:
                left -= int(np.searchsorted(probe, sets[lo][above - 1], "right"))
            if (100 + percent) * (overlap + min(left, most - depth)) < percent * (len(probe) + least):
                continue
            if below:
                pending += [(x, overlap) for x in below]
            else:
                links.append((order[k], order[lo]))
                label[label == label[lo]] = label[k]
    return links


def merged(labels: np.ndarray, links: list[tuple[int, int]]) -> np.ndarray:
    """``labels`` after every link has given the smaller label of its ends to all that hold the other."""
    label = labels.copy()
    for a, b in links:
        ends = label[[a, b]]
        label[np.isin(label, ends)] = ends.min()
    return label


def _linked(members: DataFrame, docs: DataFrame, folder: str, name: str, words: int, percent: int) -> DataFrame:
    """Labels (a) that links join to a smaller one (b), among the ``members`` (part, block, node, text_key, label)
    of each block of a part."""
    members = stored(members, folder, f"{name}_members")
    wanted = stored(members.groupBy("node").agg(F.min("text_key").alias("text_key")), folder, f"{name}_wanted")
    texts = stored(docs.select(F.xxhash64("text").alias("text_key"), "text").join(sized(wanted), "text_key")
                   .dropDuplicates(["node"]).select("node", "text"), folder, f"{name}_texts")

    def join(table: pa.Table) -> pa.Table:
        node, at = np.unique(table.column("node").to_numpy(), return_index=True)
        labels = table.column("label").to_numpy()[at]
        sets = []
        for _, _, data, bounds in arrays.text_slices(table.column("text").combine_chunks().take(pa.array(at))):
            grams, row = ngram_sets(data, bounds, words)
            order = np.lexsort((grams, row))
            sets += np.split(grams[order], np.cumsum(np.bincount(row, minlength=len(bounds) - 1))[:-1])
        a, at = np.unique(labels, return_index=True)
        b = merged(labels, tree_links(sets, labels, percent))[at]
        return pa.table({"a": a[a != b], "b": b[a != b]})

    return stored(texts.join(sized(members.select("part", "block", "node", "label")), "node").groupBy("part", "block").applyInArrow(
        join, "a long, b long"), folder, name)


# To which blocks of its part a node goes: to its own, the least node to all; or to every pair of blocks with its own.
_STAR = "if(node = least, sequence(0, blocks - 1), array(own))"
_PAIRS = "transform(sequence(0, blocks - 1), k -> least(k, own) * blocks + greatest(k, own))"


def _in_blocks(members: DataFrame, folder: str, name: str, blocks: str) -> DataFrame:
    """Deal the ``members`` of each part to blocks of about BLOCK texts, or fewer if they are long."""
    parts = stored(members.groupBy("part").agg(
        F.min("node").alias("least"), F.count("*").alias("n"), F.ceil(F.greatest(F.count("*") / BLOCK, F.sum("n_shingles") / BLOCK_GRAMS)).cast("int").alias("blocks")).where("n > 1"), folder, name)
    return members.join(sized(parts), "part").withColumn("own", F.pmod(F.xxhash64("node"), "blocks").cast("int")).withColumn(
        "block", F.explode(F.expr(blocks))).drop("least", "n", "blocks", "own", "n_shingles")


def _plausible(members: DataFrame, signed: DataFrame, percent: int) -> DataFrame:
    """The ``members`` (part, block, node, text_key, label) whose sketches allow a link to another label in their block."""
    def pick(table: pa.Table) -> pa.Table:
        found = may_link(table.column("sketch").to_pylist(), table.column("n_shingles").to_numpy(), table.column("label").to_numpy(), percent)
        return table.drop_columns(["sketch", "n_shingles"]).filter(pa.array(found))

    columns = ["part", "block", "node", "text_key", "label"]
    wanted = signed.select("node", "n_shingles", "sketch").join(members.select("node").distinct(), "node", "left_semi").dropDuplicates(["node"])
    members = members.select(*columns)
    return members.join(wanted, "node").select(*columns, "n_shingles", "sketch").groupBy("part", "block").applyInArrow(pick, members.schema)


def similar_texts(docs: DataFrame, words: int = WORDS, percent: int = PERCENT) -> DataFrame:
    """Component of similar texts for every row of ``docs`` (doc_id, text).

    Words are runs of anything but ASCII white space, without regard to A-Z
    case.  Returns doc_id, text_key (hash of the text), n_shingles, node (equal
    for equal n-gram sets) and component_id, the smallest doc_id of the
    component; ``root`` names the component.  A text that is NULL or has no
    words is a component of its own, with a NULL root.  Repeated rows share a
    component; NULL ids count only where a component has no other.  Other
    columns are ignored.
    """
    spark = docs.sparkSession
    arrays.bound_batches(spark)
    folder = run_dir(spark, "similar_texts")
    signed = stored(_signed(docs, words, percent), folder, "signed")
    sets = signed.where("n_shingles > 0").select("node", "text_key", "n_shingles", "parts")
    # Texts of one node have equal sets; any of them will do.
    one_text = F.min("text_key").alias("text_key"), F.min("n_shingles").alias("n_shingles")

    # Few parts suffice for most near copies; each text looks at one of them.  Every block of a large meeting
    # holds its first text, so that its blocks connect.  As that is the smallest one, and all others are in one
    # block only, every text gets one label at most.
    few = stored(sets.select("node", "text_key", "n_shingles", F.explode(F.filter("parts", lambda x: F.pmod(x, F.lit(_FIRST_PASS)) == 0)).alias("part"))
                 .groupBy("part", "node").agg(*one_text), folder, "few")
    shared = stored(few.groupBy("part").agg(F.count("*").alias("n")).where("n > 1").select("part"), folder, "shared")
    one = stored(few.join(sized(shared), "part").groupBy("node").agg(F.min("part").alias("part"), *one_text), folder, "one")
    near = _in_blocks(one, folder, "meetings", _STAR)
    near = _linked(near.withColumn("label", F.col("node")), docs, folder, "near", words, percent).toDF("node", "label")

    # All parts, as far as components still meet there.  Parts with the same
    # least text are compared together: texts that meet there meet in most of them.
    labelled = sets.join(sized(near), "node", "left").select(
        "node", "text_key", "n_shingles", F.coalesce("label", "node").alias("label"), F.explode("parts").alias("part"))
    mixed = stored(labelled.groupBy("part").agg(F.min("label").alias("x"), F.max("label").alias("y"), F.min("node").alias("least"))
                   .where("x < y").select("part", "least"), folder, "mixed")
    left = stored(labelled.join(sized(mixed), "part").groupBy("node", "label", "least").agg(*one_text), folder, "left")
    rest = stored(_in_blocks(left.withColumnRenamed("least", "part"), folder, "sizes", _PAIRS), folder, "meeting")
    rest = _plausible(rest, signed, percent)
    roots = stored(connected_components(_linked(rest, docs, folder, "rest", words, percent)), folder, "roots")

    named = signed.drop("parts").join(sized(near), "node", "left").withColumn("label", F.coalesce("label", "node")).join(
        sized(roots.withColumnRenamed("node", "label")), "label", "left").withColumn(
        "root", F.when(F.col("n_shingles") > 0, F.coalesce("root", "label")))
    least = stored(named.where("root is not null").groupBy("root").agg(F.min("doc_id").alias("least"), F.count("*").alias("n"))
                   .where("n > 1").drop("n"), folder, "least")
    return named.join(sized(least), "root", "left").select(
        "doc_id", "text_key", "n_shingles", "node", F.coalesce("least", "doc_id").alias("component_id"), "root")


def one_of_each(docs: DataFrame, words: int = WORDS, percent: int = PERCENT) -> DataFrame:
    """``docs`` with one row of each component of similar texts: the one of the smallest doc_id,
    or one without an id if none has one.  Different texts without words all stay; of equal rows, one does."""
    def row(text_key: Column) -> Column:
        # One hash names a row, so that the join and the removal of repeated rows share a shuffle.
        return F.xxhash64(F.col("doc_id").cast("long"), text_key)

    found, key = similar_texts(docs, words, percent), max(docs.columns, key=len) + "_key"
    kept = found.where("root is not null").groupBy("root").agg(F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "text_key")).alias("k")).select("k.doc_id", "k.text_key").union(
        found.where("root is null").select("doc_id", "text_key")).select(row(F.col("text_key")).alias(key))
    return docs.withColumn(key, row(F.xxhash64("text"))).join(kept, key, "left_semi").dropDuplicates([key]).drop(key)


def similar_documents_job(spark: SparkSession, root: str) -> DataFrame:
    """Components of documents whose sets of three-word shingles are at least 90 % alike."""
    return similar_texts(spark.read.parquet(table_path(root, "documents")), words=3, percent=90).select(
        "doc_id", "n_shingles", "component_id")
