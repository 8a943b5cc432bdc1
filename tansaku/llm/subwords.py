"""Sampled SentencePiece segmentations without repeats, and their decoding.

Every text is a lattice of vocabulary pieces.  Each complete path has a
log-probability and a Gumbel noise on top; the ``samples`` paths with the largest
sums are a sample without replacement.  They are found best first, without
listing paths: the largest sum of any set of paths can be drawn from the
set's total weight alone.  After a path is taken, the rest splits into
the sets of paths that leave it at each of its pieces, and the best set is next.

Pieces never join a word to the space behind it, so lattices are built once for
each distinct word of a batch.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tansaku.llm import arrays
from tansaku.llm.tables import tokenizer_file
from tansaku.sources.tables import table_path

SAMPLES = 2
SPACE = 0x2581  # stands for a space inside pieces
# Log-probability of each byte of a character that the vocabulary lacks.
BYTE_WEIGHT = -12.0
SLICE_BYTES = 2 << 20
AHEAD = 48  # places of a path whose alternatives are told apart from the start
_TABLE_BITS = 20
_SHIFT = np.uint64(64 - _TABLE_BITS)
_STEP, _PLACE = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xC2B2AE3D27D4EB4F)


def _code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), np.uint32)


class Vocabulary:
    """Pieces of a SentencePiece model with their log-weights, ready for look-up by hash.

    BPE models store the order of their merges instead of probabilities; there
    a piece of rank r weighs 1 / (r + 1), as word frequencies fall with their rank.
    """

    def __init__(self, model: bytes) -> None:
        sp = sentencepiece.SentencePieceProcessor(model_proto=model)
        kept = [k for k in range(sp.get_piece_size()) if not (sp.is_control(k) or sp.is_unknown(k) or sp.is_byte(k) or sp.is_unused(k))]
        pieces, score = [sp.id_to_piece(k) for k in kept], np.array([sp.get_score(k) for k in kept])
        if any(chr(SPACE) in x.lstrip(chr(SPACE)) for x in pieces):
            raise ValueError("a piece of this model goes on behind a space")
        weight = -np.log1p(-score) if (score == np.round(score)).all() else score
        size = np.array([len(x) for x in pieces])
        codes, end = _code_points("".join(pieces)), np.cumsum(size)
        found = arrays.span_hashes(_spread(codes), end - size, end)
        order = np.argsort(found)
        self.ids, self.weights = np.array(kept)[order], weight[order]
        # The last entry lies behind all others; ``slot`` tells where the hashes with the same first bits begin.
        self.hashes = np.append(found[order], np.uint64(2**64 - 1))
        self.slot = np.searchsorted(found[order], np.arange(1 << _TABLE_BITS, dtype=np.uint64) << _SHIFT).astype(np.int32)
        self.longest = int(size.max())
        self.may = np.zeros(1 << _TABLE_BITS, bool)
        self.may[found >> _SHIFT] = True
        # Characters that only occur as pieces of their own.
        self.joins = np.zeros(0x110000, bool)
        self.joins[codes[np.repeat(size > 1, size)]] = True
        self.byte_ids = np.zeros(256, np.int32)
        spelled = [b""] * sp.get_piece_size()
        for k in range(sp.get_piece_size()):
            if sp.is_byte(k):
                value = int(sp.id_to_piece(k)[1:-1], 16)
                self.byte_ids[value], spelled[k] = k, bytes([value])
        for k, piece in zip(kept, pieces):
            spelled[k] = piece.replace(chr(SPACE), " ").encode()
        self.spelled = np.frombuffer(b"".join(spelled), np.uint8)
        self.spelled_size = np.array([len(x) for x in spelled])
        self.spelled_at = np.cumsum(self.spelled_size) - self.spelled_size

    def decode(self, ids: np.ndarray) -> bytes:
        """The text of a sequence of pieces, without the space that encoding puts in front."""
        return self.spelled[arrays.ranges(self.spelled_at[ids], self.spelled_size[ids])].tobytes()[1:]


def _spread(codes: np.ndarray) -> np.ndarray:
    return codes.astype(np.uint64) + np.uint64(1)


@dataclass
class Lattice:
    """Edges of the lattices of all distinct words, grouped by the node they leave.

    ``chance`` is the probability to take an edge from its node when all ways to the word's end count;
    ``up_to`` sums them and ``single`` marks edges without an alternative.  ``to`` is -1 at the end of the word.
    """

    start: np.ndarray
    first: np.ndarray
    node: np.ndarray
    to: np.ndarray
    chance: np.ndarray
    log_chance: np.ndarray
    single: np.ndarray
    up_to: np.ndarray
    ids: np.ndarray
    code: np.ndarray


def lattice(codes: np.ndarray, bounds: np.ndarray, vocabulary: Vocabulary) -> Lattice:
    """Lattices of the words ``codes[bounds[k]:bounds[k + 1]]``."""
    left = np.repeat(bounds[1:], np.diff(bounds)) - np.arange(len(codes))
    # Nodes are numbered from the ends of the words on, so those an edge leads to come first.
    order = np.argsort(left, kind="stable")
    node = np.empty(len(codes), np.int64)
    node[order] = np.arange(len(codes))
    total = arrays.running_hash(_spread(codes))
    edges, known = [], np.zeros(len(codes), bool)
    for size in range(1, min(vocabulary.longest, int(left.max())) + 1):
        at = np.flatnonzero(left >= size)
        h = arrays.run_hashes(total, at, at + size)
        may = vocabulary.may[h >> _SHIFT]
        at, h = at[may], h[may]
        entry = vocabulary.slot[h >> _SHIFT].astype(np.int64)
        behind = np.flatnonzero(vocabulary.hashes[entry] < h)
        while len(behind):
            entry[behind] += 1
            behind = behind[vocabulary.hashes[entry[behind]] < h[behind]]
        same = vocabulary.hashes[entry] == h
        at, entry = at[same], entry[same]
        if size == 1:
            known[at] = True
        edges.append(node[at] << 26 | (63 - size) << 20 | entry)
    spelled = np.flatnonzero(~known)
    edges.append(node[spelled] << 26 | 62 << 20 | (1 << 20) - 1)
    packed = np.sort(np.concatenate(edges))
    leaves, size, entry = packed >> 26, 63 - (packed >> 20 & 63), packed & (1 << 20) - 1
    by_bytes = entry == (1 << 20) - 1
    entry[by_bytes] = 0
    place = order[leaves]
    code = np.where(by_bytes, codes[place], 0)
    weight = np.where(by_bytes, BYTE_WEIGHT * (1 + (code >= 0x80) + (code >= 0x800) + (code >= 0x10000)), vocabulary.weights[entry])
    ends = left[place] == size
    to = np.where(ends, -1, node[np.where(ends, 0, place + size)])
    first = np.searchsorted(leaves, np.arange(len(codes) + 1))
    reach = np.zeros(len(codes) + 1)  # log-weight of all ways from a node to the word's end; the last is the end
    steps = np.searchsorted(left[order], np.arange(1, int(left.max()) + 2))
    for a, b in zip(steps, steps[1:]):
        if a < b:
            lo, hi = first[a], first[b]
            weight[lo:hi] += reach[to[lo:hi]]
            reach[a:b] = np.logaddexp.reduceat(weight[lo:hi], first[a:b] - lo)
    log_chance = np.minimum(weight - reach[leaves], 0)
    single = (np.diff(first) == 1)[leaves]
    log_chance[single] = 0
    chance = np.exp(log_chance)
    up_to = np.cumsum(chance)
    up_to -= (up_to - chance)[first[:-1]][leaves]
    up_to[first[1:] - 1] = 2
    return Lattice(node[bounds[:-1]], first, leaves, to, chance, log_chance, single, up_to, np.where(by_bytes, -1, vocabulary.ids[entry]), code)


def _uniform(seed: np.ndarray) -> np.ndarray:
    return ((arrays.mixed(seed) >> np.uint64(11)).astype(float) + 0.5) / 2**53


def walk(net: Lattice, node: np.ndarray, seed: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Draw a way from each node to the end of its word: edges one way behind the other, and the ways' bounds."""
    alive, steps, size = np.flatnonzero(node >= 0), [], np.zeros(len(node), np.int64)
    node = node[alive]
    while len(alive):
        u = _uniform(seed[alive] + _STEP * np.uint64(len(steps) + 1))
        edge = net.first[node]
        more = np.flatnonzero(u > net.up_to[edge])
        while len(more):
            edge[more] += 1
            more = more[u[more] > net.up_to[edge[more]]]
        steps.append((alive, edge))
        size[alive] += 1
        node = net.to[edge]
        alive, node = alive[node >= 0], node[node >= 0]
    bounds = np.append(0, np.cumsum(size))
    out = np.empty(bounds[-1], np.int64)
    for k, (at, edge) in enumerate(steps):
        out[bounds[at] + k] = edge
    return out, bounds


@dataclass
class Path:
    """A sampled segmentation and the sets of paths that leave it.

    ``best`` has the largest sum of the paths that leave it at each place from ``fixed`` on.  If it is one longer
    than ``split``, its last entry stands for all places behind.  Paths that leave earlier belong to other sets.
    """

    edges: np.ndarray
    words: np.ndarray
    log_chance: float
    best: np.ndarray
    fixed: int
    split: int
    excluded: list[int]


def _largest(weight: np.ndarray, limit: float, seed: np.uint64, place: int) -> np.ndarray:
    """Draw the largest sum of sets of paths with these log-weights, given that none exceeds ``limit``."""
    u = _uniform(seed + _PLACE * np.arange(place + 1, place + 1 + len(weight), dtype=np.uint64))
    return weight - np.log(np.exp(weight - limit) - np.log(u))


def _weights(net: Lattice, path_edges: np.ndarray, before: float, excluded: list[int]) -> np.ndarray:
    """Log-weights of leaving a path at each of its edges; ``excluded`` edges of the first node don't count."""
    rest = np.where(net.single[path_edges], 0, 1 - net.chance[path_edges])
    if excluded:
        rest[0] -= net.chance[excluded].sum()
        if len(excluded) + 1 >= net.first[net.node[path_edges[0]] + 1] - net.first[net.node[path_edges[0]]]:
            rest[0] = 0
    step = net.log_chance[path_edges]
    return before + np.cumsum(step) - step + np.log(np.maximum(rest, 0))


def _leaving(net: Lattice, edges: np.ndarray, words: np.ndarray, limit: float, fixed: int, excluded: list[int], seed: np.uint64) -> Path:
    step = net.log_chance[edges]
    total, before, split = float(step.sum()), float(step[:fixed].sum()), min(len(edges), fixed + AHEAD)
    weight = _weights(net, edges[fixed:split], before, excluded)
    if split < len(edges):
        behind = float(step[split:].sum())
        weight = np.append(weight, total - behind + np.log(-np.expm1(behind)))
    return Path(edges, words, total, _largest(weight, limit, seed, fixed), fixed, split - fixed, excluded)


def _leave(net: Lattice, path: Path, seed: np.uint64) -> tuple[int, float]:
    """Take the best set off a path: where its paths leave, and its largest sum."""
    at = int(path.best.argmax())
    limit = float(path.best[at])
    if at == path.split and len(path.best) == path.split + 1:
        # Only now it matters where behind; draw the place, then the sums of the others.
        weight = _weights(net, path.edges[path.fixed + at:], 0.0, [])
        share = np.cumsum(np.exp(weight))
        at += int(np.searchsorted(share, _uniform(np.array([seed]))[0] * share[-1], "right"))
        before = float(net.log_chance[path.edges[:path.fixed + path.split]].sum())
        path.best = np.append(path.best[:-1], _largest(weight + before, limit, seed, path.fixed + path.split))
    path.best[at] = -np.inf
    return path.fixed + at, limit


def sample_paths(net: Lattice, words: np.ndarray, first: np.ndarray, seeds: np.ndarray, samples: int) -> list[tuple[list[Path], float]]:
    """The sampled paths of every text, and the largest sum among all others; ``words`` are word numbers."""
    row = arrays.row_of(first)
    own = seeds[row] + _PLACE * (np.arange(len(words)) - first[:-1][row]).astype(np.uint64)
    start = net.start[words]
    edges, bounds = walk(net, start, arrays.mixed(own))
    numbers = arrays.row_of(bounds)
    tops, seed = -np.log(-np.log(_uniform(seeds))), arrays.mixed(seeds)
    found = [[_leaving(net, edges[bounds[a]:bounds[b]], numbers[bounds[a]:bounds[b]], top, 0, [], s)] if b > a else []
             for a, b, top, s in zip(first, first[1:], tops.tolist(), seed)]
    for sample in range(1, samples):
        turns, node = [], np.full(len(words), -1)
        salt = np.uint64(sample) * _STEP
        seed, choice = arrays.mixed(seeds + salt), _uniform(seeds ^ arrays.mixed(np.array([salt])))
        for k, paths in enumerate(found):
            path = max(paths, key=lambda x: x.best.max(), default=None)
            if path is None or path.best.max() == -np.inf:
                continue
            at, limit = _leave(net, path, seed[k])
            edge = int(path.edges[at])
            taken = [edge, *(path.excluded if at == path.fixed else [])]
            others = [x for x in range(net.first[net.node[edge]], net.first[net.node[edge] + 1]) if x not in taken]
            share = np.cumsum(net.chance[others])
            other = others[min(int(np.searchsorted(share, choice[k] * share[-1])), len(others) - 1)]
            word = int(path.words[at])
            node[word:first[k + 1]] = start[word:first[k + 1]]
            node[word] = net.to[other]
            turns.append((k, path, at, other, limit, taken, word))
        edges, bounds = walk(net, node, arrays.mixed(own + salt))
        numbers = arrays.row_of(bounds)
        for k, path, at, other, limit, taken, word in turns:
            x, y = bounds[word], bounds[first[k + 1]]
            found[k].append(_leaving(
                net, np.concatenate([path.edges[:at], [other], edges[x:y]]), np.concatenate([path.words[:at], [word], numbers[x:y]]),
                limit, at, taken, seed[k]))
    return [(paths, max((float(x.best.max()) for x in paths), default=-np.inf)) for paths in found]


def _ids(net: Lattice, edges: np.ndarray, vocabulary: Vocabulary) -> np.ndarray:
    ids = net.ids[edges]
    spelled = np.flatnonzero(ids < 0)
    if not len(spelled):
        return ids
    text = [chr(c).encode() for c in net.code[edges[spelled]]]
    size = np.ones(len(ids), np.int64)
    size[spelled] = [len(x) for x in text]
    out = np.repeat(ids, size)
    out[out < 0] = vocabulary.byte_ids[np.frombuffer(b"".join(text), np.uint8)]
    return out


def segmentations(texts: list[str], seeds: np.ndarray, vocabulary: Vocabulary, samples: int) -> list[list[tuple[np.ndarray, float, float]]]:
    """For each text its sampled (piece ids, log-probability, log of the inclusion probability), in the order drawn."""
    codes = _code_points("".join(" " + x if x else x for x in texts)).copy()
    bounds = np.append(0, np.cumsum([len(x) + 1 if x else 0 for x in texts]))
    if not len(codes):
        return [[(np.zeros(0, np.int64), 0.0, 0.0)] for _ in texts]
    codes[codes == 0x20] = SPACE
    begins, alone = np.zeros(len(codes) + 1, bool), ~vocabulary.joins[codes]
    begins[1:-1] = (codes[1:] == SPACE) & (codes[:-1] != SPACE) | alone[1:] | alone[:-1]
    begins[bounds] = True
    cut = np.flatnonzero(begins)
    words = arrays.span_hashes(_spread(codes), cut[:-1], cut[1:])
    _, at, words = np.unique(words, return_index=True, return_inverse=True)
    size = cut[at + 1] - cut[at]
    net = lattice(codes[arrays.ranges(cut[at], size)], np.append(0, np.cumsum(size)), vocabulary)
    out = []
    with np.errstate(divide="ignore", over="ignore", invalid="ignore"):
        for paths, other in sample_paths(net, words, np.searchsorted(cut[:-1], bounds), seeds, samples):
            rows = []
            for path in paths:
                above = path.log_chance - other
                rows.append((_ids(net, path.edges, vocabulary), path.log_chance, float(above if above < -30 else np.log(-np.expm1(-np.exp(above))))))
            out.append(rows or [(np.zeros(0, np.int64), 0.0, 0.0)])
    return out


def encode_texts(docs: DataFrame, model_path: str, samples: int = SAMPLES, seed: int = 0) -> DataFrame:
    """Sample up to ``samples`` different segmentations of every row of ``docs`` (doc_id, text).

    Returns a row for each: doc_id, ``sample`` from 1 on, piece ``ids``, ``log_prob`` and
    ``log_inclusion``, the log-probability to be in a sample of this size, which weighs estimates over the
    samples.  ``round_trip`` tells whether the ids decode to the text; that fails only where a text holds the
    sign that stands for a space.  The draw depends on doc_id and ``seed`` alone, so repeated rows get
    equal samples.  A text with fewer segmentations gives fewer rows; a NULL or empty text gives one without
    ids.  ``model_path`` is a file on the machine that starts the job.  Other columns are ignored.
    """
    arrays.bound_batches(docs.sparkSession)
    with open(model_path, "rb") as f:
        shared = docs.sparkSession.sparkContext.broadcast(f.read())

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = Vocabulary(shared.value)
        for batch in batches:
            keys = batch.column(1).to_numpy().view(np.uint64)
            for begin, end, data, bounds in arrays.text_slices(batch.column(2), SLICE_BYTES):
                raw = data.tobytes()
                texts = [raw[a:b].decode() for a, b in zip(bounds, bounds[1:])]
                found = segmentations(texts, keys[begin:end], vocabulary, samples)
                row = np.repeat(np.arange(begin, end), [len(x) for x in found])
                flat = [x for rows in found for x in rows]
                sizes = np.append(0, np.cumsum([len(x[0]) for x in flat])).astype(np.int32)
                same = [vocabulary.decode(x[0]) == raw[bounds[k]:bounds[k + 1]] for k, rows in enumerate(found) for x in rows]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(pa.array(row)), pa.array([k + 1 for x in found for k in range(len(x))], pa.int32()),
                     pa.ListArray.from_arrays(pa.array(sizes), pa.array(np.concatenate([x[0] for x in flat]).astype(np.int32))),
                     pa.array([x[1] for x in flat]), pa.array([x[2] for x in flat]), pa.array(same)],
                    ["doc_id", "sample", "ids", "log_prob", "log_inclusion", "round_trip"])
        arrays.release_memory()

    return docs.select(docs["doc_id"].cast("long"), F.xxhash64(F.lit(seed), docs["doc_id"].cast("long")).alias("key"), "text").mapInArrow(
        encode, "doc_id long, sample int, ids array<int>, log_prob double, log_inclusion double, round_trip boolean")


def decode_texts(encoded: DataFrame, model_path: str) -> DataFrame:
    """``encoded`` with a column ``text`` decoded from ``ids``; NULL ids give a NULL text.  An earlier ``text`` is replaced."""
    with open(model_path, "rb") as f:
        shared = encoded.sparkSession.sparkContext.broadcast(f.read())
    rows = encoded.drop("text")
    at = rows.columns.index("ids")

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = Vocabulary(shared.value)
        for batch in batches:
            texts = [None if x is None else vocabulary.decode(np.array(x, np.int64)).decode(errors="replace") for x in batch.column(at).to_pylist()]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.string())], [*batch.schema.names, "text"])

    return rows.mapInArrow(decode, rows.withColumn("text", F.lit("").cast("string")).schema)


def document_pieces_job(spark: SparkSession, root: str, model_path: str | None = None) -> DataFrame:
    """Two sampled segmentations of every document, by default with the 32k model in TOKENIZER_DIR."""
    return encode_texts(spark.read.parquet(table_path(root, "documents")), model_path or tokenizer_file("piece_bpe_32k.model"))
