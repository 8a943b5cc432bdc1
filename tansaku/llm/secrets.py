"""Find credentials in texts, by pattern and by how little they compress.

Patterns catch assignments of passwords and keys, cloud access keys and long
hexadecimal strings.  Other strings count as secrets if they stand close behind a
word like ``credential``, look random and are new to their surroundings: a zstandard
compressor that knows common identifiers and the text around needs nearly as many
bytes for them as for random strings of their length and alphabet.  A sensitive word
reaches ``REACH`` characters, and further as long as one secret follows another.
"""

from __future__ import annotations

import random
import re
from bisect import bisect_right
from collections.abc import Iterator
from functools import lru_cache
from itertools import accumulate

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tansaku.llm import arrays
from tansaku.llm.randomness import USUAL, alphabet, random_bits
from tansaku.sources.tables import table_path

KINDS = ["assign", "access", "hex", "novel"]
ASSIGNMENT = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)
MIN_VALUE = 6
ACCESS_KEY = re.compile(r"AKIA[A-Z0-9]{16,}")
HEX = re.compile(r"[0-9a-f]{24,}")
# Every assignment has one of these words.
_ASSIGNED = [b"passw", b"secret", b"token", b"api"]

# Words that announce a credential.
_SENSITIVE = ["password", "passwd", "secret", "token", "api_key", "apikey", "credential", "private_key", "private key", "auth_key", "bearer "]
SENSITIVE = re.compile("|".join(_SENSITIVE))
REACH = 48
CANDIDATE = re.compile(r"""[^\s"'`]+""")
# The rest of a name that is given a value, and signs around a value that no quotes enclose.
_NAMED = re.compile(r"[A-Za-z_.-]{0,16}[:=]+")
_OPENING, _CLOSING = "=:([{<>,;", ".,;:)]}>!?"
# Bits by which a secret must look random rather than usual; the short last line of a key needs fewer.
MIN_BITS, LAST_BITS, KEY_LINE = 10, 4, 40
_KEY_TEXT = re.compile(r"(?:[A-Za-z0-9+/]{4})*(?:[A-Za-z0-9+/]{4}|[A-Za-z0-9+/]{3}=|[A-Za-z0-9+/]{2}==)")
AROUND = 1024
LEVEL = 3  # higher levels don't use the trained codes for short texts
MIN_NOVELTY = 0.8
# Identifiers that stand beside credentials in code without being any.
IDENTIFIERS = """
access_token accessToken refresh_token refreshToken client_secret clientSecret client_id clientId api_key apiKey
get_token getToken get_secret getSecret secret_name secretName password_hash passwordHash auth_token authToken
private_key privateKey public_key publicKey session_id sessionId user_id userId request_id requestId
environment config settings credentials example placeholder changeme username version 0123456789
abcdefghijklmnopqrstuvwxyz ABCDEFGHIJKLMNOPQRSTUVWXYZ
"""

Span = tuple[int, int, int]


@lru_cache(1)
def _trained() -> tuple[bytes, bytes]:
    """A dictionary trained on usual words and identifiers, and usual letters in random order.

    A short string alone is stored as it is.  Behind these letters it is compressed with
    the trained codes, which are short for signs that usual text has.
    """
    drawn, words = random.Random(1), (USUAL + IDENTIFIERS).split()
    samples = [" ".join(drawn.choices(words, k=8)).encode() for _ in range(4000)]
    letters = "".join(drawn.choices([x for x in "".join(words) if x.isascii()], k=300))
    return zstandard.train_dictionary(8192, samples, level=LEVEL).as_bytes(), letters.encode()


def added_bytes(candidate: str, known: str = "") -> int:
    """Compressed bytes that ``candidate`` adds for a compressor that knows usual words and the text ``known``."""
    trained, letters = _trained()
    words = zstandard.ZstdCompressionDict(trained + known.encode(), dict_type=zstandard.DICT_TYPE_FULLDICT)
    size = lambda x: len(zstandard.ZstdCompressor(level=LEVEL, dict_data=words, write_content_size=False).compress(letters + x.encode()))
    return size(candidate) - size("")


@lru_cache(4096)
def random_bytes(length: int, signs: str) -> float:
    """Compressed bytes that random strings of this length and alphabet add on average."""
    return max(1, sum(added_bytes("".join(random.Random(k).choices(signs, k=length))) for k in range(4)) / 4)


def novelty(candidate: str, around: str) -> float:
    """Compressed bytes that ``candidate`` adds for a compressor that knows the rest, as a share of what random strings add.

    From 16 characters on, this tells random strings from nine in ten usual ones; in shorter ones it sees less.
    """
    signs = alphabet(candidate)
    return added_bytes(candidate, around) / random_bytes(len(candidate), signs) if signs else 0.0


def surroundings(text: str, start: int, end: int) -> str:
    """The text on both sides of a candidate, with blanks for its other copies: these don't make it less secret."""
    candidate, reach = text[start:end], AROUND + end - start
    sides = text[max(0, start - reach):start], text[end:end + reach]
    before, after = (x.replace(candidate, " " * len(candidate)) for x in sides)
    return before[-AROUND:] + after[:AROUND]


def _is_secret(text: str, start: int, end: int, least_bits: float) -> bool:
    candidate = text[start:end]
    if random_bits(candidate) < least_bits:
        return False
    around = surroundings(text, start, end)
    if novelty(candidate, around) < MIN_NOVELTY:
        return False
    # The text around shows how words of its language look, apart from other secrets in it.
    words = " ".join(x for x in around.split() if random_bits(x) < MIN_BITS)
    return random_bits(candidate, f"{USUAL} {words}") >= least_bits


def secret_spans(text: str) -> list[Span]:
    """Secrets of a text as (start, end, kind number), by start and kind; base patterns may overlap each other."""
    found = [(m.start(), m.end(), 0) for m in ASSIGNMENT.finditer(text) if len(m[2]) >= MIN_VALUE]
    found += [(m.start(), m.end(), k) for k, p in ((1, ACCESS_KEY), (2, HEX)) for m in p.finditer(text)]
    found.sort()
    starts, ends = [a for a, _, _ in found], list(accumulate((b for _, b, _ in found), max))
    words = list(SENSITIVE.finditer(text.translate(_LOWER)))
    for word, stop in zip(words, [*(x.start() for x in words[1:]), len(text)]):
        named = _NAMED.match(text, word.end(), stop)
        at, size = named.end() if named else word.end(), 0
        # What directly follows a secret may be more of it.
        while (m := CANDIDATE.search(text, at, stop)) and (size or m.start() <= word.end() + REACH):
            start, at = m.span()
            end = at
            if text[start - 1] not in _QUOTES:
                start = end - len(m[0].lstrip(_OPENING))
            if text[end:end + 1] not in _QUOTES:
                end = start + len(text[start:end].rstrip(_CLOSING))
            last_line = size >= KEY_LINE and text[m.start() - 1] == "\n" and _KEY_TEXT.fullmatch(m[0])
            before = bisect_right(starts, start)
            if start < end and before and ends[before - 1] >= end:
                size = end - start
            elif start < end and _is_secret(text, start, end, LAST_BITS if last_line else MIN_BITS):
                found.append((start, end, 3))
                size = end - start
            elif _WORD.search(m[0]):  # signs alone, as between the strings of a list, end no secret
                size = 0
    return sorted(found, key=lambda x: (x[0], x[2]))


_WORD = re.compile(r"\w")
_QUOTES = ('"', "'", "`")
_LOWER = {k: k + 32 for k in range(ord("A"), ord("Z") + 1)}


def _all_spans(column: pa.Array) -> list[list[Span]]:
    """Spans of every text; only those with a telling word, an access key or a long hexadecimal run are searched."""
    out: list[list[Span]] = []
    words = [*_ASSIGNED, *(x.encode() for x in _SENSITIVE)]
    for begin, end, data, bounds in arrays.text_slices(column):
        first, last = arrays.spans(_IS_HEX[data], bounds)
        runs = np.zeros(end - begin, bool)
        runs[np.searchsorted(bounds, first[last - first >= 24], "right") - 1] = True
        raw = data.tobytes()
        low = raw.lower()
        for k, (a, b) in enumerate(zip(bounds[:-1].tolist(), bounds[1:].tolist())):
            may = runs[k] or raw.find(b"AKIA", a, b) >= 0 or any(low.find(x, a, b) >= 0 for x in words)
            out.append(secret_spans(raw[a:b].decode()) if may else [])
    return out


_IS_HEX = np.isin(np.arange(256), list(b"0123456789abcdef"))


def _listed(spans: list[Span], kinds: int = len(KINDS)) -> str:
    return ",".join(f"{KINDS[k]}:{a}:{b}" for a, b, k in spans if k < kinds)


def find_secrets(docs: DataFrame) -> DataFrame:
    """Secrets in every row of ``docs`` (doc_id, text).

    Returns how many each kind has and all ``spans`` as ``kind:start:end``, in
    characters, end exclusive, ordered by start; ``base_spans`` leaves out those
    found by their novelty, which must start within ``REACH`` characters behind a
    sensitive word or directly behind another secret.  A NULL is an empty text.  Repeated rows are judged
    each for itself; other columns are ignored.
    """
    arrays.bound_batches(docs.sparkSession)

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = _all_spans(batch.column(1))
            counts = [pa.array([sum(x[2] == k for x in spans) for spans in found], pa.int64()) for k in range(len(KINDS))]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *counts, pa.array([_listed(x, 3) for x in found], pa.string()), pa.array([_listed(x) for x in found], pa.string())],
                ["doc_id", *(f"n_{k}" for k in KINDS), "base_spans", "spans"])

    return docs.select(docs["doc_id"].cast("long"), "text").mapInArrow(
        find, "doc_id long, n_assign long, n_access long, n_hex long, n_novel long, base_spans string, spans string")


def redacted(docs: DataFrame, mark: str = "[SECRET]") -> DataFrame:
    """``docs`` with every secret in ``text`` replaced by ``mark``; all rows and columns stay.
    A NULL text stays NULL, and each of several equal rows is masked alike."""
    arrays.bound_batches(docs.sparkSession)
    at = docs.columns.index("text")

    def clean(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = _all_spans(batch.column(at))
            if any(found):
                texts = batch.column(at).to_pylist()
                for k, spans in enumerate(found):
                    parts, done = [], 0
                    for a, b, _ in spans:
                        if b > done:
                            parts += [texts[k][done:a], mark] if a >= done else []
                            done = b
                    if spans:
                        texts[k] = "".join(parts) + texts[k][done:]
                batch = batch.set_column(at, batch.schema.field(at), pa.array(texts, batch.schema.field(at).type))
            yield batch

    return docs.mapInArrow(clean, docs.schema)


def document_secrets_job(spark: SparkSession, root: str) -> DataFrame:
    """Secrets of every document, with a digest of those that the base patterns find."""
    return find_secrets(spark.read.parquet(table_path(root, "documents"))).select(
        "doc_id", "n_assign", "n_access", "n_hex", F.sha2("base_spans", 256).alias("base_sha256"), "spans", "n_novel")
