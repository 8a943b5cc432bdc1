"""Corpus jobs against plain Python over the same tables."""

import hashlib
import re
from zlib import crc32

import pytest

from tansaku.llm import decontamination, jaccard, secrets, sharding, toxicity, url_rules
from tansaku.sources.tables import table_path

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
LOWER = {k: k + 32 for k in range(65, 91)}


def rows(spark, root, name):
    return spark.read.parquet(table_path(root, name)).collect()


def test_benchmark_quotes(spark, small_root):
    split = lambda text: WORD.findall((text or "").translate(LOWER))
    windows = {}
    for item in rows(spark, small_root, "benchmark"):
        words = split(item.text)
        size = min(10, len(words))
        for k in range(len(words) - size + 1 if words else 0):
            windows.setdefault(tuple(words[k:k + size]), set()).add(str(item.item_id))
    want = []
    for doc in rows(spark, small_root, "documents"):
        words, hit, items = split(doc.text), set(), set()
        for size in {len(x) for x in windows}:
            for k in range(len(words) - size + 1):
                if (found := windows.get(tuple(words[k:k + size]))):
                    hit.update(range(k, k + size))
                    items |= found
        want.append((doc.doc_id, len(words), len(hit), len(items), hashlib.sha256(",".join(sorted(items)).encode()).hexdigest(), bool(hit)))
    got = decontamination.benchmark_matches_job(spark, small_root).select(
        "doc_id", "n_words", "n_hit", "n_items", "items_sha256", "contaminated").collect()
    assert sorted(map(tuple, got)) == sorted(want) and any(x[5] for x in want)


def test_credential_patterns(spark, small_root):
    assign = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)
    want = []
    for doc in rows(spark, small_root, "documents"):
        text = doc.text or ""
        found = [(m.start(), 0, m.end()) for m in assign.finditer(text) if len(m[2]) >= 6]
        found += [(m.start(), 1, m.end()) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 20]
        found += [(m.start(), 2, m.end()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 24]
        listed = ",".join(f"{('assign', 'access', 'hex')[k]}:{a}:{b}" for a, k, b in sorted(found))
        want.append((doc.doc_id, *(sum(x[1] == k for x in found) for k in range(3)), hashlib.sha256(listed.encode()).hexdigest()))
    got = secrets.document_secrets_job(spark, small_root).select("doc_id", "n_assign", "n_access", "n_hex", "base_sha256").collect()
    assert sorted(map(tuple, got)) == sorted(want)


def test_url_verdicts(spark, small_root):
    rules = {"net/": "block", "example.net/en/": "allow", "example.com/de/": "block", "org/fr/": "allow"}
    got = {x.page_id: x for x in url_rules.page_verdicts_job(spark, small_root).collect()}
    pages = rows(spark, small_root, "pages")
    assert len(got) == len({x.page_id for x in pages})
    for page in pages:
        _, found, rest = (page.url or "").partition("://")
        host = re.match(r"[^/?#]*", rest)[0] if found else ""
        path = re.match(r"[^?#]*", rest[len(host):])[0] if found else ""
        host = host.translate(LOWER)
        fits = [x for x in rules if ("." + host).endswith("." + x.split("/")[0]) and path.startswith(x[x.index("/"):])]
        rule = max(fits, key=len, default=None)
        one = got[page.page_id]
        assert (one.host, one.path, one.rule) == (host, path, rule)
        assert rule is None or one.verdict == rules[rule]


def test_shards(spark, small_root):
    got = sharding.document_shards_job(spark, small_root).collect()
    docs = rows(spark, small_root, "documents")
    size = lambda x: (x.doc_id, len((x.text or "").encode()) + 16, crc32(x.text.encode()) if x.text is not None else None)
    assert sorted((x.doc_id, x.size) for x in got) == sorted(size(x)[:2] for x in docs)
    slots = {}
    for x in got:
        slots.setdefault(x.shard, []).append(x.slot)
    assert all(sorted(x) == list(range(len(x))) for x in slots.values()) and set(slots) <= set(range(40))
    if got[0].law == "rows":
        counts = [len(slots.get(k, [])) for k in range(40)]
        assert max(counts) - min(counts) <= 1


def test_compression_tells_random_from_usual_strings():
    # The random strings are made up for the test.
    around = "the settings of this service hold a credential that expires after some days"
    for text in ("getUserPermissionFromRequest", "DEFAULT_TIMEOUT_SECONDS", "authentication_required", "configuration.settings.version"):
        assert secrets.novelty(text, around) < secrets.MIN_NOVELTY, text
    for text in ("Zx91kQp04LmTr7Wn2vB8", "q7RkPz3XvTn8LwYc5JhD", "F00DB4BE91C7A35E6D2287AB"):
        assert secrets.novelty(text, around) >= secrets.MIN_NOVELTY, text
        assert secrets.novelty(text, f"{around} {text}") < secrets.MIN_NOVELTY


def test_similar_texts_keep_the_row_with_an_id(spark):
    text = "one two three four five six seven eight nine ten"
    docs = spark.createDataFrame([(None, text), (7, text), (3, text + " "), (None, None), (None, None)], "doc_id long, text string")
    assert sorted(map(tuple, jaccard.one_of_each(docs).collect()), key=str) == [(3, text + " "), (None, None)]


def test_uncontaminated_rows_keep_their_columns(spark):
    quoted = " ".join(f"word{k}" for k in range(12))
    docs = spark.createDataFrame([(1, quoted, "a", 1), (2, "clean text", "b", 2), (None, None, None, 3)],
                                 "doc_id long, text string, _row string, _row_key int")
    items = spark.createDataFrame([("x", quoted)], "item_id string, text string")
    got = decontamination.decontaminated(docs, items)
    assert got.columns == docs.columns and {x._row_key for x in got.collect()} == {2, 3}


def test_toxicity_without_labels(spark):
    docs = spark.createDataFrame([(1, "some text", "en"), (2, None, None)], "doc_id long, text string, lang string")
    net = toxicity.fit(docs, spark.createDataFrame([], "doc_id long, toxic int"))
    assert {(x.score, x.predicted) for x in toxicity.score_texts(docs, net).collect()} == {(0.5, 0)}


def test_toxicity_of_an_id_with_several_texts(spark):
    docs = spark.createDataFrame([(k % 4, f"text number {k} says hello again", "en") for k in range(16)], "doc_id long, text string, lang string")
    labels = spark.createDataFrame([(k, k % 2) for k in range(4)], "doc_id long, toxic int")
    one, two = (toxicity.fit(x, labels) for x in (docs, docs.repartition(5, "text")))
    assert one.weights == pytest.approx(two.weights)
