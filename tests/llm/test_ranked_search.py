"""Ranked search against a plain Python version."""

import math
import re
from collections import Counter

from tansaku.llm import ranked_search
from tests.llm.cases import odd_documents, prose

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def terms(text):
    return TERM.findall((text or "").translate(LOWER))


def ranked(docs, items, top):
    held = [(i, Counter(terms(text))) for i, text in docs]
    total, count = sum(c.total() for _, c in held), sum(bool(c) for _, c in held)
    df = Counter(t for _, c in held for t in c)
    wanted = {}
    for item, text in items:
        wanted.setdefault(item, set()).update(terms(text))
    out = set()
    for item, words in wanted.items():
        found = []
        for doc, c in held:
            m = 50 + 50 * c.total() * count // total
            score = sum(math.floor(1000 * math.log((2 * count + 2) / (2 * df[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 20 * m)) for t in words if t in c)
            if score and doc is not None:
                found.append((-score, doc))
        out |= {(item, k + 1, doc, -score) for k, (score, doc) in enumerate(sorted(found)[:top])}
    return out


def test_ranked_documents(spark):
    docs = odd_documents(spark).union(spark.createDataFrame(
        [(60 + k, text, "x", 1, "y", 2.5, True) for k, text in enumerate(["River1 riveR1,stone2", "river11 xriver1", "é x Éa", prose(200, 8), "river1 river1 stone2"])],
        odd_documents(spark).schema))
    items = spark.createDataFrame([(1, "RIVER1; stone2", 0), (1, "grün", 0), (1, "grün", 0), (2, prose(80, 9), 0), (3, None, 0), (4, "", 0), (None, "é x 漢字", 0), (5, "unheard", 0)],
                                  "item_id long, text string, rank int")
    given, asked = ([tuple(x) for x in df.collect()] for df in (docs.select("doc_id", "text"), items.select("item_id", "text")))
    for top, size in ((50, ranked_search.BLOCK_BYTES), (3, 100)):
        got = ranked_search.ranked_documents(docs.repartition(5), items, top, size).collect()
        assert {tuple(x) for x in got} == ranked(given, asked, top)
        assert len(got) == len(set(got))
    assert ranked_search.ranked_documents(docs.where("false"), items).count() == 0
    assert ranked_search.ranked_documents(docs, items.where("false")).count() == 0
