"""Retrieval checked against DuckDB (vector lane) and a plain-Python brute force."""

import math
import os
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest

from tansaku.functions.text import tokenize_text


def test_tokenizer_examples():
    assert tokenize_text("１ＬＤＫ") == ["1ldk"]
    assert tokenize_text("新宿区西新宿") == ["新宿", "宿区", "区西", "西新", "新宿"]
    assert tokenize_text("abc新宿 x") == ["abc", "新宿", "x"]
    assert tokenize_text("駅") == ["駅"]
    assert tokenize_text("Pet-OK!") == ["pet", "ok"]
    assert tokenize_text(None) == []


def _rows(root, name):
    return pq.read_table(os.path.join(root, f"{name}.parquet")).to_pylist()


def _clean(rows):
    out = []
    for r in rows:
        if r["property_id"] is None:
            continue
        c = dict(r)
        c["rent"] = r["rent"] if r["rent"] is not None else 0
        c["age_years"] = max(r["age_years"] or 0, 0)
        c["walk_min"] = max(r["walk_min"] or 0, 0)
        c["pet_ok"] = bool(r["pet_ok"]) if r["pet_ok"] is not None else False
        out.append(c)
    return out


def _latest(clean):
    best = {}
    for r in clean:
        key = (r["updated_at"] is not None, r["updated_at"] or 0, r["title"] is not None, r["title"] or "",
               r["description"] is not None, r["description"] or "")
        if r["property_id"] not in best or key > best[r["property_id"]][0]:
            best[r["property_id"]] = (key, r)
    return {k: v[1] for k, v in best.items()}


def _match(f, l):
    if f is None:
        return True
    if f["max_rent"] is not None and not (l["rent"] is not None and l["rent"] <= f["max_rent"]):
        return False
    if f["layout"] not in (None, "") and l["layout"] != f["layout"]:
        return False
    if f["max_walk_min"] is not None and not (l["walk_min"] is not None and l["walk_min"] <= f["max_walk_min"]):
        return False
    if f["pet_ok"] is not None and l["pet_ok"] != f["pet_ok"]:
        return False
    if f["max_age"] is not None and not (l["age_years"] is not None and l["age_years"] <= f["max_age"]):
        return False
    return True


def _valid_requests(rows):
    variants = defaultdict(set)
    for r in rows:
        variants[r["request_id"]].add(repr((r["query"], r["query_vector"], r["filters"], r["top_k"])))
    out = {}
    for r in rows:
        q = r["query"]
        ok = (q is not None and 1 <= len(q) <= 512 and (r["top_k"] is None or 1 <= r["top_k"] <= 100)
              and len(variants[r["request_id"]]) == 1)
        f = r["filters"] or {}
        for key in ("max_rent", "max_walk_min", "max_age"):
            if f.get(key) is not None and f[key] < 0:
                ok = False
        if ok:
            out[r["request_id"]] = r
    return out


def brute_lexical(root, k=200):
    docs = _latest(_clean(_rows(root, "listings")))
    toks = {pid: tokenize_text(" ".join(x or "" for x in (d["title"], d["description"], d["layout"])))
            for pid, d in docs.items()}
    n = len(docs)
    avg = sum(len(t) for t in toks.values()) / n
    dfc = Counter(t for ts in toks.values() for t in set(ts))
    tfs = {pid: Counter(ts) for pid, ts in toks.items()}
    out = {}
    for rid, r in _valid_requests(_rows(root, "search_requests")).items():
        terms = set(tokenize_text(r["query"]))
        scores = []
        for pid, tf in tfs.items():
            shared = terms & tf.keys()
            if not shared or not _match(r["filters"], docs[pid]):
                continue
            s = 0.0
            for t in shared:
                idf = math.log(1 + (n - dfc[t] + 0.5) / (dfc[t] + 0.5))
                s += idf * tf[t] * 2.2 / (tf[t] + 1.2 * (0.25 + 0.75 * len(toks[pid]) / avg))
            scores.append((pid, s))
        scores.sort(key=lambda x: (-round(x[1], 9), x[0]))
        for i, (pid, s) in enumerate(scores[:k]):
            out[(rid, pid)] = (i + 1, s)
    return out


def brute_fused(root):
    lex = brute_lexical(root)
    sem = {(r["request_id"], r["property_id"]): r["semantic_rank"] for r in
           _sem_rows(root)}
    reqs = _valid_requests(_rows(root, "search_requests"))
    per = defaultdict(dict)
    for (rid, pid), (rank, _) in lex.items():
        per[rid].setdefault(pid, [None, None])[0] = rank
    for (rid, pid), rank in sem.items():
        per[rid].setdefault(pid, [None, None])[1] = rank
    out = {}
    for rid, cands in per.items():
        scored = []
        for pid, (lr, sr) in cands.items():
            s = (1 / (60 + lr) if lr else 0.0) + (1 / (60 + sr) if sr else 0.0)
            scored.append((-s, lr if lr else 1 << 40, sr if sr else 1 << 40, pid, lr, sr))
        scored.sort()
        topk = reqs[rid]["top_k"] or 20
        for i, row in enumerate(scored[:max(topk, 100)]):
            out[(rid, row[3])] = (i + 1, row[4], row[5])
    return out


_SEM_CACHE = {}


def _sem_rows(root):
    return _SEM_CACHE[root]
