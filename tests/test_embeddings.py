import datetime as dt
import hashlib
import json

import numpy as np
import pytest
from pyspark.sql import functions as F

from tansaku.operators import embeddings, messages
from tansaku.sources.tables import LISTINGS_SCHEMA

MODEL = embeddings.DEFAULT_MODEL


def _listings(spark, rows):
    """Made-up catalogue rows: (id, title, description, updated_at)."""
    full = [(pid, title, desc, "東京", "区", 100000, 0, "1LDK", 20.0, 1, 5, True,
             dt.datetime(2026, 1, 1), upd) for pid, title, desc, upd in rows]
    return spark.createDataFrame(full, LISTINGS_SCHEMA)


def _hash(text, model=MODEL):
    return hashlib.sha256((model + "\u001f" + text).encode("utf-8")).hexdigest()


def test_passage_text_and_hash(spark):
    t1 = dt.datetime(2026, 5, 1)
    df = _listings(spark, [("p1", " 駅近 ", "広い　", t1), ("p2", "Quiet", None, t1), ("p3", None, "x", t1)])
    got = {r["property_id"]: (r["text"], r["text_hash"]) for r in embeddings.passage_hashes(df).collect()}
    assert set(got) == {"p1", "p2"}
    assert got["p1"] == ("駅近 。広い", _hash("駅近 。広い"))
    assert got["p2"] == ("Quiet。", _hash("Quiet。"))
    other = {r["property_id"]: r["text_hash"] for r in embeddings.passage_hashes(df, "older-model").collect()}
    assert other["p2"] == _hash("Quiet。", "older-model") != got["p2"][1]


def test_changed_passages_and_incremental_refresh(spark):
    t1, t2 = dt.datetime(2026, 5, 1), dt.datetime(2026, 6, 1)
    listings = _listings(spark, [("p1", "A", "a", t1), ("p2", "B", "b", t1)])
    empty_store = spark.createDataFrame([], "property_id string, embedding array<double>, text_hash string, "
                                            "model_name string, generated_at timestamp")
    store1, counts1 = embeddings.refresh_embeddings(listings, empty_store)
    assert counts1.first().asDict() == {"total": 2, "unchanged": 0, "encoded": 2}
    store1 = store1.cache()
    for r in store1.collect():
        assert np.linalg.norm(r["embedding"]) == pytest.approx(1.0)
    # A rerun encodes nothing.
    _, counts2 = embeddings.refresh_embeddings(listings, store1)
    assert counts2.first().asDict() == {"total": 2, "unchanged": 2, "encoded": 0}
    # A newer version of p2 and a listing that left the catalogue (p1 stays stored).
    changed = _listings(spark, [("p2", "B", "b2", t1), ("p2", "B", "b3", t2)])
    store3, counts3 = embeddings.refresh_embeddings(changed, store1)
    assert counts3.first().asDict() == {"total": 1, "unchanged": 0, "encoded": 1}
    rows = {r["property_id"]: r for r in store3.collect()}
    assert set(rows) == {"p1", "p2"} and rows["p2"]["text_hash"] == _hash("B。b3")
    assert embeddings.changed_passages(embeddings.passage_hashes(changed), store3).count() == 1  # b2 version
    assert embeddings.changed_passages(embeddings.passage_hashes(listings), store1, full_refresh=True).count() == 2
    # A new model name re-encodes everything.
    _, counts4 = embeddings.refresh_embeddings(listings, store1, model_name="textenc-base-v3")
    assert counts4.first()["encoded"] == 2


def test_encoder_prefixes_and_normalises(spark):
    df = spark.createDataFrame([("1", "新宿 1LDK"), ("2", "")], "id string, text string")
    q = {r["id"]: r["embedding"] for r in embeddings.encode_texts(df, "text", "query").collect()}
    p = {r["id"]: r["embedding"] for r in embeddings.encode_texts(df, "text", "passage").collect()}
    assert np.linalg.norm(q["1"]) == pytest.approx(1.0)
    assert q["1"] != p["1"]
    assert len(q["1"]) == embeddings.DEFAULT_DIM


@pytest.mark.parametrize("ts,want", [
    ("2026-11-30T10:00:00Z", dt.datetime(2026, 11, 30, 10)),
    ("2026-11-30T19:00:00+09:00", dt.datetime(2026, 11, 30, 10)),
    ("2026-11-30T10:00:00", dt.datetime(2026, 11, 30, 10)),
    ("2026-11-30 10:00:00.5", dt.datetime(2026, 11, 30, 10, 0, 0, 500000)),
    ("30/11/2026 10:00", None),
])
def test_event_time_forms(spark, ts, want):
    # A made-up ranking message with the given event time.
    data = json.dumps({"property_id": "p1", "ts": ts, "final_rank": 1}).encode()
    msgs = spark.createDataFrame([("ranking-log", "m1", dt.datetime(2026, 11, 30), bytearray(data))],
                                 "subscription string, message_id string, publish_time timestamp, data binary")
    row = messages.event_time_parse(messages.message_parse(msgs)).first()
    assert row["event_time"] == want
    assert row["reason"] == (None if want else "bad_ts")
