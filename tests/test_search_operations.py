"""Jobs around the live search, against plain Python versions on the given tables or small made-up ones."""

import re
import unicodedata
from collections import Counter, defaultdict
from datetime import datetime, timedelta

import pandas as pd
import pytest
from tansaku.operators.position_bias import position_bias, showings
from tansaku.operators.embeddings import refresh_embeddings
from tansaku.plans.retrain_triggers import answer_triggers, trigger_states
from tansaku.sources.tables import read_table


def test_position_bias(spark, root):
    logs, feedback = read_table(spark, root, "search_logs"), read_table(spark, root, "feedback_events")
    acted = {(r["request_id"], r["property_id"]) for r in feedback.collect() if r["action"] in ("click", "favorite", "inquiry")}
    shown = {(r["request_id"], i, p) for r in logs.collect() for i, p in enumerate(r["result_property_ids"] or [], 1) if p is not None}
    cells = Counter((i, p, (q, p) in acted) for q, i, p in shown)
    e, a = defaultdict(lambda: 0.5), defaultdict(lambda: 0.5)
    for _ in range(50):
        sums = defaultdict(lambda: [0.0, 0.0, 0, 0])
        for (i, p, hit), n in cells.items():
            unseen = 1 - e[i] * a[p]
            for key, value in ((("e", i), 1 if hit else e[i] * (1 - a[p]) / unseen), (("a", p), 1 if hit else a[p] * (1 - e[i]) / unseen)):
                sums[key][0] += n * value
                sums[key][2] += n
                sums[key][3] += n * hit
        e, a = ({k: v[0] / v[2] for (kind, k), v in sums.items() if kind == side} for side in "ea")
    got = {r["position"]: r for r in position_bias(showings(logs.union(logs), feedback.union(feedback)).cache()).collect()}
    assert got.keys() == e.keys()
    for i, r in got.items():
        assert (r["shown"], r["acted"]) == (sums["e", i][2], sums["e", i][3])
        assert r["examination"] == pytest.approx(e[i] / e[1], rel=1e-9)
    assert position_bias(showings(logs.where("false"), feedback)).count() == 0


def test_triggers_are_answered_once(spark, scratch_dir):
    at = datetime(2026, 11, 1)
    hours = lambda k: at + timedelta(hours=k)
    # Made-up messages: two finished runs began at the fifth hour, one never ended.
    messages = spark.createDataFrame(
        [("retrain-triggers", "a", hours(1), bytearray(b"")), ("retrain-triggers", "a", hours(1), bytearray(b"")), ("retrain-triggers", "b", hours(6), bytearray(b'{"why": 1}')),
         ("retrain-triggers", "c", hours(1), bytearray(b"[1]")), ("retrain-triggers", "d", hours(9), bytearray(b"{}")), ("other", "e", hours(9), bytearray(b"{}"))],
        "subscription string, message_id string, publish_time timestamp, data binary")
    runs = spark.createDataFrame([("r2", hours(5), hours(6)), ("r1", hours(5), hours(7)), ("r3", hours(8), None)], "run_id string, started_at timestamp, finished_at timestamp")
    called = []
    for _ in range(2):
        got = answer_triggers(trigger_states(messages, runs), f"{scratch_dir}/answered", lambda: called.append(1) or "new").collect()
        assert {tuple(r)[:1] + tuple(r)[2:] for r in got} == {
            ("a", "covered", "r1", None), ("b", "retrained", None, "new"), ("c", "invalid", None, None), ("d", "retrained", None, "new")} and len(got) == 4
    assert called == [1]
