import json
import re
from datetime import datetime, timezone

import pytest

from tansaku.operators import access_log, catalog, messages
from tansaku.sources.tables import read_table
from tests.compare import assert_same


@pytest.mark.parametrize("job,sql", [
    (catalog.table_profile_job, catalog.TABLE_PROFILE_SQL),
    (catalog.recent_runs_job, catalog.RECENT_RUNS_SQL),
    (catalog.latest_model_job, catalog.LATEST_MODEL_SQL),
    (catalog.table_preview_job, catalog.TABLE_PREVIEW_SQL),
    (catalog.embedding_preview_job, catalog.EMBEDDING_PREVIEW_SQL),
    (access_log.request_counts_job, access_log.REQUEST_COUNTS_SQL),
    (access_log.latency_histogram_job, access_log.LATENCY_HISTOGRAM_SQL),
    (access_log.error_alerts_job, access_log.ERROR_ALERTS_SQL),
    (access_log.latency_alerts_job, access_log.LATENCY_ALERTS_SQL),
    (access_log.slo_compliance_job, access_log.SLO_COMPLIANCE_SQL),
    (access_log.slo_burn_rate_job, access_log.SLO_BURN_RATE_SQL),
])
def test_against_reference_sql(spark, root, duck, job, sql):
    assert_same(job(spark, root), duck, sql)


ISO = re.compile(r"^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d{1,6})?(Z|[+-]\d{2}:\d{2})?$")


def _text(v):
    if isinstance(v, bool):
        return "true" if v else "false"
    if isinstance(v, (int, float, str)):
        return str(v)
    return None


def _time(v):
    if not isinstance(v, str) or not ISO.match(v):
        return None
    try:
        t = datetime.fromisoformat(v.replace("Z", "+00:00"))
    except ValueError:
        return None
    if t.tzinfo is None:
        t = t.replace(tzinfo=timezone.utc)
    return t.astimezone(timezone.utc).replace(tzinfo=None)


def brute_parse(data: bytes):
    """Reference decoding of one ranking message in plain Python."""
    try:
        text = data.decode("utf-8")
    except UnicodeDecodeError:
        return "invalid_utf8", None, None, None
    try:
        obj = json.loads(text)
    except ValueError:
        return "invalid_json", None, None, None
    if not isinstance(obj, dict):
        return "not_object", None, None, None
    if "property_id" not in obj:
        return "missing_property_id", None, None, None
    if "ts" not in obj:
        return "missing_ts", None, None, None
    if obj["property_id"] is None:
        return "null_property_id", None, None, None
    fr = obj.get("final_rank")
    fr = fr if isinstance(fr, int) and not isinstance(fr, bool) else None
    return None, _text(obj["property_id"]), fr, _time(obj["ts"])


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_message_parse_matches_python(spark, sf):
    import os
    root = os.path.join(os.environ["TEST_DATA_DIR"], sf)
    raw = read_table(spark, root, "bus_messages").where("subscription = 'ranking-log'")
    want = sorted((r["message_id"], *brute_parse(bytes(r["data"]))) for r in raw.collect())
    got = sorted((r["message_id"], r["reason"], r["property_id"], r["final_rank"],
                  r["event_time"]) for r in messages.message_parse(raw).collect())
    assert len(got) == len(want)
    mismatches = [(a, b) for a, b in zip(got, want) if a != b]
    assert not mismatches, mismatches[:5]


def test_hourly_ctr_example(spark):
    rows = [("ranking-log", f"m{i}", datetime(2026, 11, 1, 10, 5, tzinfo=timezone.utc),
             json.dumps({"property_id": "p1", "ts": f"2026-11-01T10:{10 + i}:00Z", "final_rank": r}).encode())
            for i, r in enumerate([1, 2, 3, 1])]
    df = spark.createDataFrame(rows, "subscription string, message_id string, publish_time timestamp, data binary")
    out = messages.hourly_ctr(messages.ranking_events(df)).collect()
    assert [(r["impressions"], r["clicks"], r["ctr"]) for r in out] == [(4, 2, 0.5)]


def test_recent_alerts_dedupe_and_order(spark):
    import datetime as dt
    import json

    # Made-up alert messages: a redelivery, a tie on alert_time, a bad body.
    def msg(mid, when, feature):
        body = json.dumps({"alert_time": when, "model_resource_name": "m", "drift_metric": "d",
                           "feature_name": feature, "score": 0.5, "threshold": 0.3, "extra": 1})
        return ("model-monitoring-alerts", mid, dt.datetime(2026, 11, 30), bytearray(body.encode()))

    rows = [msg("a1", "2026-11-30T01:00:00Z", "rent"), msg("a1", "2026-11-30T01:00:00Z", "rent"),
            msg("a2", "2026-11-30T02:00:00Z", "ctr"), msg("a3", "2026-11-30T02:00:00Z", "walk"),
            ("model-monitoring-alerts", "a4", dt.datetime(2026, 11, 30), bytearray(b"{broken"))]
    df = spark.createDataFrame(rows, "subscription string, message_id string, publish_time timestamp, data binary")
    from tansaku.operators.messages import recent_drift_alerts
    got = [(r["position"], r["message_id"]) for r in recent_drift_alerts(df, n=10).collect()]
    assert sorted(got) == [(1, "a3"), (2, "a2"), (3, "a1")]


def test_payload_is_exactly_one_json_value(spark):
    texts = ['{"a": 1}', ' [1, 2] ', "null", '{"a": 1} more', '{"a": 1}{"b": 2}', "1, 2", "1], [2", '{"a": 1},1]', "1,2]", "1} x", '1,"b":2', "1,", "", None]
    rows = spark.createDataFrame([(t,) for t in texts], "data string").select(messages.payload("data").isNotNull()).collect()
    assert [r[0] for r in rows] == [True] * 3 + [False] * 11


def test_numbers_keep_their_text(spark):
    # Made-up messages whose ids are numbers in different spellings.
    ids = ["12.50", "1.0", "1e5", "7", "-0.10", "true", '"9.0"']
    rows = [("ranking-log", str(k), datetime(2026, 11, 1), bytearray(
        f'{{"x": {{"property_id": 3}}, "property_id" : {v}, "ts": "2026-11-01T00:00:00Z"}}'.encode())) for k, v in enumerate(ids)]
    df = spark.createDataFrame(rows, "subscription string, message_id string, publish_time timestamp, data binary")
    got = {r["message_id"]: r["property_id"] for r in messages.message_parse(df).collect()}
    assert [got[str(k)] for k in range(len(ids))] == [v.strip('"') for v in ids]


def test_event_time_takes_no_line_break(spark):
    rows = spark.createDataFrame([('"2026-11-01T00:00:00Z"',), (r'"2026-11-01T00:00:00Z\n"',)], "data string")
    assert [r[0] is None for r in rows.select(messages.as_timestamp(messages.payload("data"))).collect()] == [False, True]
