import json

import pytest

from tansaku.operators import eval_cases


def _files(spark, bodies):
    return spark.createDataFrame([(f"f{i}.json", b) for i, b in enumerate(bodies)], "file_name string, body string")


# Made-up judged-query files, one per rule.
GOOD = json.dumps({"cases": [
    {"query": "  新宿 1LDK　", "relevant_property_ids": ["p1", "p2"], "top_k": 5, "filters": {"max_rent": 90000}},
    {"q": "渋谷", "relevant_ids": ["p3", 7], "limit": 3, "price_lte": 80000, "pet": True, "name": ""},
    {"query": None, "q": "池袋", "relevant_property_ids": None, "relevant_ids": ["p4"], "targets": ["staging"]},
    {"query": "", "relevant_property_ids": [], "targets": ["prod"]},
]})


def test_aliases_defaults_and_skipped_cases(spark):
    cases, rejected = eval_cases.load_eval_cases(_files(spark, [GOOD]))
    assert rejected.count() == 0
    rows = {r["case_index"]: r for r in cases.collect()}
    assert sorted(rows) == [1, 2, 3]
    assert rows[1]["query"] == "新宿 1LDK" and rows[1]["top_k"] == 5 and rows[1]["filters"]["max_rent"] == 90000
    assert rows[1]["name"] == "case-1"
    assert rows[2]["query"] == "渋谷" and rows[2]["top_k"] == 3 and rows[2]["name"] == "case-2"
    assert rows[2]["relevant_property_ids"] == ["p3", "7"]
    assert rows[2]["filters"]["max_rent"] == 80000 and rows[2]["filters"]["pet_ok"] is True
    assert rows[3]["query"] == "池袋" and rows[3]["relevant_property_ids"] == ["p4"] and rows[3]["top_k"] == 20
    # Under the tag 'prod' the fourth case is kept, and its empty query
    # rejects the whole file.
    prod, prod_rejected = eval_cases.load_eval_cases(_files(spark, [GOOD]), tag="prod")
    assert prod.count() == 0
    assert [r["reason"] for r in prod_rejected.collect()] == ["empty_query"]


@pytest.mark.parametrize("body,reason", [
    ("{not json", "invalid_json"),
    (json.dumps({"cases": {"query": "x"}}), "cases_not_array"),
    (json.dumps({"cases": []}), "empty_cases"),
    (json.dumps({"cases": ["text"]}), "case_not_object"),
    (json.dumps({"cases": [{"query": "  ", "relevant_ids": ["p1"]}]}), "empty_query"),
    (json.dumps({"cases": [{"query": "a", "relevant_ids": []}]}), "empty_relevant_ids"),
    (json.dumps({"cases": [{"query": "a", "relevant_ids": "p1"}]}), "empty_relevant_ids"),
    (json.dumps({"cases": [{"query": "a", "relevant_ids": ["p1"], "filters": [1]}]}), "filters_not_object"),
    (json.dumps({"cases": [{"query": "a", "relevant_ids": ["p1"], "targets": ["prod"]}]}), "no_kept_case"),
])
def test_malformed_files_are_rejected_whole(spark, body, reason):
    cases, rejected = eval_cases.load_eval_cases(_files(spark, [body, GOOD]))
    assert [(r["file_name"], r["reason"]) for r in rejected.collect()] == [("f0.json", reason)]
    assert {r["file_name"] for r in cases.collect()} == {"f1.json"}


def test_accuracy_report_metrics(spark):
    cases, _ = eval_cases.load_eval_cases(_files(spark, [json.dumps({"cases": [
        {"query": "a", "relevant_ids": ["p2", "p9"]},
        {"query": "b", "relevant_ids": ["p1"]},
        {"query": "c", "relevant_ids": ["p1"]}]})]))
    log = spark.createDataFrame([("f0.json#1", ["p1", "p2", "p3"]), ("f0.json#2", [])],
                                "request_id string, result_property_ids array<string>")
    per_case, summary = eval_cases.accuracy_report(cases, log)
    rows = {r["case_index"]: r for r in per_case.collect()}
    assert rows[1]["returned"] == 3 and rows[1]["relevant"] == 2 and rows[1]["matched"] == 1
    assert rows[1]["binary_ndcg"] == pytest.approx(1 / 1.584962500721156)
    assert rows[1]["hit_rate"] == 1.0 and rows[1]["mrr"] == 0.5
    for i in (2, 3):
        assert rows[i]["returned"] == 0 and rows[i]["binary_ndcg"] == 0.0 and rows[i]["mrr"] == 0.0
    s = summary.first()
    assert s["cases"] == 3 and s["mean_hit_rate"] == pytest.approx(1 / 3) and s["passed"]


def test_accuracy_job_covers_every_case(spark, root):
    cases = eval_cases.eval_case_load_job(spark, root)
    report = eval_cases.accuracy_report_job(spark, root)
    assert report.count() == cases.count()
    for r in report.collect():
        assert 0.0 <= r["binary_ndcg"] <= 1.0 and r["matched"] <= r["relevant"]


def test_report_gate_fails_below_minimum(spark):
    per_case = spark.createDataFrame([("f", 1, "a", 3, 1, 0, 0.0, 0.0, 0.0)],
                                     "file_name string, case_index bigint, name string, returned bigint, "
                                     "relevant bigint, matched bigint, binary_ndcg double, hit_rate double, mrr double")
    summary = eval_cases.accuracy_summary(per_case)
    assert summary.first()["passed"] is False
    with pytest.raises(AssertionError):
        eval_cases.check_report(summary)
