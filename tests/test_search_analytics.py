import pytest

from tansaku.operators import search_analytics as sa
from tests.compare import assert_same
from tests.conftest import data_root, duck_for


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", [(sa.zero_result_queries_job, sa.ZERO_RESULT_QUERIES_SQL),
                                     (sa.search_funnel_daily_job, sa.SEARCH_FUNNEL_DAILY_SQL),
                                     (sa.exposure_concentration_job, sa.EXPOSURE_CONCENTRATION_SQL)])
def test_against_reference_sql(spark, folder, job, sql):
    root = data_root(folder)
    assert_same(job(spark, root), duck_for(root), sql)


def test_funnel_counts_on_made_up_logs(spark):
    # Made-up logs: a repeated row, an empty result list, feedback on a
    # listing that was not shown, and a rejected action.
    logs = spark.createDataFrame([
        ("r1", "2026-11-30 01:00:00", "q", ["a", "b"]), ("r1", "2026-11-30 01:00:00", "q", ["a", "b"]),
        ("r2", "2026-11-30 02:00:00", "q", []), ("r3", "2026-11-30 16:00:00", "z", ["a"])],
        "request_id string, ts string, query string, result_property_ids array<string>").selectExpr(
        "request_id", "CAST(ts AS timestamp) AS ts", "query", "result_property_ids")
    fb = spark.createDataFrame([
        ("r1", "a", "click", "2026-11-30 01:01:00"), ("r1", "a", "click", "2026-11-30 01:02:00"),
        ("r1", "c", "click", "2026-11-30 01:03:00"), ("r1", "b", "view", "2026-11-30 01:04:00"),
        ("r3", "a", "inquiry", "2026-11-30 16:05:00")],
        "request_id string, property_id string, action string, ts string").selectExpr(
        "request_id", "property_id", "action", "CAST(ts AS timestamp) AS ts")
    rows = {str(r["day"]): r.asDict() for r in sa.search_funnel_daily(logs, fb).collect()}
    # 16:00 UTC is already the next day in Tokyo.
    assert rows["2026-11-30"] | {} == {"day": rows["2026-11-30"]["day"], "searches": 2, "searches_with_results": 1,
                                       "impressions": 2, "clicks": 1, "favorites": 0, "inquiries": 0,
                                       "click_through": 0.5}
    assert rows["2026-12-01"]["inquiries"] == 1 and rows["2026-12-01"]["impressions"] == 1
    zero = sa.zero_result_queries(logs).collect()
    assert [(r["query"], r["searches"], r["zero_result_searches"]) for r in zero] == [("q", 2, 1)]


def test_exposure_of_one_hot_listing(spark):
    # Made-up logs where one listing is in every result list.
    logs = spark.createDataFrame(
        [(f"r{i}", "2026-11-30 01:00:00", ["hot", f"p{i}"]) for i in range(4)],
        "request_id string, ts string, result_property_ids array<string>").selectExpr(
        "request_id", "CAST(ts AS timestamp) AS ts", "result_property_ids")
    r = sa.exposure_concentration(logs).first()
    assert (r["impressions"], r["listings_shown"], r["top_listing"], r["top_listing_impressions"]) == (8, 5, "hot", 4)
    assert r["top_share"] == 0.5 and r["herfindahl"] == pytest.approx(0.25 + 4 * (1 / 8) ** 2)
