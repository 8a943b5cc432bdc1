import math
from collections import defaultdict
from datetime import datetime, timedelta, timezone
from statistics import mean, stdev

import pytest
from pyspark.sql import functions as F
from tansaku.plans import ranker_backtest
from tansaku.sources.tables import read_table

CUT = datetime(2026, 11, 3, tzinfo=timezone.utc)


def ndcg(rows, key):
    dcg = lambda found: sum((2**x["label"] - 1) / math.log2(k + 2) for k, x in enumerate(found[:10]))
    best = dcg(sorted(rows, key=lambda x: -x["label"]))
    return dcg(sorted(rows, key=lambda x: (key(x), x["by_lexical_rank"], x["property_id"]))) / best if best else 0.0


def test_weeks_equal_plain_python(spark, root):
    log, feedback = read_table(spark, root, "ranking_log"), read_table(spark, root, "feedback_events")
    rows = ranker_backtest.unseen_rows(log, feedback, CUT).withColumn("score", F.round(F.coalesce("me5_score", F.lit(0.0)), 1))
    requests, weeks = defaultdict(list), defaultdict(list)
    for row in rows.collect():
        requests[row.request_id].append(row.asDict())
    old = {x[0] for x in log.where(log.ts <= CUT).select("request_id").distinct().collect()}
    assert requests and not old & set(requests)
    for found in requests.values():
        first = min(x["ts"] for x in found).replace(tzinfo=timezone.utc)
        weeks[math.ceil((first - CUT) / timedelta(days=7))].append(
            [ndcg(found, lambda x: -x["score"])] + [ndcg(found, lambda x, c=c: x[f"by_{c}"]) for c in ranker_backtest.ORDERS.values()])
    got = {x.week: x for x in ranker_backtest.weekly_comparison(rows, CUT).collect()}
    assert set(got) == set(weeks) <= {1, 2, 3, 4}
    for week, found in weeks.items():
        gains = [x[0] - x[1] for x in found]
        error = 1.96 * stdev(gains) / math.sqrt(len(gains)) if len(gains) > 1 else None
        want = [week, len(found), *map(mean, zip(*found)), mean(gains)] + ([mean(gains) - error, mean(gains) + error] if error is not None else [None] * 2)
        assert list(got[week]) == pytest.approx(want, abs=1e-9)
