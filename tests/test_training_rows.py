import datetime as dt

import pytest

from tansaku.sources.tables import FEEDBACK_SCHEMA, RANKING_LOG_SCHEMA, read_table
from tansaku.streaming import training_rows as rows
from tests.compare import assert_same, rows_of_spark
from tests.conftest import data_root, duck_for


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_one_run_equals_the_reference(spark, sf):
    root = data_root(sf)
    got = rows.training_rows_job(spark, root).select("request_id", "ts", "property_id", "features.*", "label")
    assert_same(got, duck_for(root), f"SELECT request_id, ts, property_id, unnest(features), label FROM ({rows.TRAINING_ROWS_SQL})")


def test_rows_of_many_batches(spark, small_root, scratch_dir):
    """Logs that arrive in order, in parts, and partly twice give the rows of one run; so does a batch that runs again."""
    folder = f"{scratch_dir}/training_rows"
    events = rows.log_events(read_table(spark, small_root, "ranking_log"), read_table(spark, small_root, "feedback_events"))
    cuts = [dt.datetime(2026, 1, 1), dt.datetime(2026, 10, 1), dt.datetime(2026, 11, 1), dt.datetime(2027, 1, 1)]
    parts = [events.where(events.ts.between(a, b)) for a, b in zip(cuts, cuts[1:])]
    for number, part in enumerate([parts[0], parts[1].union(parts[0]), parts[2]]):
        for _ in range(2):
            rows.label_batch(part, number, folder)
    got, want = (sorted(map(str, rows_of_spark(x)[1])) for x in (rows.training_rows(spark, folder), rows.training_rows_job(spark, small_root)))
    assert got == want and len(got) > 0


def test_late_input(spark, scratch_dir):
    """A late candidate is still finished; feedback for a finished one is dropped.  All rows are made up."""
    at = lambda day: dt.datetime(2026, 5, day)
    served = lambda *found: spark.createDataFrame([(r, at(d), "p", 1, 1, 1, 1, 1, 0.0, 0.0, (1.0,) + (0.0,) * 9, None) for r, d in found], RANKING_LOG_SCHEMA)
    given = lambda *found: spark.createDataFrame([(r, "p", action, at(d)) for r, action, d in found], FEEDBACK_SCHEMA)
    folder = f"{scratch_dir}/late_rows"
    rows.label_batch(rows.log_events(served(("a", 1), ("b", 9)), given(("late", "favorite", 2), ("x", "click", 9))), 0, folder)
    assert [(x.request_id, x.label) for x in rows.training_rows(spark, folder).collect()] == [("a", 0)]
    rows.label_batch(rows.log_events(served(("late", 2), ("a", 1), ("c", 12)), given(("a", "inquiry", 1), ("b", "click", 10), ("x", "click", 12))), 1, folder)
    assert sorted((x.request_id, x.label) for x in rows.training_rows(spark, folder).collect()) == [("a", 0), ("b", 1), ("late", 2)]
