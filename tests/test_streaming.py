import datetime as dt
import os

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tansaku.operators import messages
from tansaku.sources.tables import read_table, table_path
from tansaku.streaming import bus


def _parts(root, folder, n):
    """Write the bus table as ``n`` files ordered by publish time."""
    t = pq.read_table(table_path(root, "bus_messages")).sort_by("publish_time")
    os.makedirs(folder, exist_ok=True)
    step = -(-t.num_rows // n)
    for i in range(n):
        pq.write_table(t.slice(i * step, step), f"{folder}/part-{i:03d}.parquet")
    return [t.slice(i * step, step) for i in range(n)]


def _simulate(spark, parts, lateness):
    """The closing rule applied by hand: per arriving batch, drop events whose
    window closed before it arrived; at the end keep closed windows."""
    counts, watermark, seen_max = {}, None, None
    for part in parts:
        df = spark.createDataFrame(part.to_pandas())
        ev = messages.ranking_events(df).select("event_time", "property_id", "final_rank").collect()
        batch_max = None
        for e in ev:
            start = e["event_time"].replace(minute=0, second=0, microsecond=0)
            end = start + dt.timedelta(hours=1)
            if watermark is not None and end <= watermark:
                continue
            c = counts.setdefault((start, e["property_id"]), [0, 0])
            c[0] += 1
            c[1] += 1 if e["final_rank"] == 1 else 0
            batch_max = e["event_time"] if batch_max is None else max(batch_max, e["event_time"])
        if batch_max is not None:
            seen_max = batch_max if seen_max is None else max(seen_max, batch_max)
            watermark = seen_max - dt.timedelta(seconds=lateness)
    return {(s, p): tuple(c) for (s, p), c in counts.items()
            if watermark is not None and s + dt.timedelta(hours=1) <= watermark}


@pytest.mark.parametrize("lateness", [0, 7200])
def test_stream_in_batches_matches_closing_rule(spark, root, scratch_dir, lateness):
    folder = f"{scratch_dir}/bus_parts_{lateness}"
    parts = _parts(root, folder, 4)
    out = f"{scratch_dir}/ctr_{lateness}"
    bus.start_hourly_ctr(bus.bus_stream(spark, folder, max_files_per_trigger=1), f"{out}/sink", f"{out}/cp",
                         lateness_seconds=lateness).awaitTermination()
    got = {(r["window_start"], r["property_id"]): (r["impressions"], r["clicks"])
           for r in spark.read.parquet(f"{out}/sink").collect()}
    assert got == _simulate(spark, parts, lateness)


def test_stream_equals_batch_on_closed_windows_across_restart(spark, root, scratch_dir):
    folder = f"{scratch_dir}/bus_restart"
    parts = _parts(root, f"{scratch_dir}/bus_all", 2)
    os.makedirs(folder, exist_ok=True)
    out = f"{scratch_dir}/ctr_restart"
    pq.write_table(parts[0], f"{folder}/part-000.parquet")
    bus.start_hourly_ctr(bus.bus_stream(spark, folder), f"{out}/sink", f"{out}/cp").awaitTermination()
    pq.write_table(parts[1], f"{folder}/part-001.parquet")
    bus.start_hourly_ctr(bus.bus_stream(spark, folder), f"{out}/sink", f"{out}/cp").awaitTermination()
    bus.start_hourly_ctr(bus.bus_stream(spark, folder), f"{out}/sink", f"{out}/cp").awaitTermination()
    rows = spark.read.parquet(f"{out}/sink")
    assert rows.count() == rows.select("window_start", "property_id").distinct().count()
    got = {tuple(r) for r in rows.select("window_start", "property_id").collect()}
    want = _simulate(spark, parts, 0)
    assert got == set(want)


def test_ingest_lands_each_message_once_across_batches(spark, root, scratch_dir):
    folder = f"{scratch_dir}/bus_ingest"
    parts = _parts(root, folder, 3)
    # A redelivery of the first file's messages arrives in a later batch.
    pq.write_table(parts[0], f"{folder}/part-900.parquet")
    out = f"{scratch_dir}/ingest"
    bus.start_message_ingest(bus.bus_stream(spark, folder, max_files_per_trigger=1), out,
                             f"{out}_cp").awaitTermination()
    bus.start_message_ingest(bus.bus_stream(spark, folder), out, f"{out}_cp").awaitTermination()
    landed = bus.read_landed(spark, out, "ranking_log")
    want = messages.landed_ranking_job(spark, root)
    assert landed.count() == landed.select("message_id").distinct().count()
    assert sorted(landed.columns) == sorted(want.columns)
    assert {r[0] for r in landed.select("message_id").collect()} == {r[0] for r in want.select("message_id").collect()}
    fb = bus.read_landed(spark, out, "feedback_events")
    assert fb.count() == fb.select("message_id").distinct().count() > 0
    q = bus.read_landed(spark, out, "quarantine")
    assert q.where(F.col("reason").isNull()).count() == 0


def test_streams_read_a_table_of_several_files(spark, small_root, scratch_dir):
    root = f"{scratch_dir}/several"
    read_table(spark, small_root, "bus_messages").repartition(4).write.parquet(f"{root}/bus_messages.parquet")
    for job in (bus.message_ingest_stream_job, bus.hourly_ctr_stream_job):
        assert sorted(map(str, job(spark, root).collect())) == sorted(map(str, job(spark, small_root).collect()))
