"""Behavioural features: impressions, action counts, daily snapshots and slices.

Counts are aggregated before any join (partial aggregation combines map-side,
so a listing that appears in almost every result list costs one partial row
per task, not one shuffled row per impression).
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tansaku.functions.timeutil import (business_date, date_lit, midnight_utc, parse_as_of,
                                        ts_lit)
from tansaku.operators.listings import CLEAN_LISTINGS_SQL, clean_listings
from tansaku.sources.tables import read_table, time_bound

ACTIONS = ("click", "favorite", "inquiry")
WINDOW_DAYS = 28
BACKFILL_DAYS = 90
SNAPSHOT_COLUMNS = ["event_date", "feature_timestamp", "property_id", "rent", "walk_min", "age_years",
                    "area_m2", "ctr", "fav_rate", "inquiry_rate", "popularity_score"]
# popularity_score weights for ctr, fav_rate and inquiry_rate.
POPULARITY_WEIGHTS = (0.4, 0.2, 0.2)


def trailing_window(as_of=None, days: int = WINDOW_DAYS):
    """(start, end) of the trailing window: the business date of ``as_of``
    minus ``days`` at 00:00 UTC, through ``as_of`` inclusive."""
    end = parse_as_of(as_of)
    start = midnight_utc(business_date(end) - timedelta(days=days))
    return start, end


def listing_impressions(search_logs: DataFrame, as_of=None, days: int = WINDOW_DAYS) -> DataFrame:
    """Occurrences of each listing id in windowed result lists."""
    start, end = trailing_window(as_of, days)
    return (search_logs.where(time_bound("ts", start, end))
            .select(F.explode("result_property_ids").alias("property_id"))
            .where(F.col("property_id").isNotNull())
            .groupBy("property_id").agg(F.count(F.lit(1)).alias("impressions")))


def listing_action_counts(feedback: DataFrame, as_of=None, days: int = WINDOW_DAYS) -> DataFrame:
    """Click, favorite and inquiry counts per listing with any windowed feedback."""
    start, end = trailing_window(as_of, days)
    a = F.col("action")
    return (feedback.where(time_bound("ts", start, end))
            .groupBy("property_id")
            .agg(F.count_if(a == "click").alias("click_count"),
                 F.count_if(a == "favorite").alias("favorite_count"),
                 F.count_if(a == "inquiry").alias("inquiry_count")))


def _with_rates(joined: DataFrame) -> DataFrame:
    """Rates and popularity from the counts joined to listings.

    A rate is NULL without impressions or without any feedback row, 0 when
    only other actions exist, and may exceed 1.
    """
    has_imp = F.coalesce(F.col("impressions"), F.lit(0)) > 0

    def rate(count_col: str):
        return F.when(has_imp & F.col(count_col).isNotNull(),
                      F.col(count_col).cast("double") / F.col("impressions"))

    w_ctr, w_fav, w_inq = POPULARITY_WEIGHTS
    return (joined.withColumn("ctr", rate("click_count"))
            .withColumn("fav_rate", rate("favorite_count"))
            .withColumn("inquiry_rate", rate("inquiry_count"))
            .withColumn("popularity_score",
                        F.lit(w_ctr) * F.coalesce("ctr", F.lit(0.0))
                        + F.lit(w_fav) * F.coalesce("fav_rate", F.lit(0.0))
                        + F.lit(w_inq) * F.coalesce("inquiry_rate", F.lit(0.0))))


def features_daily(clean: DataFrame, search_logs: DataFrame, feedback: DataFrame, as_of=None,
                   days: int = WINDOW_DAYS) -> DataFrame:
    """One feature row per cleaned listing row for the business day of ``as_of``."""
    d = business_date(as_of)
    imp = listing_impressions(search_logs, as_of, days)
    acts = listing_action_counts(feedback, as_of, days)
    joined = (clean.select("property_id", "rent", "walk_min", "age_years", "area_m2")
              .join(imp, "property_id", "left").join(acts, "property_id", "left"))
    return (_with_rates(joined).withColumn("event_date", date_lit(d))
            .withColumn("feature_timestamp", ts_lit(midnight_utc(d))).select(*SNAPSHOT_COLUMNS))


def missing_days(snapshots: DataFrame, as_of=None, days: int = BACKFILL_DAYS) -> list[date]:
    """Business days of the ``days`` before ``as_of`` that ``snapshots`` has no row for."""
    today = business_date(as_of)
    wanted = [today - timedelta(days=k) for k in range(days, 0, -1)]
    built = {r[0] for r in snapshots.where(F.col("event_date").between(date_lit(wanted[0]), date_lit(wanted[-1])))
             .select("event_date").distinct().collect()}  # at most ``days`` dates
    return [d for d in wanted if d not in built]


def features_backfill(clean: DataFrame, search_logs: DataFrame, feedback: DataFrame, event_dates: list[date],
                      days: int = WINDOW_DAYS) -> DataFrame:
    """The rows of ``features_daily`` at 00:00 UTC of every day in ``event_dates``, in one job.

    Logs are counted once per listing and log day; only these counts are dealt
    to the windows that hold them, not the log rows.
    """
    if not event_dates:
        return features_daily(clean, search_logs, feedback, None, days).limit(0)
    wanted = F.array(*[date_lit(d) for d in event_dates])
    inside = time_bound("ts", midnight_utc(min(event_dates) - timedelta(days=days)), midnight_utc(max(event_dates)))
    # A window ends with the first instant of its day, so a row at midnight also counts for that day.
    day = F.to_date("ts")
    first = F.when(F.col("ts") == F.date_trunc("day", "ts"), day).otherwise(F.date_add(day, 1))

    def windows(counts: DataFrame, names: list[str]) -> DataFrame:
        ends = F.filter(wanted, lambda d: d.between(F.col("first"), F.date_add("day", days)))
        return (counts.withColumn("event_date", F.explode(ends)).groupBy("property_id", "event_date")
                .agg(*[F.sum(c).alias(c) for c in names]))

    shown = (search_logs.where(inside).select(first.alias("first"), day.alias("day"),
                                              F.explode("result_property_ids").alias("property_id"))
             .where("property_id is not null").groupBy("property_id", "first", "day")
             .agg(F.count(F.lit(1)).alias("impressions")))
    acted = (feedback.where(inside).groupBy("property_id", first.alias("first"), day.alias("day"))
             .agg(*[F.count_if(F.col("action") == a).alias(f"{a}_count") for a in ACTIONS]))
    rows = clean.select("property_id", "rent", "walk_min", "age_years", "area_m2", F.explode(wanted).alias("event_date"))
    joined = (rows.join(windows(shown, ["impressions"]), ["property_id", "event_date"], "left")
              .join(windows(acted, [f"{a}_count" for a in ACTIONS]), ["property_id", "event_date"], "left"))
    return _with_rates(joined).withColumn("feature_timestamp", F.col("event_date").cast("timestamp")).select(
        *SNAPSHOT_COLUMNS)


def latest_features(snapshots: DataFrame) -> DataFrame:
    """Rows at the table-wide newest event_date (not the newest row per listing).

    The maximum is a one-row aggregate, so broadcasting it is size-bounded; on
    a date-partitioned table the semi join prunes to one partition.
    """
    newest = snapshots.agg(F.max("event_date").alias("event_date"))
    return snapshots.join(F.broadcast(newest), "event_date", "left_semi")


def online_feature_slice(snapshots: DataFrame, as_of=None) -> DataFrame:
    """Today's slice for the online store; empty until today's day is built."""
    d = business_date(as_of)
    return snapshots.where(F.col("event_date") == date_lit(d)).select(
        "property_id", "rent", "walk_min", "age_years", "area_m2", "ctr", "fav_rate", "inquiry_rate")


def latest_rates(snapshots: DataFrame) -> DataFrame:
    """Largest non-NULL latest-day rate of each listing (one row per id)."""
    return (latest_features(snapshots).groupBy("property_id")
            .agg(F.max("ctr").alias("ctr"), F.max("fav_rate").alias("fav_rate"),
                 F.max("inquiry_rate").alias("inquiry_rate")))


def popularity_training_set(clean: DataFrame, snapshots: DataFrame, as_of=None,
                            days: int = WINDOW_DAYS) -> DataFrame:
    """Cleaned attributes joined to windowed snapshots with a known ctr."""
    d = business_date(as_of)
    snaps = snapshots.where(
        (F.col("event_date") >= date_lit(d - timedelta(days=days)))
        & (F.col("event_date") <= date_lit(d)) & F.col("ctr").isNotNull()
    ).select("property_id", "event_date", "fav_rate", "inquiry_rate", "ctr")
    attrs = clean.select("property_id", "rent", "walk_min", "age_years", "area_m2")
    return attrs.join(snaps, "property_id", "inner").select(
        "property_id", "event_date", "rent", "walk_min", "age_years", "area_m2", "fav_rate",
        "inquiry_rate", "ctr")


# -- jobs over the stored tables ----------------------------------------------------------

def listing_impressions_job(spark: SparkSession, root: str) -> DataFrame:
    return listing_impressions(read_table(spark, root, "search_logs"))


def listing_action_counts_job(spark: SparkSession, root: str) -> DataFrame:
    return listing_action_counts(read_table(spark, root, "feedback_events"))


def latest_features_job(spark: SparkSession, root: str) -> DataFrame:
    return latest_features(read_table(spark, root, "listing_snapshots"))


def online_feature_slice_job(spark: SparkSession, root: str) -> DataFrame:
    return online_feature_slice(read_table(spark, root, "listing_snapshots"))


def popularity_training_set_job(spark: SparkSession, root: str) -> DataFrame:
    return popularity_training_set(clean_listings(read_table(spark, root, "listings")),
                                   read_table(spark, root, "listing_snapshots"))


def refresh_daily_features(clean: DataFrame, search_logs: DataFrame, feedback: DataFrame, snapshot_path: str,
                           report_path: str, as_of=None) -> DataFrame:
    """Compute the day, replace that day's partition of the snapshot table,
    then run the quality and freshness assertions on the written table and
    write their rows as the day's report.  Returns the written day."""
    from tansaku.operators.monitoring import feature_freshness, quality_violations
    from tansaku.sources.sinks import write_partitions
    spark = clean.sparkSession
    d = business_date(as_of)
    write_partitions(features_daily(clean, search_logs, feedback, as_of), snapshot_path, "event_date",
                     ["property_id"])
    table = spark.read.parquet(snapshot_path).withColumn("event_date", F.col("event_date").cast("date"))
    violations = quality_violations(table).select(F.lit("quality_violations").alias("check"),
                                                  F.to_json(F.struct("*")).alias("row"))
    stale = feature_freshness(table, as_of).select(F.lit("feature_freshness").alias("check"),
                                                   F.to_json(F.struct("*")).alias("row"))
    (violations.unionByName(stale).withColumn("event_date", date_lit(d))
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("event_date")
     .parquet(report_path))
    return table.where(F.col("event_date") == date_lit(d)).select(*SNAPSHOT_COLUMNS)


def features_daily_job(spark: SparkSession, root: str) -> DataFrame:
    from tansaku.sources.storage import table_store
    store = table_store(spark, root, "features")
    return refresh_daily_features(clean_listings(read_table(spark, root, "listings")),
                                  read_table(spark, root, "search_logs"), read_table(spark, root, "feedback_events"),
                                  f"{store}/listing_snapshots", f"{store}/feature_assertions")


def feature_backfill_job(spark: SparkSession, root: str) -> DataFrame:
    """Build the missing days, add each as a partition to the snapshot table of the daily refresh, and return them.

    A day is there if the table under ``root``, which is never written, or that of the daily refresh has it.  So
    a rerun finds no missing day and returns no rows.
    """
    from tansaku.sources.sinks import write_partitions
    from tansaku.sources.storage import path_exists, table_store
    path = f"{table_store(spark, root, 'features')}/listing_snapshots"
    known = read_table(spark, root, "listing_snapshots").select("event_date")
    if path_exists(spark, path):
        known = known.union(spark.read.schema("event_date date").parquet(path))
    days = missing_days(known)
    rows = features_backfill(clean_listings(read_table(spark, root, "listings")), read_table(spark, root, "search_logs"),
                             read_table(spark, root, "feedback_events"), days)
    write_partitions(rows, path, "event_date", ["property_id"])
    return spark.read.schema(rows.schema).parquet(path).where(F.col("event_date").isin(days)).select(*SNAPSHOT_COLUMNS)


# -- reference SQL at the default as_of (2026-12-01 00:00 UTC, business day 2026-12-01) ------

WINDOW_SQL = "ts >= TIMESTAMPTZ '2026-11-03 00:00:00+00' AND ts <= TIMESTAMPTZ '2026-12-01 00:00:00+00'"

LISTING_IMPRESSIONS_SQL = f"""
SELECT property_id, count(*) AS impressions FROM (
  SELECT unnest(result_property_ids) AS property_id FROM search_logs WHERE {WINDOW_SQL})
WHERE property_id IS NOT NULL GROUP BY property_id
"""

LISTING_ACTION_COUNTS_SQL = f"""
SELECT property_id, count_if(action = 'click') AS click_count,
       count_if(action = 'favorite') AS favorite_count, count_if(action = 'inquiry') AS inquiry_count
FROM feedback_events WHERE {WINDOW_SQL} GROUP BY property_id
"""

FEATURES_DAILY_SQL = f"""
WITH c AS ({CLEAN_LISTINGS_SQL}), i AS ({LISTING_IMPRESSIONS_SQL}), a AS ({LISTING_ACTION_COUNTS_SQL}),
j AS (
  SELECT c.property_id, c.rent, c.walk_min, c.age_years, c.area_m2,
    CASE WHEN COALESCE(i.impressions, 0) > 0 AND a.click_count IS NOT NULL
         THEN a.click_count::DOUBLE / i.impressions END AS ctr,
    CASE WHEN COALESCE(i.impressions, 0) > 0 AND a.favorite_count IS NOT NULL
         THEN a.favorite_count::DOUBLE / i.impressions END AS fav_rate,
    CASE WHEN COALESCE(i.impressions, 0) > 0 AND a.inquiry_count IS NOT NULL
         THEN a.inquiry_count::DOUBLE / i.impressions END AS inquiry_rate
  FROM c LEFT JOIN i USING (property_id) LEFT JOIN a USING (property_id))
SELECT DATE '2026-12-01' AS event_date, TIMESTAMPTZ '2026-12-01 00:00:00+00' AS feature_timestamp,
  property_id, rent, walk_min, age_years, area_m2, ctr, fav_rate, inquiry_rate,
  0.4 * COALESCE(ctr, 0) + 0.2 * COALESCE(fav_rate, 0) + 0.2 * COALESCE(inquiry_rate, 0) AS popularity_score
FROM j
"""

LATEST_FEATURES_SQL = """
SELECT * FROM listing_snapshots WHERE event_date = (SELECT max(event_date) FROM listing_snapshots)
"""

ONLINE_FEATURE_SLICE_SQL = """
SELECT property_id, rent, walk_min, age_years, area_m2, ctr, fav_rate, inquiry_rate
FROM listing_snapshots WHERE event_date = DATE '2026-12-01'
"""

POPULARITY_TRAINING_SET_SQL = f"""
SELECT c.property_id, s.event_date, c.rent, c.walk_min, c.age_years, c.area_m2,
       s.fav_rate, s.inquiry_rate, s.ctr
FROM ({CLEAN_LISTINGS_SQL}) c JOIN listing_snapshots s ON c.property_id = s.property_id
WHERE s.event_date BETWEEN DATE '2026-11-03' AND DATE '2026-12-01' AND s.ctr IS NOT NULL
"""
