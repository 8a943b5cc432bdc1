"""Data-quality assertions, training-serving skew, drift and retrain signals.

Statistics are computed as single-pass conditional aggregates over literal
time windows, so each check is one scan with pushed-down bounds and a
one-row (or one-row-per-feature) result.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tansaku.functions.timeutil import (business_date, date_lit, midnight_utc, parse_as_of,
                                        local_date, ts_lit)
from tansaku.sources.tables import LISTING_FEATURES, read_table, time_bound

SKEW_FAIL = 0.5
SKEW_WARN = 0.25
DRIFT_FAIL = 0.5
DRIFT_WARN = 0.3
VOLUME_MIN = 100.0
SIMILARITY_RANGE = (0.3, 0.95)
GATE_NDCG = 0.6
VALIDATION_COLUMNS = ["run_date", "metric", "feature_name", "value", "threshold", "status"]
# Fixed schemas of the appended result tables.
VALIDATION_SCHEMA = T.StructType([
    T.StructField("run_date", T.DateType()), T.StructField("metric", T.StringType()),
    T.StructField("feature_name", T.StringType()), T.StructField("value", T.DoubleType()),
    T.StructField("threshold", T.DoubleType()), T.StructField("status", T.StringType()),
])
ALERT_SCHEMA = T.StructType([
    T.StructField("alert_time", T.TimestampType()), T.StructField("model_resource_name", T.StringType()),
    T.StructField("drift_metric", T.StringType()), T.StructField("feature_name", T.StringType()),
    T.StructField("score", T.DoubleType()), T.StructField("threshold", T.DoubleType()),
    T.StructField("payload", T.StringType()),
])


def _unpivot_stats(one_row: DataFrame, features: list[str], stats: list[str]) -> DataFrame:
    """Turn a one-row frame of ``<stat>_<feature>`` columns into one row per feature."""
    return one_row.select(F.explode(F.array(*[
        F.struct(F.lit(f).alias("feature_name"), *[F.col(f"{s}_{f}").alias(s) for s in stats])
        for f in features])).alias("r")).select("r.*")


def feature_skew(snapshots: DataFrame, log: DataFrame, as_of=None, train_days: int = 90) -> DataFrame:
    """Standardised mean difference of the listing features, training vs serving."""
    end = parse_as_of(as_of)
    d = business_date(end)
    train = snapshots.where((F.col("event_date") >= date_lit(d - timedelta(days=train_days)))
                            & (F.col("event_date") <= date_lit(d)))
    serve = log.where(time_bound("ts", end - timedelta(days=1), end))

    def stats(df: DataFrame, getter) -> DataFrame:
        aggs = []
        for f in LISTING_FEATURES:
            c = getter(f).cast("double")
            aggs += [F.count(c).alias(f"n_{f}"), F.avg(c).alias(f"mean_{f}"),
                     F.stddev_samp(c).alias(f"sd_{f}")]
        return _unpivot_stats(df.agg(*aggs), LISTING_FEATURES, ["n", "mean", "sd"])

    t = stats(train, F.col).where("n > 0").select("feature_name", F.col("mean").alias("train_mean"),
                                                 F.col("sd").alias("train_sd"))
    s = stats(serve, lambda f: F.col("features").getField(f)).where("n > 0").select(
        "feature_name", F.col("mean").alias("serve_mean"))
    value = F.when(F.coalesce(F.col("train_sd"), F.lit(0.0)) != 0,
                   F.abs(F.col("serve_mean") - F.col("train_mean")) / F.col("train_sd"))
    return (t.join(s, "feature_name", "inner")
            .withColumn("value", value)
            .select(date_lit(d).alias("run_date"), F.lit("mean_drift_sigma").alias("metric"), "feature_name",
                    "value", F.lit(SKEW_FAIL).alias("threshold"),
                    F.when(F.col("value").isNull(), "OK").when(F.col("value") >= SKEW_FAIL, "FAIL")
                    .when(F.col("value") >= SKEW_WARN, "WARN").otherwise("OK").alias("status")))


def skew_report(skew: DataFrame) -> DataFrame:
    """Skew rows in report order: status descending as text, then |value|."""
    w = Window.orderBy(F.col("status").desc(), F.abs(F.col("value")).desc_nulls_last(),
                       F.col("feature_name").asc())
    # A report of one row per feature: the single-partition window is bounded
    # by the number of features.
    return skew.withColumn("position", F.row_number().over(w).cast("bigint")).select(
        "position", *VALIDATION_COLUMNS)


def volume_sentinel(search_logs: DataFrame, as_of=None, minimum: float = VOLUME_MIN) -> DataFrame:
    end = parse_as_of(as_of)
    n = search_logs.where(time_bound("ts", end - timedelta(days=1), end)).agg(
        F.count(F.lit(1)).cast("double").alias("value"))
    return n.select(date_lit(business_date(end)).alias("run_date"), F.lit("search_volume").alias("metric"),
                    F.lit(None).cast("string").alias("feature_name"), "value",
                    F.lit(minimum).alias("threshold"),
                    F.when(F.col("value") < minimum, "WARN").otherwise("OK").alias("status"))


def similarity_sentinel(log: DataFrame, as_of=None, bounds=SIMILARITY_RANGE) -> DataFrame:
    end = parse_as_of(as_of)
    lo, hi = bounds
    m = log.where(time_bound("ts", end - timedelta(days=1), end)).agg(F.avg("me5_score").alias("value"))
    return m.select(date_lit(business_date(end)).alias("run_date"), F.lit("me5_score_mean").alias("metric"),
                    F.lit("me5_score").alias("feature_name"), "value", F.lit(hi).alias("threshold"),
                    F.when(F.col("value").isNull(), "OK")
                    .when((F.col("value") < lo) | (F.col("value") > hi), "WARN").otherwise("OK").alias("status"))


def monitoring_validation(snapshots: DataFrame, log: DataFrame, search_logs: DataFrame, as_of=None) -> DataFrame:
    """Skew rows and both sentinels in the validation_results form."""
    return (feature_skew(snapshots, log, as_of)
            .unionByName(volume_sentinel(search_logs, as_of))
            .unionByName(similarity_sentinel(log, as_of)))


def output_drift(log: DataFrame, as_of=None, min_baseline: int = 100, min_recent: int = 30) -> DataFrame:
    """Last day's reranker scores and similarities against the previous two weeks."""
    end = parse_as_of(as_of)
    day = end - timedelta(days=1)
    base_start = end - timedelta(days=15)
    scoped = log.where(time_bound("ts", base_start, end))
    recent = time_bound("ts", day, end)
    baseline = time_bound("ts", base_start, day, until_inclusive=False)
    signals = [("reranker_score", "score", "reranker"), ("me5_score", "me5_score", "encoder")]
    aggs = []
    for name, col, _ in signals:
        for win, cond in (("baseline", baseline), ("recent", recent)):
            v = F.when(cond, F.col(col))
            aggs += [F.count(v).alias(f"{win}_count_{name}"), F.avg(v).alias(f"{win}_mean_{name}"),
                     F.stddev_samp(v).alias(f"{win}_sd_{name}")]
    stats = ["baseline_count", "baseline_mean", "baseline_sd", "recent_count", "recent_mean", "recent_sd"]
    rows = _unpivot_stats(scoped.agg(*aggs), [s[0] for s in signals], stats)
    resource = F.when(F.col("feature_name") == "reranker_score", "reranker").otherwise("encoder")
    has_sd = F.coalesce(F.col("baseline_sd"), F.lit(0.0)) != 0
    score = F.when(has_sd, F.abs(F.col("recent_mean") - F.col("baseline_mean")) / F.col("baseline_sd"))
    return (rows.where((F.col("baseline_count") >= min_baseline) & (F.col("recent_count") >= min_recent))
            .withColumn("score", score)
            .select(ts_lit(end).alias("alert_time"), resource.alias("model_resource_name"),
                    F.lit("mean_drift_sigma").alias("drift_metric"), "feature_name", "score",
                    F.lit(DRIFT_WARN).alias("threshold"),
                    F.when(~has_sd, "NO_BASELINE_VARIANCE").when(F.col("score") >= DRIFT_FAIL, "FAIL")
                    .when(F.col("score") >= DRIFT_WARN, "WARN").otherwise("OK").alias("status"),
                    "baseline_count", "recent_count", "baseline_mean", "recent_mean", "baseline_sd",
                    "recent_sd"))


def drift_alert_rows(drift: DataFrame) -> DataFrame:
    """Drift rows in the alert table form, with the statistics as a JSON payload."""
    payload = F.to_json(F.struct("status", "baseline_count", "recent_count", "baseline_mean",
                                 "recent_mean", "baseline_sd", "recent_sd"),
                        {"ignoreNullFields": "false"})
    return drift.select("alert_time", "model_resource_name", "drift_metric", "feature_name", "score",
                        "threshold", payload.alias("payload"))


def quality_violations(snapshots: DataFrame) -> DataFrame:
    """Snapshot rows breaking an id, range or rate rule, with reasons in order."""
    def when(cond: Column, name: str) -> Column:
        return F.when(F.coalesce(cond, F.lit(False)), F.lit(name))

    def rate(c: str) -> Column:
        return when(F.col(c).isNotNull() & ((F.col(c) < 0) | (F.col(c) > 1)), f"{c}_range")

    reasons = F.array_compact(F.array(
        when(F.col("property_id").isNull(), "property_id_null"),
        when(F.col("rent").isNull(), "rent_null"),
        when(F.col("rent") < 0, "rent_negative"),
        when(F.col("walk_min").isNull(), "walk_min_null"),
        when((F.col("walk_min") < 0) | (F.col("walk_min") > 120), "walk_min_range"),
        when(F.col("age_years").isNull(), "age_years_null"),
        when((F.col("age_years") < 0) | (F.col("age_years") > 150), "age_years_range"),
        rate("ctr"), rate("fav_rate"), rate("inquiry_rate")))
    return (snapshots.select("event_date", "property_id", "rent", "walk_min", "age_years", "ctr",
                             "fav_rate", "inquiry_rate", reasons.alias("reasons"))
            .where(F.size("reasons") > 0))


def feature_freshness(snapshots: DataFrame, as_of=None, max_age_days: int = 2) -> DataFrame:
    """One row when the snapshot table is empty or its newest day is too old."""
    d = business_date(as_of)
    latest = snapshots.agg(F.max("event_date").alias("latest_event_date"))
    return latest.where(F.col("latest_event_date").isNull()
                        | (F.col("latest_event_date") < date_lit(d - timedelta(days=max_age_days)))
                        ).select("latest_event_date", date_lit(d).alias("run_date"), F.lit(True).alias("stale"))


def guarded_corr(a: Column, b: Column) -> Column:
    """Pearson correlation, NULL with fewer than two rows or zero variance."""
    den = F.stddev_samp(a) * F.stddev_samp(b)
    return F.when(den > 0, F.covar_samp(a, b) / den)


def rank_diff_daily(log: DataFrame, as_of=None) -> DataFrame:
    """Agreement of lexical and semantic ranks over the business day of as_of."""
    end = parse_as_of(as_of)
    d = business_date(end)
    day_start = midnight_utc(d) - timedelta(hours=9)
    rows = log.where(time_bound("ts", day_start, end) & (local_date("ts") == date_lit(d))
                     & (F.col("schema_version") >= 2) & F.col("lexical_rank").isNotNull()
                     & F.col("semantic_rank").isNotNull())
    lex, sem = F.col("lexical_rank").cast("double"), F.col("semantic_rank").cast("double")
    return rows.agg(F.count(F.lit(1)).alias("n_rows"), guarded_corr(lex, sem).alias("rank_corr"),
                    F.avg(F.col("rrf_rank").cast("double")).alias("mean_rrf_rank")).select(
        date_lit(d).alias("event_date"), "n_rows", "rank_corr", "mean_rrf_rank")


def retrain_decision(runs: DataFrame, feedback: DataFrame, as_of=None, feedback_limit: int = 10000,
                     ndcg_drop: float = 0.03, max_age_days: int = 7, no_run_days: int = 30) -> DataFrame:
    """Whether the ranker must be retrained, with the reasons in a fixed order."""
    end = parse_as_of(as_of)
    asof = ts_lit(end)
    fin = F.col("finished_at")
    ndcg = F.col("metrics.ndcg_at_10")
    run_stats = runs.agg(
        F.max(fin).alias("last_run_finished_at"),
        F.avg(F.when(time_bound(fin, end - timedelta(days=3), end), ndcg)).alias("ndcg_current"),
        F.avg(F.when(time_bound(fin, end - timedelta(days=10), end - timedelta(days=7)), ndcg))
        .alias("ndcg_week_ago"))
    since = run_stats.select(F.coalesce(F.col("last_run_finished_at"),
                                        ts_lit(end - timedelta(days=no_run_days)))).scalar()
    n_feedback = feedback.where((F.col("ts") >= since) & (F.col("ts") <= asof)).agg(
        F.count(F.lit(1)).alias("feedback_rows"))
    last = F.col("last_run_finished_at")
    drop = F.col("ndcg_week_ago") - F.col("ndcg_current")
    age_s = F.unix_micros(asof) - F.unix_micros(last)
    reasons = F.array_compact(F.array(
        F.when(F.col("feedback_rows") > feedback_limit,
               F.format_string(f"feedback_rows=%d>{feedback_limit}", F.col("feedback_rows"))),
        F.when(F.coalesce(drop >= ndcg_drop, F.lit(False)),
               F.format_string(f"ndcg_drop=%.3f>={ndcg_drop}", drop)),
        F.when(last.isNull(), F.lit("no_prior_run")),
        F.when(F.coalesce(age_s > max_age_days * 86400 * 1_000_000, F.lit(False)),
               F.format_string(f"last_run_age_days=%d>{max_age_days}",
                               F.floor(age_s / (86400 * 1_000_000)).cast("bigint"))),
    ))
    return (run_stats.join(F.broadcast(n_feedback), how="cross")
            .select((F.size(reasons) > 0).alias("should_retrain"), reasons.alias("reasons"),
                    "feedback_rows", "ndcg_current", "ndcg_week_ago", "last_run_finished_at"))


def metric_gate(runs: DataFrame, threshold: float = GATE_NDCG) -> DataFrame:
    n = F.coalesce(F.col("metrics.ndcg_at_10"), F.lit(0.0))
    return runs.select("run_id", n.alias("ndcg_at_10"), F.lit(threshold).alias("threshold"),
                       (n >= threshold).alias("passed"))


def search_volume(search_logs: DataFrame, as_of=None) -> DataFrame:
    end = parse_as_of(as_of)
    return search_logs.where(time_bound("ts", end - timedelta(hours=24), end)).agg(
        F.count(F.lit(1)).alias("n_searches"), F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts"))


def lane_contribution(log: DataFrame) -> DataFrame:
    """Per request: did keyword, vector and reranker all contribute to the pool?"""
    return (log.groupBy("request_id").agg(
        F.count_if(F.col("lexical_rank") < 10000).alias("lexical_hits"),
        F.count_if((F.col("semantic_rank") < 10000) & (F.col("me5_score") > 0)).alias("semantic_hits"),
        F.count_if(F.col("score").isNotNull()).alias("scored_rows"))
        .withColumn("passed", (F.col("lexical_hits") > 0) & (F.col("semantic_hits") > 0)
                    & (F.col("scored_rows") > 0)))


# -- jobs -------------------------------------------------------------------------------

def feature_skew_job(spark: SparkSession, root: str) -> DataFrame:
    return feature_skew(read_table(spark, root, "listing_snapshots"), read_table(spark, root, "ranking_log"))


def skew_report_job(spark: SparkSession, root: str) -> DataFrame:
    return skew_report(feature_skew_job(spark, root))


def volume_sentinel_job(spark: SparkSession, root: str) -> DataFrame:
    return volume_sentinel(read_table(spark, root, "search_logs"))


def similarity_sentinel_job(spark: SparkSession, root: str) -> DataFrame:
    return similarity_sentinel(read_table(spark, root, "ranking_log"))


def run_monitoring_validation(snapshots: DataFrame, log: DataFrame, search_logs: DataFrame, access_log: DataFrame,
                              store: str, as_of=None) -> DataFrame:
    """The daily monitoring job: append validation rows to
    ``store/validation_results``, append output-drift rows to
    ``store/model_monitoring_alerts``, then evaluate the burn-rate alerts into
    ``store/slo_burn_alerts``.  Returns the validation rows."""
    from tansaku.operators.access_log import slo_burn_rate
    from tansaku.sources.sinks import append_conformed
    rows = monitoring_validation(snapshots, log, search_logs, as_of).persist()
    append_conformed(rows, f"{store}/validation_results", VALIDATION_SCHEMA, "run_date")
    append_conformed(drift_alert_rows(output_drift(log, as_of)), f"{store}/model_monitoring_alerts", ALERT_SCHEMA)
    slo_burn_rate(access_log).where("alerting").write.mode("overwrite").parquet(f"{store}/slo_burn_alerts")
    return rows


def monitoring_validation_job(spark: SparkSession, root: str) -> DataFrame:
    from tansaku.sources.storage import table_store
    return run_monitoring_validation(
        read_table(spark, root, "listing_snapshots"), read_table(spark, root, "ranking_log"),
        read_table(spark, root, "search_logs"), read_table(spark, root, "access_log"),
        table_store(spark, root, "monitoring"))


def output_drift_job(spark: SparkSession, root: str) -> DataFrame:
    """Drift rows, also appended with their JSON payload to the alert table."""
    from tansaku.sources.sinks import append_conformed
    from tansaku.sources.storage import table_store
    drift = output_drift(read_table(spark, root, "ranking_log")).persist()
    append_conformed(drift_alert_rows(drift), f"{table_store(spark, root, 'monitoring')}/model_monitoring_alerts",
                     ALERT_SCHEMA)
    return drift


def quality_violations_job(spark: SparkSession, root: str) -> DataFrame:
    return quality_violations(read_table(spark, root, "listing_snapshots"))


def feature_freshness_job(spark: SparkSession, root: str) -> DataFrame:
    return feature_freshness(read_table(spark, root, "listing_snapshots"))


def rank_diff_daily_job(spark: SparkSession, root: str) -> DataFrame:
    """The day's row, written to the daily table in place of any earlier row
    of the same event_date."""
    from tansaku.sources.sinks import write_partitions
    from tansaku.sources.storage import table_store
    row = rank_diff_daily(read_table(spark, root, "ranking_log"))
    path = f"{table_store(spark, root, 'monitoring')}/rank_diff_daily"
    write_partitions(row, path, "event_date")
    d = business_date(None)
    return (spark.read.parquet(path).withColumn("event_date", F.col("event_date").cast("date"))
            .where(F.col("event_date") == date_lit(d)).select(*row.columns))


def retrain_decision_job(spark: SparkSession, root: str) -> DataFrame:
    return retrain_decision(read_table(spark, root, "training_runs"), read_table(spark, root, "feedback_events"))


def metric_gate_job(spark: SparkSession, root: str) -> DataFrame:
    return metric_gate(read_table(spark, root, "training_runs"))


def search_volume_job(spark: SparkSession, root: str) -> DataFrame:
    return search_volume(read_table(spark, root, "search_logs"))


def lane_contribution_job(spark: SparkSession, root: str) -> DataFrame:
    return lane_contribution(read_table(spark, root, "ranking_log"))


# -- reference SQL at the default as_of ---------------------------------------------------

AS_OF_SQL = "TIMESTAMPTZ '2026-12-01 00:00:00+00'"
DAY_WINDOW_SQL = f"ts >= {AS_OF_SQL} - INTERVAL 1 DAY AND ts <= {AS_OF_SQL}"


def _skew_stats_sql(src: str, getter: str) -> str:
    parts = []
    for f in LISTING_FEATURES:
        v = getter.format(f=f)
        parts.append(f"SELECT '{f}' AS feature_name, count(CAST({v} AS DOUBLE)) AS n, "
                     f"avg(CAST({v} AS DOUBLE)) AS mean, stddev_samp(CAST({v} AS DOUBLE)) AS sd FROM {src}")
    return " UNION ALL ".join(parts)


FEATURE_SKEW_SQL = f"""
WITH t AS ({_skew_stats_sql("(SELECT * FROM listing_snapshots WHERE event_date BETWEEN DATE '2026-09-02' AND DATE '2026-12-01')", "{f}")}),
s AS ({_skew_stats_sql(f"(SELECT * FROM ranking_log WHERE {DAY_WINDOW_SQL})", "features.{f}")}),
j AS (SELECT t.feature_name, CASE WHEN COALESCE(t.sd, 0) <> 0 THEN abs(s.mean - t.mean) / t.sd END AS value
      FROM t JOIN s USING (feature_name) WHERE t.n > 0 AND s.n > 0)
SELECT DATE '2026-12-01' AS run_date, 'mean_drift_sigma' AS metric, feature_name, value, 0.5 AS threshold,
  CASE WHEN value IS NULL THEN 'OK' WHEN value >= 0.5 THEN 'FAIL' WHEN value >= 0.25 THEN 'WARN'
       ELSE 'OK' END AS status
FROM j
"""

SKEW_REPORT_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY status DESC, abs(value) DESC NULLS LAST, feature_name) AS BIGINT)
         AS position, * FROM ({FEATURE_SKEW_SQL})
"""

VOLUME_SENTINEL_SQL = f"""
SELECT DATE '2026-12-01' AS run_date, 'search_volume' AS metric, CAST(NULL AS VARCHAR) AS feature_name,
  CAST(count(*) AS DOUBLE) AS value, 100.0 AS threshold,
  CASE WHEN count(*) < 100 THEN 'WARN' ELSE 'OK' END AS status
FROM search_logs WHERE {DAY_WINDOW_SQL}
"""

SIMILARITY_SENTINEL_SQL = f"""
SELECT DATE '2026-12-01' AS run_date, 'me5_score_mean' AS metric, 'me5_score' AS feature_name,
  avg(me5_score) AS value, 0.95 AS threshold,
  CASE WHEN avg(me5_score) IS NULL THEN 'OK' WHEN avg(me5_score) < 0.3 OR avg(me5_score) > 0.95 THEN 'WARN'
       ELSE 'OK' END AS status
FROM ranking_log WHERE {DAY_WINDOW_SQL}
"""

MONITORING_VALIDATION_SQL = (f"SELECT * FROM ({FEATURE_SKEW_SQL}) UNION ALL SELECT * FROM ({VOLUME_SENTINEL_SQL}) "
                             f"UNION ALL SELECT * FROM ({SIMILARITY_SENTINEL_SQL})")


def _drift_part(name: str, col: str, resource: str) -> str:
    base = f"ts >= {AS_OF_SQL} - INTERVAL 15 DAY AND ts < {AS_OF_SQL} - INTERVAL 1 DAY"
    return f"""SELECT '{name}' AS feature_name, '{resource}' AS model_resource_name,
      count({col}) FILTER (WHERE {base}) AS baseline_count, count({col}) FILTER (WHERE {DAY_WINDOW_SQL}) AS recent_count,
      avg({col}) FILTER (WHERE {base}) AS baseline_mean, avg({col}) FILTER (WHERE {DAY_WINDOW_SQL}) AS recent_mean,
      stddev_samp({col}) FILTER (WHERE {base}) AS baseline_sd,
      stddev_samp({col}) FILTER (WHERE {DAY_WINDOW_SQL}) AS recent_sd
    FROM ranking_log"""


OUTPUT_DRIFT_SQL = f"""
WITH s AS ({_drift_part('reranker_score', 'score', 'reranker')} UNION ALL {_drift_part('me5_score', 'me5_score', 'encoder')}),
v AS (SELECT *, CASE WHEN COALESCE(baseline_sd, 0) <> 0 THEN abs(recent_mean - baseline_mean) / baseline_sd END AS score
      FROM s WHERE baseline_count >= 100 AND recent_count >= 30)
SELECT {AS_OF_SQL} AS alert_time, model_resource_name, 'mean_drift_sigma' AS drift_metric, feature_name, score,
  0.3 AS threshold,
  CASE WHEN COALESCE(baseline_sd, 0) = 0 THEN 'NO_BASELINE_VARIANCE' WHEN score >= 0.5 THEN 'FAIL'
       WHEN score >= 0.3 THEN 'WARN' ELSE 'OK' END AS status,
  baseline_count, recent_count, baseline_mean, recent_mean, baseline_sd, recent_sd
FROM v
"""

QUALITY_VIOLATIONS_SQL = """
SELECT * FROM (
  SELECT event_date, property_id, rent, walk_min, age_years, ctr, fav_rate, inquiry_rate,
    list_filter([
      CASE WHEN property_id IS NULL THEN 'property_id_null' END,
      CASE WHEN rent IS NULL THEN 'rent_null' END,
      CASE WHEN rent < 0 THEN 'rent_negative' END,
      CASE WHEN walk_min IS NULL THEN 'walk_min_null' END,
      CASE WHEN walk_min < 0 OR walk_min > 120 THEN 'walk_min_range' END,
      CASE WHEN age_years IS NULL THEN 'age_years_null' END,
      CASE WHEN age_years < 0 OR age_years > 150 THEN 'age_years_range' END,
      CASE WHEN ctr < 0 OR ctr > 1 THEN 'ctr_range' END,
      CASE WHEN fav_rate < 0 OR fav_rate > 1 THEN 'fav_rate_range' END,
      CASE WHEN inquiry_rate < 0 OR inquiry_rate > 1 THEN 'inquiry_rate_range' END], lambda x: x IS NOT NULL)
      AS reasons
  FROM listing_snapshots) WHERE len(reasons) > 0
"""

FEATURE_FRESHNESS_SQL = """
SELECT latest_event_date, DATE '2026-12-01' AS run_date, true AS stale FROM (
  SELECT max(event_date) AS latest_event_date FROM listing_snapshots)
WHERE latest_event_date IS NULL OR latest_event_date < DATE '2026-11-29'
"""

RANK_DIFF_DAILY_SQL = f"""
SELECT DATE '2026-12-01' AS event_date, count(*) AS n_rows,
  CASE WHEN stddev_samp(lexical_rank::DOUBLE) * stddev_samp(semantic_rank::DOUBLE) > 0 THEN
    covar_samp(lexical_rank::DOUBLE, semantic_rank::DOUBLE)
    / (stddev_samp(lexical_rank::DOUBLE) * stddev_samp(semantic_rank::DOUBLE)) END AS rank_corr,
  avg(rrf_rank::DOUBLE) AS mean_rrf_rank
FROM ranking_log
WHERE CAST(timezone('Asia/Tokyo', ts) AS DATE) = DATE '2026-12-01' AND ts <= {AS_OF_SQL}
  AND schema_version >= 2 AND lexical_rank IS NOT NULL AND semantic_rank IS NOT NULL
"""

RETRAIN_DECISION_SQL = f"""
WITH r AS (
  SELECT max(finished_at) AS last,
    avg(metrics.ndcg_at_10) FILTER (WHERE finished_at BETWEEN {AS_OF_SQL} - INTERVAL 3 DAY AND {AS_OF_SQL}) AS cur,
    avg(metrics.ndcg_at_10) FILTER (WHERE finished_at BETWEEN {AS_OF_SQL} - INTERVAL 10 DAY
                                    AND {AS_OF_SQL} - INTERVAL 7 DAY) AS wk
  FROM training_runs),
f AS (SELECT count(*) AS n FROM feedback_events, r
      WHERE ts >= COALESCE(r.last, {AS_OF_SQL} - INTERVAL 30 DAY) AND ts <= {AS_OF_SQL}),
x AS (SELECT list_filter([
    CASE WHEN f.n > 10000 THEN 'feedback_rows=' || f.n || '>10000' END,
    CASE WHEN r.wk - r.cur >= 0.03 THEN 'ndcg_drop=' || printf('%.3f', r.wk - r.cur) || '>=0.03' END,
    CASE WHEN r.last IS NULL THEN 'no_prior_run' END,
    CASE WHEN {AS_OF_SQL} - r.last > INTERVAL 7 DAY THEN
      'last_run_age_days=' || CAST(floor(epoch({AS_OF_SQL}) - epoch(r.last)) // 86400 AS BIGINT) || '>7' END],
    lambda x: x IS NOT NULL) AS reasons, f.n, r.cur, r.wk, r.last FROM r, f)
SELECT len(reasons) > 0 AS should_retrain, reasons, n AS feedback_rows, cur AS ndcg_current,
       wk AS ndcg_week_ago, last AS last_run_finished_at FROM x
"""

METRIC_GATE_SQL = """
SELECT run_id, COALESCE(metrics.ndcg_at_10, 0.0) AS ndcg_at_10, 0.6 AS threshold,
       COALESCE(metrics.ndcg_at_10, 0.0) >= 0.6 AS passed FROM training_runs
"""

SEARCH_VOLUME_SQL = f"""
SELECT count(*) AS n_searches, min(ts) AS first_ts, max(ts) AS last_ts FROM search_logs
WHERE ts >= {AS_OF_SQL} - INTERVAL 24 HOUR AND ts <= {AS_OF_SQL}
"""

LANE_CONTRIBUTION_SQL = """
SELECT request_id, lexical_hits, semantic_hits, scored_rows,
  lexical_hits > 0 AND semantic_hits > 0 AND scored_rows > 0 AS passed
FROM (SELECT request_id, count(*) FILTER (WHERE lexical_rank < 10000) AS lexical_hits,
        count(*) FILTER (WHERE semantic_rank < 10000 AND me5_score > 0) AS semantic_hits,
        count(*) FILTER (WHERE score IS NOT NULL) AS scored_rows
      FROM ranking_log GROUP BY request_id)
"""
