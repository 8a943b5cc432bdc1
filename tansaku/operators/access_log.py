"""Service access-log analytics: request counts, latency histogram, alerts, SLOs.

Raw log lines are first reduced to per-minute (or per-5-minute) aggregates,
which grow with the covered time span rather than with traffic; the streak
and burn-rate logic then runs on those small series.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tansaku.functions.timeutil import parse_as_of
from tansaku.sources.tables import read_table, time_bound

SERVICE = "search-api"
PROBE_HANDLERS = ["/metrics", "/livez", "/healthz", "/readyz"]
HISTOGRAM_BUCKETS = 24
ALERT_MINUTES = 10
LATENCY_LIMIT_MS = 500.0
AVAILABILITY_GOAL = 0.99
LATENCY_GOAL = 0.95
# Burn-rate alert thresholds per window span.
BURN_SPANS = {"1h": (timedelta(hours=1), 14.4), "1d": (timedelta(days=1), 1.0)}
STEP = timedelta(minutes=5)


def handler(path: Column | str = "path") -> Column:
    """The path up to, not including, the first '?'."""
    return F.substring_index(F.col(path) if isinstance(path, str) else path, "?", 1)


def without_probes(log: DataFrame) -> DataFrame:
    return log.where(~handler().isin(*PROBE_HANDLERS))


def request_counts(log: DataFrame) -> DataFrame:
    return (without_probes(log)
            .groupBy("service", "method", handler().alias("handler"),
                     F.concat(F.substring(F.col("status").cast("string"), 1, 1), F.lit("xx")).alias("status_class"))
            .agg(F.count(F.lit(1)).alias("requests"), F.sum("latency_ms").alias("duration_ms_sum")))


def latency_histogram(log: DataFrame, buckets: int = HISTOGRAM_BUCKETS) -> DataFrame:
    """Exponential buckets of scale 1 ms and growth 2, by exact comparisons."""
    ms = F.col("latency_ms")
    bucket = sum((F.when(ms >= float(2 ** j), 1).otherwise(0) for j in range(buckets + 1)), F.lit(0))
    counts = (log.where(F.col("service") == SERVICE).groupBy(bucket.cast("bigint").alias("bucket"))
              .agg(F.count(F.lit(1)).alias("requests")))
    b = F.col("bucket")
    return counts.select(
        "bucket",
        F.when(b > 0, F.pow(F.lit(2.0), b - 1)).alias("lower_ms"),
        F.when(b <= buckets, F.pow(F.lit(2.0), b)).alias("upper_ms"),
        "requests")


def _streaks(per_minute: DataFrame, bad: Column, min_len: int) -> DataFrame:
    """Minutes that are the ``min_len``-th or later of a run of consecutive bad minutes.

    ``per_minute`` holds one row per minute with rows; a minute without rows
    breaks a run.  Runs are islands of consecutive minute numbers among the
    bad minutes.  The series has one row per minute of the covered span, so
    the ordered window is bounded by time, not by traffic.
    """
    m = per_minute.where(bad).withColumn("_idx", (F.unix_seconds("minute") / 60).cast("bigint"))
    m = m.withColumn("_island", F.col("_idx") - F.row_number().over(Window.orderBy("_idx")))
    m = m.withColumn("streak_minutes", F.row_number().over(
        Window.partitionBy("_island").orderBy("_idx")).cast("bigint"))
    return m.where(F.col("streak_minutes") >= min_len).drop("_idx", "_island")


def error_alerts(log: DataFrame, minutes: int = ALERT_MINUTES) -> DataFrame:
    per_minute = (log.where(F.col("service") == SERVICE)
                  .groupBy(F.date_trunc("minute", "ts").alias("minute"))
                  .agg(F.count(F.lit(1)).alias("requests"), F.count_if(F.col("status") >= 500).alias("errors")))
    return _streaks(per_minute, F.col("errors") >= 1, minutes).select(
        F.col("minute").alias("alert_minute"), "streak_minutes", "requests", "errors",
        (F.col("errors") / F.col("requests")).alias("error_rate"))


def latency_alerts(log: DataFrame, minutes: int = ALERT_MINUTES, limit_ms: float = LATENCY_LIMIT_MS) -> DataFrame:
    per_series = (log.where(F.col("service") == SERVICE)
                  .groupBy(F.date_trunc("minute", "ts").alias("minute"), handler().alias("handler"))
                  .agg(F.percentile("latency_ms", 0.95).alias("p95")))
    per_minute = per_series.groupBy("minute").agg(F.avg("p95").alias("p95_mean"))
    return _streaks(per_minute, F.col("p95_mean") > limit_ms, minutes).select(
        F.col("minute").alias("alert_minute"), "streak_minutes", "p95_mean")


def _good(objective: str) -> Column:
    if objective == "availability":
        return (F.col("status") >= 200) & (F.col("status") <= 299)
    return F.col("latency_ms") < LATENCY_LIMIT_MS


def slo_compliance(log: DataFrame, as_of=None, days: int = 28) -> DataFrame:
    end = parse_as_of(as_of)
    rows = without_probes(log.where((F.col("service") == SERVICE)
                                    & time_bound("ts", end - timedelta(days=days), end)))
    agg = rows.agg(F.count(F.lit(1)).alias("requests"),
                   F.avg(F.when(_good("availability"), 1.0).otherwise(0.0)).alias("availability"),
                   F.avg(F.when(_good("latency"), 1.0).otherwise(0.0)).alias("latency_share"))
    return agg.select(
        "requests", "availability", F.lit(AVAILABILITY_GOAL).alias("availability_goal"),
        F.coalesce(F.col("availability") >= AVAILABILITY_GOAL, F.lit(False)).alias("availability_met"),
        "latency_share", F.lit(LATENCY_GOAL).alias("latency_goal"),
        F.coalesce(F.col("latency_share") >= LATENCY_GOAL, F.lit(False)).alias("latency_met"))


def slo_burn_rate(log: DataFrame) -> DataFrame:
    """Burn rates at every 5-minute step whose trailing window holds rows.

    Rows are counted into 5-minute buckets (ts in (b - 5 min, b]).  Each
    bucket then contributes to the steps t whose window (t - span, t] covers
    it, which is a bounded fan-out of span / 5 minutes steps per bucket,
    summed by a distributed aggregation on (span, t).
    """
    step_s = int(STEP.total_seconds())
    rows = without_probes(log.where(F.col("service") == SERVICE))
    secs = F.unix_micros("ts")
    bucket_end = (F.ceil(secs / F.lit(step_s * 1_000_000)) * step_s).cast("bigint")
    buckets = rows.groupBy(bucket_end.alias("b")).agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(~_good("availability")).alias("bad_availability"),
        F.count_if(~_good("latency")).alias("bad_latency"))
    spans = [F.struct(F.lit(name).alias("span"), F.lit(int(delta.total_seconds()) // step_s).alias("steps"),
                      F.lit(limit).alias("limit"))
             for name, (delta, limit) in BURN_SPANS.items()]
    fanned = (buckets.select("*", F.explode(F.array(*spans)).alias("s"))
              .select("*", F.explode(F.sequence(F.lit(0), F.col("s.steps") - 1)).alias("j"))
              .withColumn("t", F.col("b") + F.col("j") * step_s))
    per_step = fanned.groupBy("t", F.col("s.span").alias("span"), F.col("s.limit").alias("limit")).agg(
        F.sum("n").alias("requests"), F.sum("bad_availability").alias("bad_availability"),
        F.sum("bad_latency").alias("bad_latency"))
    objectives = F.array(
        F.struct(F.lit("availability").alias("objective"), F.col("bad_availability").alias("bad"),
                 F.lit(AVAILABILITY_GOAL).alias("goal")),
        F.struct(F.lit("latency").alias("objective"), F.col("bad_latency").alias("bad"),
                 F.lit(LATENCY_GOAL).alias("goal")))
    out = per_step.select("*", F.explode(objectives).alias("o"))
    burn = (F.col("o.bad") / F.col("requests")) / (1.0 - F.col("o.goal"))
    return out.select(F.timestamp_seconds("t").alias("step_end"), F.col("o.objective").alias("objective"),
                      "span", "requests", burn.alias("burn_rate"), (burn > F.col("limit")).alias("alerting"))


def request_counts_job(spark: SparkSession, root: str) -> DataFrame:
    return request_counts(read_table(spark, root, "access_log"))


def latency_histogram_job(spark: SparkSession, root: str) -> DataFrame:
    return latency_histogram(read_table(spark, root, "access_log"))


def error_alerts_job(spark: SparkSession, root: str) -> DataFrame:
    return error_alerts(read_table(spark, root, "access_log"))


def latency_alerts_job(spark: SparkSession, root: str) -> DataFrame:
    return latency_alerts(read_table(spark, root, "access_log"))


def slo_compliance_job(spark: SparkSession, root: str) -> DataFrame:
    return slo_compliance(read_table(spark, root, "access_log"))


def slo_burn_rate_job(spark: SparkSession, root: str) -> DataFrame:
    return slo_burn_rate(read_table(spark, root, "access_log"))


_HANDLER_SQL = "split_part(path, '?', 1)"
_NO_PROBES_SQL = f"{_HANDLER_SQL} NOT IN ('/metrics', '/livez', '/healthz', '/readyz')"

REQUEST_COUNTS_SQL = f"""
SELECT service, method, {_HANDLER_SQL} AS handler, substr(CAST(status AS VARCHAR), 1, 1) || 'xx' AS status_class,
  count(*) AS requests, sum(latency_ms) AS duration_ms_sum
FROM access_log WHERE {_NO_PROBES_SQL} GROUP BY ALL
"""

LATENCY_HISTOGRAM_SQL = """
WITH b AS (SELECT CASE WHEN latency_ms < 1 THEN 0 WHEN latency_ms >= 16777216 THEN 25
                       ELSE CAST(floor(log2(latency_ms)) AS BIGINT) + 1 END AS bucket
           FROM access_log WHERE service = 'search-api')
SELECT CAST(bucket AS BIGINT) AS bucket, CASE WHEN bucket > 0 THEN pow(2, bucket - 1) END AS lower_ms,
  CASE WHEN bucket <= 24 THEN pow(2, bucket) END AS upper_ms, count(*) AS requests
FROM b GROUP BY bucket
"""

_STREAK_SQL = """
i AS (SELECT *, idx - row_number() OVER (ORDER BY idx) AS island FROM bad),
s AS (SELECT *, CAST(row_number() OVER (PARTITION BY island ORDER BY idx) AS BIGINT) AS streak_minutes FROM i)
"""

ERROR_ALERTS_SQL = f"""
WITH m AS (SELECT date_trunc('minute', ts) AS minute, count(*) AS requests,
             count(*) FILTER (WHERE status >= 500) AS errors
           FROM access_log WHERE service = 'search-api' GROUP BY 1),
bad AS (SELECT *, CAST(epoch(minute) // 60 AS BIGINT) AS idx FROM m WHERE errors >= 1),
{_STREAK_SQL}
SELECT minute AS alert_minute, streak_minutes, requests, errors, errors / requests AS error_rate
FROM s WHERE streak_minutes >= 10
"""

LATENCY_ALERTS_SQL = f"""
WITH p AS (SELECT date_trunc('minute', ts) AS minute, {_HANDLER_SQL} AS handler,
             quantile_cont(latency_ms, 0.95) AS p95
           FROM access_log WHERE service = 'search-api' GROUP BY 1, 2),
m AS (SELECT minute, avg(p95) AS p95_mean FROM p GROUP BY minute),
bad AS (SELECT *, CAST(epoch(minute) // 60 AS BIGINT) AS idx FROM m WHERE p95_mean > 500),
{_STREAK_SQL}
SELECT minute AS alert_minute, streak_minutes, p95_mean FROM s WHERE streak_minutes >= 10
"""

SLO_COMPLIANCE_SQL = f"""
SELECT count(*) AS requests,
  avg(CASE WHEN status BETWEEN 200 AND 299 THEN 1.0 ELSE 0.0 END) AS availability, 0.99 AS availability_goal,
  COALESCE(avg(CASE WHEN status BETWEEN 200 AND 299 THEN 1.0 ELSE 0.0 END) >= 0.99, false) AS availability_met,
  avg(CASE WHEN latency_ms < 500 THEN 1.0 ELSE 0.0 END) AS latency_share, 0.95 AS latency_goal,
  COALESCE(avg(CASE WHEN latency_ms < 500 THEN 1.0 ELSE 0.0 END) >= 0.95, false) AS latency_met
FROM access_log WHERE service = 'search-api' AND {_NO_PROBES_SQL}
  AND ts >= TIMESTAMPTZ '2026-11-03 00:00:00+00' AND ts <= TIMESTAMPTZ '2026-12-01 00:00:00+00'
"""

SLO_BURN_RATE_SQL = f"""
WITH r AS (SELECT CAST(ceil(epoch_us(ts) / 300000000.0) AS BIGINT) * 300 AS b,
             NOT (status BETWEEN 200 AND 299) AS bad_a, latency_ms >= 500 AS bad_l
           FROM access_log WHERE service = 'search-api' AND {_NO_PROBES_SQL}),
steps AS (SELECT DISTINCT b + j * 300 AS t, span, n_steps, lim FROM (SELECT DISTINCT b FROM r),
            (VALUES ('1h', 12, 14.4), ('1d', 288, 1.0)) sp(span, n_steps, lim), range(0, 288) g(j)
          WHERE j < n_steps),
w AS (SELECT s.t, s.span, s.lim, count(*) AS requests, count(*) FILTER (WHERE r.bad_a) AS bad_a,
        count(*) FILTER (WHERE r.bad_l) AS bad_l
      FROM steps s JOIN r ON r.b > s.t - s.n_steps * 300 AND r.b <= s.t GROUP BY 1, 2, 3)
SELECT to_timestamp(t) AS step_end, 'availability' AS objective, span, requests,
  (bad_a / requests) / (1 - 0.99) AS burn_rate, (bad_a / requests) / (1 - 0.99) > lim AS alerting FROM w
UNION ALL
SELECT to_timestamp(t), 'latency', span, requests, (bad_l / requests) / (1 - 0.95),
  (bad_l / requests) / (1 - 0.95) > lim FROM w
"""
