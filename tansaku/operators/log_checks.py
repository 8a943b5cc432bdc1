"""Checks between logs that should agree.

``log_reconciliation`` finds requests whose search log, candidate log and
feedback contradict each other.  ``serving_feature_audit`` compares the listing
features that were logged at serving time with the snapshot current then.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tansaku.functions.timeutil import local_date
from tansaku.sources.tables import LISTING_FEATURES, read_table


def log_reconciliation(search_logs: DataFrame, ranking_log: DataFrame, feedback: DataFrame) -> DataFrame:
    """Requests with at least one contradiction, with the rows each log has for them.

    All logs are first counted per request and listing, so repeated rows and
    long result lists shrink before they meet.  Rows without a request id
    belong to no request; feedback without a listing id contradicts nothing.
    """
    none = F.lit(0).cast("bigint")
    searches = search_logs.select("request_id", F.lit(None).cast("string").alias("property_id"),
                                  F.lit(1).cast("bigint").alias("searches"), none.alias("results"),
                                  none.alias("pool"), none.alias("actions"))
    results = search_logs.select("request_id", F.explode("result_property_ids").alias("property_id")).where(
        "property_id is not null").select("request_id", "property_id", none.alias("searches"),
                                          F.lit(1).cast("bigint").alias("results"), none.alias("pool"),
                                          none.alias("actions"))
    pool = ranking_log.select("request_id", "property_id", none.alias("searches"), none.alias("results"),
                              F.lit(1).cast("bigint").alias("pool"), none.alias("actions"))
    actions = feedback.select("request_id", "property_id", none.alias("searches"), none.alias("results"),
                              none.alias("pool"), F.lit(1).cast("bigint").alias("actions"))
    pairs = (searches.unionByName(results).unionByName(pool).unionByName(actions)
             .where("request_id is not null").groupBy("request_id", "property_id")
             .agg(*[F.sum(c).alias(c) for c in ("searches", "results", "pool", "actions")]))
    requests = pairs.groupBy("request_id").agg(
        F.sum("searches").alias("search_rows"), F.sum("pool").alias("pool_rows"),
        F.sum("actions").alias("feedback_rows"), F.bool_or(F.col("results") > 0).alias("has_results"),
        F.bool_or((F.col("results") > 0) & (F.col("pool") == 0)).alias("outside_pool"),
        F.bool_or((F.col("actions") > 0) & (F.col("results") == 0) & F.col("property_id").isNotNull())
        .alias("outside_results"))
    searched, pooled = F.col("search_rows") > 0, F.col("pool_rows") > 0
    problems = F.array_compact(F.array(
        F.when(~searched, "search_missing"),
        F.when(F.col("has_results") & ~pooled, "pool_missing"),
        F.when(pooled & F.col("outside_pool"), "result_outside_pool"),
        F.when(searched & F.col("outside_results"), "feedback_outside_results")))
    return requests.select("request_id", "search_rows", "pool_rows", "feedback_rows",
                           problems.alias("problems")).where(F.size("problems") > 0)


LOG_RECONCILIATION_SQL = """
WITH s AS (SELECT request_id, count(*) AS n FROM search_logs GROUP BY request_id),
r AS (SELECT DISTINCT request_id, property_id FROM (
        SELECT request_id, unnest(result_property_ids) AS property_id FROM search_logs) WHERE property_id IS NOT NULL),
p AS (SELECT request_id, count(*) AS n FROM ranking_log GROUP BY request_id),
f AS (SELECT request_id, count(*) AS n FROM feedback_events GROUP BY request_id),
ids AS (SELECT request_id FROM s UNION SELECT request_id FROM p UNION SELECT request_id FROM f),
counted AS (
  SELECT request_id, COALESCE(s.n, 0) AS search_rows, COALESCE(p.n, 0) AS pool_rows,
         COALESCE(f.n, 0) AS feedback_rows
  FROM ids LEFT JOIN s USING (request_id) LEFT JOIN p USING (request_id) LEFT JOIN f USING (request_id)
  WHERE request_id IS NOT NULL),
outside_pool AS (SELECT DISTINCT request_id FROM r ANTI JOIN ranking_log USING (request_id, property_id)),
outside_results AS (SELECT DISTINCT request_id FROM feedback_events ANTI JOIN r USING (request_id, property_id)
                    WHERE property_id IS NOT NULL)
SELECT * FROM (
  SELECT request_id, search_rows, pool_rows, feedback_rows, list_filter([
    CASE WHEN search_rows = 0 THEN 'search_missing' END,
    CASE WHEN pool_rows = 0 AND request_id IN (SELECT request_id FROM r) THEN 'pool_missing' END,
    CASE WHEN pool_rows > 0 AND request_id IN (SELECT request_id FROM outside_pool) THEN 'result_outside_pool' END,
    CASE WHEN search_rows > 0 AND request_id IN (SELECT request_id FROM outside_results)
         THEN 'feedback_outside_results' END], lambda x: x IS NOT NULL) AS problems
  FROM counted) WHERE len(problems) > 0
"""


def serving_feature_audit(ranking_log: DataFrame, snapshots: DataFrame) -> DataFrame:
    """How often logged listing features equal the snapshot that was current, per day and feature.

    The current snapshot is the newest built day up to the business day of the
    search.  Log rows are counted per listing and set of values before the
    join: a listing that is in every pool costs a few rows a day there.
    """
    logged = ranking_log.where(F.col("features").isNotNull()).select(
        local_date("ts").alias("day"), "property_id",
        *[F.col("features").getField(c).cast("double").alias(c) for c in LISTING_FEATURES]).groupBy(
        "day", "property_id", *LISTING_FEATURES).agg(F.count(F.lit(1)).alias("n"))
    # One row per calendar day, so an unpartitioned window is small.
    built = snapshots.select(F.col("event_date").alias("day"), F.col("event_date").alias("built"))
    days = (ranking_log.select(local_date("ts").alias("day"), F.lit(None).cast("date").alias("built"))
            .union(built).where("day is not null").groupBy("day").agg(F.max("built").alias("built"))
            .select("day", F.last("built", ignorenulls=True).over(
                Window.orderBy("day").rowsBetween(Window.unboundedPreceding, 0)).alias("snapshot_date"))
            .where("snapshot_date is not null"))
    stored = snapshots.groupBy(F.col("event_date").alias("snapshot_date"), "property_id").agg(
        *[F.max(F.col(c).cast("double")).alias(f"stored_{c}") for c in LISTING_FEATURES])
    pairs = logged.join(days, "day").join(stored, ["snapshot_date", "property_id"], "left").select(
        "snapshot_date", "n", F.explode(F.array(*[
            F.struct(F.lit(c).alias("feature_name"), F.col(c).alias("a"), F.col(f"stored_{c}").alias("b"))
            for c in LISTING_FEATURES])).alias("f")).select("snapshot_date", "n", "f.*")

    def rows(condition):
        return F.sum(F.when(condition, F.col("n")).otherwise(0))

    a, b = F.col("a"), F.col("b")
    return pairs.groupBy("snapshot_date", "feature_name").agg(
        F.sum("n").alias("compared"), rows(a.eqNullSafe(b)).alias("equal"),
        rows(a.isNull() & b.isNotNull()).alias("missing_in_log"),
        rows(a.isNotNull() & b.isNull()).alias("missing_in_snapshot"), rows(a != b).alias("different"))


SERVING_FEATURE_AUDIT_SQL = f"""
WITH l AS (
  SELECT property_id, features, CAST(CAST(ts AS TIMESTAMPTZ) AT TIME ZONE 'Asia/Tokyo' AS DATE) AS day
  FROM ranking_log WHERE features IS NOT NULL),
d AS (SELECT DISTINCT event_date FROM listing_snapshots),
s AS (SELECT event_date, property_id, {", ".join(f"max(CAST({c} AS DOUBLE)) AS {c}" for c in LISTING_FEATURES)}
      FROM listing_snapshots GROUP BY event_date, property_id),
v AS ({" UNION ALL ".join(
    f"SELECT d.event_date, '{c}' AS feature_name, CAST(l.features.{c} AS DOUBLE) AS a, s.{c} AS b "
    f"FROM l ASOF JOIN d ON l.day >= d.event_date "
    f"LEFT JOIN s ON s.event_date = d.event_date AND s.property_id = l.property_id" for c in LISTING_FEATURES)})
SELECT event_date AS snapshot_date, feature_name, count(*) AS compared,
  count_if(a IS NOT DISTINCT FROM b) AS equal, count_if(a IS NULL AND b IS NOT NULL) AS missing_in_log,
  count_if(a IS NOT NULL AND b IS NULL) AS missing_in_snapshot, count_if(a <> b) AS different
FROM v GROUP BY event_date, feature_name
"""


def log_reconciliation_job(spark: SparkSession, root: str) -> DataFrame:
    return log_reconciliation(read_table(spark, root, "search_logs"), read_table(spark, root, "ranking_log"),
                              read_table(spark, root, "feedback_events"))


def serving_feature_audit_job(spark: SparkSession, root: str) -> DataFrame:
    return serving_feature_audit(read_table(spark, root, "ranking_log"),
                                 read_table(spark, root, "listing_snapshots"))
