"""Search-log analytics: queries that find nothing, and the daily search funnel.

Both read the whole logs up to ``as_of`` and aggregate with partial
(map-side) aggregation; distinct counts run as two-level aggregations, so a
busy day or a popular query text never gathers its raw rows in one task.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tansaku.functions.text import plain_query
from tansaku.functions.timeutil import local_date, parse_as_of, ts_lit
from tansaku.operators.embeddings import encode_texts
from tansaku.operators.feedback import ACCEPTED_ACTIONS
from tansaku.sources.storage import run_dir, table_store
from tansaku.sources.tables import FILTERS_TYPE, read_table, time_bound

POPULAR_DAYS = 28
POPULAR_SEARCHES = 2

# Output column of each accepted feedback action.
ACTION_COLUMNS = {"click": "clicks", "favorite": "favorites", "inquiry": "inquiries"}


def zero_result_queries(search_logs: DataFrame, as_of=None) -> DataFrame:
    """Query texts with at least one served search that returned nothing.

    A served search is a distinct request_id; it returned nothing when its
    result list is NULL or empty.  Per query text: searches, zero-result
    searches, their share, and the first and last zero-result times.
    """
    logs = search_logs.where(F.col("ts") <= ts_lit(parse_as_of(as_of)))
    empty = F.coalesce(F.size("result_property_ids"), F.lit(0)) <= 0
    per_request = logs.groupBy("query", "request_id").agg(
        F.max(empty.cast("int")).alias("_empty"),
        F.min(F.when(empty, F.col("ts"))).alias("_first"), F.max(F.when(empty, F.col("ts"))).alias("_last"))
    out = per_request.groupBy("query").agg(
        F.count(F.lit(1)).alias("searches"), F.sum("_empty").cast("bigint").alias("zero_result_searches"),
        F.min("_first").alias("first_seen"), F.max("_last").alias("last_seen"))
    return out.where(F.col("zero_result_searches") > 0).select(
        "query", "searches", "zero_result_searches",
        (F.col("zero_result_searches") / F.col("searches")).alias("zero_result_rate"), "first_seen", "last_seen")


def search_funnel_daily(search_logs: DataFrame, feedback: DataFrame, as_of=None) -> DataFrame:
    """Per business day of the search: searches, searches with results,
    impressions, and the listings clicked, favourited and inquired from those
    results, with click-through per impression.

    Impressions are distinct (request, position, listing) triples; actions
    are distinct (request, listing) pairs with an accepted action whose
    listing was among that request's results.
    """
    end = ts_lit(parse_as_of(as_of))
    logs = search_logs.where(F.col("ts") <= end).withColumn("day", local_date("ts"))
    days = logs.select("request_id", "day").distinct()
    # A request logged on several days counts on its first day.
    first_day = days.groupBy("request_id").agg(F.min("day").alias("day"))
    shown = (logs.select("request_id", F.posexplode("result_property_ids").alias("pos", "property_id"))
             .where(F.col("property_id").isNotNull()).distinct())
    impressions = shown.join(first_day, "request_id").groupBy("day").agg(
        F.count(F.lit(1)).alias("impressions"),
        F.count_distinct("request_id").alias("searches_with_results"))
    acted = (feedback.where(F.col("action").isin(*ACCEPTED_ACTIONS) & (F.col("ts") <= end))
             .select("request_id", "property_id", "action").distinct()
             .join(shown.select("request_id", "property_id").distinct(), ["request_id", "property_id"], "left_semi")
             .join(first_day, "request_id"))
    actions = acted.groupBy("day").agg(*[F.count_if(F.col("action") == a).alias(n) for a, n in ACTION_COLUMNS.items()])
    searches = first_day.groupBy("day").agg(F.count(F.lit(1)).alias("searches"))
    out = (searches.join(impressions, "day", "left").join(actions, "day", "left")
           .select("day", "searches",
                   F.coalesce("searches_with_results", F.lit(0)).cast("bigint").alias("searches_with_results"),
                   F.coalesce("impressions", F.lit(0)).cast("bigint").alias("impressions"),
                   *[F.coalesce(n, F.lit(0)).cast("bigint").alias(n) for n in ACTION_COLUMNS.values()]))
    return out.withColumn("click_through", F.try_divide(F.col("clicks").cast("double"), F.col("impressions")))


def exposure_concentration(search_logs: DataFrame, as_of=None) -> DataFrame:
    """Per business day: impressions, listings shown, the most shown listing
    (ties to the smaller id), its share of the day's impressions, and the
    Herfindahl index (sum of squared shares; 1 means one listing took all).

    Impressions are distinct (request, position, listing) triples.  Every
    figure is a sum, count or minimum over per-listing counts, so a listing
    that takes most of a day's impressions is only one pre-aggregated row.
    """
    logs = search_logs.where(F.col("ts") <= ts_lit(parse_as_of(as_of))).withColumn("day", local_date("ts"))
    # A request logged on several days counts on its first day.
    shown = (logs.select("request_id", "day", F.posexplode("result_property_ids").alias("pos", "property_id"))
             .where(F.col("property_id").isNotNull())
             .groupBy("request_id", "pos", "property_id").agg(F.min("day").alias("day")))
    per_listing = shown.groupBy("day", "property_id").agg(F.count(F.lit(1)).alias("n"))
    daily = per_listing.groupBy("day").agg(
        F.sum("n").alias("impressions"), F.count(F.lit(1)).alias("listings_shown"),
        F.sum(F.col("n").cast("double") * F.col("n")).alias("_sq"),
        F.min(F.struct((-F.col("n")).alias("k"), F.col("property_id").alias("id"))).alias("_top"))
    return daily.select(
        "day", F.col("impressions").cast("bigint").alias("impressions"), "listings_shown",
        F.col("_top.id").alias("top_listing"), (-F.col("_top.k")).cast("bigint").alias("top_listing_impressions"),
        (-F.col("_top.k") / F.col("impressions")).alias("top_share"),
        (F.col("_sq") / (F.col("impressions").cast("double") * F.col("impressions"))).alias("herfindahl"))


def popular_searches(search_logs: DataFrame, as_of=None, days: int = POPULAR_DAYS, min_searches: int = POPULAR_SEARCHES) -> DataFrame:
    """Searches that at least ``min_searches`` requests of the last ``days`` days asked, with their share of all searches.

    Queries are compared without regard to case, character width and white
    space; an empty layout is no filter.
    """
    end = parse_as_of(as_of)
    filters = [F.col(f"filters.{c}").alias(c) if c != "layout" else F.when(F.col("filters.layout") != "", F.col("filters.layout")).alias(c)
               for c in FILTERS_TYPE.names]
    asked = search_logs.where(time_bound("ts", end - timedelta(days=days), end)).select("request_id", "query", *filters, "top_k")
    # Texts are brought to their plain form once each, not once per row.
    asked = asked.groupBy("request_id", "query", *FILTERS_TYPE.names).agg(F.max("top_k").alias("top_k")).withColumn("query", plain_query("query"))
    search = ["query", *FILTERS_TYPE.names]
    counted = asked.groupBy("request_id", *search).agg(F.max("top_k").alias("top_k")).groupBy(*search).agg(
        F.max("top_k").alias("top_k"), F.count(F.lit(1)).alias("searches"))
    total = counted.agg(F.sum("searches").alias("total"))
    return counted.where(F.col("searches") >= min_searches).crossJoin(F.broadcast(total)).select(
        *search, "top_k", "searches", (F.col("searches") / F.col("total")).alias("share"))


def cache_requests(searches: DataFrame, encoder=None) -> DataFrame:
    """The ``searches`` as a request table: an id from their contents, and a query vector."""
    names = FILTERS_TYPE.names
    key = F.sha2(F.to_json(F.struct("query", *names)), 256)
    return encode_texts(searches, "query", "query", encoder, out="query_vector").select(
        key.alias("request_id"), "query", "query_vector", F.struct(*names).alias("filters"), "top_k")


def popular_searches_job(spark: SparkSession, root: str) -> DataFrame:
    """Write the popular searches as the request table of the nightly cache, and return them."""
    path = run_dir(spark, "popular_searches")
    popular_searches(read_table(spark, root, "search_logs")).write.parquet(f"{path}/searches")
    searches = spark.read.parquet(f"{path}/searches")
    cache_requests(searches).write.mode("overwrite").parquet(f"{table_store(spark, root, 'search')}/popular_requests")
    return searches


def zero_result_queries_job(spark: SparkSession, root: str) -> DataFrame:
    return zero_result_queries(read_table(spark, root, "search_logs"))


def exposure_concentration_job(spark: SparkSession, root: str) -> DataFrame:
    return exposure_concentration(read_table(spark, root, "search_logs"))


def search_funnel_daily_job(spark: SparkSession, root: str) -> DataFrame:
    return search_funnel_daily(read_table(spark, root, "search_logs"), read_table(spark, root, "feedback_events"))


AS_OF_SQL = "TIMESTAMPTZ '2026-12-01 00:00:00+00'"

# Reference SQL of zero_result_queries at the default as_of.
ZERO_RESULT_QUERIES_SQL = f"""
WITH r AS (
  SELECT query, request_id,
    max(CASE WHEN coalesce(len(result_property_ids), 0) = 0 THEN 1 ELSE 0 END) AS e,
    min(CASE WHEN coalesce(len(result_property_ids), 0) = 0 THEN ts END) AS f,
    max(CASE WHEN coalesce(len(result_property_ids), 0) = 0 THEN ts END) AS l
  FROM search_logs WHERE ts <= {AS_OF_SQL} GROUP BY query, request_id)
SELECT query, count(*) AS searches, CAST(sum(e) AS BIGINT) AS zero_result_searches,
  sum(e) / count(*) AS zero_result_rate, min(f) AS first_seen, max(l) AS last_seen
FROM r GROUP BY query HAVING sum(e) > 0
"""

# Reference SQL of search_funnel_daily at the default as_of.
SEARCH_FUNNEL_DAILY_SQL = f"""
WITH logs AS (SELECT *, CAST(timezone('Asia/Tokyo', ts) AS DATE) AS day FROM search_logs WHERE ts <= {AS_OF_SQL}),
fd AS (SELECT request_id, min(day) AS day FROM logs GROUP BY request_id),
shown AS (SELECT DISTINCT request_id, pos, property_id FROM (
  SELECT request_id, generate_subscripts(result_property_ids, 1) - 1 AS pos, unnest(result_property_ids) AS property_id
  FROM logs) WHERE property_id IS NOT NULL),
imp AS (SELECT fd.day, count(*) AS impressions, count(DISTINCT s.request_id) AS searches_with_results
        FROM shown s JOIN fd USING (request_id) GROUP BY fd.day),
acted AS (SELECT DISTINCT f.request_id, f.property_id, f.action FROM feedback_events f
          WHERE f.action IN ('click', 'favorite', 'inquiry') AND f.ts <= {AS_OF_SQL}
            AND EXISTS (SELECT 1 FROM shown s WHERE s.request_id = f.request_id AND s.property_id = f.property_id)),
act AS (SELECT fd.day, count(*) FILTER (WHERE action = 'click') AS clicks,
          count(*) FILTER (WHERE action = 'favorite') AS favorites,
          count(*) FILTER (WHERE action = 'inquiry') AS inquiries
        FROM acted JOIN fd USING (request_id) GROUP BY fd.day),
se AS (SELECT day, count(*) AS searches FROM fd GROUP BY day)
SELECT se.day, se.searches, CAST(coalesce(imp.searches_with_results, 0) AS BIGINT) AS searches_with_results,
  CAST(coalesce(imp.impressions, 0) AS BIGINT) AS impressions, CAST(coalesce(act.clicks, 0) AS BIGINT) AS clicks,
  CAST(coalesce(act.favorites, 0) AS BIGINT) AS favorites, CAST(coalesce(act.inquiries, 0) AS BIGINT) AS inquiries,
  CASE WHEN coalesce(imp.impressions, 0) = 0 THEN NULL
       ELSE CAST(coalesce(act.clicks, 0) AS DOUBLE) / imp.impressions END AS click_through
FROM se LEFT JOIN imp USING (day) LEFT JOIN act USING (day)
"""

# Reference SQL of exposure_concentration at the default as_of.
EXPOSURE_CONCENTRATION_SQL = f"""
WITH logs AS (SELECT *, CAST(timezone('Asia/Tokyo', ts) AS DATE) AS day FROM search_logs WHERE ts <= {AS_OF_SQL}),
shown AS (SELECT request_id, pos, property_id, min(day) AS day FROM (
  SELECT request_id, day, generate_subscripts(result_property_ids, 1) - 1 AS pos,
         unnest(result_property_ids) AS property_id FROM logs)
  WHERE property_id IS NOT NULL GROUP BY request_id, pos, property_id),
pl AS (SELECT day, property_id, count(*) AS n FROM shown GROUP BY day, property_id),
ranked AS (SELECT *, row_number() OVER (PARTITION BY day ORDER BY n DESC, property_id) AS r,
             sum(n) OVER (PARTITION BY day) AS total FROM pl)
SELECT day, CAST(total AS BIGINT) AS impressions,
  (SELECT count(*) FROM pl p WHERE p.day = ranked.day) AS listings_shown,
  property_id AS top_listing, CAST(n AS BIGINT) AS top_listing_impressions, n / total AS top_share,
  (SELECT sum(p.n * p.n) FROM pl p WHERE p.day = ranked.day) / (total * total) AS herfindahl
FROM ranked WHERE r = 1
"""
