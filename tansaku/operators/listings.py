"""Catalogue cleaning, version selection and structured attribute filters."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tansaku.sources.tables import read_table

CLEAN_COLUMNS = ["property_id", "title", "description", "city", "ward", "rent", "management_fee",
                 "layout", "area_m2", "age_years", "walk_min", "pet_ok", "created_at", "updated_at"]


def clean_listings(listings: DataFrame) -> DataFrame:
    """Drop rows without an id and default missing or negative numbers.

    No deduplication: repeated and edited versions of a listing all stay.
    """
    return listings.where(F.col("property_id").isNotNull()).select(
        "property_id", "title", "description", "city", "ward",
        F.coalesce(F.col("rent"), F.lit(0)).cast("bigint").alias("rent"),
        F.coalesce(F.col("management_fee"), F.lit(0)).cast("bigint").alias("management_fee"),
        "layout",
        F.col("area_m2").cast("double").alias("area_m2"),
        F.greatest(F.coalesce(F.col("age_years"), F.lit(0)), F.lit(0)).cast("bigint").alias("age_years"),
        F.greatest(F.coalesce(F.col("walk_min"), F.lit(0)), F.lit(0)).cast("bigint").alias("walk_min"),
        F.coalesce(F.col("pet_ok"), F.lit(False)).alias("pet_ok"),
        "created_at", "updated_at",
    )


CLEAN_LISTINGS_SQL = """
SELECT property_id, title, description, city, ward,
       CAST(COALESCE(rent, 0) AS BIGINT) AS rent,
       CAST(COALESCE(management_fee, 0) AS BIGINT) AS management_fee,
       layout, CAST(area_m2 AS DOUBLE) AS area_m2,
       CAST(GREATEST(COALESCE(age_years, 0), 0) AS BIGINT) AS age_years,
       CAST(GREATEST(COALESCE(walk_min, 0), 0) AS BIGINT) AS walk_min,
       COALESCE(pet_ok, false) AS pet_ok, created_at, updated_at
FROM listings WHERE property_id IS NOT NULL
"""


def latest_versions(clean: DataFrame) -> DataFrame:
    """One row per property_id: the latest ``updated_at`` (NULL oldest), then
    the larger title, then the larger description."""
    w = Window.partitionBy("property_id").orderBy(
        F.col("updated_at").desc_nulls_last(), F.col("title").desc_nulls_last(),
        F.col("description").desc_nulls_last())
    return clean.withColumn("_v", F.row_number().over(w)).where("_v = 1").drop("_v")


LATEST_VERSIONS_SQL = f"""
SELECT * EXCLUDE (_v) FROM (
  SELECT *, row_number() OVER (PARTITION BY property_id
      ORDER BY updated_at DESC NULLS LAST, title DESC NULLS LAST, description DESC NULLS LAST) AS _v
  FROM ({CLEAN_LISTINGS_SQL})) WHERE _v = 1
"""


def attribute_match(filters: Column, rent: Column, layout: Column, walk_min: Column,
                    pet_ok: Column, age_years: Column) -> Column:
    """AND of the request's non-NULL filters against one listing's attributes.

    A NULL filters struct or NULL field is ignored, as is an empty layout; a
    bound of 0 and ``pet_ok = false`` do filter.  A NULL attribute fails any
    filter that applies to it.  Usable as a join condition.
    """
    def term(bound: Column, predicate: Column) -> Column:
        return bound.isNull() | F.coalesce(predicate, F.lit(False))

    lay = filters.getField("layout")
    return (
        filters.isNull()
        | (term(filters.getField("max_rent"), rent <= filters.getField("max_rent"))
           & (lay.isNull() | (lay == "") | F.coalesce(layout == lay, F.lit(False)))
           & term(filters.getField("max_walk_min"), walk_min <= filters.getField("max_walk_min"))
           & term(filters.getField("pet_ok"), pet_ok == filters.getField("pet_ok"))
           & term(filters.getField("max_age"), age_years <= filters.getField("max_age")))
    )


def attribute_match_sql(f: str, l: str) -> str:
    """The same predicate as DuckDB SQL text, for reference queries."""
    return f"""({f}.filters IS NULL OR (
      ({f}.filters.max_rent IS NULL OR COALESCE({l}.rent <= {f}.filters.max_rent, false))
  AND ({f}.filters.layout IS NULL OR {f}.filters.layout = '' OR COALESCE({l}.layout = {f}.filters.layout, false))
  AND ({f}.filters.max_walk_min IS NULL OR COALESCE({l}.walk_min <= {f}.filters.max_walk_min, false))
  AND ({f}.filters.pet_ok IS NULL OR COALESCE({l}.pet_ok = {f}.filters.pet_ok, false))
  AND ({f}.filters.max_age IS NULL OR COALESCE({l}.age_years <= {f}.filters.max_age, false))))"""


RENT_BINS = 64


def filters_trivial(filters: Column) -> Column:
    """True when no filter applies (NULL struct, NULL fields, empty layout)."""
    lay = filters.getField("layout")
    return (filters.isNull()
            | (filters.getField("max_rent").isNull() & (lay.isNull() | (lay == ""))
               & filters.getField("max_walk_min").isNull() & filters.getField("pet_ok").isNull()
               & filters.getField("max_age").isNull()))


def attribute_filter_matches(clean: DataFrame, valid_requests: DataFrame) -> DataFrame:
    """Distinct (request_id, property_id) pairs whose listing meets the filters.

    Listings are first reduced to their distinct attribute tuples and requests
    to their distinct filter structs, so repeated rows never multiply the work.
    A layout filter is an equality, so those requests meet the listings in a
    hash join on layout; only requests without one need the predicate join,
    whose output is the matching pairs themselves.
    """
    attrs = clean.select("property_id", "rent", "layout", "walk_min", "pet_ok", "age_years").distinct()
    reqs = valid_requests.select("request_id", "filters").distinct()
    lay = F.col("filters.layout")
    has_layout = lay.isNotNull() & (lay != "")
    by_layout = reqs.where(has_layout).withColumn("_layout", lay)
    others = reqs.where(~has_layout | F.col("filters").isNull())
    keyed = by_layout.join(attrs, by_layout["_layout"] == attrs["layout"], "inner").where(
        attribute_match(by_layout["filters"], attrs["rent"], attrs["layout"], attrs["walk_min"],
                        attrs["pet_ok"], attrs["age_years"]))
    # The rest meet the listings on rent bins instead of a nested-loop join:
    # bin edges are approximate rent quantiles (at most RENT_BINS bins), a
    # listing sits in the bin counting the edges below its rent, and a request
    # fans out to the bins up to that of its max_rent (all bins without one).
    # The exact predicate then decides every candidate pair.
    probs = [i / RENT_BINS for i in range(1, RENT_BINS)]
    edges = attrs.agg(F.percentile_approx(F.col("rent").cast("double"), probs, 1000).alias("e")).first()["e"]
    edges = sorted(set(float(e) for e in (edges or []) if e is not None))
    edge_arr = F.array(*[F.lit(e) for e in edges]) if edges else F.array().cast("array<double>")

    def bin_of(x):
        return F.size(F.filter(edge_arr, lambda e: e < x.cast("double")))

    binned = attrs.withColumn("_bin", bin_of(F.col("rent")))
    top = F.when(F.col("filters.max_rent").isNull(), F.lit(len(edges))).otherwise(bin_of(F.col("filters.max_rent")))
    fanned = others.withColumn("_bin", F.explode(F.sequence(F.lit(0), top)))
    rest = fanned.join(binned, "_bin").where(
        attribute_match(F.col("filters"), binned["rent"], binned["layout"], binned["walk_min"], binned["pet_ok"],
                        binned["age_years"]))
    cols = ["request_id", "property_id"]
    return keyed.select(*cols).unionByName(rest.select(*cols)).distinct()


def clean_listings_job(spark: SparkSession, root: str) -> DataFrame:
    return clean_listings(read_table(spark, root, "listings"))


def attribute_filter_matches_job(spark: SparkSession, root: str) -> DataFrame:
    from tansaku.operators.requests import valid_requests
    return attribute_filter_matches(clean_listings(read_table(spark, root, "listings")),
                                    valid_requests(read_table(spark, root, "search_requests")))


def _attribute_filter_matches_sql() -> str:
    from tansaku.operators.requests import REQUEST_VALIDATION_SQL
    return f"""
SELECT DISTINCT q.request_id, c.property_id
FROM (SELECT DISTINCT s.request_id, s.filters FROM search_requests s
      JOIN ({REQUEST_VALIDATION_SQL}) r USING (request_id) WHERE r.valid) q,
     ({CLEAN_LISTINGS_SQL}) c
WHERE {attribute_match_sql('q', 'c')}
"""


ATTRIBUTE_FILTER_MATCHES_SQL = _attribute_filter_matches_sql()
