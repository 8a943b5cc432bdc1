"""Judged-query files: parse them into evaluation cases and score hybrid search.

Each file body is parsed once as a VARIANT.  Whether a file is rejected is
decided inside its own row with higher-order functions over the ``cases``
array, so loading needs no shuffle; only accepted files are exploded into one
row per kept case.  The accuracy report runs every case through hybrid
search as one table of requests.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tansaku.functions.text import ustrip
from tansaku.operators.embeddings import encode_texts
from tansaku.operators.lexical import standing_keyword_index
from tansaku.operators.messages import as_text, field, kind, payload
from tansaku.operators.metrics import binary_list_metrics
from tansaku.sources.tables import FILTERS_TYPE, read_table

DEFAULT_TAG = "staging"
DEFAULT_TOP_K = 20
ACCURACY_K = 10
MIN_HIT_RATE = 0.0001
CASE_COLUMNS = ["file_name", "case_index", "name", "query", "filters", "top_k", "relevant_property_ids"]


def _present(v: Column) -> Column:
    """Present and not JSON null."""
    return v.isNotNull() & ~F.is_variant_null(v)


def _either(c: Column, first: str, second: str) -> Column:
    a = field(c, first)
    return F.when(_present(a), a).otherwise(field(c, second))


def _is_object(v: Column) -> Column:
    return F.coalesce(kind(v).startswith("OBJECT"), F.lit(False))


def _is_array(v: Column) -> Column:
    return F.coalesce(kind(v).startswith("ARRAY"), F.lit(False))


def _kept(c: Column, tag: str) -> Column:
    targets = field(c, "targets")
    listed = F.try_variant_get(targets, "$", "array<string>")
    skip = _is_array(targets) & ~F.coalesce(F.array_contains(listed, F.lit(tag)), F.lit(False))
    return ~skip


def _query(c: Column) -> Column:
    return ustrip(as_text(_either(c, "query", "q")))


def _relevant(c: Column) -> Column:
    return _either(c, "relevant_property_ids", "relevant_ids")


def _filters(c: Column) -> Column:
    f = field(c, "filters")

    def get(v: Column, path: str, typ: str) -> Column:
        return F.try_variant_get(v, path, typ)

    given = F.struct(get(f, "$.max_rent", "bigint").alias("max_rent"), get(f, "$.layout", "string").alias("layout"),
                     get(f, "$.max_walk_min", "bigint").alias("max_walk_min"),
                     get(f, "$.pet_ok", "boolean").alias("pet_ok"), get(f, "$.max_age", "bigint").alias("max_age"))
    built = F.struct(get(c, "$.price_lte", "bigint").alias("max_rent"), get(c, "$.layout", "string").alias("layout"),
                     F.lit(None).cast("bigint").alias("max_walk_min"), get(c, "$.pet", "boolean").alias("pet_ok"),
                     F.lit(None).cast("bigint").alias("max_age"))
    return F.when(_present(f), given).otherwise(built).cast(FILTERS_TYPE)


def _case_problem(c: Column, tag: str) -> Column:
    """Why a case rejects its file, or NULL."""
    rel = _relevant(c)
    filters = field(c, "filters")
    query = _query(c)
    return (F.when(~_is_object(c), F.lit("case_not_object"))
            .when(~_kept(c, tag), F.lit(None))
            .when(query.isNull() | (F.length(query) == 0), F.lit("empty_query"))
            .when(~_is_array(rel) | (F.coalesce(F.array_size(F.try_variant_get(rel, "$", "array<variant>")),
                                                F.lit(0)) == 0), F.lit("empty_relevant_ids"))
            .when(_present(filters) & ~_is_object(filters), F.lit("filters_not_object")))


def load_eval_cases(files: DataFrame, tag: str = DEFAULT_TAG) -> tuple[DataFrame, DataFrame]:
    """(cases, rejected files with a reason)."""
    body = payload("body")
    cases_v = field(body, "cases")
    arr = F.try_variant_get(cases_v, "$", "array<variant>")
    problems = F.filter(F.transform(arr, lambda c: _case_problem(c, tag)), lambda p: p.isNotNull())
    kept = F.size(F.filter(arr, lambda c: _is_object(c) & _kept(c, tag)))
    reason = (F.when(body.isNull(), F.lit("invalid_json"))
              .when(~_is_array(cases_v), F.lit("cases_not_array"))
              .when(F.array_size(arr) == 0, F.lit("empty_cases"))
              .when(F.size(problems) > 0, problems[0])
              .when(kept == 0, F.lit("no_kept_case")))
    checked = files.select("file_name", arr.alias("_cases"), reason.alias("reason"))
    rejected = checked.where(F.col("reason").isNotNull()).select("file_name", "reason")
    exploded = checked.where(F.col("reason").isNull()).select(
        "file_name", F.posexplode("_cases").alias("_i", "_c"))
    c = F.col("_c")
    name = as_text(field(c, "name"))
    rel = F.try_variant_get(_relevant(c), "$", "array<variant>")
    cases = exploded.where(_kept(c, tag)).select(
        "file_name", (F.col("_i") + 1).cast("bigint").alias("case_index"),
        F.when(name.isNotNull() & (F.length(name) > 0), name)
        .otherwise(F.concat(F.lit("case-"), (F.col("_i") + 1).cast("string"))).alias("name"),
        _query(c).alias("query"), _filters(c).alias("filters"),
        F.coalesce(F.try_variant_get(c, "$.top_k", "bigint"), F.try_variant_get(c, "$.limit", "bigint"),
                   F.lit(DEFAULT_TOP_K)).cast("bigint").alias("top_k"),
        F.transform(rel, lambda e: as_text(e)).alias("relevant_property_ids"))
    return cases, rejected


def case_requests(cases: DataFrame, encoder=None) -> DataFrame:
    """Cases as search requests; the query vector comes from the encoder."""
    reqs = cases.select(F.concat_ws("#", "file_name", F.col("case_index").cast("string")).alias("request_id"),
                        "query", "filters", "top_k")
    return encode_texts(reqs, "query", "query", encoder, out="query_vector").select(
        "request_id", "query", "query_vector", "filters", "top_k")


def accuracy_report(cases: DataFrame, search_log: DataFrame, k: int = ACCURACY_K) -> tuple[DataFrame, DataFrame]:
    """(one row per case, one summary row) from the cases and the search log
    of their requests (result ids in final order)."""
    keyed = cases.withColumn("request_id", F.concat_ws("#", "file_name", F.col("case_index").cast("string")))
    rel = keyed.select("request_id", F.explode("relevant_property_ids").alias("property_id")).where(
        F.col("property_id").isNotNull()).distinct()
    n_rel = rel.groupBy("request_id").agg(F.count(F.lit(1)).alias("relevant"))
    results = keyed.select("request_id").join(
        search_log.select("request_id", "result_property_ids"), "request_id", "left")
    positions = (results.select("request_id", F.posexplode_outer("result_property_ids").alias("p0", "property_id"))
                 .join(rel.withColumn("_r", F.lit(1)), ["request_id", "property_id"], "left")
                 .select(F.col("request_id").alias("_key"), (F.col("p0") + 1).alias("pos"),
                         F.coalesce(F.col("_r"), F.lit(0)).alias("rel")))
    m = binary_list_metrics(positions, k).withColumnRenamed("_key", "request_id")
    per_case = (keyed.join(m, "request_id", "left").join(n_rel, "request_id", "left")
                .select("file_name", "case_index", "name",
                        F.coalesce("returned", F.lit(0)).cast("bigint").alias("returned"),
                        F.coalesce("relevant", F.lit(0)).cast("bigint").alias("relevant"),
                        F.coalesce("matched", F.lit(0)).cast("bigint").alias("matched"),
                        *[F.coalesce(c, F.lit(0.0)).alias(c) for c in ("binary_ndcg", "hit_rate", "mrr")]))
    return per_case, accuracy_summary(per_case)


def accuracy_summary(per_case: DataFrame) -> DataFrame:
    """One row: the case count, the three mean metrics and the gate."""
    summary = per_case.agg(
        F.count(F.lit(1)).alias("cases"), F.coalesce(F.avg("binary_ndcg"), F.lit(0.0)).alias("mean_binary_ndcg"),
        F.coalesce(F.avg("hit_rate"), F.lit(0.0)).alias("mean_hit_rate"),
        F.coalesce(F.avg("mrr"), F.lit(0.0)).alias("mean_mrr"))
    return summary.withColumn("passed", F.col("mean_hit_rate") >= F.lit(MIN_HIT_RATE))


def run_accuracy_report(files: DataFrame, listings: DataFrame, vectors: DataFrame, snapshots: DataFrame,
                        as_of=None, tag: str = DEFAULT_TAG, k: int = ACCURACY_K, encoder=None,
                        **search_kwargs) -> tuple[DataFrame, DataFrame]:
    from tansaku.plans.hybrid_search import hybrid_search
    cases, _ = load_eval_cases(files, tag)
    out = hybrid_search(case_requests(cases, encoder), listings, vectors, snapshots, as_of, **search_kwargs)
    return accuracy_report(cases, out.search_log, k)


def check_report(summary: DataFrame) -> None:
    """Fail when the mean hit rate is below the gate."""
    row = summary.first()
    if not row["passed"]:
        raise AssertionError(f"mean hit rate {row['mean_hit_rate']} is below {MIN_HIT_RATE}")


def eval_case_load_job(spark: SparkSession, root: str) -> DataFrame:
    """Parse the judged-query files; rejected files go to a quarantine table."""
    from tansaku.sources.storage import run_dir
    cases, rejected = load_eval_cases(read_table(spark, root, "eval_files"))
    rejected.write.parquet(f"{run_dir(spark, 'eval_case_load')}/quarantine")
    return cases.select(*CASE_COLUMNS)


def accuracy_report_job(spark: SparkSession, root: str) -> DataFrame:
    """Write the per-case rows and the summary row, fail when the mean hit
    rate is below the gate, and return the per-case rows."""
    from tansaku.sources.storage import run_dir
    per_case, summary = run_accuracy_report(read_table(spark, root, "eval_files"),
                                            read_table(spark, root, "listings"),
                                            read_table(spark, root, "listing_vectors"),
                                            read_table(spark, root, "listing_snapshots"),
                                            keywords=standing_keyword_index(spark, root))
    out = run_dir(spark, "accuracy_report")
    per_case.write.parquet(f"{out}/cases")
    written = spark.read.parquet(f"{out}/cases")
    summary = accuracy_summary(written)
    summary.write.parquet(f"{out}/summary")
    check_report(spark.read.parquet(f"{out}/summary"))
    return written
