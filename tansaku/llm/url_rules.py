"""Block and allow rules for URLs, looked up by hashed expressions.

A rule names a host and the start of a path, such as ``example.net/en/``.  Each
URL is expanded into all suffixes of its host with all directories of its path.
The expressions meet the rules in an equi-join on a short hash; full digests
and the rest of the rule's path then confirm the match, and the longest rule wins.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tansaku.sources.tables import table_path

# The rules of the crawl: (host, path, verdict).
CRAWL_RULES = [
    ("net", "/", "block"),
    ("example.net", "/en/", "allow"),
    ("example.com", "/de/", "block"),
    ("org", "/fr/", "allow"),
]
DEFAULT = "allow"
HASH_BITS = 32
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def url_host(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z in lower case; else empty."""
    return F.coalesce(F.translate(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), _UPPER, _LOWER), F.lit(""))


def url_path(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end; else empty."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def _digest(host: Column, directory: Column) -> Column:
    return F.sha2(F.concat(host, F.lit("\n"), directory), 256)


def _short(digest: Column) -> Column:
    return F.conv(F.substring(digest, 1, HASH_BITS // 4), 16, 10).cast("long")


def filter_urls(pages: DataFrame, rules: DataFrame, default: str = DEFAULT) -> DataFrame:
    """Judge the url of every row of ``pages`` (page_id, url) by ``rules`` (host, path, verdict).

    A rule fits its host and all subdomains if the URL's path starts with the
    rule's.  The longest fitting rule wins, and block wins among rules that are
    equal.  Returns page_id, url, host, path, the rule (NULL if none fits) and
    the verdict, else ``default``.  A NULL url or one without ``://`` has an empty
    host and fits no rule; rules with a NULL are ignored.  Repeated rows are judged
    each for itself, and other columns are ignored.
    """
    directory = lambda path: F.regexp_extract(path, r"(?s)^(.*/)?", 0)
    digest = _digest(F.col("r.host"), directory(F.col("r.path")))
    known = rules.alias("r").where("r.host is not null and r.path is not null and r.verdict is not null").select(
        _short(digest).alias("short"), digest.alias("digest"), F.col("r.path").alias("starts"),
        F.struct(F.length(F.concat("r.host", "r.path")).alias("length"), F.length("r.host").alias("labels"), (F.col("r.verdict") == "block").alias("blocks"),
                 F.concat("r.host", "r.path").alias("rule"), F.col("r.verdict").alias("verdict")).alias("found"))
    urls = pages.select("page_id", "url", url_host(F.col("url")).alias("host"), url_path(F.col("url")).alias("path"),
                        F.monotonically_increasing_id().alias("row"))
    labels, steps = F.split("host", r"\."), F.split("path", "/")
    hosts = F.transform(F.sequence(F.lit(1), F.size(labels)), lambda k: F.array_join(F.slice(labels, k, F.size(labels)), "."))
    # The empty directory serves rules whose path has no slash.
    directories = F.transform(F.sequence(F.lit(0), F.size(steps) - 1), lambda k: F.when(k == 0, "").otherwise(
        F.concat(F.array_join(F.slice(steps, 1, k), "/"), F.lit("/"))))
    expressions = urls.withColumn("suffix", F.explode(hosts)).select("*", F.posexplode(directories).alias("depth", "directory")).withColumn(
        "own", _digest(F.col("suffix"), F.col("directory"))).withColumn("short", _short(F.col("own")))
    fits = (F.col("own") == F.col("digest")) & F.col("path").startswith(F.col("starts"))
    return expressions.join(known, "short", "left").withColumn("found", F.when(fits, F.col("found"))).where(
        # One row stays for a URL that nothing fits.
        (F.col("found").isNotNull()) | ((F.col("depth") == 0) & (F.col("suffix") == F.col("host")))).groupBy(
        "row", "page_id", "url", "host", "path").agg(F.max("found").alias("found")).select(
        "page_id", "url", "host", "path", "found.rule", F.coalesce("found.verdict", F.lit(default)).alias("verdict"))


def rule_table(spark: SparkSession, rules: Sequence[tuple[str, str, str]]) -> DataFrame:
    rows = F.explode(F.array(*(F.struct(*(F.lit(v).alias(k) for k, v in zip(("host", "path", "verdict"), rule))) for rule in rules)))
    return spark.range(1).select(rows.alias("rule")).select("rule.*")


def page_verdicts_job(spark: SparkSession, root: str) -> DataFrame:
    """Verdict of the crawl's rules on every page."""
    pages = spark.read.parquet(table_path(root, "pages"))
    return filter_urls(pages, rule_table(spark, CRAWL_RULES)).select("page_id", "host", "path", "rule", "verdict")
