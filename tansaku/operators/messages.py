"""Decoding and landing of raw message-bus payloads.

Payloads are parsed with Spark's native VARIANT type (``try_parse_json``), so
JSON validation, key presence, JSON-null detection and literal types are all
JVM expressions: no Python per message.  The same functions serve batch reads
of the message table and Structured Streaming.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tansaku.sources.tables import FEATURES_TYPE, RANKER_FEATURES, read_table

RANKING = "ranking-log"
FEEDBACK = "search-feedback"
ALERTS = "model-monitoring-alerts"
HOUR_SECONDS = 3600

_INTEGER_TYPES = ("BIGINT", "INT", "SMALLINT", "TINYINT")
_NUMBER_PREFIXES = ("BIGINT", "INT", "SMALLINT", "TINYINT", "DOUBLE", "FLOAT", "DECIMAL")
# ISO-8601 event times: date, 'T' or space, time, optional 1-6 digit fraction,
# optional 'Z' or +-HH:MM zone.
ISO_TS_PATTERN = r"^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d{1,6})?(Z|[+-]\d{2}:\d{2})?\z"


def payload(data: Column | str = "data") -> Column:
    """The message payload as a VARIANT, NULL when it is not one JSON value."""
    c = F.col(data) if isinstance(data, str) else data
    # The parser ignores what follows a value.  Only the text of one value can stand both alone in an array
    # and as the value of an object: anything behind it breaks one of the two.
    listed = F.try_parse_json(F.concat(F.lit("["), c.cast("string"), F.lit("]")))
    named = F.try_parse_json(F.concat(F.lit('{"value":'), c.cast("string"), F.lit("}")))
    return F.when(listed.isNotNull(), F.try_variant_get(named, "$.value", "variant"))


def field(v: Column, name: str) -> Column:
    """A top-level field as VARIANT: SQL NULL when absent, variant null when JSON null."""
    return F.try_variant_get(v, f"$.{name}", "variant")


def kind(v: Column) -> Column:
    return F.schema_of_variant(v)


def as_text(v: Column) -> Column:
    """Strings as they are, numbers and booleans as their JSON text, else NULL."""
    k = kind(v)
    ok = (k == "STRING") | (k == "BOOLEAN") | F.exists(
        F.array(*[F.lit(p) for p in _NUMBER_PREFIXES]), lambda p: k.startswith(p))
    return F.when(ok, F.try_variant_get(v, "$", "string"))


def text_field(v: Column, name: str, data: Column | str = "data") -> Column:
    """A top-level field as text.

    Numbers keep the spelling of the message (``12.50``, ``1e5``).  Parsed
    values no longer hold it, so it is looked up in the text: the last number
    under this name that has the field's value.
    """
    value = field(v, name)
    raw = (F.col(data) if isinstance(data, str) else data).cast("string")
    spelled = F.regexp_extract_all(raw, F.lit(rf'"{name}"\s*:\s*(-?\d+(?:\.\d+)?(?:[eE][+-]?\d+)?)'), F.lit(1))
    number = as_double(value)
    own = F.try_element_at(F.filter(spelled, lambda s: s.try_cast("double") == number), F.lit(-1))
    return F.when(number.isNotNull(), F.coalesce(own, as_text(value))).otherwise(as_text(value))


def as_bigint(v: Column) -> Column:
    """Integer literals only: 1.0 and "1" do not fit."""
    return F.when(kind(v).isin(*_INTEGER_TYPES), F.try_variant_get(v, "$", "bigint"))


def as_double(v: Column) -> Column:
    k = kind(v)
    ok = F.exists(F.array(*[F.lit(p) for p in _NUMBER_PREFIXES]), lambda p: k.startswith(p))
    return F.when(ok, F.try_variant_get(v, "$", "double"))


def as_timestamp(v: Column) -> Column:
    """ISO-8601 text with an optional zone (none means UTC); anything else NULL."""
    s = F.when(kind(v) == "STRING", F.try_variant_get(v, "$", "string"))
    ok = s.rlike(ISO_TS_PATTERN)
    iso = F.regexp_replace(s, " ", "T")
    iso = F.when(iso.rlike(r"(Z|[+-]\d{2}:\d{2})$"), iso).otherwise(F.concat(iso, F.lit("Z")))
    return F.when(ok, iso.try_cast("timestamp"))


def decode(messages: DataFrame) -> DataFrame:
    """Attach ``_v`` (payload) and ``_reject`` (invalid_utf8 / invalid_json / not_object)."""
    s = F.col("data").cast("string")
    v = payload("data")
    reject = (F.when(~F.is_valid_utf8(s), "invalid_utf8")
              .when(v.isNull(), "invalid_json")
              .when(~kind(v).startswith("OBJECT"), "not_object"))
    return messages.withColumn("_v", v).withColumn("_reject", reject)


def message_parse(messages: DataFrame) -> DataFrame:
    """Decode ranking-log messages and name the first reason to reject each."""
    d = decode(messages.where(F.col("subscription") == RANKING))
    v = F.col("_v")
    pid, ts = field(v, "property_id"), field(v, "ts")
    reason = (F.when(F.col("_reject").isNotNull(), F.col("_reject"))
              .when(pid.isNull(), "missing_property_id")
              .when(ts.isNull(), "missing_ts")
              .when(F.is_variant_null(pid), "null_property_id"))
    accepted = reason.isNull()
    return d.select(
        "message_id", "publish_time", accepted.alias("accepted"), reason.alias("reason"),
        F.when(accepted, text_field(v, "property_id")).alias("property_id"),
        F.when(accepted, as_bigint(field(v, "final_rank"))).alias("final_rank"),
        F.when(accepted, as_timestamp(ts)).alias("event_time"))


def event_time_parse(parsed: DataFrame) -> DataFrame:
    """Event times of accepted ranking messages; a bad time is NULL with 'bad_ts'."""
    return parsed.where("accepted").select(
        "message_id", "event_time",
        F.when(F.col("event_time").isNull(), "bad_ts").alias("reason"))


def ranking_events(messages: DataFrame) -> DataFrame:
    """Accepted ranking events with a valid time (redeliveries count each time)."""
    return message_parse(messages).where(F.col("accepted") & F.col("event_time").isNotNull())


def hourly_ctr(events: DataFrame, seconds: int = HOUR_SECONDS) -> DataFrame:
    """Impressions and rank-one clicks per listing in tumbling UTC windows."""
    w = F.window("event_time", f"{seconds} seconds")
    return (events.groupBy(w.alias("w"), "property_id")
            .agg(F.count(F.lit(1)).alias("impressions"), F.count_if(F.col("final_rank") == 1).alias("clicks"))
            .select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "property_id",
                    "impressions", "clicks", (F.col("clicks") / F.col("impressions")).alias("ctr")))


# -- landing in the fixed table forms -------------------------------------------------------

def _ranking_form(v: Column) -> list[Column]:
    feats = field(v, "features")
    feats_struct = F.when(kind(feats).startswith("OBJECT"), F.struct(
        *[as_double(field(feats, n)).alias(n) for n in RANKER_FEATURES])).cast(FEATURES_TYPE)
    return [
        text_field(v, "request_id").alias("request_id"),
        as_timestamp(field(v, "ts")).alias("ts"),
        text_field(v, "property_id").alias("property_id"),
        *[as_bigint(field(v, n)).alias(n) for n in
          ("schema_version", "lexical_rank", "semantic_rank", "rrf_rank", "final_rank")],
        as_double(field(v, "score")).alias("score"),
        as_double(field(v, "me5_score")).alias("me5_score"),
        feats_struct.alias("features"),
        text_field(v, "model_path").alias("model_path"),
    ]


def _feedback_form(v: Column) -> list[Column]:
    return [text_field(v, "request_id").alias("request_id"),
            text_field(v, "property_id").alias("property_id"),
            text_field(v, "action").alias("action"),
            as_timestamp(field(v, "ts")).alias("ts")]


def _alert_form(v: Column) -> list[Column]:
    return [as_timestamp(field(v, "alert_time")).alias("alert_time"),
            text_field(v, "model_resource_name").alias("model_resource_name"),
            text_field(v, "drift_metric").alias("drift_metric"),
            text_field(v, "feature_name").alias("feature_name"),
            as_double(field(v, "score")).alias("score"),
            as_double(field(v, "threshold")).alias("threshold"),
            text_field(v, "payload").alias("payload")]


LANDING = {
    RANKING: (_ranking_form, ["request_id", "ts", "property_id", "lexical_rank"]),
    FEEDBACK: (_feedback_form, ["request_id", "property_id", "action", "ts"]),
    ALERTS: (_alert_form, ["alert_time"]),
}


def land(messages: DataFrame, subscription: str) -> tuple[DataFrame, DataFrame]:
    """(landed rows with message_id, quarantined message_id and reason) for one subscription.

    Works on batch and streaming frames alike; deduplication by message_id is
    left to the caller (a grouped pick in batch, keyed state in a stream).
    """
    return land_decoded(decode(messages.where(F.col("subscription") == subscription)), subscription)


def land_decoded(decoded: DataFrame, subscription: str) -> tuple[DataFrame, DataFrame]:
    """``land`` for messages that ``decode`` has parsed before."""
    form, required = LANDING[subscription]
    shaped = decoded.where(F.col("subscription") == subscription).select("message_id", "publish_time", "_reject", *form(F.col("_v")))
    missing = F.array_compact(F.array(*[F.when(F.col(c).isNull(), F.lit(c)) for c in required]))
    reason = F.when(F.col("_reject").isNotNull(), F.col("_reject")).when(
        F.size(missing) > 0, F.concat(F.lit("missing_"), F.array_join(missing, ",missing_")))
    shaped = shaped.withColumn("_reason", reason)
    landed = shaped.where(F.col("_reason").isNull()).drop("_reject", "_reason")
    quarantined = shaped.where(F.col("_reason").isNotNull()).select(
        "message_id", "publish_time", F.col("_reason").alias("reason"))
    return landed, quarantined


def landed_once(landed: DataFrame) -> DataFrame:
    """Batch deduplication: copies share a message_id, so keep one row per id."""
    return landed.dropDuplicates(["message_id"])


def recent_drift_alerts(messages: DataFrame, n: int = 10) -> DataFrame:
    from tansaku.operators.catalog import _numbered
    alerts, _ = land(messages, ALERTS)
    order = [F.col("alert_time").desc(), F.col("message_id").desc()]
    return _numbered(landed_once(alerts), order, n).select(
        "position", "message_id", "alert_time", "model_resource_name", "drift_metric", "feature_name",
        "score", "threshold")


# -- jobs ------------------------------------------------------------------------------------

def message_parse_job(spark: SparkSession, root: str) -> DataFrame:
    return message_parse(read_table(spark, root, "bus_messages")).drop("event_time")


def event_time_parse_job(spark: SparkSession, root: str) -> DataFrame:
    return event_time_parse(message_parse(read_table(spark, root, "bus_messages")))


def hourly_ctr_job(spark: SparkSession, root: str) -> DataFrame:
    return hourly_ctr(ranking_events(read_table(spark, root, "bus_messages")))


def landed_ranking_job(spark: SparkSession, root: str) -> DataFrame:
    landed, _ = land(read_table(spark, root, "bus_messages"), RANKING)
    return landed_once(landed).drop("publish_time")


def recent_drift_alerts_job(spark: SparkSession, root: str) -> DataFrame:
    return recent_drift_alerts(read_table(spark, root, "bus_messages"))
