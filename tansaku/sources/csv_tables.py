"""UTF-8 CSV import and export of the listing catalogue.

The format is RFC 4180 style: a header line, fields holding commas, quotes
or line breaks quoted, quotes doubled.  NULL is an empty unquoted field and
empty text a quoted empty field, so the two survive a round trip.  Text is
written and read byte for byte: surrounding white space is kept.  Instants
carry their zone (ISO-8601).  Records may span lines, so reads use
multi-line parsing, which splits work per file rather than per block: keep
exports as many moderately sized files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tansaku.functions.text import ustrip
from tansaku.sources.tables import LISTINGS_SCHEMA

# Texts read as true; anything else, empty included, is false.
TRUE_TEXTS = ["1", "true", "t", "yes", "y"]
TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"
# The reader maps a quoted empty field to this marker and then back to empty
# text; without it Spark would read quoted and unquoted empties alike as NULL.
EMPTY_MARKER = "\u0000\u0001empty\u0001\u0000"
_COMMON = {"header": "true", "encoding": "UTF-8", "quote": '"', "escape": '"', "nullValue": "",
           "timestampFormat": TIMESTAMP_FORMAT, "ignoreLeadingWhiteSpace": "false",
           "ignoreTrailingWhiteSpace": "false"}


def parse_flag(text) -> F.Column:
    """Yes/no style text as a boolean: stripped, lower-cased, one of TRUE_TEXTS."""
    c = F.col(text) if isinstance(text, str) else text
    return F.coalesce(F.lower(ustrip(c)).isin(*TRUE_TEXTS), F.lit(False))


def _text_schema(schema: T.StructType, flags: list[str]) -> T.StructType:
    return T.StructType([T.StructField(f.name, T.StringType()) if f.name in flags else f for f in schema.fields])


def read_csv_table(spark: SparkSession, path: str, schema: T.StructType = LISTINGS_SCHEMA,
                   flags: tuple[str, ...] = ("pet_ok",)) -> DataFrame:
    """Read a CSV export with the declared schema; ``flags`` are parsed from text."""
    df = (spark.read.options(**_COMMON).option("multiLine", "true").option("emptyValue", EMPTY_MARKER)
          .option("mode", "FAILFAST").schema(_text_schema(schema, list(flags))).csv(path))

    def text(name: str) -> F.Column:
        return F.when(F.col(name) == F.lit(EMPTY_MARKER), F.lit("")).otherwise(F.col(name))

    return df.select(*[parse_flag(text(f.name)).alias(f.name) if f.name in flags
                       else text(f.name).alias(f.name) if isinstance(f.dataType, T.StringType)
                       else F.col(f.name) for f in schema.fields])


def write_csv_table(df: DataFrame, path: str, flags: tuple[str, ...] = ("pet_ok",)) -> None:
    """Write ``df`` as UTF-8 CSV with a header; booleans in ``flags`` as
    the text true or false."""
    out = df.select(*[F.when(F.col(c).isNotNull(), F.when(F.col(c), "true").otherwise("false")).alias(c)
                      if c in flags else F.col(c) for c in df.columns])
    (out.write.mode("overwrite").options(**_COMMON).option("emptyValue", '""').option("quoteAll", "false")
     .csv(path))
