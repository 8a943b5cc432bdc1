"""Text helpers: Unicode-aware stripping and the keyword tokenizer.

Spark's ``trim`` removes only ASCII spaces, so tabs, newlines and U+3000 need
a regular expression.  The tokenizer needs Unicode NFKC normalisation, which
has no JVM built-in, so it runs as an Arrow-batched pandas UDF; everything
around it (explode, counts, joins) stays in Spark.
"""

from __future__ import annotations

import unicodedata

import pandas as pd
import regex
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Leading or trailing white space in the Unicode sense, as Python's str.strip.
_EDGE_SPACE = r"(?U)^[\s\u001c-\u001f]+|[\s\u001c-\u001f]+$"


def ustrip(col: Column | str) -> Column:
    """Remove leading and trailing Unicode white space (as ``str.strip``)."""
    c = F.col(col) if isinstance(col, str) else col
    return F.regexp_replace(c, _EDGE_SPACE, "")


def blank_to_null(col: Column | str) -> Column:
    """Strip surrounding white space and turn an empty result into NULL."""
    s = ustrip(col)
    return F.when(s == "", F.lit(None).cast("string")).otherwise(s)


# CJK code points split into overlapping bigrams: iteration mark, kana,
# CJK extension A, unified ideographs and compatibility ideographs.
_CJK = "\u3005\u3040-\u30ff\u3400-\u4dbf\u4e00-\u9fff\uf900-\ufaff"
_RUN = regex.compile(r"[\p{L}\p{N}]+")
_PIECE = regex.compile(f"[{_CJK}]+|[^{_CJK}]+")
_CJK_PIECE = regex.compile(f"^[{_CJK}]")


def tokenize_text(text: str | None) -> list[str]:
    """Tokens of one text: NFKC, lower case, letter/digit runs, CJK bigrams."""
    if not text:
        return []
    norm = unicodedata.normalize("NFKC", text).lower()
    out: list[str] = []
    for run in _RUN.findall(norm):
        for piece in _PIECE.findall(run):
            if _CJK_PIECE.match(piece):
                if len(piece) == 1:
                    out.append(piece)
                else:
                    out.extend(piece[i:i + 2] for i in range(len(piece) - 1))
            else:
                out.append(piece)
    return out


@F.pandas_udf(T.ArrayType(T.StringType()))
def tokenize(texts: pd.Series) -> pd.Series:
    """Column of token arrays (see ``tokenize_text``)."""
    return texts.map(tokenize_text)


_SPACE = regex.compile(r"\p{White_Space}+")


@F.pandas_udf(T.StringType())
def plain_query(queries: pd.Series) -> pd.Series:
    """Queries in the form in which equal searches are equal: NFKC, lower case, single spaces."""
    return queries.map(lambda q: _SPACE.sub(" ", unicodedata.normalize("NFKC", q).lower()).strip(" ") if q is not None else None)
