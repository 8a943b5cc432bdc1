"""Intermediate tables of the text jobs, kept on the session's shared storage."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Rows of a few numbers each that every executor can hold; larger tables are joined by a shuffle.
BROADCAST_ROWS = 2_000_000


def tokenizer_file(name: str) -> str:
    """A vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def stored(df: DataFrame, folder: str, name: str) -> DataFrame:
    """Write ``df`` below ``folder`` and read it again: later steps don't repeat its work,
    also when executors are lost."""
    df.write.parquet(f"{folder}/{name}")
    return df.sparkSession.read.schema(df.schema).parquet(f"{folder}/{name}")


def sized(df: DataFrame, rows: int = BROADCAST_ROWS) -> DataFrame:
    """``df`` with a broadcast hint if it has at most ``rows`` rows.  For stored tables of fixed-width columns."""
    return F.broadcast(df) if df.count() <= rows else df
