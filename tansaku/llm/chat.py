"""Collapse logged chat snapshots and render the conversations that remain.

Chat services log a conversation again after every turn, so most logged ones
are the beginning of a longer one.  Rolling hashes of the turns identify each
beginning; a conversation whose hash is also a beginning of a longer one goes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tansaku.llm.tables import stored
from tansaku.sources.storage import run_dir
from tansaku.sources.tables import table_path

TURN = ("<|im_start|>", "\n", "<|im_end|>\n")


def format_conversations(turns: DataFrame) -> DataFrame:
    """The longest logged form of each conversation in ``turns`` (conv_id, turn, role, text), as one text.

    Returns conv_id, n_turns, n_snapshots (conversations that are exactly this
    one, itself included) and the rendered ``text``.  Equal conversations leave
    the smallest conv_id.  Turns are ordered by number, then by content; a
    repeated row counts once.  A NULL role renders as ``unknown`` and a NULL text as
    empty.  Rows without a conv_id belong to no conversation and are left out.
    Marks of the template inside a text are broken up, so that no text can pose
    as a turn.
    """
    folder = run_dir(turns.sparkSession, "format_conversations")
    role, text = F.coalesce("role", F.lit("unknown")).alias("role"), F.coalesce("text", F.lit("")).alias("text")
    rows = turns.where("conv_id is not null").select("conv_id", "turn", role, text)
    marks = [F.xxhash64(F.lit(k), "role", "text").alias(f"h{k}") for k in (1, 2)]
    along = Window.partitionBy("conv_id").orderBy("turn", "h1", "h2")
    so_far = along.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    beginnings = rows.select("conv_id", "turn", *marks).distinct().select(
        "*", F.row_number().over(along).alias("length"), F.lead(F.lit(False), 1, True).over(along).alias("whole"))
    beginnings = stored(beginnings.select(
        "conv_id", "length", "whole",
        *(F.bit_xor(F.xxhash64("length", f"h{k}")).over(so_far).alias(f"p{k}") for k in (1, 2))), folder, "beginnings")
    key = ["length", "p1", "p2"]
    kept = beginnings.where("whole").groupBy(key).agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("n_snapshots")).join(
        beginnings.where("not whole").select(key).distinct(), key, "left_anti").select("conv_id", "n_snapshots")
    start, after, end = (F.lit(x) for x in TURN)
    plain = lambda x: F.replace(x, F.lit("<|im_"), F.lit("<| im_"))
    said = F.struct("turn", *marks, "role", "text")
    return rows.join(kept, "conv_id").groupBy("conv_id", "n_snapshots").agg(F.sort_array(F.collect_set(said)).alias("said")).select(
        "conv_id", F.size("said").cast("long").alias("n_turns"), "n_snapshots",
        F.array_join(F.transform("said", lambda x: F.concat(start, plain(x["role"]), after, plain(x["text"]), end)), "").alias("text"))


def conversation_texts_job(spark: SparkSession, root: str) -> DataFrame:
    """Training text of every maximal conversation."""
    return format_conversations(spark.read.parquet(table_path(root, "conversations")))
