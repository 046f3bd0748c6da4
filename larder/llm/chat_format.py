"""Render conversations for training, so that a parser gets back exactly what went in.

Every turn is written as ``[INST] role [/INST]text</s>``.  A rendered conversation
is parsed again and compared with its source.  Where a text contains such marks
itself, the two differ; then its marks are broken up by backslashes, which the
parser takes out.  Everything is built from Spark's own functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _escaped(text: Column) -> Column:
    return F.regexp_replace(text, r"(\\|(?<=\[)/?INST\]|(?<=<)/s>)", r"\\$1")


def _unescaped(text: Column) -> Column:
    return F.regexp_replace(text, r"(?s)\\(.)", "$1")


def render_turns(turns: Column) -> Column:
    """The text of an array of turns (role, text)."""
    return F.array_join(F.transform(turns, lambda t: F.concat(
        F.lit("[INST] "), t["role"], F.lit(" [/INST]"), t["text"], F.lit("</s>"))), "")


def parse_turns(formatted: Column) -> Column:
    """The array of turns (role, text) of a rendered conversation."""
    pattern = r"(?s)^\[INST\] (.*?) \[/INST\](.*)$"
    pieces = F.split(formatted, "</s>", -1)
    return F.transform(F.slice(pieces, F.lit(1), F.size(pieces) - 1), lambda piece: F.struct(
        _unescaped(F.regexp_extract(piece, pattern, 1)).alias("role"),
        _unescaped(F.regexp_extract(piece, pattern, 2)).alias("text")))


def format_conversations(rows: DataFrame) -> DataFrame:
    """Render each conversation of the rows (conv_id, turn, role, text) as one text.

    Turns follow their number; rows of equal number follow role and text, and rows
    without a number come first.  Null roles and texts are empty, repeated rows are
    repeated turns.  A conversation must fit into one row, since it is one text.

    Result: conv_id, formatted.
    """
    turn = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    source = rows.groupBy("conv_id").agg(F.transform(
        F.sort_array(F.collect_list(turn)), lambda t: F.struct(t["role"].alias("role"), t["text"].alias("text"))).alias("turns"))
    escaped = F.transform("turns", lambda t: F.struct(_escaped(t["role"]).alias("role"), _escaped(t["text"]).alias("text")))
    plain = source.withColumn("formatted", render_turns(F.col("turns")))
    tried = plain.withColumn("formatted", F.when(parse_turns(F.col("formatted")) == F.col("turns"), F.col("formatted"))
                             .otherwise(render_turns(escaped)))
    return tried.select("conv_id", F.when(parse_turns(F.col("formatted")) == F.col("turns"), F.col("formatted")).otherwise(
        F.raise_error(F.concat(F.lit("conversation does not survive formatting: "), F.col("conv_id")))).alias("formatted"))


def formatted_digests(formatted: DataFrame) -> DataFrame:
    """Read rendered conversations back and digest what they hold.

    Result: conv_id, n_turns, turns_sha256 (role, line feed, text, line feed of each
    turn), loss_chars and loss_sha256 (the assistant's texts, which the loss covers,
    in order with nothing between), formatted_chars.
    """
    read = formatted.withColumn("turns", parse_turns(F.col("formatted")))
    every = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    loss = F.array_join(F.transform(F.filter("turns", lambda t: t["role"] == "assistant"), lambda t: t["text"]), "")
    return read.select(
        "conv_id", F.size("turns").cast("bigint").alias("n_turns"), F.sha2(every, 256).alias("turns_sha256"),
        F.char_length(loss).cast("bigint").alias("loss_chars"), F.sha2(loss, 256).alias("loss_sha256"),
        F.char_length("formatted").cast("bigint").alias("formatted_chars"))
