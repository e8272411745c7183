"""Chat conversations as training text, with a mask of what the model learns to say.

The turns of a conversation are collected and sorted, neighbouring turns of one role share a block,
and everything is joined by Spark expressions alone. Control strings inside texts are escaped, so
the formatted text can always be read back.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Marks of the template: start of a block, end of its role, between two turns of it, its end.
OPEN, SAYS, NEXT, CLOSE = "<|im_start|>", "<|im_sep|>", "<|im_next|>", "<|im_end|>"

#: What may follow an opening ``<`` or ``[`` in a control string of common chat templates.
CONTROL_REST = r"\||/?s>|/?INST\]"


def escape_controls(text: Column) -> Column:
    """``text`` with a backslash after the first character of each control string (``<|...``,
    ``<s>``, ``</s>``, ``[INST]``, ``[/INST]``). Control strings that already hold backslashes
    there get one more, so ``unescape_controls`` restores every text exactly."""
    return F.regexp_replace(text, rf"([<\[])(\\*+)(?={CONTROL_REST})", r"$1\\$2")


def unescape_controls(text: Column) -> Column:
    """The text that ``escape_controls`` was given."""
    return F.regexp_replace(text, rf"([<\[])\\(\\*+)(?={CONTROL_REST})", r"$1$2")


def format_conversations(turns: DataFrame, learnt_role: str = "assistant") -> DataFrame:
    """One row per ``conv_id``: ``formatted`` and its ``segments`` (``text``, ``loss``).

    ``turns`` has conv_id, turn, role and text; other columns are ignored. Turns are ordered by
    turn, then role, then text; nulls come first, a null role or text counts as empty, repeated rows are
    turns of their own, and rows without conv_id form one conversation. No turns give no rows.

    ``formatted`` is ``<|im_start|>role<|im_sep|>text<|im_end|>`` per block; neighbouring turns of
    one role share a block, divided by ``<|im_next|>``. The segments joined are ``formatted``;
    those with ``loss`` true hold the texts of ``learnt_role``, escaped, without any mark. A
    conversation is one value of one row, so the longest must fit an executor's memory; its turns
    are gathered map-side first.
    """
    turn = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    sorted_turns = turns.groupBy("conv_id").agg(F.sort_array(F.collect_list(turn)).alias("turns"))
    t = F.col("turns")

    def segments(x: Column, i: Column) -> Column:
        first = (i == 0) | (F.get(t, F.greatest(i - 1, F.lit(0)))["role"] != x["role"])
        last = (i == F.size(t) - 1) | (F.coalesce(F.get(t, i + 1)["role"], F.lit("")) != x["role"])
        before = F.when(first, F.concat(F.lit(OPEN), escape_controls(x["role"]), F.lit(SAYS))).otherwise(F.lit(NEXT))
        return F.array(
            F.struct(before.alias("text"), F.lit(False).alias("loss")),
            F.struct(escape_controls(x["text"]).alias("text"), (x["role"] == learnt_role).alias("loss")),
            F.struct(F.when(last, F.lit(CLOSE)).otherwise(F.lit("")).alias("text"), F.lit(False).alias("loss")))

    cut = sorted_turns.select("conv_id", F.flatten(F.transform(t, segments)).alias("segments"))
    return cut.select("conv_id", F.array_join(F.col("segments.text"), "").alias("formatted"), "segments")


def read_turns(formatted: Column) -> Column:
    """The turns (``role``, ``text``) of a formatted conversation, in order."""
    pieces = F.split(formatted, r"<\|im_start\|>")
    blocks = F.slice(pieces, 2, F.size(pieces))

    def turns(block: Column) -> Column:
        halves = F.split(block, r"<\|im_sep\|>")
        said = F.regexp_replace(F.get(halves, F.lit(1)), r"<\|im_end\|>$", "")
        return F.transform(F.split(said, r"<\|im_next\|>"), lambda x: F.struct(
            unescape_controls(F.get(halves, F.lit(0))).alias("role"), unescape_controls(x).alias("text")))

    return F.flatten(F.transform(blocks, turns))


def loss_text(segments: Column) -> Column:
    """All text under the loss mask, unescaped, with nothing between the turns."""
    learnt = F.transform(F.filter(segments, lambda s: s["loss"]), lambda s: unescape_controls(s["text"]))
    return F.array_join(learnt, "")


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Per conversation what its formatted text reads back as, for comparing whole corpora:
    n_turns, turns_sha256 (role, newline, text, newline per turn), loss_chars, loss_sha256 and
    formatted_chars."""
    f = format_conversations(turns).select(
        "conv_id", read_turns(F.col("formatted")).alias("turns"), loss_text(F.col("segments")).alias("loss"),
        F.length("formatted").cast("long").alias("formatted_chars"))
    said = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return f.select("conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(said, 256).alias("turns_sha256"),
                    F.length("loss").cast("long").alias("loss_chars"), F.sha2("loss", 256).alias("loss_sha256"),
                    "formatted_chars")
