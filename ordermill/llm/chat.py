"""Chat formatting: conversations as one training text each, with the parts that carry loss.

A conversation reads ``<|turn|>role<|text|>text<|end|>``, turn after turn. Adjacent turns of one role
share a block and are set apart by ``<|next|>``, so nothing is lost in merging. Where a text itself
holds ``<|``, a backslash goes between the two characters; one that already has backslashes there
gets one more. So control strings never occur inside texts, and reading back restores every text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TURN, TEXT, NEXT, END = "<|turn|>", "<|text|>", "<|next|>", "<|end|>"


def escape(text: Column) -> Column:
    return F.regexp_replace(text, r"<(\\*)\|", r"<$1\\|")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"<(\\*)\\\|", r"<$1|")


def format_conversations(turns: DataFrame, learned_role: str = "assistant") -> DataFrame:
    """One row per conversation: conv_id, ``segments`` and ``formatted``.

    ``turns`` has conv_id, turn, role and text, one row per turn; other columns are ignored. Turns are
    ordered by turn, then role, then text, nulls first; repeated rows stay. A null text or role is
    empty, and turns without a conv_id form one conversation. ``formatted`` is the whole text, and
    ``segments`` the same text in parts, each with ``loss``, which is true for the texts of
    ``learned_role`` alone.
    """
    turn = F.struct("turn", F.coalesce(F.col("role").cast("string"), F.lit("")).alias("role"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    ordered = turns.groupBy("conv_id").agg(F.array_sort(F.collect_list(turn)).alias("turns"))

    def add(blocks: Column, turn: Column) -> Column:
        last = F.element_at(blocks, -1)
        joined = F.struct(turn.role.alias("role"), F.concat(last.texts, F.array(turn.text)).alias("texts"))
        opened = F.struct(turn.role.alias("role"), F.array(turn.text).alias("texts"))
        same = (F.size(blocks) > 0) & (F.try_element_at(blocks, F.lit(-1)).role == turn.role)
        return F.when(same, F.concat(F.slice(blocks, 1, F.size(blocks) - 1), F.array(joined))).otherwise(F.concat(blocks, F.array(opened)))

    blocks = F.aggregate("turns", F.array().cast("array<struct<role:string,texts:array<string>>>"), add)

    def segment(text: Column, loss: Column) -> Column:
        return F.struct(text.alias("text"), loss.alias("loss"))

    def parts(block: Column) -> Column:
        learned = block.role == learned_role
        head = segment(F.concat(F.lit(TURN), escape(block.role), F.lit(TEXT)), F.lit(False))
        texts = F.transform(
            block.texts,
            lambda text, i: F.array(segment(F.when(i > 0, NEXT).otherwise(""), F.lit(False)), segment(escape(text), learned)),
        )
        return F.concat(F.array(head), F.flatten(texts), F.array(segment(F.lit(END), F.lit(False))))

    formatted = ordered.select("conv_id", blocks.alias("blocks"))
    formatted = formatted.select("conv_id", F.filter(F.flatten(F.transform("blocks", parts)), lambda s: (s.text != "") | s.loss).alias("segments"))
    return formatted.withColumn("formatted", F.array_join(F.transform("segments", lambda s: s.text), ""))


def read_turns(formatted: Column) -> Column:
    """The turns of a formatted conversation, as an array of role and text."""

    def block_turns(block: Column) -> Column:
        role = unescape(F.substring_index(block, TEXT, 1))
        body = F.substring_index(F.substring(block, F.locate(TEXT, block) + len(TEXT), F.length(block)), END, 1)
        return F.transform(F.split(body, r"<\|next\|>"), lambda text: F.struct(role.alias("role"), unescape(text).alias("text")))

    blocks = F.split(formatted, r"<\|turn\|>")
    return F.flatten(F.transform(F.slice(blocks, 2, F.size(blocks)), block_turns))


def learned_text(segments: Column) -> Column:
    """All text that carries loss, as it was before formatting."""
    return F.array_join(F.transform(F.filter(segments, lambda s: s.loss), lambda s: unescape(s.text)), "")
