"""Formatted conversations read back to the turns they came from. All turns are made up."""

import random

from pyspark.sql import functions as F

from ordermill.llm.chat import format_conversations, learned_text, read_turns


def test_round_trip_keeps_every_turn_and_learns_only_replies(spark):
    rng = random.Random(6)
    bits = ["<", "|", "\\", "<|", "|>", "<|turn|>", "<|end|>", "<\\|next|>", "\n", "é", "ok", "$1", " "]
    turns = []
    for conv in [None, *range(60)]:
        for turn in range(rng.randint(1, 9)):
            text = rng.choice([None, "".join(rng.choices(bits, k=rng.randint(0, 12)))])
            turns.append((conv, turn, rng.choice(["user", "assistant", "assistant", "system", "<|x|>", None]), text))
    frame = spark.createDataFrame(turns, "conv_id long, turn int, role string, text string").repartition(7)
    found = format_conversations(frame).select("conv_id", read_turns(F.col("formatted")).alias("turns"), learned_text(F.col("segments")).alias("learned"))
    rows = {r.conv_id: r for r in found.collect()}
    for conv in [None, *range(60)]:
        own = [(role or "", text or "") for c, _, role, text in turns if c == conv]
        assert [tuple(t) for t in rows[conv].turns] == own
        assert rows[conv].learned == "".join(text for role, text in own if role == "assistant")


def test_adjacent_turns_of_a_role_share_a_block(spark):
    frame = spark.createDataFrame([(1, 1, "user", "b"), (1, 0, "user", "a"), (1, 2, "assistant", "c")], "conv_id long, turn int, role string, text string")
    row = format_conversations(frame).first()
    assert row.formatted == "<|turn|>user<|text|>a<|next|>b<|end|><|turn|>assistant<|text|>c<|end|>"
    assert format_conversations(frame.limit(0)).count() == 0
