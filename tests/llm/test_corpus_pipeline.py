"""All stages of the corpus pipeline over a few documents made up for the test."""

import random

import corpus_pipeline


def test_every_stage_takes_effect(spark, scratch):
    rng = random.Random(5)

    def words(n, own):
        return " ".join(f"{own}{''.join(rng.choices('aeilnorst', k=5))}" for _ in range(n))

    passage, item = words(60, "p"), words(30, "b")
    copied = words(80, "c")
    texts = {
        1: f"{words(70, 'd')} {passage}",
        2: f"{passage} {words(70, 'e')}",  # loses the passage
        3: copied,
        4: f"{copied} end",  # loses what it repeats
        5: f"{item} {words(40, 'f')}",  # holds a benchmark item
        6: "12 34 !",  # has no letter
        7: None,
        8: words(45, "g"),
        9: None,
    }
    texts[9] = texts[8]  # too short for a passage, so only the near-duplicate stage can drop it
    folder = f"{scratch}/pipeline"
    rows = [(i, t, "en" if i % 2 else None, "web") for i, t in texts.items()]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string").write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([("item", item)], "item_id string, text string").write.parquet(f"{folder}/benchmark.parquet")

    kept = {}
    for row in corpus_pipeline.run(spark, folder).collect():
        kept.setdefault(row.doc_id, 0)
        kept[row.doc_id] += row.length
    assert set(kept) == {1, 2, 3, 4, 8}
    assert kept[2] < kept[1] and kept[4] < 5
