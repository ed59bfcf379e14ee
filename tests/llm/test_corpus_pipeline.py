"""Filter stages on rows that lack a doc_id, share one, or are repeated."""

import random

from corpus_pipeline import drop_copies, drop_near_copies, drop_toxic

SCHEMA = "doc_id long, text string"


def left(docs):
    return sorted(((r.doc_id, r.text) for r in docs.collect()), key=str)


def test_toxic_text_goes_whatever_its_id(spark, tmp_path):
    rng = random.Random(5)
    vocabulary = ["".join(rng.choices("abcdefg", k=rng.randint(2, 8))) for _ in range(300)]
    texts = [" ".join(rng.choices(vocabulary, k=100)) for _ in range(400)]
    insult = " You rotten thing."  # made up for the test
    rows = [(i, t + insult * (i % 5 == 0)) for i, t in enumerate(texts[:300])]
    labels = spark.createDataFrame([(i, int(i % 5 == 0)) for i in range(300)], "doc_id long, toxic int")
    labels.write.parquet(str(tmp_path / "labels.parquet"))
    bad = [(None, texts[300] + insult), (1000, texts[301] + insult)]
    good = [(None, texts[302]), (1000, texts[303])]
    got = left(drop_toxic(spark, spark.createDataFrame(rows + bad + good, SCHEMA), str(tmp_path)))
    assert got == sorted([r for r in rows if r[0] % 5] + good, key=str)


def test_one_row_of_each_text(spark):
    rows = [(1, "a"), (2, "a"), (None, "a"), (3, "b"), (3, "b"), (None, "c"), (None, "c"), (1, "d"), (4, None), (5, "")]
    got = left(drop_copies(spark, spark.createDataFrame(rows, SCHEMA), ""))
    assert got == sorted([(2, "a"), (3, "b"), (None, "c"), (1, "d"), (5, "")], key=str)


def test_near_copies_without_id(spark):
    text = " ".join(f"w{i}" for i in range(200))
    rows = [(7, text), (None, text + " x"), (8, text + " y"), (8, "something else that is not like it"), (None, "one more text of its own")]
    got = left(drop_near_copies(spark, spark.createDataFrame(rows, SCHEMA), ""))
    assert got == sorted([rows[0], rows[3], rows[4]], key=str)
