"""Near-duplicate groups against a comparison of all pairs."""

import random
import re

import pytest

from monthwise.llm import near_dedup
from monthwise.llm.near_dedup import near_duplicates

SCHEMA = "doc_id long, text string, component string, bands string"
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def shingles(text, size):
    words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(LOWER))
    return {tuple(words[i : i + size]) for i in range(max(1, len(words) - size + 1))} if words else set()


def by_pairs(texts, size, percent=80):
    sets = [shingles(t, size) for t in texts]
    group = list(range(len(texts)))
    for i, a in enumerate(sets):
        for j in range(i):
            if a and sets[j] and 100 * len(a & sets[j]) >= percent * len(a | sets[j]) and group[i] != group[j]:
                low, high = sorted((group[i], group[j]))
                group = [low if g == high else g for g in group]
    return [(i, len(s), group[i], group[i] == i) for i, s in enumerate(sets)]


def check(spark, texts, size):
    rows = [(i, t, "x", "y") for i, t in enumerate(texts)]
    got = near_duplicates(spark.createDataFrame(rows, SCHEMA), size)
    assert got.columns == ["doc_id", "n_shingles", "component_id", "kept"]
    assert sorted(map(tuple, got.collect())) == by_pairs(texts, size)


@pytest.mark.parametrize("size", [4, 5])
def test_matches_all_pairs(spark, size):
    rng = random.Random(size)
    vocabulary = ["".join(rng.choice("abcdeé") for _ in range(rng.randint(1, 6))) for _ in range(500)]
    texts = [" ".join(rng.choices(vocabulary, k=rng.randint(5, 150))) for _ in range(25)]
    for _ in range(220):  # copies of copies, so that groups hold chains and members far from the first
        words = rng.choice(texts[:5] + texts[-60:]).split()
        for _ in range(rng.randint(0, 3)):
            words[rng.randrange(len(words))] = rng.choice(vocabulary)
        texts.append("\n".join(words).upper() if rng.random() < 0.2 else " ".join(words))
    check(spark, [*texts, "", None, " \t\n", "one", "One", "one two", "one  two", "one two three", "É a b c d e", "é a b c d e"], size)


def test_odd_tables(spark):
    check(spark, [], 5)
    check(spark, [None, ""], 5)
    rows = [(7, "a b c d e f", "x", "y")] * 2 + [(None, "a b c d e f", None, None)]
    got = near_duplicates(spark.createDataFrame(rows, SCHEMA)).collect()
    assert sorted(r.doc_id or 0 for r in got) == [0, 7, 7]


def test_texts_that_share_an_id_are_each_compared(spark):
    first, second = ([f"{w}{k}" for k in range(60)] for w in "ab")
    changed = lambda words: " ".join([*words[:-1], "new"])
    texts = [(7, " ".join(first)), (7, " ".join(second)), (8, changed(first)), (9, changed(second)), (None, changed(second)), (None, "alone")]
    rows = [(i, t, "x", "y") for i, t in texts]
    got = near_duplicates(spark.createDataFrame(rows, SCHEMA)).select("doc_id", "component_id", "kept").collect()
    expected = [(7, 7, True), (7, 7, True), (8, 7, False), (9, 7, False), (None, 7, False), (None, None, True)]
    assert sorted(map(str, map(tuple, got))) == sorted(map(str, expected))


def test_only_compared_texts_are_shuffled(spark, monkeypatch, capsys):
    texts = spark.createDataFrame([(k, f"text {k % 7}") for k in range(50)], "id long, text string")
    ids = spark.createDataFrame([(3,), (17,), (99,)], "id long")
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        for limit, join in ((near_dedup.SENT_KEYS, "BroadcastHashJoin"), (2, "SortMergeJoin")):
            monkeypatch.setattr(near_dedup, "SENT_KEYS", limit)
            found = near_dedup.texts_of(texts, ids)
            found.explain()
            assert join in capsys.readouterr().out
            assert sorted(map(tuple, found.collect())) == [(3, "text 3"), (17, "text 3")]
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
