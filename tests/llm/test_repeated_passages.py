"""Passage removal against a count of every 200-byte string."""

import random
from collections import Counter

import pytest

from monthwise.llm.repeated_passages import LENGTH, remove_repeats

SCHEMA = "doc_id long, text string, id string, first string"


def by_counting(texts):
    seen = Counter(t[i : i + LENGTH] for t in texts for i in range(len(t) - LENGTH + 1))
    out = []
    for t in texts:
        gone = bytearray(len(t))
        for i in range(len(t) - LENGTH + 1):
            if seen[t[i : i + LENGTH]] > 1:
                gone[i : i + LENGTH] = b"\1" * LENGTH
        out.append(bytes(b for b, g in zip(t, gone) if not g))
    return out


def check(spark, texts):
    rows = [(i, t, "x", "y") for i, t in enumerate(texts)]
    got = {r.doc_id: r for r in remove_repeats(spark.createDataFrame(rows, SCHEMA)).collect()}
    data = [(t or "").encode() for t in texts]
    assert len(got) == len(texts)
    for i, kept in enumerate(by_counting(data)):
        assert bytes(got[i].kept) == kept, i
        assert got[i].n_bytes == len(data[i])
        assert sum(r.end - r.start for r in got[i].removed) == len(data[i]) - len(kept)
        assert all(a.end < b.start for a, b in zip(got[i].removed, got[i].removed[1:]))


@pytest.mark.parametrize("seed", [1, 2])
def test_matches_counting(spark, seed):
    rng = random.Random(seed)
    word = lambda: "".join(rng.choice("abcé") for _ in range(rng.randint(1, 9)))
    passage = lambda n: " ".join(word() for _ in range(n))
    shared = [passage(n) for n in (30, 45, 60, 200)]
    texts = []
    for _ in range(60):
        text = [passage(rng.randint(0, 60))]
        for _ in range(rng.randint(0, 3)):
            piece = rng.choice(shared)
            a, b = sorted(rng.sample(range(len(piece)), 2))
            text += [piece[a:b], passage(rng.randint(0, 20))]
        texts.append("".join(text))
    near = list(texts[5] + passage(80))
    near[150] = "#"
    check(spark, [*texts, "".join(near), texts[5], "a" * 900, "a" * 199, "ab" * 300, "", None])


def test_odd_tables(spark):
    check(spark, [])
    check(spark, [None, None])
    check(spark, ["x" * 200])
    check(spark, ["x" * 201])


def test_rows_that_share_an_id(spark):
    rng = random.Random(3)
    passages = ["".join(rng.choices("abcdefgh ", k=300)) for _ in range(4)]
    texts = [passages[0] + passages[1], passages[2] + passages[3], passages[1] + "!", passages[2]]
    rows = [(1, texts[0], "x", "y"), (1, texts[1], "x", "y"), (None, texts[2], "x", "y"), (None, texts[3], "x", "y")]
    got = sorted(bytes(r.kept).decode() for r in remove_repeats(spark.createDataFrame(rows, SCHEMA)).collect())
    assert got == sorted(t.decode() for t in by_counting([t.encode() for t in texts]))
