"""SimHash groups against a comparison of all pairs of fingerprints."""

import random
import re

import numpy as np
import xxhash

from monthwise.llm import simhash
from monthwise.llm.simhash import link_fingerprints, near_fingerprints

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def fingerprint(text, size=4):
    words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(LOWER))
    runs = [" ".join(words[i : i + size]) for i in range(max(1, len(words) - size + 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(r.encode(), 42) for r in runs]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def groups(prints):
    """The smallest index that each fingerprint reaches by steps of up to four bits."""
    prints = np.array(prints, np.uint64)
    label = np.arange(len(prints))
    near = [np.flatnonzero(np.bitwise_count(prints ^ p) <= 4) for p in prints]
    while True:
        new = np.array([label[n].min() for n in near])
        if (new == label).all():
            return label.tolist()
        label = new


def test_documents(spark, monkeypatch):
    rng = random.Random(3)
    vocabulary = ["".join(rng.choices("abcdeé", k=rng.randint(1, 6))) for _ in range(400)]
    texts = [" ".join(rng.choices(vocabulary, k=rng.randint(1, 200))) for _ in range(60)]
    for _ in range(200):
        words = rng.choice(texts[:6] + texts[-40:]).split()
        words[rng.randrange(len(words))] = rng.choice(vocabulary)
        texts.append("\r\n ".join(words).upper() if rng.random() < 0.2 else " ".join(words))
    texts += [None, "", " \t", "One", "one", "one  two", "one two three", "one two three four", "É a", "é a", "w " * 70_000]
    rows = [(i, t, "x", 1, 2) for i, t in enumerate(texts)]
    got = near_fingerprints(spark.createDataFrame(rows, "doc_id long, text string, component string, print int, cell int"))
    prints = [fingerprint(t) for t in texts]
    expected = [(i, p - (p >> 63 << 64), g) for i, (p, g) in enumerate(zip(prints, groups(prints)))]
    assert sorted(map(tuple, got.collect())) == expected


def test_crowded_cells(spark):
    """Clouds of fingerprints, whose members are near each other but often not near any one of them."""
    rng = random.Random(8)
    prints = []
    for spread in (3, 5, 7, 9):
        centre = rng.getrandbits(64)
        prints += [centre ^ sum(1 << b for b in rng.sample(range(24), rng.randint(0, spread))) for _ in range(250)]
    prints = sorted(set(prints + [0, 2**64 - 1, 15, 31]))
    signed = [p - (p >> 63 << 64) for p in prints]
    got = {r.print: r.component for r in link_fingerprints(spark.createDataFrame([(p,) for p in signed], "print long")).collect()}
    members = {}
    for p, g in zip(signed, groups(prints)):
        members.setdefault(g, []).append(p)
    assert len(members) > 4
    for group in members.values():
        assert {got[p] for p in group} == {min(group)}


def test_bits_anywhere(spark):
    """Four bits are found wherever they differ, and five are not."""
    rng = random.Random(5)
    pairs = []
    for k in range(600):
        one = rng.getrandbits(64)
        pairs.append([p - (p >> 63 << 64) for p in (one, one ^ sum(1 << b for b in rng.sample(range(64), 4 + k % 2)))])
    rows = [(p,) for pair in pairs for p in pair]
    got = {r.print: r.component for r in link_fingerprints(spark.createDataFrame(rows, "print long")).collect()}
    assert [got[a] == got[b] for a, b in pairs] == [k % 2 == 0 for k in range(600)]


def test_odd_tables(spark):
    schema = "doc_id long, text string"
    assert near_fingerprints(spark.createDataFrame([], schema)).collect() == []
    rows = [(7, "a b c d e"), (7, "a b c d e"), (None, "a b c d e"), (None, "else"), (3, None)]
    got = sorted(((r.doc_id, r.component_id) for r in near_fingerprints(spark.createDataFrame(rows, schema)).collect()), key=str)
    assert got == sorted([(7, 7), (7, 7), (None, 7), (None, None), (3, 3)], key=str)
