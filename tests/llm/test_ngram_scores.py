"""Backoff scores against plain counting."""

import math
import random
from collections import Counter

import pytest

from monthwise.llm.ngram_scores import score_ngrams


def by_counting(texts):
    docs = [(t or "").lower().split() for t in texts]
    runs = lambda d, n: Counter(zip(*(d[k:] for k in range(n))))
    own = [[None, *(runs(d, n) for n in (1, 2, 3))] for d in docs]
    everywhere = [None, *(sum((o[n] for o in own), Counter()) for n in (1, 2, 3))]
    total = sum(everywhere[1].values())
    out = []
    for d, mine in zip(docs, own):
        other = lambda *words: everywhere[len(words)][words] - mine[len(words)][words]
        log = seen = 0
        for i, word in enumerate(d):
            score = everywhere[1][word,] / total
            if i:
                pair = other(d[i - 1], word)
                seen += pair > 0
                score = pair / other(d[i - 1]) if pair else 0.4 * score
            if i > 1:
                triple = other(d[i - 2], d[i - 1], word)
                score = triple / other(d[i - 2], d[i - 1]) if triple else 0.4 * score
            log += math.log(score)
        out.append((len(d), seen, log))
    return out


def check(spark, texts):
    rows = [(i, t, 1, 2, 3) for i, t in enumerate(texts)]
    got = {r.doc_id: r for r in score_ngrams(spark.createDataFrame(rows, "doc_id long, text string, part int, n_words int, home int")).collect()}
    assert len(got) == len(texts)
    for i, (n, seen, log) in enumerate(by_counting(texts)):
        assert (got[i].n_words, got[i].n_seen) == (n, seen)
        assert got[i].log_score == pytest.approx(log, abs=1e-6)
        assert (got[i].score is None) == (n == 0)


@pytest.mark.parametrize("letters", [1, 2, 3])
def test_matches_counting(spark, letters):
    rng = random.Random(3)
    vocabulary = ["".join(rng.choices("abcdé", k=letters)) for _ in range(40)]
    texts = [" ".join(rng.choices(vocabulary, k=rng.randint(0, 60))) for _ in range(80)] + [None, "", "one", "A a a a a"]
    check(spark, texts)


def test_many_different_words(spark):
    """Each word has a count of its own, however many there are."""
    rng = random.Random(4)
    check(spark, [" ".join(f"w{rng.randrange(60_000)}" for _ in range(2000)) for _ in range(60)])


def test_common_pairs_in_new_order(spark):
    """Text strung together from common pairs is less usual than text whose longer sequences occur elsewhere."""
    texts = ["a b c", "a b c", "x b d", "x b d", "a b d"]
    rows = score_ngrams(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    score = {r.doc_id: r.score for r in rows}
    assert score[4] < score[0] - 0.1


def test_empty_table(spark):
    assert score_ngrams(spark.createDataFrame([], "doc_id long, text string")).collect() == []
