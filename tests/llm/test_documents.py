"""Exact duplicates, source mix, quality, toxicity and packing on small tables with odd rows."""

import hashlib
import os
import random
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest

from compare import assert_same_rows, duckdb_frame
from monthwise.llm import queries
from monthwise.llm.exact_dedup import exact_duplicates
from monthwise.llm.packing import pack, plan_sequences
from monthwise.llm.quality_outliers import judge_quality
from monthwise.llm.source_mix import mix_sources, take_mix
from monthwise.llm.toxicity import fit_toxicity, score_toxicity
from monthwise.reference_sql import reference_sql

SCHEMA = "doc_id long, text string, lang string, source string, digest string, size string, ids string, score string"
ODD = [None, "", " \n\t", "word", "a b a b a b a b", "x" * 5000, "line one\nline one\r\n\nline one\n", "# * <b> é\n"]


def table(spark, texts, langs=("en", None), sources=("s1", "s0", None)):
    rows = [(i, t, langs[i % len(langs)], sources[i % len(sources)], "d", "s", "i", "c") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA)


def some_texts(n, seed=5):
    rng = random.Random(seed)
    vocabulary = ["".join(rng.choices("abcdefgé", k=rng.randint(2, 8))) for _ in range(300)]
    return [" ".join(rng.choices(vocabulary, k=rng.randint(60, 160))) for _ in range(n)]


def test_exact_duplicates(spark):
    texts = ODD + ["same"] * 40 + ["Same", "same "] + ["other"] * 3
    largest = {t or "": i for i, t in enumerate(texts)}
    size = Counter(t or "" for t in texts)
    for counters in (2, 1024):  # with two counters, most texts take the ordinary shuffle
        got = exact_duplicates(table(spark, texts), counters).collect()
        assert len(got) == len(texts)
        for r in got:
            t = texts[r.doc_id] or ""
            assert (r.keep_id, r.group_size, r.kept) == (largest[t], size[t], r.doc_id == largest[t])
            assert bytes(r.digest) == hashlib.sha256(t.encode()).digest()
    assert exact_duplicates(table(spark, [])).collect() == []


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("query,statement", [("exact_duplicate_groups", "exact_duplicates"), ("url_verdicts", "url_verdicts")])
def test_matches_sql(spark, data_root, folder, query, statement):
    path = os.path.join(data_root, folder)
    assert_same_rows(getattr(queries, query)(spark, path).toPandas(), duckdb_frame(path, reference_sql(statement)))


def test_source_mix(spark):
    texts = ODD + some_texts(400)
    sources = ("big",) * 12 + ("b", "a", "B", None)
    docs = table(spark, texts, sources=sources)
    got = mix_sources(docs).collect()
    sizes, taken, targets = defaultdict(int), defaultdict(int), {}
    for r in got:
        assert r["size"] == len(re.findall(r"[^\x20\x09-\x0D]+", texts[r.doc_id] or ""))
        assert r.taken == r.copies * r["size"] and r.copies <= 2
        sizes[r.source] += r["size"]
        taken[r.source] += r.taken
        targets[r.source] = r.target
    weights = dict(zip(["B", "a", "b", "big", None], [5, 2, 1, 5, 2]))
    want, free, left = {}, dict(weights), 1.5 * sum(sizes.values())
    while free:  # share out by weight, and share again what exceeds the limits
        level = left / sum(free.values())
        over = [s for s, w in free.items() if level * w > 2 * sizes[s]] or list(free)
        capped = any(level * free[s] > 2 * sizes[s] for s in over)
        for s in over:
            want[s] = 2 * sizes[s] if capped else level * free[s]
            left -= want[s]
            del free[s]
    for s in weights:
        assert targets[s] == pytest.approx(want[s])
        assert abs(taken[s] - want[s]) <= 160 / 2
    again = {r.doc_id: r.copies for r in mix_sources(docs.repartition(5)).collect()}
    assert again == {r.doc_id: r.copies for r in got}
    assert Counter(r.doc_id for r in take_mix(docs).collect()) == Counter({i: n for i, n in again.items() if n})
    assert mix_sources(table(spark, [])).collect() == []
    assert [r.taken for r in mix_sources(table(spark, [None])).collect()] == [0]


def test_source_mix_with_clashing_columns(spark):
    """Columns named like those of the plan stay, and texts without words are not taken more often than others."""
    rows = [(i, "one two", "a", 7, i) for i in range(20)] + [(i, "", "a", 7, i) for i in range(20, 90)]
    rows += [(i, "word " * 30, "b", 7, i) for i in range(90, 120)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, name int, copies int")
    got = take_mix(docs).collect()
    assert all(tuple(r) == rows[r.doc_id] for r in got) and max(Counter(r.doc_id for r in got).values()) <= 2
    assert max(r.copies for r in mix_sources(docs).collect()) == 2


def test_quality(spark):
    texts = some_texts(300)
    junk = [re.sub(" ", "#*$%& ", texts[0]), re.sub(" ", "|| ", texts[1])]
    got = {r.doc_id: r for r in judge_quality(table(spark, texts + junk + ODD, langs=("en",), sources=("s",))).collect()}
    assert all(got[i].kept for i in range(len(texts)))
    assert not any(got[i].kept for i in range(len(texts), len(got)))
    assert [got[len(texts) + k].base_failed for k in range(2)] == [False, False]
    for i, t in enumerate(texts + junk + ODD):
        words = re.findall(r"[^\x20\x09-\x0D]+", t or "")
        triples = Counter(zip(words, words[1:], words[2:]))
        hit = {i + k for i in range(len(words) - 2) for k in range(3) if triples[tuple(words[i : i + 3])] > 1}
        lines = [x for x in (t or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        expected = (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", t or "")), len(lines) - len(set(lines)), len(hit))
        assert (got[i].n_words, got[i].word_chars, got[i].n_symbols, got[i].n_dup_lines, got[i].n_repeat_words) == expected, i
    assert judge_quality(table(spark, [])).collect() == []


def test_toxicity_learns_from_labels(spark):
    texts = some_texts(600)
    bad = [i for i in range(600) if i % 5 == 0]
    for i in bad:
        texts[i] += f" You {('Nasty', 'rotten')[i % 2]}, thing."  # made-up insults
    docs = table(spark, texts + ODD)
    labels = spark.createDataFrame([(i, int(i in bad)) for i in range(300)] + [(301, None)], "doc_id long, toxic int")
    got = {r.doc_id: r.score for r in score_toxicity(docs, fit_toxicity(docs, labels)).collect()}
    assert len(got) == len(texts) + len(ODD)
    assert all((got[i] >= 0.3) == (i in bad) for i in range(300, 600))
    nothing = fit_toxicity(docs, labels.limit(0))
    assert all(0 <= r.score < 0.01 for r in score_toxicity(docs, nothing).collect())


@pytest.fixture
def tokenizer_path():
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    return os.path.join(folder, "word_bpe_49k.json")


def test_packing(spark, tokenizer_path):
    from tokenizers import Tokenizer

    texts = some_texts(150) + ODD + [" ".join(some_texts(9, 1)), "Don't <|endoftext|> e\u0301 \u00a0x\x1cy"]
    got = pack(table(spark, texts), tokenizer_path, size=512, with_ids=True).toPandas()
    tokenizer = Tokenizer.from_file(tokenizer_path)
    for i, t in enumerate(texts):
        own = got[got.doc_id == i].sort_values("start")
        ids = [*tokenizer.encode(t or "", add_special_tokens=False).ids, 2]
        assert np.concatenate(list(own.ids)).tolist() == ids
        assert own.start.tolist() == list(range(0, len(ids), 512)) and set(own.doc_tokens) == {len(ids)}
        assert all(zlib.crc32(x.astype("<u4").tobytes()) == c for x, c in zip(own.ids, own.ids_crc32))
    filled = got.sort_values(["sequence_id", "offset"]).groupby("sequence_id")
    for _, rows in filled:
        assert rows.offset.tolist() == [0, *rows.length.cumsum().tolist()[:-1]] and rows.length.sum() <= 512
    assert pack(table(spark, []), tokenizer_path).collect() == []


def test_plan_has_little_padding():
    rng = random.Random(1)
    counts = Counter(min(4096, int(rng.lognormvariate(5, 1)) + 1) for _ in range(50_000))
    fill = defaultdict(int)
    plan = sorted(plan_sequences(counts, 4096))
    for (length, rank, first, _), after in zip(plan, [*plan[1:], (0, 0, 0, 0)]):
        end = after[1] if after[0] == length else counts[length]
        for s in range(first, first + end - rank):
            fill[s] += length
    assert max(fill.values()) <= 4096
    assert sum(fill.values()) == sum(k * n for k, n in counts.items()) > 0.99 * 4096 * len(fill)
