"""Fill-in-the-middle documents against a plain version, and back again."""

import hashlib
import random
import re

import pytest

from monthwise.llm.fill_middle import fill_in_middle, restored

UNITS = {"word": r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+", "line": r"[^\n]*\n|[^\n]+"}


def plainly(doc_id, text, unit, percent, suffix_first):
    text = text or ""
    parts = re.findall(UNITS[unit], text)
    digest = hashlib.sha256(f"42:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    draws = [int(digest[8 * k : 8 * k + 8], 16) for k in range(4)]
    low, high = sorted(d % (len(parts) + 1) for d in draws[:2])
    prefix, middle, suffix = ("".join(p) for p in (parts[:low], parts[low:high], parts[high:]))
    if not text or re.search("<[PSM]>", text) or draws[2] % 100 >= percent:
        return doc_id, len(parts), "plain", text, None, None
    if draws[3] % 100 < suffix_first:
        return doc_id, len(parts), "spm", f"<S>{suffix}<P>{prefix}<M>{middle}", len(prefix), len(middle)
    return doc_id, len(parts), "psm", f"<P>{prefix}<S>{suffix}<M>{middle}", len(prefix), len(middle)


@pytest.mark.parametrize("unit,percent,suffix_first", [("word", 50, 80), ("word", 100, 50), ("line", 100, 50)])
def test_matches_plain_version(spark, unit, percent, suffix_first):
    rng = random.Random(4)
    texts = ["".join(rng.choices("ab é\n\t\r漢😀<SP>", k=rng.randint(0, 90))) for _ in range(600)]
    texts += [None, "", " ", "\n", "x", "<P>", "a <M> b", "<<P", "P>", "é" * 70_001, "a\x1c b\x85c d", "word " * 50_000]
    rows = [(i, t, "x", 7) for i, t in enumerate(texts)] + [(None, "no id at all", "y", 8), (3, "shared id", "y", 8)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, form string, one int")
    made = fill_in_middle(docs, percent, suffix_first, unit)
    back = made.select("*", restored(made["output"], made["form"]).alias("text")).collect()
    expected = [plainly(r[0], r[1], unit, percent, suffix_first) for r in rows]
    assert sorted((tuple(r)[:6] for r in back), key=str) == sorted(expected, key=str)
    assert sorted(r.text for r in back) == sorted(t or "" for _, t, *_ in rows)
    assert len({r.form for r in back}) == 3


def test_empty_table(spark):
    assert fill_in_middle(spark.createDataFrame([], "doc_id long, text string")).collect() == []
