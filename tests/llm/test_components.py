"""Connected components against a plain search, on long paths, crowded nodes and rings."""

import random

import pytest

from monthwise.llm import components as cc


def searched(links):
    near = {}
    for a, b in links:
        if a != b:
            near.setdefault(a, set()).add(b)
            near.setdefault(b, set()).add(a)
    found = {}
    for start in sorted(near):
        todo = [start] if start not in found else []
        while todo:
            at = todo.pop()
            if at not in found:
                found[at] = start
                todo += near[at]
    return found


def graph(seed):
    rng = random.Random(seed)
    ids = rng.sample(range(-(2**61), 2**61), 400)
    path = list(zip(ids[:150], ids[1:150]))
    crowd = [(ids[150], x) for x in ids[151:250]]
    ring = list(zip(ids[250:300], ids[251:300] + ids[250:251]))
    loose = [tuple(rng.sample(ids[300:], 2)) for _ in range(40)]
    links = path + crowd + ring + loose + loose[:5] + [(b, a) for a, b in ring[:5]] + [(7, 7)]
    rng.shuffle(links)
    return links


@pytest.mark.parametrize("held", [cc.LINKS, 3])
def test_components(spark, monkeypatch, held):
    monkeypatch.setattr(cc, "LINKS", held)
    links = graph(held)
    rows = cc.components(spark.createDataFrame(links, "a long, b long").repartition(7)).collect()
    assert len(rows) == len({r.id for r in rows})
    assert {r.id: r.component for r in rows} == searched(links)


def test_no_links(spark):
    assert cc.components(spark.createDataFrame([(1, 1)], "a long, b long")).count() == 0
