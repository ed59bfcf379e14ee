"""URL rules and chat formatting against plain Python."""

import hashlib
import random
import time

from monthwise.llm.chat_format import chat_digests, final_messages, loss_text, read_back, render
from monthwise.llm.url_filter import judge_urls

RULES = [("net", "/", "block"), ("a.net", "/en/", "allow"), ("b.com", "", "block"), ("b.com", "/x", "allow"), ("b.com", "/x", "block"), ("", "", "block")]


def verdict(url):
    rest = url.partition("://")[2] if url and "://" in url else ""
    end = min((rest.find(c) for c in "/?#" if c in rest), default=len(rest))
    host, rest = rest[:end], rest[end:]
    host = "".join(c.lower() if c.isascii() else c for c in host)
    path = rest[: min((rest.find(c) for c in "?#" if c in rest), default=len(rest))]
    fits = [(len(h + p), h + p, v) for h, p, v in RULES if (host == h or host.endswith("." + h)) and path.startswith(p)]
    return host, path, *(max(fits)[1:] if fits else (None, "allow"))


def test_url_rules(spark):
    urls = ["http://A.net/en/1", "https://x.a.NET/en/", "ftp://a.net/de?x=/en/", "http://anet/", "//a.net/", None, "", "http://b.com", "http://www.b.com/xy#f", "http://É.b.com:80/", "x://net/://a.net/en/", "http://c.org", "http://a.net"]
    pages = spark.createDataFrame([(i, u, "r", "k") for i, u in enumerate(urls * 2)], "page_id long, url string, rule string, key string")
    rules = spark.createDataFrame(RULES, "host string, path string, verdict string")
    got = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in judge_urls(pages, rules).collect()}
    assert got == {i: verdict(u) for i, u in enumerate(urls * 2)}
    assert {r.verdict for r in judge_urls(pages, rules.limit(0)).collect()} == {"allow"}
    many = spark.range(3000).selectExpr("concat('h', id, '.com') host", "'/p' path", "'block' verdict")
    listed = spark.range(4000).selectExpr("id page_id", "concat('http://h', id, '.com/p') url")
    assert judge_urls(listed, many).filter("verdict = 'block'").count() == 3000
    assert judge_urls(pages.limit(0), rules).collect() == []


def test_long_host_and_clashing_columns(spark):
    urls = [f"http://{'a.' * 20_000}net/en/", "http://x.a.net/en/"]
    pages = spark.createDataFrame([(u, "x", 1, "y") for u in urls], "url string, best string, filter int, url_host string")
    start = time.monotonic()
    got = judge_urls(pages, spark.createDataFrame(RULES, "host string, path string, verdict string"))
    assert got.columns == ["url", "best", "filter", "url_host", "host", "path", "rule", "verdict"]
    assert {(r.url, r.best, r.rule, r.verdict) for r in got.collect()} == {(u, "x", "a.net/en/", "allow") for u in urls}
    assert time.monotonic() - start < 30


def test_events_fold_into_messages(spark):
    events = [  # a made-up conversation
        (1, 1, 1, "user", "delta", "Hel"),
        (1, 2, 1, "user", "delta", "lo"),
        (1, 3, 2, "assistant", "delta", "draft"),
        (1, 4, 2, None, "regenerate", None),
        (1, 5, 2, "assistant", "delta", "Good "),
        (1, 6, 1, "user", "edit", "Hi"),
        (1, 7, 2, "assistant", "delta", "day"),
        (1, 8, 1, "user", "delta", "!"),
        (2, 1, 1, None, "delta", None),
    ]
    log = spark.createDataFrame(events, "conv_id long, seq long, message long, role string, kind string, text string")
    got = sorted(final_messages(log).collect())
    assert [tuple(r) for r in got[:2]] == [(1, 1, "user", "Hi!"), (1, 3, "assistant", "Good day")]
    assert (got[2].role, got[2].text) == (None, "")
    assert chat_digests(log.limit(0)).collect() == []


def test_texts_read_back(spark):
    rng = random.Random(8)
    parts = ["<", "[", "</s>", "<s>", "[INST]", "[/INST]", "\\", "s>", "/", "\n", "é", "$1", " ", "<\\s>", "INST]"]
    chats = {c: [(rng.choice(["user", "assistant", "a b\n<s>", None]), "".join(rng.choices(parts, k=rng.randint(0, 9)))) for _ in range(rng.randint(1, 7))] for c in range(150)}
    rows = [(c, i, role, text) for c, turns in chats.items() for i, (role, text) in enumerate(turns)]
    out = render(spark.createDataFrame(rows, "conv_id long, position long, role string, text string"))
    for r in out.select("conv_id", "formatted", read_back(out.formatted).alias("turns"), loss_text(out.formatted, out.loss_mask).alias("loss")).collect():
        turns = chats[r.conv_id]
        assert [tuple(t) for t in r.turns] == [(role or "", text) for role, text in turns]
        assert r.loss == "".join(text for role, text in turns if role == "assistant")
        assert r.formatted.count("</s>") == r.formatted.count("<s>") == len(turns)
        assert "[INST]" not in r.formatted and "[/INST]" not in r.formatted
    digests = chat_digests(spark.createDataFrame([(1, 1, 1, "user", "delta", "x")], "conv_id long, seq long, message long, role string, kind string, text string")).first()
    assert digests.turns_sha256 == hashlib.sha256(b"user\nx\n").hexdigest() and digests.loss_chars == 0
