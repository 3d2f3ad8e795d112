"""Personal data, URL verdicts and vector search against plain Python.
All addresses and numbers are made up."""

from __future__ import annotations

import hashlib
import math
import random
import re

import numpy as np
from pyspark.sql import functions as F

from epispark.llm import vector_search
from epispark.llm.personal_data import _luhn, personal_report
from epispark.llm.queries import URL_RULES
from epispark.llm.url_filter import Rule, judge_urls

digits = lambda m: [int(c) for c in m[0] if c in "0123456789"]
PERSONAL = [
    (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
    (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(p) < 256 for p in m[0].split("."))),
    (r"[0-9]([\x20-]?[0-9])+", lambda m: 14 <= len(digits(m)) <= 19 and _luhn(digits(m))),
    (r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 10 <= len(digits(m)) <= 15),
]


def test_personal_data_equals_plain_patterns(spark):
    rng = random.Random(2)
    bits = ["a.b@c.de", "@", "x@y", "1.2.3.4", "256.1.1.1", "0001.2.3.04", "4350172737198247", "4111 1111-1111 1111", "+1 (555) 555-3674", "+", " ", "-", ".", "7", "é", "call (555) 123-4567", "joe (at) mail (dot) com", "\n"]
    texts = [None, "", "1" * 5000, "a" * 5000 + "@"] + ["".join(rng.choices(bits, k=rng.randint(1, 12))) for _ in range(300)]
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)] + [(None, "x", 1)], "doc_id long, text string, votes int")
    rows = personal_report(docs).collect()
    assert len(rows) == len(texts) + 1
    for r in rows:
        text = "" if r.doc_id is None else texts[r.doc_id] or ""
        base = sorted((m.start(), k, m.end()) for k, (p, ok) in enumerate(PERSONAL) for m in re.finditer(p, text) if ok(m))
        names = [f"{('email', 'ip', 'card', 'phone')[k]}:{a}:{b}" for a, k, b in base]
        assert [r.n_email, r.n_ip, r.n_card, r.n_phone] == [sum(x[1] == k for x in base) for k in range(4)], text
        assert r.base_sha256 == hashlib.sha256(",".join(names).encode()).hexdigest(), text
        assert set(names) <= set(r.spans.split(",")) or not names
    assert personal_report(docs.limit(0)).count() == 0


def test_url_rules_and_ranks(spark):
    link = "<a href='https://{}/x'>"
    rows = [
        (1, "https://A.Example.ORG/es/1?x", None), (2, "http://example.org/en/12", ""), (3, "x://b.org/en/2#a", ""), (4, "https://shop.com/fr/", link.format("good.net")),
        (5, "https://bad.com/de/1", ""), (6, "https://spam.net/en/", link.format("bad.com") * 3), (7, "https://good.net", ""), (8, None, link), (9, "no scheme", ""), (9, "http://q?a://b/c", ""), (10, "https://a.org", ""),
    ]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    found = [(r.page_id, r.host, r.path, r.rule, r.verdict) for r in judge_urls(pages, URL_RULES).collect()]
    assert sorted(found, key=str) == sorted([
        (1, "a.example.org", "/es/1", "example.org/es/", "block"), (2, "example.org", "/en/12", "example.org/en/1", "block"), (3, "b.org", "/en/2", "org/", "allow"),
        (4, "shop.com", "/fr/", "com/fr/", "allow"), (5, "bad.com", "/de/1", "com/de/", "block"), (6, "spam.net", "/en/", None, "block"), (7, "good.net", "", None, "allow"),
        (8, "", "", None, "allow"), (9, "", "", None, "allow"), (9, "q", "", None, "allow"), (10, "a.org", "", None, "allow"),
    ], key=str)
    assert judge_urls(pages.limit(0), URL_RULES).count() == 0


def test_url_ranks_pass_hosts_without_pages(spark):
    rows = [(1, "https://bad.net/de/", ""), (2, "https://www.x.bad.net/", ""), (3, "https://a.b.c.bad.net/", ""), (4, "http://10.1.0.1/de/", ""), (5, "http://10.2.0.1/", "")]
    rules = [Rule("bad.net", "/de/", "block"), Rule("10.1.0.1", "/de/", "block")]
    found = judge_urls(spark.createDataFrame(rows, "page_id long, url string, html string"), rules).collect()
    assert {r.page_id: r.verdict for r in found} == {1: "block", 2: "block", 3: "block", 4: "block", 5: "allow"}


def plain_ranks(links, seeds, steps=400):
    """Personalised PageRank over {host: [linked hosts]} by its definition."""
    rank = dict(seeds)
    for _ in range(steps):
        moved = {h: 0.15 * s for h, s in seeds.items()}
        for host, targets in links.items():
            for target in targets:
                moved[target] = moved.get(target, 0) + 0.85 * rank.get(host, 0) / len(targets)
        rank = moved
    return rank


def test_url_ranks_reach_along_chains_and_equal_a_plain_pagerank(spark):
    # Twelve hosts, each linking to the next; only the last one is ruled.
    hosts = [f"h{k}.net" for k in range(12)]
    rows = [(k, f"http://{h}/", f'<a href="http://{n}/">' if n else None) for k, (h, n) in enumerate(zip(hosts, [*hosts[1:], None]))]
    rows += [(20, "http://bad.co.uk/", ""), (21, "http://honest.co.uk/", ""), (22, "http://www.bad.co.uk/", "")]
    rules = [Rule("h11.net", "/", "block"), Rule("bad.co.uk", "/", "block")]
    found = {r.host: r for r in judge_urls(spark.createDataFrame(rows, "page_id long, url string, html string"), rules).collect()}
    assert {h for h, r in found.items() if r.verdict == "allow"} == {"honest.co.uk"}
    back = {n: [h] for h, n in zip(hosts, hosts[1:])} | {"bad.co.uk": ["www.bad.co.uk"], "www.bad.co.uk": ["bad.co.uk"]}
    expected = plain_ranks(back, {"h11.net": 1 / 3, "bad.co.uk": 1 / 3, "www.bad.co.uk": 1 / 3})
    for host, r in found.items():
        assert abs((r.distrust or 0) - expected.get(host, 0)) < 1e-3


def test_vector_search_equals_all_products(spark, monkeypatch):
    monkeypatch.setattr(vector_search, "QUERIES", 3)
    monkeypatch.setattr(vector_search, "LONGEST", 20)
    rng = random.Random(4)
    rows = [(i, [rng.gauss(0, 1 + i % 5) for _ in range(24)]) for i in range(700)]
    rows += [(1000, rows[3][1]), (1001, rows[3][1]), (1100, None), (1200, [1.0, None]), (1300, [float("nan")] * 24), (1400, []), (None, [1.0])]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<double>").repartition(4)
    found = {(r.query_id, r["rank"]): (r.vec_id, r.score) for r in vector_search.top_inner_products(vectors, F.col("vec_id") % 100 == 0).collect()}
    good = {i: [math.floor(1024 * x) for x in v] for i, v in rows if i is not None and v and all(x is not None and math.isfinite(x) for x in v)}
    expected = {}
    for q in (i for i in good if i % 100 == 0):
        best = sorted((-sum(a * b for a, b in zip(good[q], v)), i) for i, v in good.items() if i != q)[:10]
        expected |= {(q, k): (i, -s) for k, (s, i) in enumerate(best, 1)}
    assert found == expected
    assert vector_search.top_inner_products(vectors.limit(0), F.lit(True)).count() == 0


def test_bounds_spare_most_products_where_vectors_differ():
    # Lengths fall off and most of the spread lies in a few dimensions.
    rng = np.random.default_rng(3)
    vectors = np.floor(rng.normal(0, 1000, (6000, 48)) * 0.8 ** np.arange(48) / (1 + np.arange(6000)[:, None] / 300))
    rotation = np.linalg.eigh(vectors.T @ vectors)[1][:, ::-1]
    ids, queries = np.arange(6000), np.arange(0, 6000, 100)
    block = vector_search.QueryBlock(queries, vectors[queries], rotation, 10)
    for at in range(0, 6000, 500):
        block.search(ids[at : at + 500], vectors[at : at + 500])
    for q, scores, found in zip(queries, block.scores, block.found):
        products = vectors @ vectors[q]
        best = sorted((i for i in ids if i != q), key=lambda i: (-products[i], i))[:10]
        assert found.tolist() == best and scores.tolist() == products[best].tolist()
    assert block.products < 0.25 * len(queries) * len(ids)
    block.floor = block.scores[:, -1]
    assert np.linalg.norm(vectors[block.found.ravel()], axis=1).min() >= block.least_length() > 0
