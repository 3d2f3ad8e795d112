"""Near duplicates against a comparison of all pairs."""

from __future__ import annotations

import random

import numpy as np
import pytest

from epispark.llm import near_duplicates as near
from epispark.llm.components import components


def brute(rows, size, percent):
    sets = {}
    for doc_id, text in rows:
        w = (text or "").lower().split()
        sets[doc_id] = {tuple(w[i : i + size]) for i in range(max(1, len(w) - size + 1))} if w else set()
    group = {i: i for i in sets}
    for a in sets:
        for b in sets:
            common = len(sets[a] & sets[b])
            if common and 100 * common >= percent * (len(sets[a]) + len(sets[b]) - common) and group[a] != group[b]:
                low, high = sorted((group[a], group[b]))
                group = {k: low if v == high else v for k, v in group.items()}
    return {i: (len(sets[i]), group[i]) for i in sets}


def texts(seed=1):
    """Families of edited copies, texts that only share a passage, odd rows."""
    rng = random.Random(seed)
    words = [f"w{i}" for i in range(300)]
    passage = " ".join(rng.choices(words, k=40))
    rows = [None, "", " \t\n", "One", "one", "One two", "x " * 3000, "x y " * 4000]
    for _ in range(12):
        base = rng.choices(words, k=rng.randint(5, 200))
        for _ in range(rng.randint(1, 12)):
            copy = list(base)
            for _ in range(rng.randint(0, 4)):
                copy[rng.randrange(len(copy))] = rng.choice(words)
            rows.append(" ".join(copy))
        rows.append(passage + " " + " ".join(rng.choices(words, k=60)))
    return list(enumerate(rows, 10))


@pytest.mark.parametrize("size,percent,cell", [(4, 85, near.CELL), (5, 80, 3000)])
def test_equals_all_pairs(spark, monkeypatch, size, percent, cell):
    monkeypatch.setattr(near, "CELL", cell)  # small cells cut clusters into blocks
    rows = texts()
    docs = spark.createDataFrame([(i, t, "x") for i, t in rows], "doc_id long, text string, n string")
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in near.near_duplicates(docs, size, percent).collect()}
    assert found == brute(rows, size, percent)


def test_null_and_repeated_ids_and_no_rows(spark):
    rows = [(None, "same words here now"), (7, "same words here now"), (7, "same words here now"), (None, "alone")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = sorted((str(r.doc_id), str(r.component_id)) for r in near.near_duplicates(docs).collect())
    assert found == [("7", "7"), ("7", "7"), ("None", "7"), ("None", "None")]
    assert near.near_duplicates(docs.limit(0)).count() == 0


def test_an_id_with_a_text_and_a_blank_row(spark):
    text = " ".join(f"w{i}" for i in range(60))
    docs = spark.createDataFrame([(1, text), (1, " \n"), (2, text + " more")], "doc_id long, text string")
    found = sorted(tuple(r) for r in near.near_duplicates(docs).collect())
    assert found == [(1, 0, 1), (1, 56, 1), (2, 57, 1)]


def test_components_of_a_long_chain_and_a_star(spark):
    chain = [(i, i + 1) for i in range(100, 300)]
    star = [(1000, i) for i in range(1001, 1200)] + [(5, 5)]
    found = dict(components(spark.createDataFrame(chain + star, "a long, b long")).collect())
    assert found == {**{i: 100 for i in range(100, 301)}, **{i: 1000 for i in range(1000, 1200)}}


def test_search_keeps_every_link_of_a_large_family():
    rng = np.random.default_rng(3)
    base = rng.integers(0, 2**60, 100).astype(np.uint64)
    sets = [np.unique(np.concatenate((rng.choice(base, 96, replace=False), rng.integers(0, 2**60, 4).astype(np.uint64)))) for _ in range(80)]
    label = near.linked(sets, 85)
    for a, x in enumerate(sets):
        for b, y in enumerate(sets):
            common = len(np.intersect1d(x, y))
            if 100 * common >= 85 * (len(x) + len(y) - common):
                assert label[a] == label[b]


def test_search_keeps_links_among_many_other_texts():
    """Places in the inverted lists exceed 32 bits here."""
    rng = np.random.default_rng(4)
    others = np.sort(rng.integers(0, 2**62, (3000, 250)).astype(np.uint64), axis=1)
    last = np.uint64(2**63) + np.arange(105, dtype=np.uint64)
    label = near.linked([*others, last[:100], last[5:]], 85)
    assert label[3000] == label[3001]
    assert len(set(label)) == 3001


def test_texts_that_share_only_common_phrases_form_no_cluster(spark, monkeypatch):
    """Every text has a phrase in common with others, but none is a copy."""
    rng, seen = random.Random(5), []
    phrases = [" ".join(f"p{k}w{i}" for i in range(8)) for k in range(40)]
    rows = [(i, " ".join([f"t{i}n{j}" for j in range(60)] + rng.sample(phrases, 3))) for i in range(400)]
    rows += [(1000, rows[7][1] + " end"), (1001, rows[7][1] + " other end")]
    monkeypatch.setattr(near, "_cells", lambda members, deal=near._cells: seen.extend(members.collect()) or deal(members))
    found = near.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).where("doc_id != component_id").collect()
    assert sorted((r.doc_id, r.component_id) for r in found) == [(1000, 7), (1001, 7)]
    assert sorted(r.doc_id for r in seen) == [7, 1000, 1001]


def test_search_joins_every_family_of_a_large_group():
    rng = np.random.default_rng(6)
    bases = rng.integers(0, 2**63, (800, 600)).astype(np.uint64)
    copies = [np.unique(np.concatenate((base[rng.random(600) > 0.02], rng.integers(0, 2**63, 10).astype(np.uint64)))) for base in bases for _ in range(8)]
    label = near.linked(copies, 85).reshape(800, 8)
    assert (label == label[:, :1]).all()
    assert len(set(label[:, 0])) == 800


def test_a_group_gives_no_more_candidates_than_it_has_texts_and_signatures(spark):
    """Sixty copies with one word changed each make 1,770 pairs."""
    words = [f"w{i}" for i in range(120)]
    rows = [(k, " ".join([*words[:k], f"own{k}", *words[k + 1 :]])) for k in range(20, 80)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    classes = near._profiles(docs, 4).withColumnRenamed("doc_id", "class_id")
    edges = near._candidates(docs, classes, 4, 85).distinct()
    assert len({r.component for r in components(edges).collect()}) == 1
    assert edges.count() < 600


def test_members_of_a_joined_group_are_not_searched_again(monkeypatch):
    rng, probed = np.random.default_rng(7), []
    base = np.sort(rng.integers(0, 2**63, 200).astype(np.uint64))
    copies = [np.sort(np.append(np.delete(base, k % 200), np.uint64(2**63 + k))) for k in range(1500)]
    other = np.sort(np.append(base[20:], np.uint64(5)))  # linked with the copies as well
    monkeypatch.setattr(near.np, "searchsorted", lambda *x, search=np.searchsorted: probed.append(1) or search(*x))
    assert len(set(near.linked([*copies, other], 85))) == 1
    assert len(probed) < 50
