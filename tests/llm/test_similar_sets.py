"""Similarity groups against brute force, on rows made up for the tests."""

from __future__ import annotations

import random

import pytest

from trialspark.llm import similar_sets
from trialspark.llm.common import lower_words
from trialspark.llm.similar_sets import components, keep_one_of_each, similar_groups


def find(parent, i):
    while parent[i] != i:
        i = parent[i]
    return i


def test_components_of_random_graphs(spark):
    rng = random.Random(5)
    for size, links in ((60, 40), (60, 90), (40, 39)):
        edges = [(k, k + 1) for k in range(size - 1)] if links == 39 else [(rng.randrange(size), rng.randrange(size)) for _ in range(links)]
        parent = {n: n for edge in edges for n in edge if edge[0] != edge[1]}
        for a, b in edges:
            if a != b:
                a, b = find(parent, a), find(parent, b)
                parent[max(a, b)] = min(a, b)
        rows = components(spark.createDataFrame(edges, "a long, b long")).collect()
        assert sorted((r.node, r.component) for r in rows) == sorted((n, find(parent, n)) for n in parent)


def shingle_set(text):
    words = lower_words(text)
    return {tuple(words)} if 0 < len(words) < 5 else {tuple(words[k : k + 5]) for k in range(len(words) - 4)}


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(3)
    words = [f"w{k}" for k in range(400)]
    texts = []
    for size in (3, 9, 30, 120, 700):
        for _ in range(6):
            base = rng.choices(words, k=size)
            texts.append(base)
            for edits in (0, 1, 1, 2, 5, 9):
                changed = list(base)
                for _ in range(edits):
                    changed[rng.randrange(size)] = rng.choice(words)
                texts.append(changed[: size - rng.randrange(1 + size // 6)])
    made = [(k, " ".join(t), "x") for k, t in enumerate(texts)]
    return made + [(9001, None, "x"), (9002, "", "x"), (9003, " \n", "x"), (None, "no id here", "x"), (5, made[5][1], "x"), (9004, "W1  w2", "x"), (9005, "w1\nw2", "x")]


def brute_force(sets):
    parent = {i: i for i in sets}
    for a in sets:
        for b in sets:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                x, y = find(parent, a), find(parent, b)
                parent[max(x, y)] = min(x, y)
    return {i: find(parent, i) for i in sets}


def test_groups_equal_brute_force(spark, rows):
    got = similar_groups(spark.createDataFrame(rows, "doc_id long, text string, component_id string")).collect()
    assert len(got) == len(rows)
    sets = {i: shingle_set(t) for i, t, _ in rows if i is not None}
    groups = brute_force(sets)
    assert {(r.doc_id, r.n_shingles, r.component_id) for r in got if r.doc_id is not None} == {(i, len(s), groups[i]) for i, s in sets.items()}
    assert [r.component_id for r in got if r.doc_id is None] == [None]


def test_documents_made_of_common_passages(spark, monkeypatch):
    """Every passage recurs in many documents, so no signature leads to a similar one alone."""
    monkeypatch.setattr(similar_sets, "SLICES", 1)
    rng = random.Random(8)
    passages = [[f"p{k}x{rng.randrange(10**6)}" for _ in range(40)] for k in range(24)]
    texts = []
    for _ in range(40):
        chosen = rng.sample(range(24), 9)
        other = chosen[:-1] + [rng.choice([k for k in range(24) if k not in chosen])]
        texts += [" ".join(w for k in picked for w in passages[k]) for picked in (chosen, other)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    expected = brute_force({i: shingle_set(t) for i, t in enumerate(texts)})
    assert len(set(expected.values())) > 20
    assert {r.doc_id: r.component_id for r in similar_groups(docs).collect()} == expected


def test_versions_of_a_document_link_one_by_one(spark):
    """Document 2 has two texts: a copy of document 1, and nearly that of document 3."""
    long = [f"v{k}" for k in range(100)]
    rows = [(1, "a b c d e f g"), (2, "a b c d e f g"), (2, " ".join(long)), (3, " ".join(long[:-3])), (4, "unlike all others")]
    got = similar_groups(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.doc_id, r.component_id) for r in got) == [(1, 1), (2, 1), (2, 1), (3, 1), (4, 4)]


def test_one_of_each_group_stays(spark, rows):
    docs = spark.createDataFrame(rows, "doc_id long, text string, component_id string")
    kept = keep_one_of_each(docs)
    assert kept.columns == docs.columns
    ids = [r.doc_id for r in kept.collect()]
    assert {9001, 9002, 9003, 9004, None} <= set(ids) and 9005 not in ids and 1 not in ids


def test_empty_table(spark):
    assert similar_groups(spark.createDataFrame([], "doc_id long, text string")).count() == 0
