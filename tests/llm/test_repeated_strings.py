"""Removal of repeated strings against a search over all strings, on texts made up for the tests."""

from __future__ import annotations

import random
from collections import Counter

from trialspark.llm.common import those_in
from trialspark.llm.repeated_strings import LENGTH, common, compared_pieces, remove_repeated_strings, repeated_spans, suffix_order, trie_order


def test_orders_lose_no_text():
    rng = random.Random(5)
    assert sorted(trie_order([b"gggga", b"gggg", b"gggg"], [0, 1, 2], 4)) == [0, 1, 2]
    for _ in range(500):
        stem = bytes(rng.choices(b"ab", k=130))
        texts = [stem[: rng.randrange(118, 131)] + bytes(rng.choices(b"ab", k=rng.randrange(3))) for _ in range(rng.randrange(1, 30))]
        order = suffix_order(texts)
        assert sorted(order) == list(range(len(texts)))
        assert [texts[i] for i in order] == sorted(texts)


def test_what_is_left_equals_a_search_over_all_strings(spark):
    rng = random.Random(6)
    letters = lambda n: "".join(rng.choices("abcdé ", k=n))
    shared = [letters(n) for n in (350, 390, 397, 398, 399, 400, 401, 402, 430, 900)]
    texts = []
    for i in range(90):
        parts = [p for _ in range(rng.randrange(1, 4)) for p in (letters(rng.choice([0, 0, 1, 30, 300])), rng.choice(shared), letters(rng.randrange(3)))]
        texts.append("".join(parts) if i % 9 else "g" * rng.randrange(395, 460))
    data = [t.encode() for t in texts]
    starts = Counter(d[i : i + LENGTH] for d in data for i in range(len(d) - LENGTH + 1))
    want = []
    for d in data:
        gone = set()
        for i in range(len(d) - LENGTH + 1):
            if starts[d[i : i + LENGTH]] > 1:
                gone.update(range(i, i + LENGTH))
        want.append(bytes(b for i, b in enumerate(d) if i not in gone))
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "doc_id long, text string")
    got = {r.doc_id: bytes(r.kept) for r in remove_repeated_strings(docs).collect()}
    assert [got[i] for i in range(len(texts))] == want


def test_spans_around_an_anchor_reach_as_far_as_any_other_text():
    rng = random.Random(7)
    some = lambda n: bytes(rng.choices(b"ab", k=n))
    anchor = bytes(range(100, 200))
    for _ in range(300):
        heads, tails = ([some(rng.choice([0, 5, 150, 300])) for _ in range(3)] for _ in range(2))
        pairs = [((some(rng.randrange(9)) + rng.choice(heads))[-300:], anchor + rng.choice(tails)) for _ in range(rng.randrange(1, 12))]
        want = []
        for k, (a, b) in enumerate(pairs):
            shared = [(common(a[::-1], x[::-1]), common(b, y)) for x, y in pairs[:k] + pairs[k + 1 :]]
            fit = [s for s in shared if sum(s) >= LENGTH]
            want.append([(len(a) - max(x for x, _ in fit), len(a) + max(y for _, y in fit))] if fit else [])
        assert repeated_spans([a + b for a, b in pairs], [len(a) for a, _ in pairs]) == want


def test_a_passage_in_many_surroundings_takes_few_comparisons(monkeypatch):
    rng, calls = random.Random(8), []
    monkeypatch.setattr("trialspark.llm.repeated_strings.common", lambda *a: calls.append(1) or common(*a))
    texts = [rng.randbytes(100) + bytes(range(100, 200)) * 5 + rng.randbytes(100) for _ in range(400)]
    assert all(repeated_spans(texts, [300] * len(texts)))
    assert len(calls) < 20 * len(texts)


def test_pieces_of_many_anchors_travel_together(spark):
    shared = bytes(range(256)) * 2
    rows = [(anchor, k, 1 + k, b"xyz"[: 1 + k] + shared + b"%d" % k) for anchor in range(300) for k in range(2)]
    compared = compared_pieces(spark.createDataFrame(rows, "anchor long, content long, place int, bytes binary"))
    got = {(r.anchor, r.content): [tuple(s) for s in r.found] for r in compared.collect()}
    assert got == {(anchor, k): [(1 + k, 1 + k + len(shared))] for anchor in range(300) for k in range(2)}
    plan = compared._jdf.queryExecution().executedPlan().toString()
    assert "MapInArrow" in plan and "FlatMapGroups" not in plan


def test_rows_outside_a_join_are_kept_apart(spark):
    rows = spark.range(5000).selectExpr("id as row", "concat('text ', id) as text").unionByName(spark.createDataFrame([(None, "x")], "row long, text string"))
    inside, rest = those_in(rows, spark.range(0, 5000, 7).selectExpr("id as row"), "row")
    found, others = {r.row for r in inside.collect()}, {r.row for r in rest.collect()}
    assert found | others == {None, *range(5000)} and not found & others
    assert set(range(0, 5000, 7)) <= found and len(found) < 1000
    assert those_in(rows, rows.limit(0), "row")[0].count() == 0
