"""Personal data: patterns against plain regular expressions, the network on texts it never saw.

All addresses and numbers are made up for the tests.
"""

from __future__ import annotations

import hashlib
import random
import re

import numpy as np
import pytest

from trialspark.llm import private_spans as ps

RNG = random.Random(8)
PROSE = [" ".join("".join(RNG.choices("abcdefghijé", k=RNG.randrange(2, 9))) for _ in range(60)) + ". " for _ in range(40)]


@pytest.fixture(scope="module")
def net():
    return ps.learn(ps.labelled_examples(PROSE, rounds=30))


def plainly(text):
    found = []
    luhn = lambda d: sum(int(c) if i % 2 == 0 else (int(c) * 2 - 9 if int(c) > 4 else int(c) * 2) for i, c in enumerate(reversed(d))) % 10 == 0
    digits = lambda t: re.sub("[^0-9]", "", t)
    checks = [
        (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda t: True),
        (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda t: all(int(p) <= 255 for p in t.split("."))),
        (r"[0-9]([\x20-]?[0-9])+", lambda t: 14 <= len(digits(t)) <= 19 and luhn(digits(t))),
        (r"\+[0-9][\x20().0-9-]+[0-9]", lambda t: 10 <= len(digits(t)) <= 15),
    ]
    for kind, (pattern, check) in enumerate(checks):
        found += [(m.start(), kind, m.end()) for m in re.finditer(pattern, text) if check(m[0])]
    return sorted(found)


def test_patterns_equal_plain_expressions():
    rng = random.Random(2)
    bits = ["a", "b.c", "@", "@", ".", ".", "-", " ", "+", "+1", "(", ")", "é", "\n", "255", "256", "0", "7", "12", "4111111111111111", "5500-0000 0000 0004", "01.2.3.4", "x@y.zz"]
    for _ in range(8000):
        text = "".join(rng.choices(bits, k=rng.randrange(1, 14)))
        assert ps.pattern_spans(text) == plainly(text), text


def test_patterns_take_linear_time():
    for text in ("a" * 2_000_000, "1" * 2_000_000, "1.1." * 500_000 + "x", "+" + "1 " * 500_000 + "(", "a@" * 500_000):
        ps.pattern_spans(text)


def test_gradients_equal_differences():
    net, rng = ps.new_tagger(), np.random.default_rng(0)
    chars, tags = rng.integers(32, 120, (9, 3)).astype(np.uint8), rng.integers(0, ps.TAGS, (9, 3))
    for weights, gradient in zip(net.parts(), ps.gradients(net, chars, tags)[1], strict=True):
        at, step = np.unravel_index(np.abs(gradient).argmax(), gradient.shape), 1e-2
        own = weights[at]
        weights[at] = own + step
        high = ps.gradients(net, chars, tags)[0]
        weights[at] = own - step
        low = ps.gradients(net, chars, tags)[0]
        weights[at] = own
        assert abs(gradient[at] - (high - low) / (2 * step)) < 0.01 * max(1, abs(gradient[at]))


def test_best_tags_equal_all_sequences(net):
    from itertools import product

    scores = np.random.default_rng(1).standard_normal((5, ps.TAGS, 30)).astype(np.float32) * 3
    total = lambda tags, w: sum(scores[p, t, w] for p, t in enumerate(tags)) + sum(net.follow[a, b] for a, b in zip(tags, tags[1:]))
    want = [max(product(range(ps.TAGS), repeat=5), key=lambda tags, w=w: total(tags, w)) for w in range(30)]
    assert [tuple(t) for t in ps.best_tags(net, scores.copy()).T] == want


def test_network_finds_other_notations_and_leaves_prose_alone(net):
    held_out = ps.labelled_examples([p[::-1] for p in PROSE], seed=77, rounds=10)
    hit = total = wrong = 0
    for (text, spans), tags in zip(held_out, ps.tag_text(net, [t for t, _ in held_out]), strict=True):
        usual = ps.pattern_spans(text)
        found = {*usual, *ps.network_spans(text, tags, usual)}
        able = {s for s in spans if ps.holds(s[1], text[s[0] : s[2]])}
        hit, total, wrong = hit + len(able & found), total + len(able), wrong + len(found - set(spans))
    assert hit >= 0.9 * total > 100
    assert wrong <= 0.02 * total
    assert not any(t.any() and ps.network_spans(p, t, []) for p, t in zip(PROSE, ps.tag_text(net, PROSE), strict=True))


def test_long_texts_are_read_to_the_end(spark, net):
    value = "oana.21 [at] mail [dot] org"
    long = PROSE[0] * 600 + value + " " + PROSE[1] * 300
    rows = [(1, None, "x"), (2, "", "x"), (3, long, "x"), (3, long, "x"), (None, "to 10.0.0.1, please", "x")]
    found = [(r.doc_id, r.usual, r.added) for r in ps.private_spans(spark.createDataFrame(rows, "doc_id int, text string, usual string"), net).collect()]
    start = long.index(value)
    assert sorted(found, key=str) == sorted(
        [(1, [], []), (2, [], []), (None, [("ip", 3, 11)], []), *[(3, [], [("email", start, start + len(value))])] * 2], key=str
    )
    assert ps.masked(long[start - 2 :], [("email", 2, 2 + len(value))])[2:9] == "[email]"
    assert ps.private_spans(spark.createDataFrame([], "doc_id long, text string"), net).count() == 0


def test_learning_without_documents(spark):
    assert ps.learn(ps.labelled_examples([])[:5], steps=2).follow.shape == (ps.TAGS, ps.TAGS)


def test_query_lists_spans_as_text(spark, sf001):
    from trialspark.llm.jobs import private_spans, read

    texts = {r.doc_id: r.text for r in read(spark, sf001, "documents").collect()}
    written = lambda spans: ",".join(f"{ps.KINDS[k]}:{a}:{b}" for a, k, b in spans)
    got = private_spans(spark, sf001).collect()
    assert len(got) == len(texts)
    for r in got:
        usual = plainly(texts[r.doc_id] or "")
        assert [r.n_email, r.n_ip, r.n_card, r.n_phone] == [sum(k == i for _, k, _ in usual) for i in range(4)]
        assert r.base_sha256 == hashlib.sha256(written(usual).encode()).hexdigest()
        assert not usual or set(written(usual).split(",")) <= set(r.spans.split(","))
