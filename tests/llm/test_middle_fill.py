"""Rearranged documents against a plain computation, on texts made up for the tests."""

from __future__ import annotations

import hashlib

import pytest

from trialspark.llm import middle_fill


def plainly(doc_id, text):
    """(form, prefix, middle, output) by slicing the whole text."""
    text = text or ""
    key = hashlib.sha256(f"1:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h = [int(key[8 * i : 8 * i + 8], 16) for i in range(4)]
    if text == "" or "<P>" in text or "<S>" in text or "<M>" in text or h[2] % 100 >= 90:
        return "plain", None, None, text
    a, b = sorted([h[0] % (len(text) + 1), h[1] % (len(text) + 1)])
    if h[3] % 100 < 20:
        return "spm", a, b - a, f"<S>{text[b:]}<P>{text[:a]}<M>{text[a:b]}"
    return "psm", a, b - a, f"<P>{text[:a]}<S>{text[b:]}<M>{text[a:b]}"


@pytest.mark.parametrize("size", [1000, 1 << 16])
def test_output_and_restored_text(spark, size):
    texts = [None, "", "a", "héé 日本 😀", "x" * 200_000, "holds a <S> marker", "<P>", "< P > M>", "one\r\ntwo\x00"]
    rows = [(i, t, -1, "other") for i, t in enumerate(texts * 12)] + [(3, "twice", 0, "")] * 2 + [(None, "no id", 0, "")]
    docs = spark.createDataFrame(rows, "doc_id int, text string, place int, form string").repartition(5)
    digest = lambda t: hashlib.sha256(t.encode()).hexdigest()
    want = []
    for doc_id, text, *_ in rows:
        form, prefix, middle, output = plainly(doc_id, text)
        want.append((doc_id, len(text or ""), form, prefix, middle, digest(output), digest(text or "")))
    assert {w[2] for w in want} == {"plain", "psm", "spm"}
    got = [tuple(r) for r in middle_fill.fill_in_middle_digests(docs, size=size).collect()]
    assert sorted(got, key=str) == sorted(want, key=str)
    texts_out = [(r.doc_id, r.form, digest(r.text)) for r in middle_fill.fill_in_middle(docs, size=size).collect()]
    assert sorted(texts_out, key=str) == sorted(((w[0], w[2], w[5]) for w in want), key=str)


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert middle_fill.fill_in_middle_digests(docs).count() == middle_fill.fill_in_middle(docs).count() == 0


def test_one_shuffle(spark):
    docs = spark.createDataFrame([(1, "a")], "doc_id long, text string")
    plan = middle_fill.fill_in_middle_digests(docs)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange") == 1
