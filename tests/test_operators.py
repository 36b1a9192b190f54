"""Generic operators: ids, key checks, salted joins, snapshots, inserts."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tests.oracle_compare import normalize
from trialspark.operators.keys import (
    value_counts,
    foreign_key_violations,
    holds_pairs_once,
    primary_key_violations,
    surrogate_keys,
)
from trialspark.operators.skew import expanding_join, key_parts


def _rows(df):
    return normalize([tuple(r) for r in df.collect()], ordered=False)


def test_surrogate_keys_dense_and_stable(spark):
    df = spark.range(0, 5000).select((F.col("id") % 1234).alias("k"), F.col("id").alias("v"))
    a = surrogate_keys(df, "sid", ["k", "v"], buckets=7)
    ids = sorted(r.sid for r in a.collect())
    assert ids == list(range(1, 5001))
    b = surrogate_keys(df.repartition(13), "sid", ["k", "v"], buckets=7)
    assert _rows(a.select("k", "v", "sid")) == _rows(b.select("k", "v", "sid"))
    c = surrogate_keys(df, "sid", ["k", "v"], start=101, buckets=3)
    assert sorted(r.sid for r in c.collect()) == list(range(101, 5101))


@pytest.mark.parametrize("hot_side", ["left", "right"])
def test_hot_keys_on_either_side_are_split(spark, hot_side):
    # One key holds a third of one side's rows; another has rows on one side only.
    many = spark.range(0, 3000).select(
        F.when(F.col("id") % 3 == 0, F.lit("hot")).otherwise((F.col("id") % 50).cast("string")).alias("k"),
        F.col("id").alias("v"),
    )
    few = spark.createDataFrame(
        [("hot", 1), ("hot", 2), ("7", 3), (None, 4)] + [(str(i), 10 + i) for i in range(20)], "k string, w int"
    )
    left, right = (many, few) if hot_side == "left" else (few, many)
    hot, partitions = key_parts(left, right, ["k"], 100)
    rows = hot.collect()
    assert [(r.k, r["__across"], r["__along"]) for r in rows] == [("hot", *((20, 1) if hot_side == "left" else (1, 20)))]
    assert len(rows) < partitions
    got = expanding_join(left, right, ["k"], rows_per_task=100)
    assert _rows(got.select("k", "v", "w")) == _rows(many.join(few, "k").select("k", "v", "w"))


def test_key_hot_on_both_sides_makes_few_copies(spark):
    left = spark.range(0, 900).select(F.lit("hot").alias("k"), F.col("id").alias("v"))
    right = spark.range(0, 400).select(F.lit("hot").alias("k"), F.col("id").alias("w"))
    (row,) = key_parts(left, right, ["k"], 1000)[0].collect()
    across, along = row["__across"], row["__along"]
    assert across * along >= 360 and 900 * along + 400 * across < 1.1 * 2 * (360 * 900 * 400) ** 0.5
    got = expanding_join(left, right, ["k"], rows_per_task=1000)
    assert got.count() == got.distinct().count() == 900 * 400


def test_primary_and_foreign_key_checks(spark):
    parent = spark.createDataFrame([(1,), (2,), (2,), (None,)], "id bigint")
    v = {(r.id, r.problem): r.row_count for r in primary_key_violations(parent, ["id"]).collect()}
    assert v == {(2, "duplicate"): 2, (None, "null"): 1}
    child = spark.createDataFrame([(1,), (3,), (3,), (None,)], "id bigint")
    orphans = [(r.orphan_id, r.row_count) for r in foreign_key_violations(child, parent, "id").collect()]
    assert orphans == [(3, 2)]


def test_expanding_join_equals_plain_join(spark):
    # A key with many rows on both sides multiplies; another is one-sided.
    left = spark.range(0, 2000).select(
        F.when(F.col("id") % 4 == 0, F.lit("many")).otherwise((F.col("id") % 97).cast("string")).alias("k"),
        F.col("id").alias("a"),
    )
    right = spark.range(0, 300).select(
        F.when(F.col("id") % 2 == 0, F.lit("many")).otherwise((F.col("id") % 31).cast("string")).alias("k"),
        F.col("id").alias("b"),
    )
    plain = left.join(right, "k").select("k", "a", "b")
    for rows_per_task in (100, 10_000_000):
        got = expanding_join(left, right, ["k"], salt_by=["a"], rows_per_task=rows_per_task)
        assert _rows(got.select("k", "a", "b")) == _rows(plain)


def test_repeated_and_missing_pairs_are_found_in_any_order(spark):
    # Second numbers below zero, on both sides of a word's and of a group's edge.
    rows = [(a, b) for a in (1, 2, -7) for b in (-300, -1, 0, 1, 63, 64, 255, 256, 1 << 40)]
    table = lambda found: spark.createDataFrame(found, "a long, b long").repartition(3)
    assert holds_pairs_once(table(rows), ["a", "b"])
    assert holds_pairs_once(table([]), ["a", "b"])
    for extra in ((2, 64), (-7, -300), (1, 1 << 40), (None, 5), (5, None), (None, None)):
        assert not holds_pairs_once(table([*rows, extra]), ["a", "b"]), extra


def test_counts_of_values_are_exact_and_ids_travel_as_bits(spark):
    rows = [(i % 5000 - 300 if i % 7 else None, None if i % 3 else str(i % 11)) for i in range(20000)]
    df = spark.createDataFrame([*rows, (2**62, ""), (-(2**63), "a"), (2**63 - 1, "A")], "id long, name string")
    for column in df.columns:
        want = df.agg(F.count("*"), F.count(F.when(F.col(column).isNull(), 1)), F.countDistinct(column)).first()
        assert tuple(value_counts(df, column).first()) == tuple(want)
    assert value_counts(df.limit(0), "id").first().asDict() == {"row_count": 0, "null_count": 0, "distinct_count": 0}
    assert "shiftright" in value_counts(df, "id")._jdf.queryExecution().analyzed().toString()


def test_small_joins_run_in_few_tasks(spark):
    rows = spark.range(0, 50).select(F.col("id").alias("k"))
    width = int(spark.conf.get("spark.sql.shuffle.partitions"))
    spark.conf.set("spark.sql.shuffle.partitions", "200")
    try:
        assert key_parts(rows, rows, ["k"], 1000)[1] < 50
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", str(width))
