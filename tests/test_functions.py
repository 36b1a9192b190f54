"""Column expressions: list tokens, dates, folding and CSV tokenizing."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from trialspark.functions import (
    concat_text,
    fold_name,
    list_tokens,
)


def _one(spark, expr, value, dtype="string"):
    df = spark.createDataFrame([(value,)], f"v {dtype}")
    return df.select(expr(F.col("v")).alias("r")).first()["r"]


@pytest.mark.parametrize(
    "value, tokens",
    [
        (None, None),
        ("", []),
        ("a; ;b;", ["a", "", "b", ""]),
        ("a, b", ["a, b"]),
        ("\ta\n; x ", ["\ta\n", "x"]),
        ("Asthma;  COPD ; asthma", ["Asthma", "COPD", "asthma"]),
        ("a ;b", ["a ", "b"]),
    ],
)
def test_list_tokens(spark, value, tokens):
    assert _one(spark, list_tokens, value) == tokens


def test_concat_text_keeps_null(spark):
    df = spark.createDataFrame([("a", None), ("a", "b")], "x string, y string")
    assert [r[0] for r in df.select(concat_text("x", "y")).collect()] == [None, "ab"]


def test_fold_name(spark):
    assert _one(spark, fold_name, " \tAsthma \n") == "asthma"
    assert _one(spark, fold_name, "Chronic  Pain") == "chronic  pain"
