"""Sorting by a count and keeping the largest groups, with explicit ties."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def sort_by_count(df: DataFrame, count_col: str, ties: Sequence[str]) -> DataFrame:
    """Largest count first; ties by ``ties`` ascending with NULL last."""
    return df.orderBy(F.col(count_col).desc(), *(F.col(c).asc_nulls_last() for c in ties))


def top_k(df: DataFrame, count_col: str, k: int, ties: Sequence[str]) -> DataFrame:
    """The ``k`` largest groups in :func:`sort_by_count` order.

    Planned as a distributed top-k (each partition keeps ``k`` rows), so no
    task sorts the whole input.
    """
    return sort_by_count(df, count_col, ties).limit(k)
