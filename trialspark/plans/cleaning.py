"""Cleaning the raw export before it is loaded."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trialspark import schemas
from trialspark.functions.text import trim_white_space
from trialspark.plans.record_model import distinct_records

LISTS = ("conditions", "interventions")


def _not_empty(c: Column) -> Column:
    return F.when(c != "", c)


def clean_value(column: str) -> Column:
    """The text without white space at its ends; NULL if nothing is left."""
    return _not_empty(trim_white_space(column)).alias(column)


def clean_list(column: str) -> Column:
    """The list's entries without white space at their ends, empty ones and repeats; NULL if none is left."""
    entries = F.filter(F.transform(F.split(column, ";"), trim_white_space), lambda e: e != "")
    return _not_empty(F.array_join(F.array_distinct(entries), ";")).alias(column)


def clean_records(stg: DataFrame) -> DataFrame:
    """Each distinct cleaned record of staging once. Cleaning the result changes nothing."""
    cleaned = stg.select(*(clean_list(c) if c in LISTS else clean_value(c) for c in schemas.STAGING_COLUMNS))
    return distinct_records(cleaned).select(*schemas.STAGING_COLUMNS)
