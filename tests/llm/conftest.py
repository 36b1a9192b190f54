"""Python workers of the test session must find the library."""

from __future__ import annotations

import os

import pytest

import trialspark


@pytest.fixture(scope="session", autouse=True)
def workers_find_the_library(spark):
    root = os.path.dirname(os.path.dirname(os.path.abspath(trialspark.__file__)))
    spark.sparkContext.environment["PYTHONPATH"] = root
