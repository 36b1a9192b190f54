"""Plan shape: no Python in the hot path, pruned scans, pushed filters."""

from __future__ import annotations

import contextlib
import io
import os

import pytest

from trialspark.plans import jobs

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas", "PythonUDF")

REPORTS = [
    "top_organizations",
    "top_condition_intervention_pairs",
    "organization_profile",
    "phases_for_top_conditions",
    "registry_top_pairs",
    "registry_top_interventions",
    "shared_title_report",
    "first_seen_records",
    "export_file_validation",
    "release_orphan_links",
]


def _plan(df) -> str:
    """The physical plan as ``explain`` prints it."""
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain()
    return out.getvalue()


@pytest.fixture(scope="module")
def small(data_root):
    return os.path.join(data_root, "sf0.001")


@pytest.mark.parametrize("name", REPORTS)
def test_no_python_evaluation(spark, small, name):
    plan = _plan(getattr(jobs, name)(spark, small))
    assert not [n for n in PYTHON_NODES if n in plan]


def test_scan_reads_only_needed_columns(spark, small):
    plan = _plan(jobs.registry_top_organizations(spark, small))
    assert "ReadSchema: struct<organization_full_name:string,organization_class:string>" in plan


def test_null_filters_reach_the_scan(spark, small):
    plan = _plan(jobs.registry_top_conditions(spark, small))
    assert "PushedFilters: [IsNotNull(brief_title)" in plan


def test_top_k_without_full_sort(spark, small):
    plan = _plan(jobs.top_conditions(spark, small))
    assert "TakeOrderedAndProject" in plan


def test_single_partition_steps_see_only_bucket_sizes(spark, small):
    from trialspark.plans.model import build_organizations
    from trialspark.sources.tables import staging

    df = build_organizations(staging(spark, small))
    lines = _plan(df).splitlines()
    singles = [i for i, line in enumerate(lines) if "Exchange SinglePartition" in line]
    assert singles
    for i in singles:
        # The row right under the exchange is the per-bucket size aggregate.
        assert "HashAggregate(keys=[__id_bucket" in lines[i + 1]
