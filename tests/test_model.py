"""The six-table model on hand-made records, against worked-out results."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tests.fixtures import edge_staging, stored
from trialspark.plans import build, checks, reports


@pytest.fixture(scope="module")
def edge(spark, tmp_path_factory):
    base = str(tmp_path_factory.mktemp("edge"))
    stg = stored(edge_staging(spark), f"{base}/staging")
    return stg, build.normalize(stg, f"{base}/model")


def rows(df):
    return [tuple(r) for r in df.collect()]


def test_table_sizes(edge):
    _, m = edge
    sizes = {name: df.count() for name, df in m.tables().items()}
    assert sizes == {
        "organizations": 5,
        "trials": 9,
        "conditions": 7,
        "interventions": 7,
        "trial_conditions": 13,
        "trial_interventions": 12,
    }


def test_ids_dense_and_keys_valid(edge):
    _, m = edge
    for name, id_col in [
        ("organizations", "organization_id"),
        ("trials", "trial_id"),
        ("conditions", "condition_id"),
        ("interventions", "intervention_id"),
    ]:
        ids = sorted(r[0] for r in m.tables()[name].select(id_col).collect())
        assert ids == list(range(1, len(ids) + 1))
    assert all(r.passed for r in checks.validate(m).collect())
    assert checks.key_violations(m).count() == 0
    assert checks.orphan_links(m).count() == 0


def test_ranked_reports(edge):
    _, m = edge
    assert rows(reports.top_organizations(m)) == [("Beta", 4), ("Acme", 3), ("Gamma", 2)]
    assert rows(reports.trials_by_org_class(m)) == [("INDUSTRY", 3), ("NIH", 2), ("OTHER", 2), (None, 2)]
    assert rows(reports.top_conditions(m)) == [
        ("Flu", 4), ("COPD", 3), ("", 2), ("Asthma", 2), ("asthma", 2)
    ]
    assert rows(reports.trials_by_phase(m)) == [
        (None, 4), ("PHASE2", 3), ("PHASE1, PHASE2", 1), ("PHASE3", 1)
    ]
    assert rows(reports.trials_by_study_type(m)) == [("INT", 5), ("OBS", 4)]
    assert rows(reports.top_interventions(m)) == [("Placebo", 6), ("DrugA", 4), ("DrugC", 2)]
    assert rows(reports.top_condition_intervention_pairs(m)) == [
        ("COPD", "Placebo", 6),
        ("Asthma", "DrugA", 4),
        ("asthma", "Placebo", 4),
        ("Asthma", "Placebo", 2),
        ("COPD", "DrugA", 2),
        ("Flu", "DrugC", 2),
    ]
    assert rows(reports.trials_by_start_year(m)) == [(2020, 1), (2021, 1), (None, 7)]


def test_breakdowns(edge):
    _, m = edge
    assert sorted(rows(reports.organization_activity(m, view_name=None))) == [
        ("Acme", 3), ("Beta", 4), ("Gamma", 2)
    ]
    assert sorted(rows(reports.org_trials_by_study_type(m))) == [
        ("Acme", "INT", 3), ("Beta", "OBS", 4), ("Gamma", "INT", 2)
    ]
    got = rows(reports.phases_for_top_conditions(m))
    assert sorted(got, key=lambda r: (r[0], r[1] or "")) == sorted(
        [
            ("", None, 2), ("Asthma", "PHASE2", 1), ("Asthma", "PHASE3", 1), ("COPD", "PHASE2", 1),
            ("COPD", None, 2), ("Flu", "PHASE2", 2), ("Flu", None, 2), ("asthma", None, 2),
        ],
        key=lambda r: (r[0], r[1] or ""),
    )
    # Ordered by name, then trials descending, then phase with NULL last.
    assert [r[0] for r in got] == sorted(r[0] for r in got)


def test_view_is_registered(spark, edge):
    _, m = edge
    reports.organization_activity(m)
    assert spark.table("organization_activity").count() == 3


def test_group_sums_equal_total(edge):
    _, m = edge
    total = reports.total_trials(m).first()[0]
    for df, col in [
        (reports.trials_by_org_class(m), "trials"),
        (reports.trials_by_phase(m), "trials"),
        (reports.trials_by_study_type(m), "trials"),
        (reports.organization_activity(m, view_name=None), "trials"),
    ]:
        assert df.agg(F.sum(col)).first()[0] == total
