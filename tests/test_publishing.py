"""Publishing, keyed loads, comparison and cleaning, on rows made up for the tests."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql import functions as F

from tests.fixtures import edge_staging, stored
from trialspark import schemas
from trialspark.plans import checks, cube, jobs, published, reports
from trialspark.plans.build import normalize
from trialspark.plans.cleaning import clean_records
from trialspark.plans.comparison import change_report
from trialspark.plans.keyed_load import load_outcomes, load_with_keys
from trialspark.plans.model import Model
from trialspark.plans.record_model import record_linked_model, trial_link_counts


@pytest.fixture(scope="module")
def model(spark):
    """A made-up release with every kind of key fault."""
    rows = {
        "organizations": [(1, "Acme", "INDUSTRY"), (1, "Acme Ltd", "INDUSTRY"), (2, None, "NIH"), (None, "Lost", "NIH")],
        "trials": [(10, 1), (10, 1), (11, None), (12, 99), (12, 2), (None, 1), (13, 98)],
        "conditions": [(5, "Flu"), (6, "Gout"), (6, "gout")],
        "interventions": [(7, "Placebo", "a"), (8, "Placebo", None)],
        "trial_conditions": [(10, 5), (10, 5), (10, 6), (13, 5), (12, 5), (11, 77), (None, 5), (10, None)],
        "trial_interventions": [(10, 7), (10, 8), (11, 8), (12, 7), (13, 7)],
    }
    tables = {}
    for name, schema in schemas.MODEL_SCHEMAS.items():
        own = rows[name]
        if name == "trials":
            own = [(i, "T", None, None, "INT", None, "PHASE2", None, None, None, o) for i, o in own]
        tables[name] = spark.createDataFrame(own, schema)
    return Model(**tables)


def test_every_row_has_one_outcome_and_rejection_cascades(spark, model, scratch):
    source = Model(**{n: stored(t, f"{scratch}/source/{n}") for n, t in model.tables().items()})
    loaded, outcomes = load_with_keys(source, f"{scratch}/loaded")
    got = {r[0]: tuple(r[1:]) for r in load_outcomes(outcomes).collect()}
    assert got == {
        "organizations": (4, 2, 1, 0, 1), "trials": (7, 3, 1, 2, 1), "conditions": (3, 2, 0, 0, 1), "interventions": (2, 2, 0, 0, 0),
        # Trial 13 was rejected, so its links are orphans; trial 12 was stored once, with the sponsor that exists.
        "trial_conditions": (8, 3, 2, 2, 1), "trial_interventions": (5, 4, 0, 1, 0),
    }
    assert checks.validate(loaded).where("NOT passed").count() == 0
    again, outcomes = load_with_keys(loaded, f"{scratch}/again")
    assert all(r.input_rows == r.stored_rows for r in load_outcomes(outcomes).collect())
    assert all(sorted(map(str, t.collect())) == sorted(map(str, again.tables()[n].collect())) for n, t in loaded.tables().items())


def test_names_lead_to_the_newest_release_in_a_new_session(spark, scratch):
    other = spark.newSession()
    for session in (spark, other):
        session.conf.set(published.PUBLISHED_DIR, f"{scratch}/published")
    try:
        with pytest.raises(LookupError):
            published.published(other, "trials")
        stg = stored(edge_staging(spark), f"{scratch}/staging")
        published.publish_model(stg.limit(2))
        published.publish_model(stg)
        published.open_published(other)
        assert other.sql("SELECT count(*) FROM trials").first()[0] == 9
        activity = {r[0]: r[1] for r in other.table("organization_activity").collect()}
        assert activity == {"Acme": 3, "Beta": 4, "Gamma": 2}
        described = {(r[0], r[1]): tuple(r[2:]) for r in published.describe_published(other).collect()}
        assert len(described) == 25
        assert described["trials", "brief_title"] == (9, 1, 5)
        assert described["organization_activity", "trials"] == (3, 0, 3)
    finally:
        spark.conf.unset(published.PUBLISHED_DIR)


def test_failing_keys_publish_nothing(spark, scratch, monkeypatch):
    spark.conf.set(published.PUBLISHED_DIR, f"{scratch}/published")
    monkeypatch.setattr(published, "normalize", lambda *_: (_ for _ in ()).throw(ValueError("model fails key checks")))
    try:
        with pytest.raises(ValueError):
            published.publish_model(edge_staging(spark))
        assert published.releases(spark) == []
    finally:
        spark.conf.unset(published.PUBLISHED_DIR)


def test_records_keep_to_their_own_lists(spark, scratch):
    stg = edge_staging(spark)
    stg = stored(stg.unionByName(stg.where("brief_title = 'T1'")), f"{scratch}/staging")
    m = record_linked_model(stg, f"{scratch}/model")
    assert m.trials.count() == 8
    got = {r.full_title: (r.organization_name, r.condition_links, r.intervention_links) for r in trial_link_counts(m).collect()}
    assert got["Full 1"] == ("Acme", 2, 2)
    assert got["Full 5"] == (None, 1, 1)  # no sponsor, no loss
    assert (got["Full 6"], got["Full 7"]) == (("Gamma", 0, 1), ("Gamma", 1, 0))  # one title, separate links


def test_change_report_equals_both_models(spark, odd, scratch):
    stg = jobs.staging(spark, odd).where("length(coalesce(brief_title, '')) % 5 = 0")
    release = jobs.release_model(spark, odd)
    want: Counter = Counter()
    for side, m in ((0, release), (1, normalize(stored(stg, f"{scratch}/staging"), f"{scratch}/model", check_keys=False))):
        for dimension, counts in (
            ("organization", reports.organization_trial_counts(m)), ("condition", reports.condition_trial_counts(m)),
            ("intervention", reports.intervention_usage_counts(m).select("intervention_name", "usage_count")),
        ):
            for name, n in counts.collect():
                want[dimension, name, side] += n
    got = {(r.dimension, r.name): r for r in change_report(release, stg).collect()}
    assert got.keys() == {(d, n) for (d, n, _), count in want.items() if count}
    for (dimension, name), r in got.items():
        old, new = want[dimension, name, 0], want[dimension, name, 1]
        assert (r.published_count, r.rebuilt_count, r.change) == (old, new, new - old)


def test_cleaning_equals_a_plain_loop_and_settles(spark, odd):
    white = "".join(map(chr, [*range(9, 14), 0x20, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000]))
    made_up = [("\u3000 a b\t", " ; x;x ;\xa0y;;", "\x1c", None), ("a b", "x;y", "\x1c", "\u2003  ")]
    stg = jobs.staging(spark, odd)
    blank = dict.fromkeys(schemas.STAGING_COLUMNS)
    extra = [tuple({**blank, "brief_title": t, "conditions": c, "phases": p, "interventions": i}.values()) for t, c, p, i in made_up]
    stg = stg.unionByName(spark.createDataFrame(extra, schemas.STAGING))
    want = set()
    for row in stg.collect():
        values = []
        for name, value in row.asDict().items():
            value = (value or "").strip(white)
            if name in ("conditions", "interventions"):
                value = ";".join(dict.fromkeys(e for e in (e.strip(white) for e in value.split(";")) if e))
            values.append(value or None)
        want.add(tuple(values))
    cleaned = clean_records(stg)
    got = [tuple(r) for r in cleaned.collect()]
    assert len(got) == len(want) and set(got) == want
    assert {tuple(r) for r in clean_records(cleaned).collect()} == want


def test_link_reports_on_worked_out_rows(spark, model):
    rows = lambda df: sorted(map(tuple, df.collect()), key=str)
    assert rows(reports.condition_trial_counts(model)) == [("Flu", 4), ("Gout", 1), ("gout", 1)]
    assert rows(reports.intervention_usage_counts(model)) == [("Placebo", 5, 2)]
    assert rows(reports.approx_top_conditions(model)) == [("Flu", 4), ("Gout", 1), ("gout", 1)]
    links = reports.condition_intervention_links(model)
    assert links.where(F.col("condition_name") == "Flu").count() == 2 * 2 + 1 + 1


def test_cube_tasks_grow_in_number_with_the_rows(model, monkeypatch):
    monkeypatch.setattr(cube, "ROWS_PER_TASK", 1)
    rows = model.trials.count() + model.trial_conditions.count()
    assert cube.facts_by_trial(model).rdd.getNumPartitions() == rows
