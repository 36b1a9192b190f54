"""Deliveries: file validation, incremental loads and sampled builds."""

from __future__ import annotations

from pyspark.sql import functions as F

from trialspark.plans import build, jobs
from trialspark.sources.tables import STATE_DIR, registry_export, staging

HEADER = ",".join(
    [
        "organization_full_name", "organization_class", "responsible_party", "brief_title",
        "full_title", "overall_status", "start_date", "standard_age", "conditions",
        "primary_purpose", "interventions", "intervention_description", "study_type",
        "phases", "outcome_measure", "medical_subject_headings",
    ]
)


def _record(first: str, n: int = 16) -> str:
    return ",".join([first] + ["x"] * (n - 1))


def _content(m):
    trials = m.trials.join(m.organizations, "organization_id").select(
        "full_title", "brief_title", "organization_name", "organization_class", "start_date"
    )
    tc = (
        m.trial_conditions.join(m.trials, "trial_id")
        .join(m.organizations, "organization_id")
        .join(m.conditions, "condition_id")
        .select("full_title", "organization_class", "condition_name")
    )
    ti = (
        m.trial_interventions.join(m.trials, "trial_id")
        .join(m.organizations, "organization_id")
        .join(m.interventions, "intervention_id")
        .select("full_title", "organization_class", "intervention_name", "description")
    )
    dims = [
        m.organizations.select("organization_name", "organization_class"),
        m.conditions.select("condition_name"),
        m.interventions.select("intervention_name", "description"),
    ]
    return [trials, tc, ti, *dims]


def _same_rows(a, b):
    return a.exceptAll(b).limit(1).count() == 0 and b.exceptAll(a).limit(1).count() == 0


def test_incremental_load_equals_full_build(spark, sf001, tmp_path):
    export = registry_export(spark, sf001)
    batches = [r[0] for r in export.select("batch_id").distinct().orderBy("batch_id").collect()]
    inc = build.incremental_load(export, str(tmp_path / "inc"), batches)
    # Loading the same batches again adds nothing.
    again = build.incremental_load(export, str(tmp_path / "inc"), batches)
    full = build.normalize(staging(spark, sf001), str(tmp_path / "full"))
    for a, b in zip(_content(inc), _content(full)):
        assert _same_rows(a, b)
    assert {k: v.count() for k, v in again.tables().items()} == {k: v.count() for k, v in full.tables().items()}


def test_sampled_model(spark, sf001):
    counts = {r.table_name: r.row_count for r in jobs.sampled_registry_model(spark, sf001).collect()}
    assert counts["staging_sample"] == 1000
    assert set(counts) == {
        "staging_sample", "organizations", "trials", "conditions", "interventions",
        "trial_conditions", "trial_interventions",
    }


def test_refresh_totals(spark, sf001):
    totals = jobs.registry_refresh(spark, sf001).first().asDict()
    staged = jobs.ingest_export_files(spark, sf001)
    assert totals["total_organizations"] == staged.select(
        "organization_full_name", "organization_class"
    ).distinct().count()


def test_incremental_load_resumes_after_a_failure(spark, sf001, tmp_path, monkeypatch):
    export = registry_export(spark, sf001)
    batches = [r[0] for r in export.select("batch_id").distinct().orderBy("batch_id").collect()]
    location = str(tmp_path / "inc")
    build.incremental_load(export, location, batches[:1])
    real_insert = build.insert_if_absent

    def crash(*args, **kwargs):
        raise RuntimeError("made-up failure after the trials were appended")

    # The second batch fails once its trials are stored, before any link.
    monkeypatch.setattr(build, "insert_if_absent", crash)
    try:
        build.incremental_load(export, location, batches[:2])
    except RuntimeError:
        pass
    monkeypatch.setattr(build, "insert_if_absent", real_insert)
    resumed = build.incremental_load(export, location, batches)
    full = build.normalize(staging(spark, sf001), str(tmp_path / "full"))
    for a, b in zip(_content(resumed), _content(full)):
        assert _same_rows(a, b)


def test_second_call_adds_to_the_first_model(spark, sf001, tmp_path):
    folder = str(tmp_path / "data")
    export = spark.read.parquet(f"{sf001}/registry_export.parquet")
    first, second = (r[0] for r in export.select("batch_id").distinct().orderBy("batch_id").limit(2).collect())
    spark.conf.set(STATE_DIR, str(tmp_path / "state"))
    try:
        for batch in (first, second):
            export.where(F.col("batch_id") == batch).write.mode("append").parquet(f"{folder}/registry_export.parquet")
            counts = {r[0]: r[1] for r in jobs.incremental_registry_load(spark, folder).collect()}
    finally:
        spark.conf.unset(STATE_DIR)
    (kept,) = (tmp_path / "state").iterdir()
    assert sorted(r[0] for r in spark.read.parquet(f"{kept}/_loaded_batches").collect()) == [first, second]
    assert counts == {r[0]: r[1] for r in jobs.build_registry_model(spark, folder).collect() if r[0] in counts}
