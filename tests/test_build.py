"""The model build against a literal SQL build of the same export.

Ids are open, so both sides are compared by content: each link is replaced
by the rows it joins.
"""

from __future__ import annotations

import pytest

from tests.oracle_compare import duck, normalize
from trialspark.plans import build, checks, jobs
from trialspark.schemas import STAGING_COLUMNS
from trialspark.sources.tables import staging

SQL_MODEL = """
WITH s AS (
  SELECT *, row_number() OVER () AS rid,
         list_transform(CASE WHEN conditions = '' THEN []::VARCHAR[] ELSE string_split(conditions, ';') END,
                        lambda x: trim(x, ' ')) AS ctoks,
         list_transform(CASE WHEN interventions = '' THEN []::VARCHAR[] ELSE string_split(interventions, ';') END,
                        lambda x: trim(x, ' ')) AS itoks
  FROM registry_export
), orgs AS (
  SELECT DISTINCT organization_full_name AS organization_name, organization_class FROM s
), trials AS (
  SELECT row_number() OVER () AS tid, s.brief_title, s.full_title, s.phases, s.organization_full_name,
         o.organization_class
  FROM s JOIN orgs o ON s.organization_full_name = o.organization_name
), tc AS (
  SELECT DISTINCT t.tid, x.condition_name
  FROM trials t JOIN (SELECT brief_title, unnest(ctoks) AS condition_name FROM s) x
    ON t.brief_title = x.brief_title
), ti AS (
  SELECT DISTINCT t.tid, i.intervention_name, i.description
  FROM trials t JOIN (SELECT brief_title, unnest(itoks) AS intervention_name FROM s) x
    ON t.brief_title = x.brief_title
  JOIN (SELECT DISTINCT unnest(itoks) AS intervention_name, intervention_description AS description FROM s) i
    ON x.intervention_name = i.intervention_name
)
"""


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, data_root):
    import os

    path = os.path.join(data_root, request.param)
    if not os.path.isdir(path):
        pytest.skip(f"no {request.param} folder")
    return path


@pytest.fixture(scope="module")
def built(spark, folder, tmp_path_factory):
    stg = staging(spark, folder)
    return build.normalize(stg, str(tmp_path_factory.mktemp("model")))


def _spark_rows(df):
    return normalize([tuple(r) for r in df.collect()], ordered=False)


def _sql_rows(con, sql):
    return normalize(con.execute(SQL_MODEL + sql).fetchall(), ordered=False)


def test_trials(built, folder):
    m = built
    got = m.trials.join(m.organizations, "organization_id").select(
        "brief_title", "full_title", "phase", "organization_name", "organization_class"
    )
    want = _sql_rows(
        duck(folder),
        "SELECT brief_title, full_title, phases, organization_full_name, organization_class FROM trials",
    )
    assert _spark_rows(got) == want


def test_trial_conditions(built, folder):
    m = built
    got = (
        m.trial_conditions.join(m.trials, "trial_id")
        .join(m.organizations, "organization_id")
        .join(m.conditions, "condition_id")
        .select("full_title", "organization_class", "condition_name")
    )
    want = _sql_rows(
        duck(folder),
        "SELECT t.full_title, t.organization_class, tc.condition_name FROM tc JOIN trials t USING (tid)",
    )
    assert _spark_rows(got) == want


def test_trial_interventions(built, folder):
    m = built
    got = (
        m.trial_interventions.join(m.trials, "trial_id")
        .join(m.organizations, "organization_id")
        .join(m.interventions, "intervention_id")
        .groupBy("full_title", "organization_class", "intervention_name")
        .count()
    )
    want = _sql_rows(
        duck(folder),
        "SELECT t.full_title, t.organization_class, ti.intervention_name, count(*) "
        "FROM ti JOIN trials t USING (tid) GROUP BY ALL",
    )
    assert _spark_rows(got) == want


def test_keys_hold(built):
    assert all(r.passed for r in checks.validate(built).collect())


def test_build_jobs_agree(spark, sf001):
    counts = {r.table_name: r.row_count for r in jobs.build_registry_model(spark, sf001).collect()}
    assert counts["staging"] == staging(spark, sf001).count()
    assert counts["trials"] == jobs.build_trials(spark, sf001).count()
    assert counts["organizations"] == jobs.build_organizations(spark, sf001).count()
    assert counts["trial_conditions"] == jobs.build_trial_conditions(spark, sf001).count()


def test_links_to_all_variants_of_a_name_take_little_room(spark, tmp_path):
    # 300 made-up records share one name under 300 descriptions: 90,000 links.
    values = {"organization_full_name": "'Org'", "brief_title": "concat('T', id)", "interventions": "'Placebo'", "intervention_description": "concat('D', id)"}
    stg = spark.range(300).selectExpr(*(f"cast({values.get(c, 'null')} as string) as {c}" for c in STAGING_COLUMNS))
    model = build.normalize(stg, str(tmp_path / "model"))
    assert model.trial_interventions.distinct().count() == model.trial_interventions.count() == 90_000
    assert sum(f.stat().st_size for f in (tmp_path / "model" / "trial_interventions").glob("*.parquet")) < 90_000


def test_links_of_increments_take_little_room(spark, tmp_path):
    # Two made-up deliveries of 150 records each; all share one name under 300 descriptions.
    values = {"organization_full_name": "'Org'", "brief_title": "concat('T', id)", "interventions": "'Placebo'", "intervention_description": "concat('D', id)"}
    export = spark.range(300).selectExpr(*(f"cast({values.get(c, 'null')} as string) as {c}" for c in STAGING_COLUMNS), "id div 150 as batch_id")
    links = build.incremental_load(export, str(tmp_path / "model"), [0, 1]).trial_interventions
    assert links.distinct().count() == links.count() == 90_000
    assert sum(f.stat().st_size for f in (tmp_path / "model" / "trial_interventions").glob("*.parquet")) < 90_000


def test_later_deliveries_complete_the_links_of_earlier_trials(spark, tmp_path):
    # Made-up records: a later one brings its title a known name (B), a new variant (A) and a new name (C).
    rows = [(0, "T", "A", "a1"), (0, "U", "B", "b1"), (1, "T", "B", "b1"), (1, "V", "A", "a2"), (2, "T", "C;A", "c1"), (2, "U", None, None)]
    columns = {"organization_full_name": "'Org'", "brief_title": "t", "interventions": "i", "intervention_description": "d"}
    export = spark.createDataFrame(rows, "batch_id long, t string, i string, d string").selectExpr(
        *(f"cast({columns.get(c, 'null')} as string) as {c}" for c in STAGING_COLUMNS), "batch_id"
    )

    def linked(model):
        links = model.trial_interventions.join(model.trials, "trial_id").join(model.interventions, "intervention_id")
        return sorted(map(tuple, links.select("brief_title", "intervention_name", "description").collect()))

    full = build.normalize(export.select(*STAGING_COLUMNS), str(tmp_path / "full"))
    location = str(tmp_path / "model")
    assert linked(build.incremental_load(export, location, [0, 1, 2])) == linked(full)
    # Loading the last delivery again, as after a failure, finds all of its links stored.
    starts = build.batch_starts(spark, location, 2)
    build.add_batch(spark, export, export.where("batch_id = 2"), location, starts)
    assert linked(build.read_model(spark, location)) == linked(full)


def test_pairs_of_a_checked_model_need_no_single_links(built):
    from dataclasses import replace

    from trialspark.plans.reports import condition_intervention_counts, trial_intervention_names

    assert built.checked
    # One by one, as for a model whose links may come twice.
    plain = replace(built, checked=False)
    for report in (trial_intervention_names, condition_intervention_counts):
        a, b = report(built), report(plain)
        assert a.count() == b.count() and a.exceptAll(b).isEmpty()
