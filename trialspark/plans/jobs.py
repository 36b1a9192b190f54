"""Runnable jobs: each takes a Spark session and the folder holding the tables.

The folder holds one Parquet table per name: ``registry_export`` (landed
export records), ``export_files`` (raw CSV deliveries) and the published
model ``release_*``.  Jobs that write tables put them in a new folder under
the session's shared folder (``spark.checkpoint.dir``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trialspark import schemas
from trialspark.plans import build, carried_ids, checks, cleaning, comparison, cube, keyed_load, published, record_model, registry, reports
from trialspark.plans.model import build_trial_interventions as link_interventions
from trialspark.plans.model import condition_tokens
from trialspark.sources import export_files as ef
from trialspark.sources.csv_files import write_csv
from trialspark.sources.snapshot import sample_snapshot
from trialspark.sources.tables import (
    lasting_dir, new_run_dir,
    registry_export,
    release_model,
    staging,
    table_scan,
    write_table,
)

# -- reports over the published model --------------------------------------------


def total_trials(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.total_trials(release_model(spark, data_dir))


def total_organizations(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.total_organizations(release_model(spark, data_dir))


def total_conditions(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.total_conditions(release_model(spark, data_dir))


def total_interventions(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.total_interventions(release_model(spark, data_dir))


def overview_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.overview_kpis(release_model(spark, data_dir))


def preview_conditions(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.preview_conditions(release_model(spark, data_dir))


def top_organizations(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.top_organizations(release_model(spark, data_dir))


def organization_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.organization_activity(release_model(spark, data_dir))


def trials_by_org_class(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.trials_by_org_class(release_model(spark, data_dir))


def org_trials_by_study_type(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.org_trials_by_study_type(release_model(spark, data_dir))


def trials_by_phase(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.trials_by_phase(release_model(spark, data_dir))


def trials_by_study_type(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.trials_by_study_type(release_model(spark, data_dir))


def trials_by_start_year(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.trials_by_start_year(release_model(spark, data_dir))


def condition_trial_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.condition_trial_counts(release_model(spark, data_dir))


def top_conditions(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.top_conditions(release_model(spark, data_dir))


def approx_top_conditions(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.approx_top_conditions(release_model(spark, data_dir))


def phases_for_top_conditions(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.phases_for_top_conditions(release_model(spark, data_dir))


def condition_start_year_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.condition_start_year_trend(release_model(spark, data_dir))


def intervention_usage_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.intervention_usage_counts(release_model(spark, data_dir))


def top_interventions(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.top_interventions(release_model(spark, data_dir))


def condition_intervention_links(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.condition_intervention_links(release_model(spark, data_dir))


def condition_intervention_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.condition_intervention_counts(release_model(spark, data_dir))


def top_condition_intervention_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.top_condition_intervention_pairs(release_model(spark, data_dir))


def organization_condition_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.organization_condition_counts(release_model(spark, data_dir))


def trial_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.trial_records(release_model(spark, data_dir))


def organization_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.organization_profile(release_model(spark, data_dir))


# -- checks of the published model -------------------------------------------------


def release_key_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    return checks.key_violations(release_model(spark, data_dir), prefix="release_")


def release_orphan_links(spark: SparkSession, data_dir: str) -> DataFrame:
    return checks.orphan_links(release_model(spark, data_dir), prefix="release_")


def validate_release(spark: SparkSession, data_dir: str) -> DataFrame:
    """The eleven key checks; the release is published only if all pass."""
    model = release_model(spark, data_dir)
    result = write_table(
        checks.validate(model, prefix="release_"), new_run_dir(spark, "release_checks")
    )
    if result.where(~F.col("passed")).limit(1).count() == 0:
        publish_to = new_run_dir(spark, "published_release")
        for name, df in model.tables().items():
            write_table(df, f"{publish_to}/{name}")
    return result


def load_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    names = ["registry_export"] + ["release_" + n for n in schemas.MODEL_TABLES]
    return checks.load_audit({n: table_scan(spark, data_dir, n) for n in names})


# -- the export, straight ---------------------------------------------------------


def conform_staging_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    return staging(spark, data_dir)


def explode_condition_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    return condition_tokens(staging(spark, data_dir))


def parse_start_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    return registry.parse_start_dates(staging(spark, data_dir))


def lost_record_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return registry.lost_record_report(staging(spark, data_dir))


def org_class_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    return registry.org_class_conflicts(staging(spark, data_dir))


def shared_title_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return registry.shared_title_report(staging(spark, data_dir))


def intervention_description_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    return registry.intervention_description_variants(staging(spark, data_dir))


def condition_spelling_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    return registry.condition_spelling_variants(staging(spark, data_dir))


def approx_distinct_titles_by_org(spark: SparkSession, data_dir: str) -> DataFrame:
    return registry.approx_distinct_titles_by_org(staging(spark, data_dir))


def batch_arrival_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    return registry.batch_arrival_audit(registry_export(spark, data_dir))


def first_seen_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return registry.first_seen_records(registry_export(spark, data_dir))


def registry_top_organizations(spark: SparkSession, data_dir: str) -> DataFrame:
    return registry.registry_top_organizations(staging(spark, data_dir))


def registry_trials_by_org_class(spark: SparkSession, data_dir: str) -> DataFrame:
    return registry.registry_trials_by_org_class(staging(spark, data_dir))


def registry_trials_by_phase(spark: SparkSession, data_dir: str) -> DataFrame:
    return registry.registry_trials_by_phase(staging(spark, data_dir))


def registry_trials_by_start_year(spark: SparkSession, data_dir: str) -> DataFrame:
    return registry.registry_trials_by_start_year(staging(spark, data_dir))


def registry_top_conditions(spark: SparkSession, data_dir: str) -> DataFrame:
    return registry.registry_top_conditions(staging(spark, data_dir))


def registry_top_interventions(spark: SparkSession, data_dir: str) -> DataFrame:
    return registry.registry_top_interventions(staging(spark, data_dir))


def registry_top_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    return registry.registry_top_pairs(staging(spark, data_dir))


def registry_organization_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    return registry.registry_organization_activity(staging(spark, data_dir))


def registry_condition_trial_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return registry.registry_condition_trial_counts(staging(spark, data_dir))


def registry_intervention_usage_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return registry.registry_intervention_usage_counts(staging(spark, data_dir))


def registry_trials_by_study_type(spark: SparkSession, data_dir: str) -> DataFrame:
    return registry.registry_trials_by_study_type(staging(spark, data_dir))


def registry_phases_for_top_conditions(spark: SparkSession, data_dir: str) -> DataFrame:
    return registry.registry_phases_for_top_conditions(staging(spark, data_dir))


def registry_overview_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    return registry.registry_overview_kpis(staging(spark, data_dir))


# -- building the model from the export -----------------------------------------------


def build_organizations(spark: SparkSession, data_dir: str) -> DataFrame:
    orgs = build.write_organizations(staging(spark, data_dir), new_run_dir(spark, "model"))
    checks.require_table_keys("organizations", orgs, {})
    return orgs


def build_trials(spark: SparkSession, data_dir: str) -> DataFrame:
    """The written trials table, with each trial's organization name and class."""
    stg = staging(spark, data_dir)
    location = new_run_dir(spark, "model")
    orgs = build.write_organizations(stg, location)
    trials = build.write_trials(stg, orgs, location)
    checks.require_table_keys("trials", trials, {"organizations": orgs}, primary=False)
    return trials.join(orgs, "organization_id").select(
        *(f.name for f in schemas.TRIALS.fields), "organization_name", "organization_class"
    )


def build_conditions(spark: SparkSession, data_dir: str) -> DataFrame:
    conditions = build.write_conditions(staging(spark, data_dir), new_run_dir(spark, "model"))
    checks.require_table_keys("conditions", conditions, {})
    return conditions


def build_interventions(spark: SparkSession, data_dir: str) -> DataFrame:
    interventions = build.write_interventions(staging(spark, data_dir), new_run_dir(spark, "model"))
    checks.require_table_keys("interventions", interventions, {})
    return interventions


def build_trial_conditions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The written links, with each link's title and condition name."""
    stg = staging(spark, data_dir)
    location = new_run_dir(spark, "model")
    trials = build.write_trials(stg, build.write_organizations(stg, location), location)
    conditions = build.write_conditions(stg, location)
    links = build.write_trial_conditions(stg, trials, conditions, location)
    checks.require_table_keys(
        "trial_conditions", links, {"trials": trials, "conditions": conditions}, primary=False
    )
    return (
        links.join(trials.select("trial_id", "brief_title"), "trial_id")
        .join(conditions, "condition_id")
        .select("trial_id", "condition_id", "brief_title", "condition_name")
    )


def build_trial_interventions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The written links, with each link's title, intervention name and description."""
    stg = staging(spark, data_dir)
    location = new_run_dir(spark, "model")
    trials = build.write_trials(stg, build.write_organizations(stg, location), location)
    interventions = build.write_interventions(stg, location)
    links = build.write_trial_interventions(stg, trials, interventions, location)
    checks.require_table_keys(
        "trial_interventions", links, {"trials": trials, "interventions": interventions}, primary=False
    )
    # Looking the texts up for each stored link would move every one of them.
    return link_interventions(stg, trials, interventions)


def build_registry_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and check the whole model; row counts of staging and each table."""
    stg = staging(spark, data_dir)
    model = build.normalize(stg, new_run_dir(spark, "model"))
    return build.model_counts(stg, model)


def snapshot_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """A frozen sample of 1,000 staging records, written once and read back."""
    return sample_snapshot(staging(spark, data_dir), f"{new_run_dir(spark, 'sample')}/staging_sample")


def sampled_registry_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample 1,000 records without order, build the model from the written sample."""
    sample, model = build.sampled_model(staging(spark, data_dir), new_run_dir(spark, "sampled_model"))
    return build.model_counts(sample, model, staging_name="staging_sample")


def incremental_registry_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the export's batches that the model lacks, one by one; row counts at the end.

    The model lasts from call to call if the session names a folder for it.
    """
    export = registry_export(spark, data_dir)
    batches = [r[0] for r in export.select("batch_id").distinct().orderBy("batch_id").collect()]
    model = build.incremental_load(export, lasting_dir(spark, "incremental_model", data_dir), batches)
    return checks.load_audit(model.tables())


def publish_registry_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build, check and publish the model; every column as read by its published name."""
    published.publish_model(staging(spark, data_dir))
    return published.describe_published(spark)


def load_release_with_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the release into tables that enforce its keys; rows stored and rejected per table."""
    _, outcomes = keyed_load.load_with_keys(release_model(spark, data_dir), new_run_dir(spark, "keyed_release"))
    return keyed_load.load_outcomes(outcomes, "release_")


def record_linked_registry_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the model free of duplication; each trial with its numbers of links."""
    model = record_model.record_linked_model(staging(spark, data_dir), new_run_dir(spark, "record_model"))
    return record_model.trial_link_counts(model)


def carry_over_published_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the model with the release's ids; each dimension row with its old and its current id."""
    release = release_model(spark, data_dir)
    return carried_ids.model_with_published_ids(staging(spark, data_dir), release, new_run_dir(spark, "carried_model"))[1]


def release_change_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return comparison.change_report(release_model(spark, data_dir), staging(spark, data_dir))


def dashboard_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    return cube.dashboard_cube(release_model(spark, data_dir))


# -- CSV deliveries --------------------------------------------------------------


def export_file_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    return ef.export_file_validation(table_scan(spark, data_dir, "export_files"))


def _ingest(spark: SparkSession, data_dir: str, location: str) -> DataFrame:
    parsed = ef.parse_export_files(table_scan(spark, data_dir, "export_files"))
    write_table(ef.quarantined_files(parsed), f"{location}/quarantine")
    return write_table(ef.staged_records(parsed), f"{location}/staging")


def ingest_export_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse every delivered file into staging rows; rejected files are quarantined."""
    location = new_run_dir(spark, "ingest")
    staged = _ingest(spark, data_dir, location)
    checks.load_audit({"staging": staged}).write.parquet(f"{location}/load_audit")
    return staged


def csv_load_by_position(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the export as CSV under other column names, then load staging from those files alone."""
    location = new_run_dir(spark, "csv_load")
    header = [f"field {i}" for i in range(1, len(schemas.STAGING_COLUMNS) + 1)]
    write_csv(staging(spark, data_dir), f"{location}/files", header)
    staged = write_table(ef.csv_ingest(spark, f"{location}/files"), f"{location}/staging")
    checks.load_audit({"staging": staged}).write.parquet(f"{location}/load_audit")
    return staged


def clean_export_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the export, write it as CSV for the load, and return the records read back."""
    files = f"{new_run_dir(spark, 'clean_export')}/files"
    write_csv(cleaning.clean_records(staging(spark, data_dir)), files)
    return ef.csv_ingest(spark, files)


def registry_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Files to staging, staging to a checked model, model to dashboard datasets."""
    location = new_run_dir(spark, "refresh")
    staged = _ingest(spark, data_dir, location)
    stg = staged.select(*schemas.STAGING_COLUMNS)
    model = build.normalize(stg, f"{location}/model")
    build.model_counts(stg, model).write.parquet(f"{location}/load_audit")
    published = build.publish_reports(model, f"{location}/reports")
    return published["overview_kpis"]
