"""Writing the six-table model: full builds, samples, refreshes and increments.

Each table is written once to the build folder and later steps read the
written table, so every table is computed once, ids are fixed on disk (the
same id stands for the same row everywhere), and lineage stops at each
table.  Keys are checked before a build is returned.
"""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from dataclasses import replace
from functools import partial
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trialspark import schemas
from trialspark.plans import checks, reports
from trialspark.plans.model import (
    Model,
    build_conditions,
    build_interventions,
    build_organizations,
    build_trial_conditions,
    build_trial_interventions,
    build_trials,
    trial_rows,
)
from trialspark.functions import list_tokens
from trialspark.operators.keys import surrogate_keys
from trialspark.sources.snapshot import (
    absent_rows,
    append_rows,
    insert_if_absent,
    sample_snapshot,
    table_exists,
)
from trialspark.sources.tables import write_table

_TRIAL_COLUMNS = [f.name for f in schemas.TRIALS.fields]


def _read(df: DataFrame, location: str) -> DataFrame:
    return df.sparkSession.read.parquet(location)


def side_by_side(spark: SparkSession, *steps: Callable[[], Any]) -> list[Any]:
    """Results of steps that don't need each other, run at the same time.

    The steps of a small batch take a moment each and leave most of a cluster idle.
    """
    with ThreadPoolExecutor(len(steps)) as pool:
        return [done.result() for done in [pool.submit(inheritable_thread_target(spark)(step)) for step in steps]]


def write_organizations(stg: DataFrame, location: str) -> DataFrame:
    return write_table(build_organizations(stg), f"{location}/organizations")


def write_trials(stg: DataFrame, organizations: DataFrame, location: str) -> DataFrame:
    return write_table(build_trials(stg, organizations).select(*_TRIAL_COLUMNS), f"{location}/trials")


def write_conditions(stg: DataFrame, location: str) -> DataFrame:
    return write_table(build_conditions(stg), f"{location}/conditions")


def write_interventions(stg: DataFrame, location: str) -> DataFrame:
    return write_table(build_interventions(stg), f"{location}/interventions")


def write_trial_conditions(
    stg: DataFrame, trials: DataFrame, conditions: DataFrame, location: str
) -> DataFrame:
    target = f"{location}/trial_conditions"
    links = build_trial_conditions(stg, trials, conditions).select("trial_id", "condition_id")
    insert_if_absent(target, links, ["trial_id", "condition_id"], distinct_input=True)
    return _read(stg, target)


def write_trial_interventions(
    stg: DataFrame, trials: DataFrame, interventions: DataFrame, location: str
) -> DataFrame:
    target = f"{location}/trial_interventions"
    links = build_trial_interventions(stg, trials, interventions.drop("description")).select(
        "trial_id", "intervention_id"
    )
    insert_if_absent(target, links, ["trial_id", "intervention_id"], distinct_input=True, runs="intervention_id")
    return _read(stg, target)


def normalize(stg: DataFrame, location: str, check_keys: bool = True) -> Model:
    """Build the six tables from staging under ``location`` (a new folder).

    ``stg`` should be a stored table (see ``build_trials``).  With
    ``check_keys`` the build fails unless all primary and foreign keys hold.
    """
    organizations = write_organizations(stg, location)
    trials = write_trials(stg, organizations, location)
    conditions = write_conditions(stg, location)
    interventions = write_interventions(stg, location)
    trial_conditions = write_trial_conditions(stg, trials, conditions, location)
    trial_interventions = write_trial_interventions(stg, trials, interventions, location)
    model = Model(
        organizations=organizations,
        trials=trials,
        conditions=conditions,
        interventions=interventions,
        trial_conditions=trial_conditions,
        trial_interventions=trial_interventions,
    )
    if check_keys:
        checks.require_valid(model)
        return replace(model, checked=True)
    return model


def model_counts(stg: DataFrame, model: Model, staging_name: str = "staging") -> DataFrame:
    """table_name, row_count for staging and each model table."""
    return checks.load_audit({staging_name: stg, **model.tables()})


def sampled_model(
    stg: DataFrame, location: str, n: int = 1000, order_by=None
) -> tuple[DataFrame, Model]:
    """Freeze a sample of staging, then build the model from the written sample."""
    sample = sample_snapshot(stg, f"{location}/staging_sample", n, order_by)
    return sample, normalize(sample, location)


# Dashboard datasets written by a refresh, by file name.
DASHBOARD_REPORTS = {
    "overview_kpis": reports.overview_kpis,
    "top_organizations": reports.top_organizations,
    "trials_by_org_class": reports.trials_by_org_class,
    "top_conditions": reports.top_conditions,
    "trials_by_phase": reports.trials_by_phase,
    "trials_by_study_type": reports.trials_by_study_type,
    "top_interventions": reports.top_interventions,
    "top_condition_intervention_pairs": reports.top_condition_intervention_pairs,
    "organization_activity": lambda m: reports.organization_activity(m, view_name=None),
    "phases_for_top_conditions": reports.phases_for_top_conditions,
    "org_trials_by_study_type": reports.org_trials_by_study_type,
    "trials_by_start_year": reports.trials_by_start_year,
}


def publish_reports(model: Model, location: str) -> dict[str, DataFrame]:
    """Write every dashboard dataset under ``location`` and return them read back."""
    return {
        name: write_table(build(model), f"{location}/{name}")
        for name, build in DASHBOARD_REPORTS.items()
    }


def incremental_load(export: DataFrame, location: str, batch_ids: list[int]) -> Model:
    """Add delivery batches one at a time to the model under ``location``.

    For each batch: new (name, class) pairs, condition tokens and
    (intervention, description) pairs are inserted if absent, with ids after
    the current largest; the trials owed to the names the batch delivers
    (its records, and earlier records of a name that gains a class) are
    added where missing; links are rebuilt for the titles the batch touches
    and inserted only if absent.  After each batch the model equals a full
    build of all batches so far, up to the choice of ids.

    Every step compares with what is stored, so rerunning a batch after a
    failure adds only what is missing, and a finished batch is skipped.
    """
    spark = export.sparkSession
    for b in batch_ids:
        if _batch_loaded(spark, location, b):
            continue
        seen = export.where(F.col("batch_id") <= b)
        batch = export.where(F.col("batch_id") == b)
        add_batch(spark, seen, batch, location, batch_starts(spark, location, b))
        append_rows(
            spark.range(1).select(F.lit(b).cast("bigint").alias("batch_id")),
            f"{location}/_loaded_batches",
        )
    return read_model(spark, location)


def read_model(spark, location: str) -> Model:
    """The six tables stored under ``location``."""
    return Model(**{n: spark.read.parquet(f"{location}/{n}") for n in schemas.MODEL_TABLES})


def _batch_loaded(spark, location: str, batch_id: int) -> bool:
    marker = f"{location}/_loaded_batches"
    if not table_exists(spark, marker):
        return False
    return bool(spark.read.parquet(marker).where(F.col("batch_id") == batch_id).limit(1).count())


def _max_id(spark, location: str, id_col: str) -> int:
    if not table_exists(spark, location):
        return 0
    return spark.read.parquet(location).agg(F.coalesce(F.max(id_col), F.lit(0))).first()[0]


def batch_starts(spark, location: str, batch_key: int) -> dict[str, int]:
    """The first organization, trial and intervention ids a batch may create.

    Recorded before the batch writes anything and read back on a rerun, so
    "created by this batch" means the same rows after a failure part-way.
    """
    target = f"{location}/_batch_starts"
    if table_exists(spark, target):
        row = spark.read.parquet(target).where(F.col("batch_key") == batch_key).first()
        if row is not None:
            return {
                "organizations": row.organizations,
                "trials": row.trials,
                "interventions": row.interventions,
            }
    starts = {
        "organizations": _max_id(spark, f"{location}/organizations", "organization_id") + 1,
        "trials": _max_id(spark, f"{location}/trials", "trial_id") + 1,
        "interventions": _max_id(spark, f"{location}/interventions", "intervention_id") + 1,
    }
    append_rows(
        spark.range(1).select(
            F.lit(batch_key).cast("bigint").alias("batch_key"),
            F.lit(starts["organizations"]).cast("bigint").alias("organizations"),
            F.lit(starts["trials"]).cast("bigint").alias("trials"),
            F.lit(starts["interventions"]).cast("bigint").alias("interventions"),
        ),
        target,
    )
    return starts


def _append_new(spark, location: str, name: str, fresh: DataFrame, keys: list[str]) -> None:
    """Append the distinct rows of ``fresh`` whose natural key is not stored yet."""
    id_col = schemas.PRIMARY_KEYS[name][0]
    target = f"{location}/{name}"
    new = fresh.select(*keys).distinct()
    if table_exists(spark, target):
        new = new.subtract(spark.read.parquet(target).select(*keys))
    start = _max_id(spark, target, id_col) + 1
    ided = surrogate_keys(new, id_col, keys, start=start)
    append_rows(ided.select(*(f.name for f in schemas.MODEL_SCHEMAS[name].fields)), target)


def add_batch(
    spark, seen: DataFrame, batch: DataFrame, location: str, starts: dict[str, int]
) -> None:
    """Add the records of ``batch`` to the model under ``location``.

    ``seen`` holds every record delivered so far, ``batch`` included, and
    ``starts`` the batch's first new ids (see :func:`batch_starts`).  Each
    step inserts only what is missing, so repeating a batch is harmless.
    """
    delivered = {
        "organizations": batch.select(F.col("organization_full_name").alias("organization_name"), "organization_class"),
        "conditions": batch.select(F.explode(list_tokens("conditions")).alias("condition_name")),
        "interventions": batch.select(
            F.explode(list_tokens("interventions")).alias("intervention_name"),
            F.col("intervention_description").alias("description"),
        ),
    }
    side_by_side(spark, *(partial(_append_new, spark, location, name, rows, rows.columns) for name, rows in delivered.items()))
    orgs = spark.read.parquet(f"{location}/organizations")
    # Trials owed by this batch: its own records times every organization of
    # their name, and earlier records of a name times the classes the batch
    # adds to it.  Those already stored by an earlier attempt of this batch
    # (ids from the batch's recorded start on) are not owed again.
    new_orgs = orgs.where(F.col("organization_id") >= starts["organizations"])
    gained = new_orgs.select(F.col("organization_name").alias("organization_full_name")).distinct()
    cols = [c for c in _TRIAL_COLUMNS if c != "trial_id"]
    earlier = seen.join(gained, "organization_full_name", "left_semi").exceptAll(
        batch.join(gained, "organization_full_name", "left_semi")
    )
    own, further = side_by_side(spark, partial(trial_rows, batch, orgs), partial(trial_rows, earlier, new_orgs))
    owed = own.select(*cols).unionByName(further.select(*cols))
    trials_path = f"{location}/trials"
    if table_exists(spark, trials_path):
        stored = spark.read.parquet(trials_path).where(F.col("trial_id") >= starts["trials"])
        owed = owed.exceptAll(stored.select(*cols))
    # Fix the owed rows on shared storage before numbering them, so a retried
    # task sees the same rows in the same order.
    owed = owed.checkpoint()
    start = _max_id(spark, trials_path, "trial_id") + 1
    new_trials = surrogate_keys(
        owed.withColumn("__pos", F.monotonically_increasing_id()), "trial_id", ["__pos"], start=start
    ).select(*_TRIAL_COLUMNS)
    append_rows(new_trials, trials_path)

    trials = spark.read.parquet(trials_path)
    # Titles to relink: those the batch delivers, and those of trials just
    # created for earlier records whose name gained a class.
    touched = (
        batch.select("brief_title")
        .unionByName(trials.where(F.col("trial_id") >= starts["trials"]).select("brief_title"))
        .where(F.col("brief_title").isNotNull())
        .distinct()
    )
    titled = seen.join(touched, "brief_title", "left_semi")
    titled_trials = trials.join(touched, "brief_title", "left_semi")

    def link_conditions() -> None:
        links = build_trial_conditions(titled, titled_trials, spark.read.parquet(f"{location}/conditions"))
        insert_if_absent(
            f"{location}/trial_conditions", links.select("trial_id", "condition_id"), ["trial_id", "condition_id"], distinct_input=True
        )

    interventions = spark.read.parquet(f"{location}/interventions").drop("description")
    # Trials and variants of this batch have no links yet. Earlier trials miss
    # those to its variants, and to earlier ones of names that it brings to their title.
    created, added = F.col("intervention_id") >= starts["interventions"], F.col("trial_id") >= starts["trials"]
    carrying = (
        seen.where(F.col("brief_title").isNotNull())
        .select("brief_title", F.explode(list_tokens("interventions")).alias("intervention_name"))
        .join(interventions.where(created).select("intervention_name").distinct(), "intervention_name", "left_semi")
        .select("brief_title")
        .distinct()
    )
    earlier_trials = titled_trials.where(~added)
    _, of_trials, of_variants, of_names = side_by_side(
        spark,
        link_conditions,
        partial(build_trial_interventions, titled, titled_trials.where(added), interventions),
        partial(
            build_trial_interventions,
            seen.join(carrying, "brief_title", "left_semi"),
            trials.where(~added).join(carrying, "brief_title", "left_semi"),
            interventions.where(created),
        ),
        partial(build_trial_interventions, batch, earlier_trials, interventions.where(~created)),
    )

    def of_this_batch(links: DataFrame) -> DataFrame | None:
        """What an earlier attempt stored. The id ranges of the files tell that there is none."""
        found = links.where(created | added)
        return None if found.isEmpty() else found

    def of_earlier(links: DataFrame) -> DataFrame:
        return links.where(~created & ~added).join(earlier_trials, "trial_id", "left_semi")

    target, keys = f"{location}/trial_interventions", ["trial_id", "intervention_id"]
    fresh = of_trials.unionByName(of_variants).select(*keys)
    missing = absent_rows(target, fresh, keys, of_this_batch).unionByName(
        absent_rows(target, of_names.select(*keys), keys, of_earlier)
    )
    # A few files for each core: many small ones would slow down every later batch.
    append_rows(missing.coalesce(4 * spark.sparkContext.defaultParallelism), target, runs="intervention_id")
