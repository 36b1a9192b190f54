"""The model without duplication: one trial per distinct record.

The registry's own loader links trials by title and name, which multiplies some
trials and lends others the conditions of their namesakes. Here a record is all of
its 16 columns, NULL equal to NULL. It makes one trial, belongs to the one
organization with its own name and class, and links to what its own lists name,
interventions with its own description.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trialspark import schemas
from trialspark.functions import list_tokens, parse_partial_date
from trialspark.operators.keys import surrogate_keys
from trialspark.plans import checks
from trialspark.plans.build import write_conditions, write_interventions, write_organizations
from trialspark.plans.model import Model
from trialspark.plans.registry import record_digest, text_digest
from trialspark.sources.tables import write_table


def distinct_records(stg: DataFrame) -> DataFrame:
    """Each distinct record of staging once, with its digest as ``record``."""
    one = F.any_value(F.struct(*schemas.STAGING_COLUMNS)).alias("r")
    return stg.groupBy(record_digest().alias("record")).agg(one).select("record", "r.*")


def record_linked_model(stg: DataFrame, location: str) -> Model:
    """Build the six tables under ``location``, a new folder, and check their keys.

    Names and descriptions meet as digests, so long texts stay out of the joins.
    """
    records = write_table(distinct_records(stg), f"{location}/records")
    organizations = write_organizations(records, location)
    conditions = write_conditions(records, location)
    interventions = write_interventions(records, location)

    owner = organizations.select("organization_id", F.col("organization_name").alias("_name"), F.col("organization_class").alias("_class"))
    owned = records.join(owner, F.col("organization_full_name").eqNullSafe(F.col("_name")) & F.col("organization_class").eqNullSafe(F.col("_class")))
    trials = write_table(
        surrogate_keys(owned.select(
            "record", "brief_title", "full_title", "responsible_party", "study_type", "primary_purpose", F.col("phases").alias("phase"),
            F.col("overall_status").alias("status"), parse_partial_date("start_date").alias("start_date"), "standard_age", "organization_id",
        ), "trial_id", ["record"]),
        f"{location}/trials_with_records",
    )
    ids = trials.select("record", "trial_id")

    tokens = lambda column: F.explode(F.array_distinct(list_tokens(column)))
    named = records.select("record", tokens("conditions").alias("condition_name"))
    trial_conditions = named.join(conditions, "condition_name").join(ids, "record").select("trial_id", "condition_id")
    described = records.select("record", text_digest("intervention_description").alias("_d"), tokens("interventions").alias("intervention_name"))
    variants = interventions.select("intervention_id", F.col("intervention_name").alias("_name"), text_digest("description").alias("_own"))
    used = described.join(variants, (F.col("intervention_name") == F.col("_name")) & F.col("_d").eqNullSafe(F.col("_own")))
    model = Model(
        organizations=organizations,
        trials=write_table(trials.select(*schemas.TRIALS.fieldNames()), f"{location}/trials"),
        conditions=conditions,
        interventions=interventions,
        trial_conditions=write_table(trial_conditions, f"{location}/trial_conditions"),
        trial_interventions=write_table(used.join(ids, "record").select("trial_id", "intervention_id"), f"{location}/trial_interventions"),
    )
    checks.require_valid(model)
    return model


def trial_link_counts(m: Model) -> DataFrame:
    """One row per trial: its organization, titles, phase and date, and how many links it has."""
    links = lambda table, name: table.groupBy("trial_id").agg(F.count("*").alias(name))
    counted = m.trials.join(m.organizations, "organization_id").join(links(m.trial_conditions, "condition_links"), "trial_id", "left").join(
        links(m.trial_interventions, "intervention_links"), "trial_id", "left"
    )
    none = lambda c: F.coalesce(c, F.lit(0)).cast("bigint").alias(c)
    return counted.select(
        "organization_name", "organization_class", "brief_title", "full_title", "phase", "start_date", none("condition_links"), none("intervention_links")
    )
