"""Trial counts for every choice of the dashboard's filters."""

from __future__ import annotations

from itertools import product

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trialspark.plans.model import Model

#: Trials and links to conditions that one task repeats for every subset of FILTERS.
ROWS_PER_TASK = 50_000
FILTERS = ("organization_name", "condition_name", "phase", "study_type")


def trial_facts(m: Model) -> DataFrame:
    """(trial_id, FILTERS): each trial with all its values; NULL where it has none."""
    trials = m.trials.where("trial_id is not null").select("trial_id", "organization_id", "phase", "study_type").distinct()
    names = m.organizations.where("organization_id is not null").select("organization_id", "organization_name").distinct()
    linked = m.trial_conditions.distinct().join(m.conditions.distinct(), "condition_id").select("trial_id", "condition_name").distinct()
    return trials.join(names, "organization_id", "left").join(linked, "trial_id", "left").select("trial_id", *FILTERS)


def facts_by_trial(m: Model) -> DataFrame:
    """``trial_facts`` with each trial in one task, in as many tasks as the tables' rows ask for.

    A given number of partitions stays as it is. Left to itself, Spark merges small
    ones, though each row will soon be sixteen.
    """
    rows = m.trials.count() + m.trial_conditions.count()
    width = int(m.trials.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return trial_facts(m).repartition(max(width, -(-rows // ROWS_PER_TASK)), "trial_id")


def dashboard_cube(m: Model) -> DataFrame:
    """Distinct trials for each combination of values of each subset of FILTERS.

    ``filters`` names the subset; columns outside it are NULL. A trial's rows lie
    together before they are repeated for the 16 subsets, so repeats fall away there
    and only counts are shuffled again.
    """
    choices = []
    for kept in product((True, False), repeat=len(FILTERS)):
        own = [F.col(c) if k else F.lit(None).cast("string") for c, k in zip(FILTERS, kept)]
        name = F.lit(",".join(c for c, k in zip(FILTERS, kept) if k))
        choices.append(F.struct(name.alias("filters"), *(v.alias(c) for v, c in zip(own, FILTERS))))
    chosen = facts_by_trial(m).select("trial_id", F.explode(F.array(*choices)).alias("s")).select("trial_id", "s.*").distinct()
    return chosen.groupBy("filters", *FILTERS).agg(F.count("*").alias("trials"))
