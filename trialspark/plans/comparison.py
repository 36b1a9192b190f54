"""What would change if a model rebuilt from the export replaced the published one."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trialspark.plans import registry, reports
from trialspark.plans.model import Model


def change_report(published: Model, stg: DataFrame) -> DataFrame:
    """Counts per sponsor, condition and intervention name, published and rebuilt.

    The rebuilt counts come straight from the export, without building the model.
    Both sides are stacked and summed by name: names on one side only and the NULL
    name need no care, and no join can go wrong on a hot name.
    """
    sides = {
        "organization": (reports.organization_trial_counts(published), registry.registry_organization_activity(stg), "trials"),
        "condition": (reports.condition_trial_counts(published), registry.registry_condition_trial_counts(stg), "total_trials"),
        "intervention": (reports.intervention_link_counts(published), registry.registry_intervention_usage_counts(stg), "usage_count"),
    }
    counts = []
    for dimension, (old, new, count) in sides.items():
        for side, is_new in ((old, 0), (new, 1)):
            n = F.col(count).cast("bigint")
            counts.append(side.select(
                F.lit(dimension).alias("dimension"), F.col(f"{dimension}_name").alias("name"),
                (n * (1 - is_new)).alias("published_count"), (n * is_new).alias("rebuilt_count"),
            ))
    total = lambda c: F.sum(c).cast("bigint").alias(c)
    summed = reduce(DataFrame.unionByName, counts).groupBy("dimension", "name").agg(total("published_count"), total("rebuilt_count"))
    return summed.where("published_count > 0 OR rebuilt_count > 0").withColumn("change", F.col("rebuilt_count") - F.col("published_count"))
