"""Reports computed straight from the export, without materializing the model.

The model's counts follow from a few per-group statistics of the export:

* ``classes(n)``: distinct classes (NULL being one) among records named n;
  each record named n becomes ``classes(n)`` trials;
* ``trials(T)``: the trials titled T, i.e. the sum of ``classes(n)`` over the
  records titled T that have a name;
* ``tokens(T)``: the distinct condition (or intervention) tokens of all
  records titled T, whatever their organization;
* ``variants(x)``: distinct descriptions (NULL being one) among records
  carrying intervention token x.

So a condition's links are ``sum of trials(T)`` over the titles T carrying it,
an intervention's are that times ``variants(x)``, and so on.  Each statistic
is a grouped aggregate with map-side partial aggregation, so hot sponsors or
titles collapse before any shuffle, and the huge link tables are never
built.  The audits in the second half of the module measure how much each
loader quirk affects the data.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trialspark.functions import fold_name, list_tokens
from trialspark.operators.ranking import sort_by_count, top_k
from trialspark.operators.skew import expanding_join
from trialspark.schemas import STAGING_COLUMNS

NAME = "organization_full_name"


def distinct_with_null(c: str) -> Column:
    """Number of distinct values of ``c`` in a group, NULL counting as one."""
    return F.count_distinct(c) + F.max(F.col(c).isNull().cast("int"))


def record_digest(cols=STAGING_COLUMNS) -> Column:
    """SHA-256 of a record's columns, NULL-aware (NULL differs from 'null').

    Used to count or deduplicate whole records without shuffling their text,
    which can run to tens of kilobytes.
    """
    return F.unhex(F.sha2(F.to_json(F.array(*(F.col(c) for c in cols))), 256))


def text_digest(c: str) -> Column:
    """SHA-256 of one text column (NULL stays NULL)."""
    return F.unhex(F.sha2(F.col(c), 256))


# -- per-group statistics ---------------------------------------------------------


def name_classes(stg: DataFrame) -> DataFrame:
    """Per non-null sponsor name: records and classes."""
    return (
        stg.where(F.col(NAME).isNotNull())
        .groupBy(NAME)
        .agg(
            F.count(F.lit(1)).alias("records"),
            distinct_with_null("organization_class").alias("classes"),
        )
    )


def _weighted_by_classes(stg: DataFrame, key: Column | str, key_name: str) -> DataFrame:
    """Per ``key``: records counted ``classes(name)`` times (NULL names not at all).

    Records are first counted per (name, key), so a hot sponsor reaches the
    join with one row per key value.
    """
    per = (
        stg.where(F.col(NAME).isNotNull())
        .groupBy(NAME, F.col(key).alias(key_name) if isinstance(key, str) else key.alias(key_name))
        .agg(F.count(F.lit(1)).alias("n"))
    )
    return (
        per.join(name_classes(stg).select(NAME, "classes"), NAME)
        .groupBy(key_name)
        .agg(F.sum(F.col("n") * F.col("classes")).cast("bigint").alias("trials"))
    )


def title_trials(stg: DataFrame) -> DataFrame:
    """trials(T) for every non-null title with at least one trial.

    A sponsor's classes count over all of its records, also those without a title.
    """
    weighted = _weighted_by_classes(stg, "brief_title", "brief_title")
    return weighted.where(F.col("brief_title").isNotNull() & (F.col("trials") > 0))


def title_tokens(stg: DataFrame, list_col: str, name_col: str) -> DataFrame:
    """Distinct (brief_title, token) pairs of records with a title."""
    return (
        stg.where(F.col("brief_title").isNotNull())
        .select("brief_title", F.explode(list_tokens(list_col)).alias(name_col))
        .distinct()
    )


def intervention_variants(stg: DataFrame) -> DataFrame:
    """Per intervention token: records carrying it and its description variants."""
    per_record = stg.select(
        F.explode(F.array_distinct(list_tokens("interventions"))).alias("intervention_name"),
        text_digest("intervention_description").alias("_d"),
    )
    per_variant = per_record.groupBy("intervention_name", "_d").agg(
        F.count(F.lit(1)).alias("n")
    )
    return per_variant.groupBy("intervention_name").agg(
        F.sum("n").cast("bigint").alias("records"),
        F.count(F.lit(1)).cast("bigint").alias("variants"),
    )


def _title_weighted_counts(stg: DataFrame, list_col: str, name_col: str) -> DataFrame:
    """Per token: the sum of trials(T) over titles T carrying it."""
    weights = title_trials(stg)
    pairs = title_tokens(stg, list_col, name_col)
    return (
        pairs.join(weights, "brief_title")
        .groupBy(name_col)
        .agg(F.sum("trials").cast("bigint").alias("trials"))
    )


# -- model counts straight from the export -----------------------------------------


def registry_top_organizations(stg: DataFrame, k: int = 10) -> DataFrame:
    counts = name_classes(stg).select(
        F.col(NAME).alias("organization_name"),
        (F.col("records") * F.col("classes")).cast("bigint").alias("total_trials"),
    )
    return top_k(counts, "total_trials", k, ["organization_name"])


def registry_organization_activity(stg: DataFrame) -> DataFrame:
    """Trials per sponsor name as the model would count them, unsorted."""
    return name_classes(stg).select(
        F.col(NAME).alias("organization_name"),
        (F.col("records") * F.col("classes")).cast("bigint").alias("trials"),
    )


def registry_trials_by_org_class(stg: DataFrame) -> DataFrame:
    """Trials per class: each record named n yields one trial per class of n."""
    named = stg.where(F.col(NAME).isNotNull())
    pairs = named.select(NAME, "organization_class").distinct()
    records = named.groupBy(NAME).agg(F.count(F.lit(1)).alias("records"))
    counts = (
        pairs.join(records, NAME)
        .groupBy("organization_class")
        .agg(F.sum("records").cast("bigint").alias("trials"))
        .where(F.col("trials") > 0)
    )
    return sort_by_count(counts, "trials", ["organization_class"])


def registry_trials_by_phase(stg: DataFrame) -> DataFrame:
    counts = _weighted_by_classes(stg, "phases", "phase").where(F.col("trials") > 0)
    return sort_by_count(counts, "trials", ["phase"])


def registry_top_conditions(stg: DataFrame, k: int = 10) -> DataFrame:
    counts = _title_weighted_counts(stg, "conditions", "condition_name").withColumnRenamed(
        "trials", "total_trials"
    )
    return top_k(counts.where(F.col("total_trials") > 0), "total_trials", k, ["condition_name"])


def registry_top_interventions(stg: DataFrame, k: int = 10) -> DataFrame:
    linked = _title_weighted_counts(stg, "interventions", "intervention_name")
    counts = linked.join(intervention_variants(stg).select("intervention_name", "variants"), "intervention_name").select(
        "intervention_name", (F.col("trials") * F.col("variants")).cast("bigint").alias("usage_count")
    )
    return top_k(counts.where(F.col("usage_count") > 0), "usage_count", k, ["intervention_name"])


def registry_pair_counts(stg: DataFrame) -> DataFrame:
    """usage(c, x) for every co-occurring condition and intervention name.

    Titles meet their own tokens only: the condition tokens of a title are
    joined to its intervention tokens on the title, a join sized by its
    output and salted so a generic title's pairs spread over many tasks;
    each pair is weighted by trials(T), summed, and then multiplied by
    variants(x).
    """
    weights = title_trials(stg)
    conds = title_tokens(stg, "conditions", "condition_name").join(weights, "brief_title")
    intvs = title_tokens(stg, "interventions", "intervention_name").join(
        weights.select("brief_title"), "brief_title"
    )
    pairs = expanding_join(intvs, conds, ["brief_title"], salt_by=["intervention_name"])
    linked = pairs.groupBy("condition_name", "intervention_name").agg(
        F.sum("trials").cast("bigint").alias("_t")
    )
    return linked.join(
        intervention_variants(stg).select("intervention_name", "variants"), "intervention_name"
    ).select(
        "condition_name",
        "intervention_name",
        (F.col("_t") * F.col("variants")).cast("bigint").alias("usage"),
    )


def registry_top_pairs(stg: DataFrame, k: int = 15) -> DataFrame:
    counts = registry_pair_counts(stg).where(F.col("usage") > 0)
    return top_k(counts, "usage", k, ["condition_name", "intervention_name"])


def registry_condition_trial_counts(stg: DataFrame) -> DataFrame:
    """Trial links per condition name as the model would hold them, unsorted."""
    return (
        _title_weighted_counts(stg, "conditions", "condition_name")
        .where(F.col("trials") > 0)
        .withColumnRenamed("trials", "total_trials")
    )


def registry_intervention_usage_counts(stg: DataFrame) -> DataFrame:
    """Links per intervention name as the model would hold them, with its variants."""
    linked = _title_weighted_counts(stg, "interventions", "intervention_name")
    return (
        linked.join(intervention_variants(stg).select("intervention_name", "variants"), "intervention_name")
        .select(
            "intervention_name",
            (F.col("trials") * F.col("variants")).cast("bigint").alias("usage_count"),
            F.col("variants").cast("bigint").alias("variants"),
        )
        .where(F.col("usage_count") > 0)
    )


def registry_trials_by_study_type(stg: DataFrame) -> DataFrame:
    counts = _weighted_by_classes(stg, "study_type", "study_type").where(F.col("trials") > 0)
    return sort_by_count(counts, "trials", ["study_type"])


def registry_phases_for_top_conditions(stg: DataFrame, k: int = 10) -> DataFrame:
    """Phase breakdown of the ``k`` most linked conditions, straight from the export.

    A title's trials split by phase as its named records do, each counted
    ``classes(name)`` times; every such trial links to each token of the
    title, so a (condition, phase) count sums the title's phase weights over
    the titles carrying the condition.  The top names are at most ``k`` rows,
    so broadcasting them is bounded.
    """
    titled = stg.where(F.col("brief_title").isNotNull())
    per = (
        titled.where(F.col(NAME).isNotNull())
        .groupBy("brief_title", NAME, F.col("phases").alias("phase"))
        .agg(F.count(F.lit(1)).alias("n"))
    )
    phase_weights = (
        per.join(name_classes(stg).select(NAME, "classes"), NAME)
        .groupBy("brief_title", "phase")
        .agg(F.sum(F.col("n") * F.col("classes")).alias("w"))
    )
    top = registry_top_conditions(stg, k).select("condition_name")
    tokens = title_tokens(stg, "conditions", "condition_name").join(
        F.broadcast(top), "condition_name", "left_semi"
    )
    counts = (
        tokens.join(phase_weights, "brief_title")
        .groupBy("condition_name", "phase")
        .agg(F.sum("w").cast("bigint").alias("trials"))
    )
    return counts.orderBy(
        F.col("condition_name").asc_nulls_last(),
        F.col("trials").desc(),
        F.col("phase").asc_nulls_last(),
    )


def registry_overview_kpis(stg: DataFrame) -> DataFrame:
    """The four model totals in one row, straight from the export."""
    spark = stg.sparkSession

    def scalar(df: DataFrame, expr) -> F.Column:
        return df.agg(expr).scalar()

    names = name_classes(stg)
    organizations = stg.select(NAME, "organization_class").distinct()
    conditions = stg.select(F.explode(list_tokens("conditions")).alias("c")).distinct()
    interventions = stg.select(
        F.explode(list_tokens("interventions")).alias("i"), text_digest("intervention_description").alias("d")
    ).distinct()
    return spark.range(1).select(
        scalar(names, F.coalesce(F.sum(F.col("records") * F.col("classes")), F.lit(0)))
        .cast("bigint")
        .alias("total_trials"),
        scalar(organizations, F.count(F.lit(1))).alias("total_organizations"),
        scalar(conditions, F.count(F.lit(1))).alias("total_conditions"),
        scalar(interventions, F.count(F.lit(1))).alias("total_interventions"),
    )


# -- audits of the loader's quirks ----------------------------------------------------


def org_class_conflicts(stg: DataFrame) -> DataFrame:
    """Sponsor names filed under two or more classes, and the trials they make."""
    return (
        name_classes(stg)
        .where(F.col("classes") >= 2)
        .select(
            F.col(NAME).alias("organization_name"),
            F.col("classes").cast("bigint").alias("classes"),
            F.col("records").cast("bigint").alias("records"),
            (F.col("records") * F.col("classes")).cast("bigint").alias("trials"),
        )
    )


def shared_title_report(stg: DataFrame) -> DataFrame:
    """Titles held by two or more records, which the model merges into one identity."""
    per_record = (
        stg.where(F.col("brief_title").isNotNull())
        .groupBy("brief_title", record_digest().alias("_r"))
        .agg(F.count(F.lit(1)).alias("n"), F.first(NAME, ignorenulls=True).alias("_any"))
    )
    # A record's name is part of its digest, so one record has one name.
    return (
        per_record.groupBy("brief_title")
        .agg(
            F.sum("n").cast("bigint").alias("records"),
            F.count(F.lit(1)).cast("bigint").alias("distinct_records"),
            F.count_distinct("_any").cast("bigint").alias("organizations"),
        )
        .where(F.col("records") >= 2)
    )


def intervention_description_variants(stg: DataFrame) -> DataFrame:
    """Per intervention token: records carrying it and its description variants."""
    return intervention_variants(stg)


def condition_spelling_variants(stg: DataFrame) -> DataFrame:
    """Condition spellings that differ only by case or edge white space."""
    tokens = stg.select(F.explode(list_tokens("conditions")).alias("token"))
    per_token = tokens.groupBy("token").agg(F.count(F.lit(1)).alias("n"))
    return (
        per_token.groupBy(fold_name("token").alias("folded_name"))
        .agg(
            F.count(F.lit(1)).cast("bigint").alias("spellings"),
            F.sum("n").cast("bigint").alias("occurrences"),
        )
        .where(F.col("spellings") >= 2)
    )


def batch_arrival_audit(export: DataFrame) -> DataFrame:
    """Per delivery batch: rows, distinct records and the landing time span."""
    per_record = export.groupBy("batch_id", record_digest().alias("_r")).agg(
        F.count(F.lit(1)).alias("n"),
        F.min("received_at").alias("lo"),
        F.max("received_at").alias("hi"),
    )
    return (
        per_record.groupBy("batch_id")
        .agg(
            F.sum("n").cast("bigint").alias("row_count"),
            F.count(F.lit(1)).cast("bigint").alias("distinct_records"),
            F.min("lo").alias("first_received_at"),
            F.max("hi").alias("last_received_at"),
        )
        .orderBy("batch_id")
    )


def first_seen_records(export: DataFrame) -> DataFrame:
    """Each distinct record once, with its first batch and number of deliveries.

    Records are grouped by their digest, and the text travels once per
    distinct record and map partition (``first`` is partially aggregated).
    """
    grouped = export.groupBy(record_digest().alias("_r")).agg(
        *(F.first(c, ignorenulls=False).alias(c) for c in STAGING_COLUMNS),
        F.min("batch_id").alias("first_batch_id"),
        F.count(F.lit(1)).cast("bigint").alias("deliveries"),
    )
    return grouped.select(*STAGING_COLUMNS, "first_batch_id", "deliveries")


def approx_distinct_titles_by_org(stg: DataFrame, lg_config_k: int = 16) -> DataFrame:
    """Estimated distinct titles per sponsor name with a HyperLogLog sketch.

    Sketches merge map-side, so a hot sponsor costs one sketch per task.
    Small sets are held exactly in the sketch's list mode, and large ones
    have a relative standard error of about 1.04 / sqrt(2^lg_config_k)
    (0.4% at the default).
    """
    return (
        stg.where(F.col(NAME).isNotNull())
        .groupBy(F.col(NAME).alias("organization_name"))
        .agg(
            F.hll_sketch_estimate(F.hll_sketch_agg("brief_title", lg_config_k))
            .cast("bigint")
            .alias("est_titles")
        )
    )
