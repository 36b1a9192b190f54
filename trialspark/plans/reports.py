"""Dashboard reports over a six-table model (built or published).

Join semantics are the loader's: inner equality joins, so NULL or orphan
ids drop a row and repeated ids multiply it; names group exactly, NULL
being a group of its own.  Ranked reports break ties by the group keys
ascending with NULL last.

Plans count before they name: link and trial tables are aggregated by id
first (partial aggregation collapses hot ids map-side), and only the
per-id counts meet the dimension tables.  Pair reports collapse each link
table to (trial, name, n) before the trial join, so a trial's pairs are
weighted products rather than expanded rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trialspark.operators.keys import WORDS, id_marks
from trialspark.operators.ranking import sort_by_count, top_k
from trialspark.operators.skew import expanding_join
from trialspark.plans.model import Model
from trialspark.sources.snapshot import register_view

ORGANIZATION_ACTIVITY_VIEW = "organization_activity"


def count_rows(df: DataFrame, alias: str) -> DataFrame:
    """One row holding the number of rows of ``df`` (0 when empty)."""
    return df.agg(F.count(F.lit(1)).alias(alias))


def total_trials(m: Model) -> DataFrame:
    return count_rows(m.trials, "total_trials")


def total_organizations(m: Model) -> DataFrame:
    return count_rows(m.organizations, "total_organizations")


def total_conditions(m: Model) -> DataFrame:
    return count_rows(m.conditions, "total_conditions")


def total_interventions(m: Model) -> DataFrame:
    return count_rows(m.interventions, "total_interventions")


def overview_kpis(m: Model) -> DataFrame:
    """The four model totals in one row, as scalar subqueries."""
    spark = m.trials.sparkSession

    def n(df: DataFrame) -> F.Column:
        return df.agg(F.count(F.lit(1))).scalar()

    return spark.range(1).select(
        n(m.trials).alias("total_trials"),
        n(m.organizations).alias("total_organizations"),
        n(m.conditions).alias("total_conditions"),
        n(m.interventions).alias("total_interventions"),
    )


def preview_conditions(m: Model, n: int = 10) -> DataFrame:
    """Any ``n`` rows of the conditions dimension, for a quick look."""
    return m.conditions.select("condition_id", "condition_name").limit(n)


# -- organizations -----------------------------------------------------------


def _trials_per_org(m: Model, count_col: F.Column) -> DataFrame:
    return m.trials.groupBy("organization_id").agg(count_col.alias("n"))


def _org_names(m: Model) -> DataFrame:
    return m.organizations.select("organization_id", "organization_name", "organization_class")


def organization_trial_counts(m: Model, count_col: F.Column | None = None) -> DataFrame:
    """Trials per organization name (classes merged), unsorted."""
    count_col = count_col if count_col is not None else F.count(F.lit(1))
    return (
        _trials_per_org(m, count_col)
        .join(_org_names(m), "organization_id")
        .groupBy("organization_name")
        .agg(F.sum("n").cast("bigint").alias("trials"))
    )


def top_organizations(m: Model, k: int = 10) -> DataFrame:
    """The ``k`` names with the most trials (rows with a non-null trial_id)."""
    counts = organization_trial_counts(m, F.count("trial_id")).withColumnRenamed(
        "trials", "total_trials"
    )
    return top_k(counts, "total_trials", k, ["organization_name"])


def organization_activity(m: Model, view_name: str | None = ORGANIZATION_ACTIVITY_VIEW) -> DataFrame:
    """Trials per organization name, unsorted; registered as a named view."""
    df = organization_trial_counts(m)
    return register_view(df, view_name) if view_name else df


def trials_by_org_class(m: Model) -> DataFrame:
    """Trials per organization class, largest first."""
    counts = (
        _trials_per_org(m, F.count(F.lit(1)))
        .join(_org_names(m), "organization_id")
        .groupBy("organization_class")
        .agg(F.sum("n").cast("bigint").alias("trials"))
    )
    return sort_by_count(counts, "trials", ["organization_class"])


def org_trials_by_study_type(m: Model) -> DataFrame:
    """Trials per (organization name, study type)."""
    per = m.trials.groupBy("organization_id", "study_type").agg(F.count(F.lit(1)).alias("n"))
    return (
        per.join(_org_names(m), "organization_id")
        .groupBy("organization_name", "study_type")
        .agg(F.sum("n").cast("bigint").alias("trials"))
    )


# -- trial attributes ----------------------------------------------------------


def _count_by(df: DataFrame, key: F.Column | str, alias: str) -> DataFrame:
    return df.groupBy(key).agg(F.count(F.lit(1)).alias(alias))


def trials_by_phase(m: Model) -> DataFrame:
    return sort_by_count(_count_by(m.trials, "phase", "trials"), "trials", ["phase"])


def trials_by_study_type(m: Model) -> DataFrame:
    return sort_by_count(_count_by(m.trials, "study_type", "trials"), "trials", ["study_type"])


def trials_by_start_year(m: Model) -> DataFrame:
    """Trials per start year, undated trials as the NULL year, years ascending."""
    counts = _count_by(
        m.trials, F.year("start_date").cast("int").alias("start_year"), "trials"
    )
    return counts.orderBy(F.col("start_year").asc_nulls_last())


# -- conditions ------------------------------------------------------------


def condition_trial_counts(m: Model) -> DataFrame:
    """Links (with a non-null trial_id) per condition name, unsorted."""
    per_id = m.trial_conditions.groupBy("condition_id").agg(F.count("trial_id").alias("n"))
    return (
        per_id.join(m.conditions.select("condition_id", "condition_name"), "condition_id")
        .groupBy("condition_name")
        .agg(F.sum("n").cast("bigint").alias("total_trials"))
    )


def top_conditions(m: Model, k: int = 10) -> DataFrame:
    return top_k(condition_trial_counts(m), "total_trials", k, ["condition_name"])


def phases_for_top_conditions(m: Model, k: int = 10) -> DataFrame:
    """Phase breakdown of the ``k`` most linked conditions.

    The top names are at most ``k`` rows, so broadcasting them is bounded.
    """
    top = top_conditions(m, k).select("condition_name")
    named = m.trial_conditions.join(
        m.conditions.select("condition_id", "condition_name"), "condition_id"
    )
    picked = named.join(
        F.broadcast(top), named["condition_name"].eqNullSafe(top["condition_name"]), "left_semi"
    )
    per_trial = picked.groupBy("trial_id", "condition_name").agg(F.count(F.lit(1)).alias("n1"))
    phases = m.trials.groupBy("trial_id", "phase").agg(F.count(F.lit(1)).alias("n2"))
    counts = (
        per_trial.join(phases, "trial_id")
        .groupBy("condition_name", "phase")
        .agg(F.sum(F.col("n1") * F.col("n2")).cast("bigint").alias("trials"))
    )
    return counts.orderBy(
        F.col("condition_name").asc_nulls_last(),
        F.col("trials").desc(),
        F.col("phase").asc_nulls_last(),
    )


def condition_start_year_trend(m: Model) -> DataFrame:
    """Trial links per (condition name, start year)."""
    per_trial = (
        m.trial_conditions.join(m.conditions.select("condition_id", "condition_name"), "condition_id")
        .groupBy("trial_id", "condition_name")
        .agg(F.count(F.lit(1)).alias("n1"))
    )
    years = m.trials.groupBy(
        "trial_id", F.year("start_date").cast("int").alias("start_year")
    ).agg(F.count(F.lit(1)).alias("n2"))
    return (
        per_trial.join(years, "trial_id")
        .groupBy("condition_name", "start_year")
        .agg(F.sum(F.col("n1") * F.col("n2")).cast("bigint").alias("trials"))
    )


# -- interventions -----------------------------------------------------------


def intervention_link_counts(m: Model) -> DataFrame:
    """Links (with a non-null trial_id) per intervention name, unsorted."""
    per_id = m.trial_interventions.groupBy("intervention_id").agg(F.count("trial_id").alias("n"))
    return (
        per_id.join(m.interventions.select("intervention_id", "intervention_name"), "intervention_id")
        .groupBy("intervention_name")
        .agg(F.sum("n").cast("bigint").alias("usage_count"))
    )


def top_interventions(m: Model, k: int = 10) -> DataFrame:
    return top_k(intervention_link_counts(m), "usage_count", k, ["intervention_name"])


def intervention_usage_counts(m: Model) -> DataFrame:
    """Link counts per intervention name, with its number of dimension rows."""
    usage = intervention_link_counts(m)
    variants = m.interventions.groupBy("intervention_name").agg(
        F.count(F.lit(1)).alias("variants")
    )
    return usage.join(
        variants.withColumnRenamed("intervention_name", "_name"),
        usage["intervention_name"].eqNullSafe(F.col("_name")),
        "left",
    ).select(
        "intervention_name",
        "usage_count",
        F.coalesce(F.col("variants"), F.lit(0)).cast("bigint").alias("variants"),
    )


# -- condition and intervention pairs -------------------------------------------


def _named_links(m: Model) -> tuple[DataFrame, DataFrame]:
    conds = m.trial_conditions.join(
        m.conditions.select("condition_id", "condition_name"), "condition_id"
    ).select("trial_id", "condition_name")
    intvs = m.trial_interventions.join(
        m.interventions.select("intervention_id", "intervention_name"), "intervention_id"
    ).select("trial_id", "intervention_name")
    return conds, intvs


def condition_intervention_links(m: Model) -> DataFrame:
    """Every (condition, intervention) pairing within a trial, nothing deduplicated.

    The output is the sum over trials of their condition links times their
    intervention links, so the join is sized by that output and a trial id
    repeated across many rows is split over several tasks.
    """
    conds, intvs = _named_links(m)
    pairs = expanding_join(
        conds.where(F.col("trial_id").isNotNull()),
        intvs.where(F.col("trial_id").isNotNull()),
        ["trial_id"],
        salt_by=["condition_name"],
    )
    return pairs.select("trial_id", "condition_name", "intervention_name")


def _marked(df: DataFrame, by: str) -> DataFrame:
    """Which interventions each ``by`` has, as bits of groups of neighbouring ids."""
    group, marks = id_marks("intervention_id")
    return df.where(F.col("intervention_id").isNotNull()).groupBy(by, group.alias("near")).agg(F.array(*marks).alias(f"{by}_marks"))


def trial_intervention_names(m: Model) -> DataFrame:
    """(trial_id, intervention_name, n2): links of each trial to the variants of a name.

    In a checked model no link comes twice. A trial's links to neighbouring ids are
    then gathered as bits where they are read, and compared with those of the names,
    so single links, which outnumber all other rows by far, are never moved.
    """
    if not m.checked:
        return _named_links(m)[1].groupBy("trial_id", "intervention_name").agg(F.count(F.lit(1)).alias("n2"))
    both = _marked(m.trial_interventions, "trial_id").join(_marked(m.interventions, "intervention_name"), "near")
    shared = sum(
        (F.bit_count(F.col("trial_id_marks")[k].bitwiseAND(F.col("intervention_name_marks")[k])) for k in range(WORDS)), F.lit(0)
    )
    return (
        both.select("trial_id", "intervention_name", shared.alias("n"))
        .where("n > 0")
        .groupBy("trial_id", "intervention_name")
        .agg(F.sum("n").alias("n2"))
    )


def condition_intervention_counts(m: Model) -> DataFrame:
    """Rows of the pairing join per (condition name, intervention name).

    Each side is first collapsed to (trial, name, n), so a trial contributes
    one weighted row per name pair instead of n1 * n2 expanded rows.
    """
    conds, _ = _named_links(m)
    c = conds.groupBy("trial_id", "condition_name").agg(F.count(F.lit(1)).alias("n1"))
    return (
        c.join(trial_intervention_names(m), "trial_id")
        .groupBy("condition_name", "intervention_name")
        .agg(F.sum(F.col("n1") * F.col("n2")).cast("bigint").alias("usage"))
    )


def top_condition_intervention_pairs(m: Model, k: int = 15) -> DataFrame:
    return top_k(
        condition_intervention_counts(m), "usage", k, ["condition_name", "intervention_name"]
    )


# -- sponsors and diseases -------------------------------------------------------


def _trial_org_names(m: Model) -> DataFrame:
    return m.trials.join(
        m.organizations.select("organization_id", "organization_name"), "organization_id"
    )


def organization_condition_counts(m: Model) -> DataFrame:
    """Condition links per (organization name, condition name)."""
    orgs = _trial_org_names(m).groupBy("trial_id", "organization_name").agg(
        F.count(F.lit(1)).alias("n1")
    )
    conds, _ = _named_links(m)
    c = conds.groupBy("trial_id", "condition_name").agg(F.count(F.lit(1)).alias("n2"))
    return (
        orgs.join(c, "trial_id")
        .groupBy("organization_name", "condition_name")
        .agg(F.sum(F.col("n1") * F.col("n2")).cast("bigint").alias("links"))
    )


def organization_profile(m: Model) -> DataFrame:
    """Per organization name: trials, distinct conditions and interventions, date span."""
    joined = _trial_org_names(m)
    base = joined.groupBy("organization_name").agg(
        F.count(F.lit(1)).alias("trials"),
        F.min("start_date").alias("first_start"),
        F.max("start_date").alias("last_start"),
    )
    org_trials = joined.select("trial_id", "organization_name").where(
        F.col("trial_id").isNotNull()
    ).distinct()
    conds, intvs = _named_links(m)

    def distinct_names(links: DataFrame, name: str, alias: str) -> DataFrame:
        pairs = (
            links.where(F.col(name).isNotNull())
            .select("trial_id", name)
            .distinct()
            .join(org_trials, "trial_id")
            .select("organization_name", name)
            .distinct()
        )
        return pairs.groupBy("organization_name").agg(F.count(F.lit(1)).alias(alias))

    out = base
    for links, name, alias in (
        (conds, "condition_name", "conditions"),
        (intvs, "intervention_name", "interventions"),
    ):
        d = distinct_names(links, name, alias).withColumnRenamed("organization_name", "_o")
        out = out.join(d, out["organization_name"].eqNullSafe(d["_o"]), "left").drop("_o")
    return out.select(
        "organization_name",
        F.col("trials").cast("bigint").alias("trials"),
        F.coalesce("conditions", F.lit(0)).cast("bigint").alias("conditions"),
        F.coalesce("interventions", F.lit(0)).cast("bigint").alias("interventions"),
        "first_start",
        "last_start",
    )


#: Names that the sketch behind ``approx_top_conditions`` tracks: a count is off by at most 4 in so many links.
TRACKED_NAMES = 50_000


def approx_top_conditions(m: Model, k: int = 10) -> DataFrame:
    """The ``k`` most linked conditions, estimated in one pass with bounded memory.

    A frequent-items sketch per task tracks up to TRACKED_NAMES names, whatever the
    number of conditions; sketches are merged, so only they are shuffled after the
    join with the names.  A NULL name counts like any other.
    """
    linked = m.trial_conditions.where(F.col("trial_id").isNotNull()).join(
        m.conditions.select("condition_id", F.coalesce(F.concat(F.lit("="), "condition_name"), F.lit("")).alias("name")), "condition_id"
    )
    top = linked.agg(F.expr(f"approx_top_k(name, {2 * k}, {TRACKED_NAMES})").alias("top")).select(F.inline("top"))
    named = top.select(F.when(F.col("item") != "", F.substr("item", F.lit(2))).alias("condition_name"), F.col("count").alias("est_trials"))
    return top_k(named, "est_trials", k, ["condition_name"])


def trial_records(m: Model) -> DataFrame:
    """One complete record per trial row: its own fields and three sorted lists of distinct names.

    Sponsor names are gathered per organization id before they meet the trials,
    so a sponsor with many trials is one small row.  Links without a trial or
    without a name add nothing, and a list without names is empty.
    """

    def names(rows: DataFrame, key: str, name: str, column: str) -> DataFrame:
        listed = rows.where(F.col(name).isNotNull()).groupBy(F.col(key).alias(f"_{column}_key"))
        return listed.agg(F.array_sort(F.collect_set(name)).alias(column))

    conditions = m.trial_conditions.join(m.conditions, "condition_id")
    interventions = m.trial_interventions.join(m.interventions, "intervention_id")
    lists = {
        "organizations": ("organization_id", names(m.organizations, "organization_id", "organization_name", "organizations")),
        "conditions": ("trial_id", names(conditions, "trial_id", "condition_name", "conditions")),
        "interventions": ("trial_id", names(interventions, "trial_id", "intervention_name", "interventions")),
    }
    records = m.trials.select("trial_id", "brief_title", "study_type", "phase", "status", "start_date", "organization_id")
    for column, (key, found) in lists.items():
        records = records.join(found, F.col(key) == F.col(f"_{column}_key"), "left")
    none = F.array().cast("array<string>")
    return records.select(
        "trial_id", "brief_title", "study_type", "phase", "status", "start_date", *(F.coalesce(c, none).alias(c) for c in lists)
    )
