"""Normalizing export records into the six-table model.

The model follows the registry loader's semantics exactly, quirks included:

* organizations are distinct (name, class) pairs, but trials find their
  organization by name alone, so a name filed under k classes makes k
  trials per record, and a record without a name makes none;
* the brief title is the trial's identity for linking: every trial titled T
  links to the tokens of every record titled T (NULL titles link nothing);
* interventions are distinct (name, description) pairs, looked up by name
  alone, so a trial links to every description variant of a name;
* list tokens are cut at every ``;`` and trimmed of spaces only; an empty
  list gives no token, an empty token is a name.

Plans are written to avoid needless volume: title/token pairs are made
distinct before they meet the trials, so the links need no final distinct,
and joins on titles and names are salted against hot keys.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trialspark import schemas
from trialspark.functions import list_tokens, parse_partial_date
from trialspark.operators.keys import surrogate_keys
from trialspark.operators.skew import expanding_join

_ROW = "__row"

#: Buckets over which the variants of one intervention name are numbered.
NAME_PARTS = 4
#: Variants travel in lists whose ids span this much; and lists that one task turns into links.
LIST_IDS, LISTS_PER_TASK = 500, 2_000


@dataclass(frozen=True)
class Model:
    """The six model tables."""

    organizations: DataFrame
    trials: DataFrame
    conditions: DataFrame
    interventions: DataFrame
    trial_conditions: DataFrame
    trial_interventions: DataFrame
    #: Whether all keys are known to hold, so that no id or link comes twice.
    checked: bool = False

    def tables(self) -> dict[str, DataFrame]:
        return {name: getattr(self, name) for name in schemas.MODEL_TABLES}


def build_organizations(stg: DataFrame) -> DataFrame:
    """One row per distinct (name, class), exactly as delivered, with an id."""
    pairs = stg.select(
        F.col("organization_full_name").alias("organization_name"), "organization_class"
    ).distinct()
    return surrogate_keys(
        pairs, "organization_id", ["organization_name", "organization_class"]
    ).select("organization_id", "organization_name", "organization_class")


def trial_rows(stg: DataFrame, organizations: DataFrame) -> DataFrame:
    """Trials without ids: one per record and organization of the record's exact name.

    Impossible dates fail the job.
    """
    records = stg.select(
        "organization_full_name",
        "brief_title",
        "full_title",
        "responsible_party",
        "study_type",
        "primary_purpose",
        F.col("phases").alias("phase"),
        F.col("overall_status").alias("status"),
        parse_partial_date("start_date").alias("start_date"),
        "standard_age",
    ).withColumn(_ROW, F.monotonically_increasing_id())
    orgs = organizations.select(
        F.col("organization_name").alias("organization_full_name"),
        "organization_id",
        "organization_name",
        "organization_class",
    ).where(F.col("organization_full_name").isNotNull())
    return expanding_join(
        records.where(F.col("organization_full_name").isNotNull()),
        orgs,
        ["organization_full_name"],
        salt_by=[_ROW],
    )


def build_trials(stg: DataFrame, organizations: DataFrame) -> DataFrame:
    """One trial per record and organization of the record's exact name.

    ``stg`` should be a stored table: each record's position in the scan
    orders the ids, so repeated identical records stay separate trials and
    a recomputed task assigns the same ids.  Impossible dates fail the job.
    Carries organization_name and organization_class for reporting.
    """
    ided = surrogate_keys(trial_rows(stg, organizations), "trial_id", [_ROW, "organization_id"])
    return ided.select(
        *(f.name for f in schemas.TRIALS.fields), "organization_name", "organization_class"
    )


def condition_tokens(stg: DataFrame) -> DataFrame:
    """(brief_title, token_no, condition_name) per condition token of each record."""
    return stg.select(
        "brief_title",
        F.posexplode(list_tokens("conditions")).alias("token_no", "condition_name"),
    ).select("brief_title", (F.col("token_no") + 1).cast("int").alias("token_no"), "condition_name")


def build_conditions(stg: DataFrame) -> DataFrame:
    """One row per distinct trimmed condition token, with an id."""
    names = stg.select(F.explode(list_tokens("conditions")).alias("condition_name")).distinct()
    return surrogate_keys(names, "condition_id", ["condition_name"]).select(
        "condition_id", "condition_name"
    )


def name_buckets(name: str, detail: str) -> list[Column]:
    """What to number variants by, so that those of one name get ids in few unbroken rows.

    Their links then take little room.
    """
    return [F.col(name), F.pmod(F.xxhash64(detail), F.lit(NAME_PARTS))]


def build_interventions(stg: DataFrame) -> DataFrame:
    """One row per distinct (trimmed intervention token, whole description)."""
    pairs = stg.select(
        F.explode(list_tokens("interventions")).alias("intervention_name"),
        F.col("intervention_description").alias("description"),
    ).distinct()
    return surrogate_keys(
        pairs, "intervention_id", ["intervention_name", "description"], bucket_by=name_buckets("intervention_name", "description")
    ).select("intervention_id", "intervention_name", "description")


def _title_tokens(stg: DataFrame, list_col: str, name_col: str) -> DataFrame:
    """Distinct (brief_title, token) pairs over records with a title."""
    return (
        stg.where(F.col("brief_title").isNotNull())
        .select("brief_title", F.explode(list_tokens(list_col)).alias(name_col))
        .distinct()
    )


def build_trial_conditions(
    stg: DataFrame, trials: DataFrame, conditions: DataFrame
) -> DataFrame:
    """Links of each trial to the condition tokens of all records of its title.

    Returns trial_id, condition_id, brief_title and condition_name; the
    pairs are distinct by construction (distinct title/token pairs, unique
    ids), so no final distinct is needed.
    """
    title_names = _title_tokens(stg, "conditions", "condition_name")
    dim = conditions.select("condition_name", "condition_id")
    title_ids = title_names.join(dim, "condition_name")
    trial_titles = trials.select("trial_id", "brief_title").where(F.col("brief_title").isNotNull())
    return expanding_join(trial_titles, title_ids, ["brief_title"], salt_by=["trial_id"]).select(
        "trial_id", "condition_id", "brief_title", "condition_name"
    )


def build_trial_interventions(
    stg: DataFrame, trials: DataFrame, interventions: DataFrame
) -> DataFrame:
    """Links of each trial to every description variant of its titles' tokens.

    Returns trial_id, intervention_id, brief_title, intervention_name and,
    if ``interventions`` has it, description. Names meet short lists of their
    variants, which become links last, so no link is moved. A trial's variants
    of a name follow each other by id, which stores and checks well.

    Trials first meet their titles' names, giving distinct (trial, name)
    pairs, and only then the names' variants: a common name such as
    ``Placebo`` has many variants and appears under many titles, so going
    through (title, variant) pairs would build an intermediate far larger
    than the (trial, name) pairs.  Both joins are salted and sized by their
    output (a generic title has many trials, a common name many variants).
    """
    title_names = _title_tokens(stg, "interventions", "intervention_name")
    trial_titles = trials.select("trial_id", "brief_title").where(F.col("brief_title").isNotNull())
    # The pairs feed both the sizing pass and the join of the next step, so
    # they are written to the shared checkpoint folder once.
    trial_names = (
        expanding_join(trial_titles, title_names, ["brief_title"], salt_by=["trial_id"])
        .select("trial_id", "brief_title", "intervention_name")
        .checkpoint()
    )
    texts = [c for c in ("description",) if c in interventions.columns]
    variants = F.sort_array(F.collect_list(F.struct("intervention_id", *texts))).alias("variants")
    lists = interventions.groupBy("intervention_name", F.floor(F.col("intervention_id") / LIST_IDS)).agg(variants)
    links = expanding_join(
        trial_names, lists.select("intervention_name", "variants"), ["intervention_name"], salt_by=["trial_id"], rows_per_task=LISTS_PER_TASK
    )
    return links.select("trial_id", "brief_title", "intervention_name", F.inline("variants")).select(
        "trial_id", "intervention_id", "brief_title", "intervention_name", *texts
    )
