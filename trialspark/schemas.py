"""Declared schemas of the staging table and the six model tables.

Every field is nullable: Parquet readers reject non-nullable fields, and key
rules are enforced by explicit checks (see ``trialspark.operators.keys``)
rather than by the schema.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import types as T

# The 16 columns of the registry's flat export, in export order.
STAGING_COLUMNS = (
    "organization_full_name",
    "organization_class",
    "responsible_party",
    "brief_title",
    "full_title",
    "overall_status",
    "start_date",
    "standard_age",
    "conditions",
    "primary_purpose",
    "interventions",
    "intervention_description",
    "study_type",
    "phases",
    "outcome_measure",
    "medical_subject_headings",
)


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


STAGING = _struct(*((c, T.StringType()) for c in STAGING_COLUMNS))

ORGANIZATIONS = _struct(
    ("organization_id", T.LongType()),
    ("organization_name", T.StringType()),
    ("organization_class", T.StringType()),
)

TRIALS = _struct(
    ("trial_id", T.LongType()),
    ("brief_title", T.StringType()),
    ("full_title", T.StringType()),
    ("responsible_party", T.StringType()),
    ("study_type", T.StringType()),
    ("primary_purpose", T.StringType()),
    ("phase", T.StringType()),
    ("status", T.StringType()),
    ("start_date", T.DateType()),
    ("standard_age", T.StringType()),
    ("organization_id", T.LongType()),
)

CONDITIONS = _struct(("condition_id", T.LongType()), ("condition_name", T.StringType()))

INTERVENTIONS = _struct(
    ("intervention_id", T.LongType()),
    ("intervention_name", T.StringType()),
    ("description", T.StringType()),
)

TRIAL_CONDITIONS = _struct(("trial_id", T.LongType()), ("condition_id", T.LongType()))

TRIAL_INTERVENTIONS = _struct(("trial_id", T.LongType()), ("intervention_id", T.LongType()))

MODEL_SCHEMAS: dict[str, T.StructType] = {
    "organizations": ORGANIZATIONS,
    "trials": TRIALS,
    "conditions": CONDITIONS,
    "interventions": INTERVENTIONS,
    "trial_conditions": TRIAL_CONDITIONS,
    "trial_interventions": TRIAL_INTERVENTIONS,
}

MODEL_TABLES = tuple(MODEL_SCHEMAS)

# Primary keys of the model tables.
PRIMARY_KEYS: dict[str, tuple[str, ...]] = {
    "organizations": ("organization_id",),
    "trials": ("trial_id",),
    "conditions": ("condition_id",),
    "interventions": ("intervention_id",),
    "trial_conditions": ("trial_id", "condition_id"),
    "trial_interventions": ("trial_id", "intervention_id"),
}

# Foreign keys: (child table, child column, parent table, parent column).
FOREIGN_KEYS: tuple[tuple[str, str, str, str], ...] = (
    ("trials", "organization_id", "organizations", "organization_id"),
    ("trial_conditions", "trial_id", "trials", "trial_id"),
    ("trial_conditions", "condition_id", "conditions", "condition_id"),
    ("trial_interventions", "trial_id", "trials", "trial_id"),
    ("trial_interventions", "intervention_id", "interventions", "intervention_id"),
)


def conform_schema(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Hold ``df`` to ``schema``: pick its columns by name, in schema order, cast.

    A missing column fails instead of being filled with NULL (``DataFrame.to``
    alone would fill it).  Extra columns are dropped.
    """
    present = set(df.columns)
    missing = [f.name for f in schema.fields if f.name not in present]
    if missing:
        raise ValueError(f"missing columns: {', '.join(missing)}")
    return df.select(*(df[f.name].cast(f.dataType).alias(f.name) for f in schema.fields))
