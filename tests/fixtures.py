"""Small hand-made export records exercising every loader quirk.

All names and values are made up for the tests.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from trialspark.schemas import STAGING, STAGING_COLUMNS

# (organization_full_name, organization_class, brief_title, start_date,
#  conditions, interventions, intervention_description, study_type, phases)
EDGE_ROWS = [
    ("Acme", "INDUSTRY", "T1", "2020-03-15", "Asthma; COPD", "DrugA; Placebo", "d1", "INT", "PHASE2"),
    ("Acme", "INDUSTRY", "T2", "2021-07", "Asthma", "DrugA", "d2", "INT", "PHASE3"),
    ("Beta", "OTHER", "T3", "Unknown", "asthma;COPD;COPD", "Placebo", None, "OBS", None),
    ("Beta", "NIH", "T4", None, "Flu;", None, None, "OBS", None),
    (None, "OTHER", "T5", "2019-01-01", "Gout", "DrugB", "d5", "INT", "PHASE1"),
    ("Gamma", None, "T6", "2018", "", "DrugC", "d6", "INT", "PHASE2"),
    ("Gamma", None, "T6", "2018-5-1", "Flu", "", "d7", "INT", "PHASE2"),
    ("Acme", "INDUSTRY", None, " 2022-01", "Lupus", "DrugD", "d8", "INT", "PHASE1, PHASE2"),
]


def edge_staging(spark: SparkSession) -> DataFrame:
    rows = []
    for i, (org, cls, title, start, conds, intvs, desc, stype, phases) in enumerate(EDGE_ROWS, 1):
        values = dict.fromkeys(STAGING_COLUMNS)
        values.update(
            organization_full_name=org,
            organization_class=cls,
            brief_title=title,
            full_title=f"Full {i}",
            start_date=start,
            conditions=conds,
            interventions=intvs,
            intervention_description=desc,
            study_type=stype,
            phases=phases,
        )
        rows.append(tuple(values[c] for c in STAGING_COLUMNS))
    return spark.createDataFrame(rows, STAGING)


def stored(df: DataFrame, location: str) -> DataFrame:
    """Write ``df`` and read it back, as staging is used: a stored table."""
    df.write.parquet(location)
    return df.sparkSession.read.parquet(location)
