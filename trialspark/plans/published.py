"""Publishing a model under lasting names.

A published model is found by name in any later session, without knowing where its
tables are stored. The names lead through a list of releases in one folder on shared
storage. A release is added to that list as a single small file, after its tables
are written and their keys checked, so readers see the old model or the new one and
never a mixture. Older releases stay readable until someone removes them.
"""

from __future__ import annotations

import json
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trialspark import schemas
from trialspark.operators.keys import value_counts
from trialspark.plans import reports
from trialspark.plans.build import normalize
from trialspark.plans.model import Model
from trialspark.sources.snapshot import register_view
from trialspark.sources.tables import new_run_dir, shared_dir

#: Setting that names the folder with the list of releases.
PUBLISHED_DIR = "spark.trialspark.published.dir"
#: Views of the model by name; they are computed on each read.
VIEWS = {"organization_activity": reports.organization_trial_counts}
NAMES = (*schemas.MODEL_TABLES, *VIEWS)


def published_dir(spark: SparkSession) -> str:
    return spark.conf.get(PUBLISHED_DIR, None) or f"{shared_dir(spark)}/trialspark/published"


def releases(spark: SparkSession) -> list[dict]:
    """Every release so far, the newest last: its number and the folder of its tables."""
    from pyspark.errors import AnalysisException

    try:
        rows = spark.read.text(f"{published_dir(spark)}/releases/*").collect()
    except AnalysisException:  # nothing published yet
        return []
    return sorted((json.loads(r["value"]) for r in rows), key=lambda r: (r["number"], r["location"]))


def publish(spark: SparkSession, location: str) -> None:
    """Let the names lead to the checked model under ``location``. One writer at a time."""
    number = max((r["number"] for r in releases(spark)), default=0) + 1
    entry = json.dumps({"number": number, "location": location})
    folder = f"{published_dir(spark)}/releases/{number:09d}-{location.rsplit('-', 1)[-1]}"
    spark.createDataFrame([(entry,)], "value string").coalesce(1).write.text(folder)


def published(spark: SparkSession, name: str) -> DataFrame:
    """A table or view of the newest release, by its name."""
    found = releases(spark)
    if name not in NAMES or not found:
        raise LookupError(f"nothing is published as {name}")
    read = lambda table: spark.read.schema(schemas.MODEL_SCHEMAS[table]).parquet(f"{found[-1]['location']}/{table}")
    if name in VIEWS:
        return VIEWS[name](Model(**{table: read(table) for table in schemas.MODEL_TABLES}))
    return read(name)


def open_published(spark: SparkSession) -> None:
    """Make the published names usable in this session's SQL."""
    for name in NAMES:
        register_view(published(spark, name), name)


def publish_model(stg: DataFrame) -> None:
    """Build the model from staging, check its keys and publish it."""
    spark = stg.sparkSession
    location = new_run_dir(spark, "release")
    normalize(stg, location)  # fails unless all keys hold
    publish(spark, location)


def describe_published(spark: SparkSession) -> DataFrame:
    """Each column of the seven published objects: rows, NULLs and distinct values.

    Columns are read one by one and their values counted before they are shuffled,
    so only distinct ones travel.
    """
    found = []
    for name in NAMES:
        table = published(spark, name)
        for column in table.columns:
            found.append(value_counts(table, column).select(F.lit(name).alias("object_name"), F.lit(column).alias("column_name"), "*"))
    return reduce(DataFrame.unionByName, found)
