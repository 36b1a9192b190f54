"""Named tables under a data folder, and the shared work folder.

Tables are Parquet, one ``<name>.parquet`` per table under a data folder.
Derived tables (model builds, samples, stream state) go to the cluster's
shared folder named by ``spark.checkpoint.dir``, each run in a folder of its
own, so a rerun rebuilds instead of appending and nothing is deleted.
"""

from __future__ import annotations

import hashlib
import uuid

from pyspark.sql import DataFrame, SparkSession

from trialspark import schemas

#: The setting that names the folder where state, progress and output of jobs last.
STATE_DIR = "spark.trialspark.state.dir"


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def table_scan(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """All columns of a stored table (columns a plan never uses are pruned)."""
    return spark.read.parquet(table_path(data_dir, name))


def registry_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """The landed export: the 16 export columns plus batch_id and received_at."""
    return table_scan(spark, data_dir, "registry_export")


def staging(spark: SparkSession, data_dir: str) -> DataFrame:
    """The landed export held to the staging schema (16 text columns)."""
    return schemas.conform_schema(registry_export(spark, data_dir), schemas.STAGING)


def release_model(spark: SparkSession, data_dir: str, prefix: str = "release_"):
    """The published six-table model, held to the declared model schemas."""
    from trialspark.plans.model import Model

    return Model(
        **{
            name: schemas.conform_schema(
                table_scan(spark, data_dir, prefix + name), schemas.MODEL_SCHEMAS[name]
            )
            for name in schemas.MODEL_TABLES
        }
    )


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder for written intermediate tables.

    Taken from ``spark.checkpoint.dir``; the session must name one.
    """
    d = spark.conf.get("spark.checkpoint.dir", None)
    if not d:
        d = spark.sparkContext.getCheckpointDir()
    if not d:
        raise RuntimeError(
            "spark.checkpoint.dir is not set: name a folder shared by all executors"
        )
    return d.rstrip("/")


def new_run_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder under the shared folder for one run of a job."""
    return f"{shared_dir(spark)}/trialspark/{name}-{uuid.uuid4().hex}"


def lasting_dir(spark: SparkSession, job: str, data_dir: str) -> str:
    """The folder where a job for one data folder goes on from call to call.

    It lies in the folder that STATE_DIR names; without that setting each call
    starts anew in a folder of its own.
    """
    lasting = spark.conf.get(STATE_DIR, None)
    if not lasting:
        return new_run_dir(spark, job)
    return f"{lasting.rstrip('/')}/{job}-{hashlib.sha256(data_dir.rstrip('/').encode()).hexdigest()[:16]}"


def write_table(df: DataFrame, location: str) -> DataFrame:
    """Write ``df`` as a new Parquet table and return the table read back.

    Later steps read the written table, so each table is computed once and
    its lineage ends here.
    """
    df.write.mode("errorifexists").parquet(location)
    return df.sparkSession.read.parquet(location)
