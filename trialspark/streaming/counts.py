"""Live counts kept current as export records stream in.

The counts are Structured Streaming aggregations: their state lives in the
query's checkpoint, so a restart resumes without double counting, and late
records are simply counted when they arrive (no watermark drops them; the
state is one counter per key).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from trialspark.functions import list_tokens
from trialspark.streaming.sinks import append_epoch, last_epoch, latest_rows, run_until_caught_up


def condition_counts(stream: DataFrame) -> DataFrame:
    """Running occurrences per trimmed condition token (streaming)."""
    return (
        stream.select(F.explode(list_tokens("conditions")).alias("condition_name"))
        .groupBy("condition_name")
        .agg(F.count(F.lit(1)).alias("occurrences"))
    )


def run_condition_counts(stream: DataFrame, location: str, checkpoint: str) -> None:
    writer = condition_counts(stream).writeStream.outputMode("update").foreachBatch(
        append_epoch(location)
    )
    run_until_caught_up(writer, checkpoint)


def current_condition_counts(spark: SparkSession, location: str) -> DataFrame:
    schema = T.StructType(
        [T.StructField("condition_name", T.StringType()), T.StructField("occurrences", T.LongType())]
    )
    return latest_rows(spark, location, ["condition_name"], ["occurrences"], schema)


def organization_activity(stream: DataFrame) -> DataFrame:
    """Running trials per sponsor name (streaming): records times classes, as the model counts them.

    A name's state is a counter and the few classes it was delivered with, NULL
    being one of them.
    """
    return (
        stream.where(F.col("organization_full_name").isNotNull())
        .groupBy(F.col("organization_full_name").alias("organization_name"))
        .agg((F.count(F.lit(1)) * F.size(F.collect_set(F.struct("organization_class")))).cast("bigint").alias("trials"))
    )


def run_organization_activity(stream: DataFrame, location: str, checkpoint: str) -> None:
    """Each micro-batch stores the whole view anew, so a class new to a name restates its row."""
    writer = organization_activity(stream).writeStream.outputMode("complete").foreachBatch(append_epoch(location))
    run_until_caught_up(writer, checkpoint)


def current_organization_activity(spark: SparkSession, location: str) -> DataFrame:
    """The view as of the last micro-batch: one stored row per name."""
    stored = last_epoch(spark, location)
    return spark.createDataFrame([], "organization_name string, trials bigint") if stored is None else stored
