"""Emitting each distinct export record once as the stream goes on.

Records are keyed by a SHA-256 digest of their 16 columns.  A streaming
aggregation per digest keeps, in checkpointed state, only the digest, the
earliest landing time and the first and last micro-batch that saw it -- some
60 bytes per distinct record, however long its text.  Files may be read in any
order, so nothing is emitted before the stream has caught up with all files
that have landed.  Then the records first seen since the last emission are
fetched from the landed files by a scan limited to their landing times (Parquet
statistics skip the other files), matched on digest and landing time, and
appended once.  A record delivered again later (any number of days) only
updates state and is never emitted twice.

The landed files must stay in the folder until the stream has passed them.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trialspark.plans.registry import record_digest
from trialspark.schemas import STAGING_COLUMNS
from trialspark.streaming.sinks import EPOCH, append_epoch, newest_epoch, run_until_caught_up, stored_epochs

_BATCH_TS = "__batch_ts"


def first_sightings(stream: DataFrame) -> DataFrame:
    """Per record digest: first_received_at and first/last batch markers (streaming)."""
    return (
        stream.withColumn(_BATCH_TS, F.current_timestamp())
        .groupBy(record_digest().alias("record_key"))
        .agg(
            F.min("received_at").alias("first_received_at"),
            F.min(_BATCH_TS).alias("__first_batch"),
            F.max(_BATCH_TS).alias("__last_batch"),
        )
    )


def run_first_seen(
    stream: DataFrame, landed: Callable[[], DataFrame], location: str, checkpoint: str
) -> None:
    """Run the dedup stream; ``landed`` reads the stream's files as a table."""
    sightings = f"{location.rstrip('/')}-sightings"
    writer = first_sightings(stream).writeStream.outputMode("update").foreachBatch(append_epoch(sightings))
    run_until_caught_up(writer, checkpoint)
    emit_new(stream.sparkSession, sightings, landed, location)


def emit_new(spark: SparkSession, sightings: str, landed: Callable[[], DataFrame], location: str) -> None:
    """Append the records first seen in the micro-batches since the last emission.

    An emission bears the number of the last micro-batch it covers, so one that
    broke off is made up for by the next run.
    """
    upto, done = newest_epoch(spark, sightings), newest_epoch(spark, location)
    if upto is None or upto == done:
        return
    since = stored_epochs(spark, sightings).where(F.col(EPOCH) > (-1 if done is None else done))
    # A row's last batch is the one that wrote it: the earliest of them opened this stretch.
    opened = since.agg(F.min("__last_batch")).first()[0]
    new = (
        since.where(F.col("__first_batch") >= F.lit(opened))
        .groupBy(F.col("record_key").alias("__key")).agg(F.min("first_received_at").alias("__at"))
    )
    lo, hi = new.agg(F.min("__at"), F.max("__at")).first()
    raw = landed().where(F.col("received_at").between(F.lit(lo), F.lit(hi)))
    records = (
        raw.select(*STAGING_COLUMNS, "received_at", record_digest().alias("record_key"))
        .join(
            new,
            (F.col("record_key") == F.col("__key")) & (F.col("received_at") == F.col("__at")),
            "left_semi",
        )
        .dropDuplicates(["record_key"])
        .select(*STAGING_COLUMNS, F.col("received_at").alias("first_received_at"), "record_key")
    )
    append_epoch(location)(records, upto)


def emitted_records(spark: SparkSession, location: str, like: DataFrame) -> DataFrame:
    """The records emitted so far: the 16 columns and first_received_at."""
    cols = [*STAGING_COLUMNS, "first_received_at"]
    stored = stored_epochs(spark, location)
    if stored is None:
        return spark.createDataFrame([], like.select(*cols).schema)
    return stored.select(*cols)
