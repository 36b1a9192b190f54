"""Continuous ingest of CSV deliveries as they land.

Parsing a file needs nothing but the file, so the stream is stateless: each
micro-batch parses its new files and the two outputs -- staging records of
accepted files and the quarantine list of rejected ones -- go to Parquet
file sinks.  The file sink's commit log and the source's checkpoint make
each file load exactly once across stops and restarts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from trialspark.sources.export_files import parse_export_files, quarantined_files, staged_records
from trialspark.streaming.sinks import run_until_caught_up


def run_ingest(files: DataFrame, staging: str, quarantine: str, checkpoint: str) -> None:
    """Parse streamed export_files rows into ``staging`` and ``quarantine``."""
    parsed = parse_export_files(files)
    run_until_caught_up(
        staged_records(parsed).writeStream.format("parquet").option("path", staging),
        f"{checkpoint}/staging",
    )
    run_until_caught_up(
        quarantined_files(parsed).writeStream.format("parquet").option("path", quarantine),
        f"{checkpoint}/quarantine",
    )
