"""Queries without an SQL definition, against brute-force versions."""

from __future__ import annotations

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from tests.oracle_compare import normalize
from trialspark.plans import build, jobs, reports
from trialspark.sources.tables import new_run_dir, release_model, staging


def parse_csv(body: str):
    """Character-by-character CSV reader: records as lists of fields.

    An unquoted empty field is None and a quoted one ''.  The header record
    is dropped, as is a final line break.
    """
    if body.startswith("\ufeff"):
        body = body[1:]
    records, fields, buf, quoted, in_quotes, i = [], [], [], False, False, 0
    n = len(body)

    def end_field():
        fields.append("".join(buf) if (buf or quoted) else None)

    while i < n:
        ch = body[i]
        if in_quotes:
            if ch == '"' and i + 1 < n and body[i + 1] == '"':
                buf.append('"')
                i += 1
            elif ch == '"':
                in_quotes = False
            else:
                buf.append(ch)
        elif ch == '"':
            in_quotes, quoted = True, True
        elif ch == ",":
            end_field()
            buf, quoted = [], False
        elif ch in "\r\n":
            if ch == "\r" and i + 1 < n and body[i + 1] == "\n":
                i += 1
            end_field()
            records.append(fields)
            fields, buf, quoted = [], [], False
        else:
            buf.append(ch)
        i += 1
    if buf or quoted or fields:
        end_field()
        records.append(fields)
    return records[1:]


def test_ingest_matches_brute_force(spark, sf001, odd):
    for folder in (sf001, odd):
        files = pq.read_table(f"{folder}/export_files.parquet").to_pylist()
        want_rows, want_status = [], {}
        for f in files:
            recs = parse_csv(f["body"])
            bad = sum(1 for r in recs if len(r) != 16)
            status = "empty" if not recs else "rejected" if bad else "accepted"
            want_status[f["file_id"]] = (f["file_name"], len(recs), bad, status)
            if status == "accepted":
                want_rows += [(f["file_id"], i, *r) for i, r in enumerate(recs, 1)]
        got_status = {
            r.file_id: (r.file_name, r.records, r.bad_records, r.status)
            for r in jobs.export_file_validation(spark, folder).collect()
        }
        assert got_status == want_status
        got_rows = [tuple(r) for r in jobs.ingest_export_files(spark, folder).collect()]
        assert normalize(got_rows, False) == normalize(want_rows, False)


def test_preview_is_sub_multiset(spark, sf001):
    shown = [tuple(r) for r in jobs.preview_conditions(spark, sf001).collect()]
    table = [tuple(r) for r in release_model(spark, sf001).conditions.collect()]
    assert len(shown) == min(10, len(table))
    assert all(shown.count(r) <= table.count(r) for r in shown)


def test_refresh_equals_build_of_ingested_records(spark, sf001):
    totals = jobs.registry_refresh(spark, sf001).first()
    staged = jobs.ingest_export_files(spark, sf001).select(*staging(spark, sf001).columns)
    model = build.normalize(staged, new_run_dir(spark, "refresh_test"))
    assert tuple(totals) == tuple(reports.overview_kpis(model).first())


def test_release_with_violations_is_not_published(spark, sf001):
    result = jobs.validate_release(spark, sf001)
    assert result.count() == 11
    assert result.where(~F.col("passed")).count() > 0
