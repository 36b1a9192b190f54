"""Plain SQL definitions (DuckDB dialect) stating what each query returns.

Each ``sql/<query>.sql`` file is the plain relational definition of one
query over the stored tables, registered as views under their table names.
Tests run both sides on small tables and compare the results; the Spark
jobs are free to plan differently (pre-aggregation, salting, sketches) as
long as they return the same rows.
"""

from __future__ import annotations

from importlib import resources


def _load() -> dict[str, str]:
    folder = resources.files("trialspark.plans") / "sql"
    return {
        entry.name[: -len(".sql")]: entry.read_text(encoding="utf-8")
        for entry in sorted(folder.iterdir(), key=lambda e: e.name)
        if entry.name.endswith(".sql")
    }


ORACLE_SQL: dict[str, str] = _load()
