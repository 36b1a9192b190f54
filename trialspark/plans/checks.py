"""Key checks and row-count audits of a six-table model.

Primary keys: grouped counts of each table's key, flagging NULL or shared
values.  References: per-value counts of each foreign key, anti-joined to
the parent's ids.  Both reduce their input map-side before any shuffle.
"""

from __future__ import annotations

from collections.abc import Collection
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trialspark import schemas
from trialspark.operators.keys import foreign_key_violations, holds_pairs_once, primary_key_violations
from trialspark.plans.model import Model


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def key_violations(m: Model, prefix: str = "") -> DataFrame:
    """table_name, key_1, key_2, problem, row_count for every bad key value."""
    tables = m.tables()
    frames = []
    for name, keys in schemas.PRIMARY_KEYS.items():
        v = primary_key_violations(tables[name], keys)
        frames.append(
            v.select(
                F.lit(prefix + name).alias("table_name"),
                F.col(keys[0]).cast("bigint").alias("key_1"),
                (F.col(keys[1]) if len(keys) > 1 else F.lit(None)).cast("bigint").alias("key_2"),
                "problem",
                F.col("row_count").cast("bigint").alias("row_count"),
            )
        )
    return _union(frames)


def orphan_links(m: Model, prefix: str = "") -> DataFrame:
    """child_table, child_column, parent_table, orphan_id, row_count per dangling value."""
    tables = m.tables()
    frames = []
    for child, col, parent, parent_col in schemas.FOREIGN_KEYS:
        v = foreign_key_violations(tables[child], tables[parent], col, parent_col)
        frames.append(
            v.select(
                F.lit(prefix + child).alias("child_table"),
                F.lit(col).alias("child_column"),
                F.lit(prefix + parent).alias("parent_table"),
                F.col("orphan_id").cast("bigint").alias("orphan_id"),
                F.col("row_count").cast("bigint").alias("row_count"),
            )
        )
    return _union(frames)


def validate(m: Model, prefix: str = "", sound: Collection[str] = ()) -> DataFrame:
    """Eleven rows: check_name, violating_rows and passed, one per key rule.

    The primary keys of the ``sound`` tables have been checked already.
    """
    tables = m.tables()
    frames = []
    for name, keys in schemas.PRIMARY_KEYS.items():
        v = primary_key_violations(tables[name].limit(0) if name in sound else tables[name], keys)
        frames.append(
            v.agg(F.coalesce(F.sum("row_count"), F.lit(0)).cast("bigint").alias("violating_rows"))
            .select(F.lit(f"pk:{prefix}{name}").alias("check_name"), "violating_rows")
        )
    for child, col, parent, parent_col in schemas.FOREIGN_KEYS:
        v = foreign_key_violations(tables[child], tables[parent], col, parent_col)
        frames.append(
            v.agg(F.coalesce(F.sum("row_count"), F.lit(0)).cast("bigint").alias("violating_rows"))
            .select(F.lit(f"fk:{prefix}{child}.{col}").alias("check_name"), "violating_rows")
        )
    return _union(frames).withColumn("passed", F.col("violating_rows") == 0)


def require_valid(m: Model, prefix: str = "") -> DataFrame:
    """Run :func:`validate` and fail unless all eleven checks pass."""
    # The links of interventions outnumber all other rows by far, and are written key by key.
    links = "trial_interventions"
    sound = [links] if holds_pairs_once(m.tables()[links], schemas.PRIMARY_KEYS[links]) else []
    result = validate(m, prefix, sound)
    rows = result.collect()  # eleven rows
    failed = [r for r in rows if not r.passed]
    if failed:
        detail = ", ".join(f"{r.check_name} ({r.violating_rows} rows)" for r in failed)
        raise ValueError(f"model fails key checks: {detail}")
    return result.sparkSession.createDataFrame(rows, result.schema)


def require_table_keys(
    name: str, table: DataFrame, parents: dict[str, DataFrame], primary: bool = True
) -> None:
    """Fail unless ``table``'s references to ``parents`` resolve and, with
    ``primary``, its primary key holds."""
    keys = schemas.PRIMARY_KEYS[name]
    if primary and primary_key_violations(table, keys).limit(1).count():
        raise ValueError(f"{name}: NULL or repeated {', '.join(keys)}")
    for child, col, parent, parent_col in schemas.FOREIGN_KEYS:
        if child == name and parent in parents:
            v = foreign_key_violations(table, parents[parent], col, parent_col)
            if v.limit(1).count():
                raise ValueError(f"{name}.{col} refers to missing {parent} rows")


def load_audit(tables: dict[str, DataFrame]) -> DataFrame:
    """table_name and row_count for each named table (0 for an empty one)."""
    return _union(
        [
            df.agg(F.count(F.lit(1)).cast("bigint").alias("row_count")).select(
                F.lit(name).alias("table_name"), "row_count"
            )
            for name, df in tables.items()
        ]
    )
