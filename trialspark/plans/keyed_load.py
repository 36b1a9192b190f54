"""Loading a model into tables that enforce its keys.

Parquet tables have no constraints, so the load itself rejects what a key rule
forbids: dimensions first, then the trials against the organizations that were
stored, then the links against what was stored of both their sides. A rejected
trial therefore takes its links with it. Every row gets one outcome, and all rows of
a table are written once, in a folder per outcome: ``stored`` is the loaded table,
the others hold the rejected rows.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from trialspark import schemas
from trialspark.operators.keys import foreign_key_violations
from trialspark.plans.model import Model

STORED, NULL_KEY, ORPHAN, DUPLICATE = "stored", "null_key", "orphan", "duplicate"
OUTCOMES = (STORED, NULL_KEY, ORPHAN, DUPLICATE)


def judge_rows(table: DataFrame, keys: tuple[str, ...], references: dict[str, DataFrame]) -> DataFrame:
    """``table`` with an ``outcome`` for each row.

    ``references`` holds, per column, the parent rows it may refer to, under the
    same column name. A NULL in a reference that is no key passes. ``table`` must be
    a stored table: the place of a row in the scan decides which of several rows with
    one key is kept. Keys and orphans are counted per value before anything is
    joined, so a value that many rows share is one row by then.
    """
    judged = table.withColumn("__place", F.monotonically_increasing_id())
    lost = F.lit(False)
    for i, (column, parent) in enumerate(references.items()):
        orphans = foreign_key_violations(table, parent, column).select(F.col("orphan_id").alias(f"__orphan_{i}"))
        judged = judged.join(orphans, F.col(column) == F.col(f"__orphan_{i}"), "left")
        lost = lost | F.col(f"__orphan_{i}").isNotNull()
    no_key = reduce(lambda a, b: a | b, (F.col(k).isNull() for k in keys))
    judged = judged.select(*table.columns, "__place", F.when(no_key, NULL_KEY).when(lost, ORPHAN).alias("outcome"))
    shared = (
        judged.where(F.col("outcome").isNull()).groupBy(*(F.col(k).alias(f"__{k}") for k in keys))
        .agg(F.count("*").alias("__n"), F.min("__place").alias("__kept")).where("__n > 1")
    )
    same_key = reduce(lambda a, b: a & b, (F.col(k) == F.col(f"__{k}") for k in keys))
    repeated = F.col("__kept").isNotNull() & (F.col("__place") != F.col("__kept"))
    return judged.join(shared, same_key, "left").select(
        *table.columns, F.coalesce("outcome", F.when(repeated, DUPLICATE).otherwise(STORED)).alias("outcome")
    )


def load_with_keys(model: Model, location: str) -> tuple[Model, dict[str, DataFrame]]:
    """Load the six tables of ``model`` under ``location``, a new folder.

    Returns the loaded model, on which every key check passes, and per table all of
    its rows with their ``outcome``.
    """
    spark = model.trials.sparkSession
    stored: dict[str, DataFrame] = {}
    outcomes: dict[str, DataFrame] = {}
    tables = model.tables()
    # Tables that refer to none come first, links last.
    parents = {name: {c: p for child, c, p, _ in schemas.FOREIGN_KEYS if child == name} for name in tables}
    while len(stored) < len(tables):
        for name in [n for n in tables if n not in stored and set(parents[n].values()) <= stored.keys()]:
            references = {column: stored[parent] for column, parent in parents[name].items()}
            path = f"{location}/{name}"
            judge_rows(tables[name], schemas.PRIMARY_KEYS[name], references).write.partitionBy("outcome").parquet(path)
            outcomes[name] = spark.read.schema(T.StructType([*schemas.MODEL_SCHEMAS[name].fields]).add("outcome", "string")).parquet(path)
            stored[name] = outcomes[name].where(F.col("outcome") == STORED).drop("outcome")
    return Model(**stored), outcomes


def load_outcomes(outcomes: dict[str, DataFrame], prefix: str = "") -> DataFrame:
    """Per table: its rows, and how many were stored or rejected for which reason."""
    count = lambda o: F.count(F.when(F.col("outcome") == o, 1)).alias(f"{o}_rows")
    counted = [
        table.agg(F.count("*").alias("input_rows"), *map(count, OUTCOMES)).select(F.lit(prefix + name).alias("table_name"), "*")
        for name, table in outcomes.items()
    ]
    columns = ["table_name", "input_rows", "stored_rows", "null_key_rows", "orphan_rows", "duplicate_rows"]
    return reduce(DataFrame.unionByName, counted).select(*columns)
