"""Surrogate ids and key checks.

Parquet tables carry no key constraints, so the model's primary and foreign
keys are checked by jobs: a grouped count for primary keys and an anti join
for references.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_BUCKET = "__id_bucket"
_RANK = "__id_rank"
#: Of 64 bits each, in a group of marks; a power of two.
WORDS = 4


def surrogate_keys(
    df: DataFrame,
    id_col: str,
    order_by: Sequence[str],
    start: int = 1,
    buckets: int | None = None,
    bucket_by: Sequence[str | Column] | None = None,
) -> DataFrame:
    """Give each row a unique id from ``start`` to ``start + n - 1``.

    Rows are spread over ``buckets`` hash buckets of their ``order_by``
    values; each bucket is numbered by a window sorted on those values, and
    buckets are stacked by the running total of their sizes.  No step sees
    the whole table: the window is per bucket and the offsets table has one
    row per bucket (so its broadcast is bounded by ``buckets``).  The ids
    are deterministic when the ``order_by`` tuples are distinct, so a
    recomputed partition gets the same ids.

    ``bucket_by`` picks the buckets by other values, which rows with equal
    ``order_by`` must share. Rows that it keeps together get ids in one row.
    """
    spark = df.sparkSession
    if buckets is None:
        # At least one bucket per core, so each window task sorts a slice.
        buckets = max(
            int(spark.conf.get("spark.sql.shuffle.partitions")),
            spark.sparkContext.defaultParallelism,
        )
    keyed = df.withColumn(_BUCKET, F.pmod(F.xxhash64(*(bucket_by or order_by)), F.lit(buckets)))
    order = [F.col(c).asc_nulls_last() for c in order_by]
    ranked = keyed.withColumn(
        _RANK, F.row_number().over(Window.partitionBy(_BUCKET).orderBy(*order))
    )
    # Sizes come from the ranked rows, which are already partitioned by
    # bucket, so the input is shuffled once and the exchange is reused.
    sizes = ranked.groupBy(_BUCKET).agg(F.max(_RANK).alias("__n"))
    offsets = sizes.select(
        _BUCKET,
        (F.sum("__n").over(Window.orderBy(_BUCKET)) - F.col("__n")).alias("__offset"),
    )
    # A null-safe join condition adds no inferred filter to the ranked side,
    # so both uses of the ranked rows stay identical and share one shuffle.
    offsets = offsets.withColumnRenamed(_BUCKET, "__offset_bucket")
    return (
        ranked.join(F.broadcast(offsets), ranked[_BUCKET].eqNullSafe(offsets["__offset_bucket"]))
        .withColumn(id_col, (F.col("__offset") + F.col(_RANK) + F.lit(start - 1)).cast("bigint"))
        .drop(_BUCKET, _RANK, "__offset", "__offset_bucket")
    )


def _any_null(cols: Sequence[str]) -> Column:
    cond = F.lit(False)
    for c in cols:
        cond = cond | F.col(c).isNull()
    return cond


def primary_key_violations(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Key values that are NULL in any column or held by more than one row.

    Returns the key columns, ``problem`` ('null' or 'duplicate') and
    ``row_count`` (rows holding that key value; NULL equals NULL).
    """
    grouped = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("row_count"))
    null_key = _any_null(keys)
    return grouped.where(null_key | (F.col("row_count") > 1)).select(
        *keys,
        F.when(null_key, F.lit("null")).otherwise(F.lit("duplicate")).alias("problem"),
        "row_count",
    )


def id_marks(number: str) -> tuple[Column, list[Column]]:
    """The group of WORDS * 64 neighbours that a whole number belongs to, and aggregates that mark it there as a bit."""
    word = F.shiftright(number, 6)
    bit = F.expr(f"shiftleft(1L, cast({number} & 63 as int))")
    marks = [F.coalesce(F.bit_or(F.when(word.bitwiseAND(WORDS - 1) == k, bit)), F.lit(0)) for k in range(WORDS)]
    return F.shiftright(word, WORDS.bit_length() - 1), marks


def holds_pairs_once(df: DataFrame, keys: Sequence[str]) -> bool:
    """Whether no row has a NULL in the two whole numbers ``keys`` and no pair comes twice.

    The second numbers of a first one are marked as bits, WORDS * 64 to a group, and
    marks are counted against rows. Where near numbers stand near each other, as in
    a table of links written key by key, groups are made before anything is shuffled
    and are far fewer than rows.
    """
    a, b = (F.col(k).cast("long") for k in keys)
    group, marks = id_marks("b")
    groups = df.select(a.alias("a"), b.alias("b")).groupBy("a", group.alias("g")).agg(
        F.count(F.lit(1)).alias("n"), sum(map(F.bit_count, marks), F.lit(0)).alias("marked")
    )
    return groups.where("a is null or n != marked").isEmpty()


def value_counts(df: DataFrame, column: str) -> DataFrame:
    """One row: row_count, null_count and distinct_count of a column.

    Values are counted before they are shuffled. Whole numbers travel as bits of
    their groups, so ids that every task meets take little room.
    """
    if df.schema[column].dataType.typeName() == "long":
        group, marks = id_marks("v")
        seen = sum(map(F.bit_count, marks), F.lit(0))
    else:
        group, seen = F.col("v"), F.max(F.col("v").isNotNull().cast("int"))
    groups = df.select(F.col(column).alias("v")).groupBy(group.alias("g")).agg(F.count(F.lit(1)).alias("n"), seen.cast("long").alias("seen"))
    total = lambda c: F.coalesce(F.sum(c), F.lit(0))
    return groups.agg(
        total("n").alias("row_count"), total(F.when(F.col("g").isNull(), F.col("n"))).alias("null_count"), total("seen").alias("distinct_count")
    )


def foreign_key_violations(
    child: DataFrame, parent: DataFrame, key: str, parent_key: str | None = None
) -> DataFrame:
    """Distinct non-NULL reference values of ``child`` that match no parent.

    Returns ``orphan_id`` and ``row_count`` (child rows holding it).  A NULL
    reference passes; repeated parent ids still count as present.  Child
    rows are counted per value before the anti join, so a hot value is one
    row by the time it is shuffled against the parent.
    """
    parent_key = parent_key or key
    counts = (
        child.where(F.col(key).isNotNull())
        .groupBy(F.col(key).alias("orphan_id"))
        .agg(F.count(F.lit(1)).alias("row_count"))
    )
    ids = parent.select(F.col(parent_key).alias("orphan_id")).where(F.col("orphan_id").isNotNull())
    return counts.join(ids, "orphan_id", "left_anti")
