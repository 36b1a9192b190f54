"""Joins that stay balanced when a few keys hold a large share of the rows.

Registry data is skewed: one sponsor files a tenth of all records, a few
generic titles recur everywhere, and ``Placebo`` carries dozens of
description variants.  A plain shuffle join sends every row of a key to one
task.  :func:`expanding_join` counts the rows of each key on both sides, gives
a key as many parts as it has tasks' worth of rows, and lays them out as a
grid: left rows are spread over its rows and repeated along them, right rows
likewise over its columns.  With one small side the grid is a single line; with
two large ones a row is copied about as often as the square root of the parts.
The result is exactly the plain join's.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Rows one task should read or output.
ROWS_PER_TASK = 1_000_000
#: A small join runs in this many times the tasks that it needs, so that it keeps several cores busy.
SPREAD = 16


def key_parts(left: DataFrame, right: DataFrame, on: Sequence[str], rows_per_task: int) -> tuple[DataFrame, int]:
    """Keys that outgrow a task, with the grid of their parts; and the partitions to join in.

    A key weighs as much as its output or its rows on either side, whichever is
    most.  Only keys above ``rows_per_task`` are listed, so there are fewer of
    them than partitions, however large the tables are.  ``__across`` parts share
    the left rows and ``__along`` the right ones, in proportion to the two sides,
    which makes the fewest copies.
    """
    counts = (
        left.groupBy(*on).agg(F.count(F.lit(1)).alias("__l"))
        .join(right.groupBy(*on).agg(F.count(F.lit(1)).alias("__r")), list(on), "full_outer")
        .na.fill(0, ["__l", "__r"])
    )
    weighed = counts.withColumn("__rows", F.greatest(F.col("__l") * F.col("__r"), "__l", "__r"))
    parts = F.ceil(F.col("__rows") / rows_per_task)
    across = F.greatest(F.lit(1), F.least(parts, F.round(F.sqrt(parts * F.col("__l") / F.col("__r"))))).cast("int")
    outgrows = (F.col("__rows") > rows_per_task) & (F.col("__l") > 0) & (F.col("__r") > 0)
    hot = F.when(outgrows, F.struct(*on, across.alias("__across"), F.ceil(parts / across).cast("int").alias("__along")))
    # One pass over the counts gives both figures.
    found = weighed.agg(F.coalesce(F.sum("__rows"), F.lit(0)).alias("total"), F.collect_list(hot).alias("hot"))
    total, rows = found.first()
    tasks = max(1, -(-total // rows_per_task))
    width = int(left.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    hot = left.sparkSession.createDataFrame(rows, found.schema["hot"].dataType.elementType)
    return hot, max(tasks, min(width, SPREAD * tasks))


def expanding_join(
    left: DataFrame,
    right: DataFrame,
    on: Sequence[str],
    salt_by: Sequence[str] | None = None,
    rows_per_task: int = ROWS_PER_TASK,
) -> DataFrame:
    """Inner equi-join planned by the size of its input and output.

    ``salt_by`` names the ``left`` columns whose hash picks a row's part (all of
    its columns by default); hashing keeps the choice deterministic, so a
    recomputed task sends every row to the same place.  Both sides are
    partitioned by key and part, and adaptive execution does not merge those
    partitions, so a join whose output dwarfs its input keeps its width.
    """
    on = list(on)
    hot, partitions = key_parts(left, right, on, rows_per_task)
    if hot.isEmpty():
        return left.repartition(partitions, *on).join(right.repartition(partitions, *on), on)
    hot = F.broadcast(hot)

    def parted(side: DataFrame, part: Column) -> DataFrame:
        parts = F.when(F.col("__across").isNull(), F.array(F.lit(0))).otherwise(part)
        return side.join(hot, on, "left").select(*side.columns, F.explode(parts).alias("__part")).repartition(partitions, *on, "__part")

    def share(by: Sequence[str], of: str) -> Column:
        return F.pmod(F.xxhash64(*by), F.col(of)).cast("int")

    a = parted(left, F.transform(
        F.sequence(F.lit(0), F.col("__along") - 1), lambda k: share(salt_by or left.columns, "__across") * F.col("__along") + k
    ))
    b = parted(right, F.transform(
        F.sequence(F.lit(0), F.col("__across") - 1), lambda k: k * F.col("__along") + share(right.columns, "__along")
    ))
    return a.join(b, [*on, "__part"]).drop("__part")
