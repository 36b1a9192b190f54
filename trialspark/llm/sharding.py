"""Even shards for documents whose copies must stay together.

Longest-processing-time scheduling: groups in descending size go to the least
loaded shard, found through a heap. Groups of (nearly) one size are
interchangeable, so the schedule is made over size classes. Their number is
bounded by the precision, not by the corpus, and only their counts reach the
driver; ranking the groups inside each class and handing them out is Spark's work.
"""

from __future__ import annotations

import heapq

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trialspark.llm.common import stored

#: Sizes under 2**PRECISION are classes of their own; larger ones keep that many leading bits.
PRECISION = 12


def size_class(size: Column) -> Column:
    """The size with all but its PRECISION leading bits cleared."""
    spare = F.greatest(F.lit(0), F.length(F.bin(size)) - PRECISION)
    unit = F.pow(F.lit(2), spare).cast("long")
    return size - size % unit


def deal(heap: list[tuple[float, int]], size: float, count: int) -> list[int]:
    """Hand ``count`` groups of one size to the least loaded shards; groups per shard.

    The first groups are handed out at once: as many as fit under the level that
    the loads reach together. The heap places the rest, one at a time.
    """
    given = [0] * len(heap)
    if count > len(heap):
        loads, filled = sorted(heap), 0.0
        for k, (load, _) in enumerate(loads, 1):
            filled += load
            level = (filled + count * size) / k
            if k == len(loads) or level <= loads[k][0]:
                break
        for load, shard in loads:
            given[shard] = max(0, int((level - load) / size) - 1)
        heap[:] = [(load + given[shard] * size, shard) for load, shard in loads]
        heapq.heapify(heap)
    for _ in range(count - sum(given)):
        load, shard = heap[0]
        heapq.heapreplace(heap, (load + size, shard))
        given[shard] += 1
    return given


def schedule(classes: list[tuple[int, int, int]], shards: int) -> list[tuple[int, list[int]]]:
    """For each (class, groups, bytes), where each shard's ranks in the class end."""
    heap = [(0.0, s) for s in range(shards)]
    out = []
    for size, count, total in sorted(classes, reverse=True):
        ends, end = [], 0
        for given in deal(heap, max(total / count, 1e-9), count):
            end += given
            ends.append(end)
        out.append((size, ends))
    return out


def numbered(df: DataFrame, key: str, order: str, name: str) -> DataFrame:
    """Number the rows of each key from 0 in ``order``, without bringing a key together.

    Rows are sorted over all partitions, so a large key spans several; each part
    continues where the one before it ends.
    """
    row = F.monotonically_increasing_id()
    n = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    placed = stored(
        df.repartitionByRange(n, key, order).sortWithinPartitions(key, order)
        .withColumns({"_part": F.shiftright(row, 33), "_row": row}),
        "numbered",
    )
    before = Window.partitionBy(key).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    starts = placed.groupBy(key, "_part").agg(F.min("_row").alias("_first"), F.count("*").alias("_n"))
    starts = starts.select(key, "_part", (F.coalesce(F.sum("_n").over(before), F.lit(0)) - F.col("_first")).alias("_shift"))
    return placed.join(starts, [key, "_part"]).withColumn(name, F.col("_row") + F.col("_shift")).drop("_part", "_row", "_shift")


def balanced_shards(docs: DataFrame, shards: int = 24) -> DataFrame:
    """Put each row of ``docs`` (doc_id, text) into a shard; equal texts share one.

    Returns doc_id, size (UTF-8 bytes plus 8), text_crc32, shard and slot, which
    numbers a shard's rows from 0 by doc_id. A null text counts as an empty one.
    Repeated rows keep a slot each; other columns are ignored; an empty table
    gives an empty result. Shards can only be as even as the largest group of
    copies allows.
    """
    text = F.coalesce("text", F.lit(""))
    items = stored(
        docs.select(
            "doc_id", (F.octet_length(text) + 8).cast("long").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32"),
            F.unhex(F.sha2(text.cast("binary"), 256)).alias("_text"),
        ),
        "sized",
    )
    groups = items.groupBy("_text").agg(F.sum("size").alias("_bytes"))
    ranked = numbered(groups.withColumn("_class", size_class(F.col("_bytes"))), "_class", "_text", "_rank")
    classes = ranked.groupBy("_class").agg(F.count("*").alias("n"), F.sum("_bytes").alias("b")).collect()
    ends = docs.sparkSession.createDataFrame(
        schedule([(r["_class"], r["n"], r["b"]) for r in classes], shards), "_class long, _ends array<long>"
    )
    places = ranked.join(ends, "_class").select(
        "_text", F.size(F.filter("_ends", lambda end: end <= F.col("_rank"))).alias("shard")
    )
    return numbered(items.join(places, "_text").drop("_text"), "shard", "doc_id", "slot")
