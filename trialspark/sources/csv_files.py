"""Reading and writing CSV files in parallel, whatever their size.

A line break inside a quoted field doesn't end a record, so a file can't be cut
at any line. Whether a line begins inside quotes depends on all quotes before it:
an odd number means inside. The quotes of each split are therefore counted first;
their running total tells every split how it begins. Each task then joins the lines
of its own splits into records, and only records that span two splits are put
together afterwards.

Text is kept exactly. An unquoted empty field is NULL, a quoted one ``''``, and
quotes may only enclose fields or stand doubled inside them.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from itertools import groupby

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

#: What a row of ``_pieces`` holds: a whole record, or the start, middle or end of one.
WHOLE, END, MIDDLE, START = range(4)


def csv_line(df: DataFrame) -> Column:
    """The CSV text of each row: every value in quotes, NULL as nothing."""
    quoted = lambda c: F.concat(F.lit('"'), F.replace(F.col(c).cast("string"), F.lit('"'), F.lit('""')), F.lit('"'))
    return F.concat_ws(",", F.array(*(F.coalesce(quoted(c), F.lit("")) for c in df.columns)))


def write_csv(df: DataFrame, location: str, header: Sequence[str] | None = None) -> None:
    """Write ``df`` as CSV files, each starting with the names in ``header`` (the columns' by default)."""
    names = ",".join('"' + name.replace('"', '""') + '"' for name in header or df.columns)

    def headed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield pa.RecordBatch.from_pydict({"value": [names]})
        for batch in batches:
            yield pa.RecordBatch.from_arrays(batch.columns, ["value"])

    df.select(csv_line(df).alias("value")).mapInArrow(headed, "value string").write.text(location)


def _splits(lines: DataFrame) -> dict[tuple[str, int], bool]:
    """Whether each split (file, offset) begins inside quotes: one small entry per split."""
    quotes = F.length("value") - F.length(F.replace("value", F.lit('"'), F.lit("")))
    odd = lines.groupBy("file", "split").agg((F.sum(quotes) % 2).alias("odd"))
    before = Window.partitionBy("file").orderBy("split").rowsBetween(Window.unboundedPreceding, -1)
    begins = odd.select("file", "split", (F.coalesce(F.sum("odd").over(before), F.lit(0)) % 2 == 1).alias("inside"))
    return {(r["file"], r["split"]): r["inside"] for r in begins.collect()}


def _pieces(lines: DataFrame, inside: dict[tuple[str, int], bool]) -> DataFrame:
    """(file, split, part, header, record) for the records of each split, and for what it holds of others."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for batch in batches:
            yield from zip(*(c.to_pylist() for c in batch.columns), strict=True)

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for (file, split), own in groupby(rows(batches), lambda r: r[:2]):
            if (file, split) not in inside:
                raise RuntimeError("the splits of the files changed while they were read: read them again")
            quoted = continued = inside[file, split]
            held, header = [], split == 0
            for _, _, line in own:
                held.append(line)
                quoted ^= line.count('"') % 2 == 1
                if not quoted:
                    yield file, split, END if continued else WHOLE, header, "\n".join(held).removesuffix("\r")
                    held, continued, header = [], False, False
            if held:
                yield file, split, MIDDLE if continued else START, header, "\n".join(held)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["file", "split", "part", "header", "record"]
        types = [pa.string(), pa.int64(), pa.int32(), pa.bool_(), pa.string()]
        found, size = [], 0
        for piece in pieces(batches):
            found.append(piece)
            size += len(piece[-1])
            if size > 4 << 20 or len(found) >= 10_000:
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*found), types)], names)
                found, size = [], 0
        if found:
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*found), types)], names)

    return lines.mapInArrow(run, "file string, split long, part int, header boolean, record string")


def read_csv_records(spark: SparkSession, path: str) -> DataFrame:
    """The text of each record of the CSV files under ``path`` (record), without headers and line ends."""
    lines = spark.read.text(path, lineSep="\n").select(F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("split"), "value")
    inside = _splits(lines)
    pieces = _pieces(lines, inside)
    whole = pieces.where((F.col("part") == WHOLE) & ~F.col("header")).select("record")
    if not any(inside.values()):
        return whole
    # At most two per split: the record that it begins inside of, and the one that goes on after it.
    order = Window.partitionBy("file").orderBy("split", "part")
    cut = pieces.where(F.col("part") != WHOLE).withColumn("number", F.sum((F.col("part") == START).cast("int")).over(order))
    joined = cut.groupBy("file", "number").agg(
        F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("split", "part", "record"))), lambda p: p.record), "\n").alias("record"),
        F.max("header").alias("header"),
    )
    return whole.unionByName(joined.where(~F.col("header")).select("record"))
