"""Small helpers the text operators share."""

from __future__ import annotations

import math
import uuid
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: Text bytes that one task of a text-heavy step should hold.
TASK_BYTES = 8 << 20
#: Most bits of the filter that ``those_in`` sends to the tasks, 8 MB, and bits for each id that suffice.
FILTER_BITS, ID_BITS = 1 << 26, 256


def words_of(text: str | None) -> list[bytes]:
    """Maximal runs of characters other than ASCII white space, as UTF-8.

    ``bytes.split`` cuts at exactly the six characters space, tab, line feed,
    vertical tab, form feed and carriage return.
    """
    return text.encode().split() if text else []


def lower_words(text: str | None) -> list[bytes]:
    """The same words with A-Z, and only those, lower-cased."""
    return text.encode().lower().split() if text else []


def map_rows(
    df: DataFrame, function: Callable[[dict[str, list]], dict[str, list]], schema: str, rows: int = 500
) -> DataFrame:
    """Apply ``function`` to ``rows`` rows of ``df`` at a time, as columns of Python values."""
    from pyspark.sql.types import _parse_datatype_string
    from pyspark.sql.pandas.types import to_arrow_schema

    arrow = to_arrow_schema(_parse_datatype_string(schema))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, rows):
                part = batch.slice(start, rows)
                yield pa.RecordBatch.from_pydict(function(part.to_pydict()), schema=arrow)

    return df.mapInArrow(run, schema)


def map_groups(
    left: DataFrame, right: DataFrame, key: str, function: Callable[[pa.Table, pa.Table], dict[str, list]], schema: str
) -> DataFrame:
    """Apply ``function`` to the rows of both sides that share a ``key``, one key at a time.

    Nothing is gathered before a key's turn comes, so a task holds the rows of one key.
    """
    from pyspark.sql.types import _parse_datatype_string
    from pyspark.sql.pandas.types import to_arrow_schema

    arrow = to_arrow_schema(_parse_datatype_string(schema))

    def run(a: pa.Table, b: pa.Table) -> pa.Table:
        return pa.Table.from_pydict(function(a, b), schema=arrow)

    return left.groupBy(key).cogroup(right.groupBy(key)).applyInArrow(run, schema)


def stream_rows(
    df: DataFrame, function: Callable[[Iterator[tuple]], Iterator[tuple]], schema: str, most_bytes: int = 4 << 20
) -> DataFrame:
    """Run ``function`` over the rows of each partition in their order, without holding the partition.

    It takes and yields tuples in column order. Rows that it yields travel on
    once they are many or hold ``most_bytes`` of text and binary values.
    """
    from pyspark.sql.types import _parse_datatype_string
    from pyspark.sql.pandas.types import to_arrow_schema

    arrow = to_arrow_schema(_parse_datatype_string(schema))

    def taken(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for batch in batches:
            for start in range(0, batch.num_rows, 500):
                yield from zip(*(c.to_pylist() for c in batch.slice(start, 500).columns), strict=True)

    def packed(rows: list[tuple]) -> pa.RecordBatch:
        columns = zip(*rows, strict=True)
        return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, arrow, strict=True)], schema=arrow)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, held = [], 0
        for row in function(taken(batches)):
            rows.append(row)
            held += sum(len(v) for v in row if isinstance(v, (str, bytes)))
            if held >= most_bytes or len(rows) >= 5000:
                yield packed(rows)
                rows, held = [], 0
        if rows:
            yield packed(rows)

    return df.mapInArrow(run, schema)


def pack(numbers: np.ndarray) -> bytes:
    """Compressed numbers. Bytes of equal weight stand together, since the high ones are mostly alike."""
    planes = np.frombuffer(numbers.tobytes(), np.uint8).reshape(-1, numbers.itemsize).T.tobytes()
    return len(planes).to_bytes(8, "little") + pa.compress(planes, "zstd", asbytes=True)


def unpack(packed: bytes, kind: type) -> np.ndarray:
    """The numbers that :func:`pack` was given, in one row."""
    planes = pa.decompress(packed[8:], int.from_bytes(packed[:8], "little"), "zstd", asbytes=True)
    return np.frombuffer(np.frombuffer(planes, np.uint8).reshape(np.dtype(kind).itemsize, -1).T.tobytes(), kind)


def pack_keys(keys: np.ndarray) -> bytes:
    """Packed 64-bit keys. Those in ascending order take less room: their differences are stored."""
    return pack(np.diff(keys, prepend=np.int64(0)))


def unpack_keys(packed: bytes) -> np.ndarray:
    return np.cumsum(unpack(packed, np.int64))


def work_dir(spark: SparkSession, name: str) -> str:
    """A new folder for one run's intermediate table, under the shared folder.

    The cluster names that folder in ``spark.checkpoint.dir``.
    """
    shared = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not shared:
        raise RuntimeError("spark.checkpoint.dir is not set: name a folder that all executors share")
    return f"{shared.rstrip('/')}/text-{name}-{uuid.uuid4().hex}"


def stored(df: DataFrame, name: str, file_rows: int = 0) -> DataFrame:
    """Write ``df`` to the shared folder and read it back, which ends its lineage.

    A lost executor then costs a reread, and later steps don't compute ``df`` again.
    Rows of many megabytes should go to files of few ``file_rows``: a task that reads
    them counts the cost of opening each file, and so takes fewer such rows at once.
    """
    path = work_dir(df.sparkSession, name)
    df.write.option("compression", "zstd").option("maxRecordsPerFile", file_rows).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def folded(bitmap: np.ndarray) -> np.ndarray:
    """``bitmap`` with one half laid over the other while ID_BITS are left for each bit set: every worker holds a copy."""
    needed = ID_BITS * int(np.bitwise_count(bitmap).sum())
    while len(bitmap) > 1 and 16 * len(bitmap) >= needed:
        bitmap = bitmap[: len(bitmap) // 2] | bitmap[len(bitmap) // 2 :]
    return bitmap


def those_in(df: DataFrame, ids: DataFrame, column: str) -> tuple[DataFrame, DataFrame]:
    """Rows of ``df`` whose ``column`` (a number) may be among ``ids``, and the rest, which surely aren't.

    Keeps most rows with long texts out of a later join's shuffle. What travels to
    the tasks is a bitmap of hashes of at most FILTER_BITS bits, however many ids there
    are; with very many ids it lets more rows through, never fewer. Nulls aren't among
    ids.
    """
    place = F.pmod(F.xxhash64(F.col(column).cast("long")), F.lit(FILTER_BITS))
    words = ids.where(F.col(column).isNotNull()).select(place.alias("p")).groupBy(F.shiftright("p", 5).cast("int").alias("w")).agg(
        F.bit_or(F.expr("shiftleft(1L, cast(p & 31 as int))")).alias("bits")
    )
    found = words.toArrow()
    bitmap = np.zeros(FILTER_BITS // 32, np.uint32)
    bitmap[found["w"].to_numpy()] = found["bits"].to_numpy().astype(np.uint32)
    bitmap = folded(bitmap)
    last = 32 * len(bitmap) - 1

    def chosen(inside: bool) -> DataFrame:
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                at = batch.column(batch.num_columns - 1).to_numpy(zero_copy_only=False) & last
                known = (bitmap[at >> 5] >> (at & 31).astype(np.uint32)) & np.uint32(1) == 1
                left = batch.filter(pa.array(known == inside))
                yield left.select(range(batch.num_columns - 1))

        return df.select("*", place.alias("place")).mapInArrow(run, df.schema)

    return chosen(True), chosen(False)


def free_name(df: DataFrame, name: str) -> str:
    """``name``, with underscores in front until no column of ``df`` has it."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name = f"_{name}"
    return name


def parts_for(texts: DataFrame, column: str = "text", task_bytes: int = TASK_BYTES) -> int:
    """How many parts hold about ``task_bytes`` of text each."""
    total = texts.agg(F.sum(F.octet_length(column)).alias("b")).first()["b"] or 0
    return max(1, math.ceil(total / task_bytes))
