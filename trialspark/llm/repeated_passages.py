"""Remove passages that an earlier document already holds.

A passage is any run of at least LEAST_WORDS words, wherever it starts or ends.
Every window of that many words is hashed, and the document with the lowest id
keeps it; in the others its words are removed. Overlapping windows add up to the
whole passage, word by word. Documents are packed into blocks, which send out
each distinct window once and get back whether another block has it under a lower
id, so a passage that many documents share is no more work in one place than any
other.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trialspark.llm.backoff_model import BLOCK_BYTES, SENT, answers, received, send
from trialspark.llm.common import map_groups, map_rows, pack, parts_for, stored, unpack, unpack_keys

LEAST_WORDS = 20
WORD = re.compile(r"\w+")
#: What goes with a removed passage: punctuation that opens or closes it, and the white space behind it.
OPENING, CLOSING = re.compile(r"(?:(?<=\s)|\A)[^\w\s]+\Z"), re.compile(r"[^\w\s]*(?:\s+|\Z)")
#: An odd factor that makes a window's digest depend on the order of its words.
ORDER = np.uint64(0x9E3779B97F4A7C15)


def windows(text: str | None) -> np.ndarray:
    """A digest of each LEAST_WORDS consecutive words, which ignores case, punctuation and spacing."""
    words = "\n".join(WORD.findall(text or "")).lower().split("\n")
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
    many = max(0, len(words) - LEAST_WORDS + 1)
    out = np.zeros(many, np.uint64)
    for k in range(LEAST_WORDS if many else 0):
        out = out * ORDER + hashes[k : k + many]
    return out.view(np.int64)


def block_windows(ranks: list[int], texts: list[str | None]) -> tuple[np.ndarray, ...]:
    """Distinct windows of a block in order, the rank that has each first, the place among them of every window, and where texts end."""
    own = [windows(text) for text in texts]
    sizes = [len(w) for w in own]
    digests = np.concatenate(own)
    _, first, at = np.unique(digests, return_index=True, return_inverse=True)
    order = np.argsort(first)
    place = np.empty(len(order), np.int64)
    place[order] = np.arange(len(order))
    return digests[first[order]], np.repeat(np.array(ranks, np.int64), sizes)[first[order]], place[at], np.cumsum(sizes)


def repeated_words(own: np.ndarray, earlier: np.ndarray) -> np.ndarray:
    """Marks the words of a text that go.

    ``own`` names the text's windows, ``earlier`` marks those that an earlier
    document has. Of windows that come again in the text itself the first one stays whole.
    """
    _, first, at = np.unique(own, return_index=True, return_inverse=True)
    here = np.arange(len(own))
    start = np.where(earlier, here, np.maximum(here, first[at] + LEAST_WORDS))
    gone = earlier | (first[at] < here)
    steps = np.zeros(len(own) + LEAST_WORDS, np.int64)
    np.add.at(steps, start[gone], 1)
    np.add.at(steps, here[gone] + LEAST_WORDS, -1)
    return np.cumsum(steps[:-1]) > 0


def cut(text: str, gone: np.ndarray) -> tuple[str, list[tuple[int, int]]]:
    """``text`` without the marked words, and the character spans taken out."""
    spans = [found.span() for found in WORD.finditer(text)]
    edges = np.flatnonzero(np.diff(gone.astype(np.int8), prepend=0, append=0)).tolist()
    removed, kept, at = [], [], 0
    for a, b in zip(edges[::2], edges[1::2], strict=True):
        start, end = spans[a][0], spans[b - 1][1]
        if opening := OPENING.search(text, spans[a - 1][1] if a else 0, start):
            start = opening.start()
        if closing := CLOSING.match(text, end):
            end = closing.end()
        start = max(start, at)
        removed.append((start, end))
        kept.append(text[at:start])
        at = end
    return "".join([*kept, text[at:]]), removed


def blocks(docs: DataFrame) -> DataFrame:
    """(rest, ranks, texts, block): rows of ``docs`` (rest, rank, text) packed together, each block sorted by rank."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            size = np.cumsum(pc.fill_null(pc.binary_length(batch.column(2)), 0).to_numpy(zero_copy_only=False))
            cuts = [0, *(np.flatnonzero(np.diff(size // BLOCK_BYTES)) + 1).tolist(), batch.num_rows]
            for a, b in zip(cuts, cuts[1:]):
                if b > a:
                    own = batch.slice(a, b - a)
                    own = own.take(pc.sort_indices(own.column(1)))
                    yield pa.RecordBatch.from_arrays([pa.ListArray.from_arrays([0, b - a], c) for c in own.columns], names=["rest", "ranks", "texts"])

    kind = docs.select("rest").schema[0].dataType.simpleString()
    packed = docs.mapInArrow(run, f"rest array<{kind}>, ranks array<long>, texts array<string>")
    return stored(packed.withColumn("block", F.monotonically_increasing_id()), "blocks", file_rows=1)


def _send_windows(n_parts: int, columns: dict[str, list]) -> dict[str, list]:
    out: dict[str, list] = {c.split()[0]: [] for c in SENT.split(", ")}
    for block, ranks, texts in zip(columns["block"], columns["ranks"], columns["texts"], strict=True):
        keys, first, _, _ = block_windows(ranks, texts)
        send(block, keys, first, n_parts, out)
    return out


def _earlier(rows: pd.DataFrame) -> pd.DataFrame:
    """For each row, whether any block has a lower rank for its keys."""
    keys = [unpack_keys(k) for k in rows["keys"]]
    known, at = np.unique(np.concatenate(keys), return_inverse=True)
    lowest = np.full(len(known), np.iinfo(np.int64).max)
    ranks = np.concatenate([unpack(c, np.int64) for c in rows["counts"]])
    np.minimum.at(lowest, at, ranks)
    back = np.split(lowest[at] < ranks, np.cumsum([len(k) for k in keys])[:-1])
    return pd.DataFrame({"block": rows["block"], "part": rows["part"], "totals": [pack(x) for x in back]})


def remove_repeated_passages(docs: DataFrame) -> DataFrame:
    """Each row of ``docs`` with ``text`` cut and ``removed``: the character spans taken out of the original.

    Other columns stay as they are. Within a document the first occurrence stays.
    Null texts stay null. A null doc_id ranks last; rows that share an id rank
    alike, so a repeated row keeps what the first one keeps.
    """
    rest = F.struct(*(F.col(f"`{c}`") for c in docs.columns if c not in ("text", "removed")))
    packed = blocks(docs.select(rest.alias("rest"), F.coalesce("doc_id", F.lit((1 << 63) - 1)).cast("long").alias("rank"), "text"))
    n_parts = parts_for(docs, task_bytes=2 * BLOCK_BYTES)
    sent = map_rows(packed.select("block", "ranks", "texts"), lambda columns: _send_windows(n_parts, columns), SENT, rows=1)
    earlier = sent.groupBy("part").applyInPandas(_earlier, "block long, part int, totals binary")

    def run(own: pa.Table, back: pa.Table) -> dict[str, list]:
        ranks, texts = (own[c][0].as_py() for c in ("ranks", "texts"))
        removed: list[list] = [[] for _ in texts]
        if back.num_rows:
            keys, first, at, ends = block_windows(ranks, texts)
            elsewhere = received(keys, n_parts, answers(back), 1, bool)[0]
            for i, places in enumerate(np.split(at, ends[:-1])):
                if len(places) and (gone := repeated_words(places, elsewhere[places] | (first[places] < ranks[i]))).any():
                    texts[i], removed[i] = cut(texts[i], gone)
        return {"rest": own["rest"][0].values, "text": texts, "removed": [[{"start": a, "end": b} for a, b in r] for r in removed]}

    kind = packed.schema["rest"].dataType.elementType.simpleString()
    result = map_groups(packed, earlier, "block", run, f"rest {kind}, text string, removed array<struct<start:int,end:int>>")
    return result.select(*(F.col("text") if c == "text" else F.col(f"rest.`{c}`") for c in docs.columns if c != "removed"), "removed")
