"""Remove every byte that lies in a long string found elsewhere in the corpus.

A string of LENGTH bytes is known by its anchor: of the GRAM-byte strings inside
it, the one with the lowest hash. Equal strings have equal anchors at the same
place, so only texts around equal anchors need comparing, and strings that follow
each other mostly share one. Texts around an anchor that are equal as a whole
settle each other. The rest are put in suffix order by deep-shallow sorting:
multikey quicksort for the first bytes, then a blind trie for each group that
still agrees. Neighbours in that order show how far each text is repeated.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter

import numpy as np
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trialspark.llm.common import map_rows, stored, stream_rows, those_in

LENGTH, GRAM = 400, 100
#: Bytes behind the anchor's start that quicksort looks at before the tries take over.
SHALLOW = GRAM + 16
#: Strings handled at a time; longer texts are cut into overlapping stretches.
STRETCH = 1 << 20



def powers(base: int) -> np.ndarray:
    """Of an odd number, modulo 2**64."""
    out = np.full(STRETCH + LENGTH, base, np.uint64)
    out[0] = 1
    return np.cumprod(out, dtype=np.uint64)


_BASE = 0x5851F42D4C957F2D
_POWERS, _INVERSE = powers(_BASE), powers(pow(_BASE, -1, 1 << 64))


def anchors(data: bytes) -> list[tuple[int, int, int, int]]:
    """(start, end, anchor, hash) of each run of strings with one anchor; ``end`` is where its last string ends."""
    out: list[tuple[int, int, int, int]] = []
    for base in range(0, max(0, len(data) - LENGTH + 1), STRETCH):
        own = np.frombuffer(data, np.uint8, min(len(data) - base, STRETCH + LENGTH - 1), base).astype(np.uint64) + np.uint64(1)
        sums = np.concatenate([[np.uint64(0)], np.cumsum(own * _POWERS[: len(own)])])
        grams = (sums[GRAM:] - sums[:-GRAM]) * _INVERSE[: len(own) - GRAM + 1]
        grams = (grams ^ (grams >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
        grams ^= grams >> np.uint64(32)
        # Lowest hash first, then the leftmost place: both depend on the string alone.
        ranked = (grams & np.uint64(0xFFFFFFFFFF000000)) | np.arange(len(grams), dtype=np.uint64)
        width, low = 1, ranked
        while 2 * width <= LENGTH - GRAM + 1:
            low = np.minimum(low[:-width], low[width:])
            width *= 2
        rest = LENGTH - GRAM + 1 - width
        low = np.minimum(low[: len(low) - rest], low[rest:]) if rest else low
        place = (low & np.uint64(0xFFFFFF)).astype(np.int64)
        starts = np.concatenate([[0], np.flatnonzero(np.diff(place)) + 1, [len(place)]])
        for a, b in zip(starts[:-1].tolist(), starts[1:].tolist()):
            at = int(place[a])
            out.append((base + a, base + b - 1 + LENGTH, base + at, int(grams[at]) - (1 << 63)))
    return out


def common(a: bytes, b: bytes, known: int = 0) -> int:
    """Length of the longest common prefix, of which ``known`` bytes are certain."""
    low, high = known, min(len(a), len(b))
    if a[low:high] == b[low:high]:
        return high
    while high - low > 1:
        middle = (low + high) // 2
        if a[low:middle] == b[low:middle]:
            low = middle
        else:
            high = middle
    return low


class Node:
    """Of a blind trie: the length its texts share and a child for each next byte, or equal texts."""

    __slots__ = ("below", "depth", "own")

    def __init__(self, depth: int, below: dict[int, Node] | None = None, own: list[int] | None = None) -> None:
        self.depth, self.below, self.own = depth, below, own


def next_byte(text: bytes, depth: int) -> int:
    return text[depth] if depth < len(text) else -1


def trie_order(texts: list[bytes], group: list[int], depth: int) -> list[int]:
    """Order texts that agree on ``depth`` bytes by a blind trie.

    The way down looks at branching bytes only. One comparison with the text it
    ends at shows how much a new text shares, and so where it belongs.
    """
    root = Node(len(texts[group[0]]), own=[group[0]])
    for i in group[1:]:
        text, node = texts[i], root
        while node.below is not None:
            node = node.below.get(next_byte(text, node.depth)) or next(iter(node.below.values()))
        old = texts[node.own[0]]
        shared = common(old, text, depth)
        parent, node = None, root
        while node.below is not None and node.depth < shared:
            parent, node = node, node.below[next_byte(text, node.depth)]
        if node.below is None and shared == len(text) == len(old):
            node.own.append(i)
        elif node.below is not None and node.depth == shared:
            equal = node.below.get(next_byte(text, shared))  # a text that ends here, too
            if equal:
                equal.own.append(i)
            else:
                node.below[next_byte(text, shared)] = Node(len(text), own=[i])
        else:
            fork = Node(shared, {next_byte(old, shared): node, next_byte(text, shared): Node(len(text), own=[i])})
            if parent is None:
                root = fork
            else:
                parent.below[next_byte(text, parent.depth)] = fork
    out, waiting = [], [root]
    while waiting:
        node = waiting.pop()
        if node.below is None:
            out += node.own
        else:
            waiting += [node.below[k] for k in sorted(node.below, reverse=True)]
    return out


def suffix_order(texts: list[bytes], depth: int = 0) -> list[int]:
    """Indices of ``texts`` in byte order: quicksort by one byte after another, then tries."""
    out: list[int] = []
    waiting = [(list(range(len(texts))), depth)]
    while waiting:
        group, depth = waiting.pop()
        if len(group) < 2:
            out += group
        elif depth >= SHALLOW:
            out += trie_order(texts, group, depth)
        else:
            middle = next_byte(texts[group[len(group) // 2]], depth)
            parts: tuple[list[int], list[int], list[int]] = ([], [], [])
            for i in group:
                byte = next_byte(texts[i], depth)
                parts[(byte >= middle) + (byte > middle)].append(i)
            waiting.append((parts[2], depth))
            if middle < 0:
                out += parts[1]  # these texts have ended: all equal
            else:
                waiting.append((parts[1], depth + 1))
            waiting.append((parts[0], depth))
    return out


def furthest(own: int, order: list[int], shares: list[int], at: int, most: int, other_side: list[bytes], known: int) -> int:
    """The most that a text shares on one side with any that makes up a string of LENGTH bytes with it; 0 if none does.

    ``order`` sorts that side, so the walk from place ``at`` meets ever shorter
    shares and ends at the first match, or once even ``most``, the best share on
    the other side, can't complete a string.
    """
    best = 0
    for step in (-1, 1):
        share, k = LENGTH * 2, at + step
        while 0 <= k < len(order):
            share = min(share, shares[min(k, k - step)])
            if share <= best or share + most < LENGTH:
                break
            if share + common(other_side[own], other_side[order[k]], known) >= LENGTH:
                best = share
                break
            k += step
    return best


def repeated_spans(texts: list[bytes], places: list[int]) -> list[list[tuple[int, int]]]:
    """For each text, the span covered by strings of LENGTH bytes around its anchor that another has, too.

    Texts are ordered by what follows the anchor's start, and by what precedes it,
    read backwards; ties go by the other side. All those strings hold the anchor, so
    they cover one span, and each order gives one of its ends.
    """
    after = [t[p:] for t, p in zip(texts, places, strict=True)]
    before = [t[:p][::-1] for t, p in zip(texts, places, strict=True)]
    right = suffix_order(after, GRAM)
    right_shares = [common(after[a], after[b], GRAM) for a, b in zip(right, right[1:])]
    start = 0
    for k in range(1, len(right) + 1):
        if k == len(right) or after[right[k]] != after[right[start]]:
            right[start:k] = sorted(right[start:k], key=before.__getitem__)
            start = k
    left = sorted(right, key=before.__getitem__)
    left_shares = [common(before[a], before[b]) for a, b in zip(left, left[1:])]
    left_at = {own: k for k, own in enumerate(left)}
    out: list[list[tuple[int, int]]] = [[] for _ in texts]
    for k, own in enumerate(right):
        at = left_at[own]
        most_right, most_left = max(right_shares[max(k - 1, 0) : k + 1], default=0), max(left_shares[max(at - 1, 0) : at + 1], default=0)
        end = furthest(own, right, right_shares, k, most_left, before, 0)
        if end:
            begin = furthest(own, left, left_shares, at, most_right, after, GRAM)
            out[own].append((places[own] - begin, places[own] + end))
    return out


def joined(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Overlapping and touching spans as one."""
    out: list[list[int]] = []
    for start, end in sorted(spans):
        if out and start <= out[-1][1]:
            out[-1][1] = max(out[-1][1], end)
        else:
            out.append([start, end])
    return [(a, b) for a, b in out]


def _run_rows(columns: dict[str, list]) -> dict[str, list]:
    out: dict[str, list] = {k: [] for k in ("row", "start", "end", "place", "anchor", "content")}
    for row, text in zip(columns["row"], columns["text"], strict=True):
        data = (text or "").encode()
        for start, end, at, anchor in anchors(data):
            content = xxhash.xxh3_64_intdigest(data[start:end], seed=at - start) - (1 << 63)
            for column, value in zip(out.values(), (row, start, end, at - start, anchor, content), strict=True):
                column.append(value)
    return out


def _piece_rows(columns: dict[str, list]) -> dict[str, list]:
    out: dict[str, list] = {k: [] for k in ("anchor", "content", "place", "bytes")}
    for text, runs in zip(columns["text"], columns["runs"], strict=True):
        data = text.encode()
        for r in runs:
            for column, value in zip(out.values(), (r["anchor"], r["content"], r["place"], data[r["start"] : r["end"]]), strict=True):
                column.append(value)
    return out


def _cut_rows(columns: dict[str, list]) -> dict[str, list]:
    out: dict[str, list] = {k: [] for k in ("doc_id", "text", "kept", "removed")}
    for doc_id, text, spans in zip(columns["doc_id"], columns["text"], columns["spans"], strict=True):
        data, at, kept = (text or "").encode(), 0, []
        removed = joined([(s["a"], s["b"]) for s in spans or []])
        for start, end in removed:
            kept.append(data[at:start])
            at = end
        values = (doc_id, text, b"".join([*kept, data[at:]]), [{"start": a, "end": b} for a, b in removed])
        for column, value in zip(out.values(), values, strict=True):
            column.append(value)
    return out


def compared_pieces(pieces: DataFrame) -> DataFrame:
    """(anchor, content, found) for each row of ``pieces`` (anchor, content, place, bytes).

    ``found`` has the spans that another piece of the anchor holds, too. Most anchors
    have few pieces, so a task takes its anchors one after another from sorted rows,
    and many of them travel to Python together.
    """

    def compare(rows: Iterator[tuple]) -> Iterator[tuple]:
        for anchor, group in groupby(rows, key=itemgetter(0)):
            _, contents, places, texts = zip(*group, strict=True)
            for content, spans in zip(contents, repeated_spans(list(texts), list(places)), strict=True):
                yield anchor, content, [{"a": a, "b": b} for a, b in joined(spans)]

    dealt = pieces.select("anchor", "content", "place", "bytes").repartition("anchor").sortWithinPartitions("anchor")
    return stream_rows(dealt, compare, "anchor long, content long, found array<struct<a:int,b:int>>")


def remove_repeated_strings(docs: DataFrame) -> DataFrame:
    """(doc_id, text, kept, removed) for each row of ``docs`` (doc_id, text).

    ``kept`` is the binary rest of the text's UTF-8 bytes (a cut may split a
    character), ``removed`` the byte spans taken out. Every byte goes that lies in
    a string of LENGTH bytes which starts anywhere else, too, in the same text or
    another, overlaps included; repeated rows are repeats of each other. Null
    and short texts lose nothing. Other columns are ignored.
    """
    keyed = docs.select("doc_id", "text", F.xxhash64("doc_id", "text").alias("row"))
    runs = stored(map_rows(keyed.select("row", "text"), _run_rows, "row long, start int, end int, place int, anchor long, content long"), "runs")
    classes = runs.groupBy("anchor").agg(F.count("*").alias("n"), F.min("content").alias("low"), F.max("content").alias("high")).where("n > 1")
    contents = runs.groupBy("anchor", "content").agg(F.count("*").alias("copies"), F.min("row").alias("row"))
    # A text around an anchor that occurs twice is repeated as a whole.
    whole = contents.where("copies > 1").select("anchor", "content", F.array(F.struct(F.lit(0).alias("a"), F.lit(-1).alias("b"))).alias("found"))
    mixed = contents.join(classes.where("low != high").select("anchor"), "anchor").select("row", "anchor", "content")
    chosen = runs.join(mixed, ["row", "anchor", "content"]).dropDuplicates(["anchor", "content"])
    by_row = chosen.groupBy("row").agg(F.collect_list(F.struct("start", "end", "place", "anchor", "content")).alias("runs"))
    by_row = stored(by_row, "chosen")
    compared, _ = those_in(keyed.select("row", "text"), by_row, "row")
    pieces = map_rows(compared.dropDuplicates(["row"]).join(by_row, "row").select("text", "runs"), _piece_rows, "anchor long, content long, place int, bytes binary")

    partly = compared_pieces(pieces)
    found = stored(whole.unionByName(partly).where(F.size("found") > 0).select("anchor", "content", F.inline("found")), "found")
    spans = runs.join(found, ["anchor", "content"]).select(
        "row", (F.col("start") + F.col("a")).alias("a"), F.when(F.col("b") < 0, F.col("end")).otherwise(F.col("start") + F.col("b")).alias("b")
    )
    by_doc = spans.distinct().groupBy("row").agg(F.collect_list(F.struct("a", "b")).alias("spans"))
    by_doc = stored(by_doc, "spans")
    cut, whole_texts = those_in(keyed, by_doc, "row")
    no_spans = F.lit(None).cast("array<struct<a:int,b:int>>").alias("spans")
    texts = cut.join(by_doc, "row", "left").select("doc_id", "text", "spans").unionByName(whole_texts.select("doc_id", "text", no_spans))
    return map_rows(texts, _cut_rows, "doc_id long, text string, kept binary, removed array<struct<start:int,end:int>>")
