"""Rearrange documents so that a model learns to fill in their middle.

A text is cut at two places that its id decides. Its parts are written behind
markers: prefix, suffix, middle (psm) or suffix, prefix, middle (spm). The rest
of the documents stay plain.

Parts travel as pieces of at most PIECE characters, keyed by document and place
in the output. One shuffle sorts them, so each document streams by in output
order, however long it is, and its digest grows piece by piece. To restore the
text, markers alone give each piece its old place; sorting again within the same
partitions needs no second shuffle.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from itertools import groupby
from operator import itemgetter

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trialspark.llm.common import stream_rows

#: Characters in one piece.
PIECE = 1 << 16
#: Of 100 documents so many are rearranged, and of 100 of those so many with the suffix first.
REARRANGED, SUFFIX_FIRST = 90, 20
#: Markers, and the order of the parts behind them in the original text.
PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
ORDER = {PREFIX: 0, MIDDLE: 1, SUFFIX: 2}

FIGURES = "doc_id long, n long, form string, prefix_chars long, middle_chars long"
PIECES = f"row long, place long, piece string, {FIGURES}"


def arrangement(doc_id: int | None, text: str, seed: int = 1) -> tuple[str, int, int]:
    """(form, end of the prefix, end of the middle) of one document."""
    key = hashlib.sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    first, second, whether, which = (int(key[i : i + 8], 16) for i in range(0, 32, 8))
    if not text or whether % 100 >= REARRANGED or any(marker in text for marker in ORDER):
        return "plain", 0, 0
    start, end = sorted((first % (len(text) + 1), second % (len(text) + 1)))
    return "spm" if which % 100 < SUFFIX_FIRST else "psm", start, end


def arranged(text: str, form: str, start: int, end: int, size: int = PIECE) -> Iterator[str]:
    """Markers and pieces in output order."""
    spans = {PREFIX: (0, start), SUFFIX: (end, len(text)), MIDDLE: (start, end)}
    if form == "plain":
        spans = {"": (0, len(text))}
    elif form == "spm":
        spans = {k: spans[k] for k in (SUFFIX, PREFIX, MIDDLE)}
    for marker, (low, high) in spans.items():
        if marker:
            yield marker
        for at in range(low, high, size):
            yield text[at : min(at + size, high)]


def _cut(seed: int, size: int):
    def run(rows: Iterator[tuple]) -> Iterator[tuple]:
        for row, doc_id, text in rows:
            text = text or ""
            form, start, end = arrangement(doc_id, text, seed)
            chars = (None, None) if form == "plain" else (start, end - start)
            yield row, -1, None, doc_id, len(text), form, *chars
            for place, piece in enumerate(arranged(text, form, start, end, size)):
                yield row, place, piece, *[None] * 5

    return run


def _documents(rows: Iterator[tuple]) -> Iterator[tuple[tuple, Iterator[str]]]:
    """(head, pieces) of each document in sorted pieces; read the pieces before going on."""
    for _, own in groupby(rows, itemgetter(0)):
        yield next(own), (r[2] for r in own)


def old_places(form: str, pieces: Iterable[str]) -> Iterator[tuple[int, str]]:
    """(place in the original text, piece) of each piece that isn't a marker."""
    part = 0
    for i, piece in enumerate(pieces):
        if form != "plain" and piece in ORDER:
            part = ORDER[piece]
        else:
            yield (part << 40) + i, piece


def output_pieces(docs: DataFrame, seed: int = 1, size: int = PIECE) -> DataFrame:
    """The pieces of every document, sorted within partitions by document and output place.

    Pieces hold ``size`` characters at most. Each document starts with a row at
    place -1 that holds its figures and no piece.
    """
    rows = docs.select(F.monotonically_increasing_id().alias("row"), F.col("doc_id").cast("long"), "text")
    return stream_rows(rows, _cut(seed, size), PIECES).repartition("row").sortWithinPartitions("row", "place")


def fill_in_middle(docs: DataFrame, seed: int = 1, size: int = PIECE) -> DataFrame:
    """(doc_id, form, text) for each row of ``docs`` (doc_id, text): what to train on.

    The id and ``seed`` decide where a text is cut and in which form it is written.
    An empty or null text, and one that holds a marker, stays plain. Repeated rows
    give equal results, a null id counts as an empty one; other columns are ignored.
    """

    def run(rows: Iterator[tuple]) -> Iterator[tuple]:
        for head, pieces in _documents(rows):
            yield head[3], head[5], "".join(pieces)

    return stream_rows(output_pieces(docs, seed, size), run, "doc_id long, form string, text string")


def fill_in_middle_digests(docs: DataFrame, seed: int = 1, size: int = PIECE) -> DataFrame:
    """(doc_id, n, form, prefix_chars, middle_chars, output_sha256, restored_sha256) per row of ``docs``.

    ``n`` is the length of the text in characters. ``restored_sha256`` is that of
    the text put together again from the output and its form alone. The lengths of
    the parts are null for plain texts. See ``fill_in_middle`` for the odd cases.
    """

    def written(rows: Iterator[tuple]) -> Iterator[tuple]:
        for head, pieces in _documents(rows):
            digest = hashlib.sha256()

            def seen() -> Iterator[str]:
                for piece in pieces:
                    digest.update(piece.encode())
                    yield piece

            for place, piece in old_places(head[5], seen()):
                yield head[0], place, piece, *[None] * 6
            yield *head, digest.hexdigest()

    def restored(rows: Iterator[tuple]) -> Iterator[tuple]:
        for head, pieces in _documents(rows):
            digest = hashlib.sha256()
            for piece in pieces:
                digest.update(piece.encode())
            yield *head[3:], digest.hexdigest()

    again = stream_rows(output_pieces(docs, seed, size), written, f"{PIECES}, output_sha256 string").sortWithinPartitions("row", "place")
    return stream_rows(again, restored, f"{FIGURES}, output_sha256 string, restored_sha256 string")
