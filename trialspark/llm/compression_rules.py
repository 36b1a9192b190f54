"""Quality rules from compression: text that compresses too well or hardly at all goes.

Prose has a typical zstandard ratio for its length. Repeated words, lines and
templates push the ratio up; random strings and encoded data push it down. The
ratio is taken over the whole document and over each fixed chunk, so a long
document with one bad stretch is caught as well. Every limit depends on the
length it judges.
"""

from __future__ import annotations

from bisect import bisect_right

import numpy as np
import zstandard
from pyspark.sql import DataFrame

from trialspark.llm.common import map_rows

#: (bytes from, lowest ratio, highest ratio) for a whole document.
DOCUMENT_BANDS = (
    (0, 0.0, 3.0),
    (128, 0.7, 2.1),
    (512, 1.1, 2.15),
    (1024, 1.2, 2.3),
    (2048, 1.3, 2.45),
    (4096, 1.4, 2.55),
    (8192, 1.4, 2.7),
    (32768, 1.4, 3.0),
)
CHUNK_BYTES = 2048
#: The same for a chunk; a last chunk shorter than half joins the one before.
CHUNK_BAND = (1.3, 2.4)
LEVEL = 3

SCHEMA = (
    "doc_id long, n_words long, word_chars long, n_symbols long, n_dup_lines long,"
    " n_repeat_words long, base_failed boolean, kept boolean, ratio double,"
    " max_chunk_ratio double, min_chunk_ratio double, reason string"
)
_SYMBOLS = b"#*$%&|<>"
_SPACES = b" \t\n\v\f\r"


def scrambled(values: np.ndarray) -> np.ndarray:
    """Spread integers over 64 bits (the finalizer of a splittable generator)."""
    x = values.astype(np.uint64) + np.uint64(0x9E3779B97F4A7C15)
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def repeated_words(words: list[bytes], width: int = 5) -> int:
    """Words inside windows of ``width`` words that occur at least twice.

    Windows are told apart by a 64-bit fingerprint of their words.
    """
    n = len(words)
    if n <= width:
        return 0
    seen: dict[bytes, int] = {}
    ids = scrambled(np.array([seen.setdefault(w, len(seen)) for w in words]))
    window = ids[: n - width + 1].copy()
    for k in range(1, width):
        window = window * np.uint64(0xD1342543DE82EF95) + ids[k : n - width + 1 + k]
    order = np.argsort(window)
    ranked = window[order]
    same = ranked[1:] == ranked[:-1]
    if not same.any():
        return 0
    again = np.zeros(n + width, np.int64)
    for starts in (order[1:][same], order[:-1][same]):
        again[starts] = 1
    covered = np.cumsum(again)
    covered[width:] -= covered[:-width].copy()
    return int((covered[:n] > 0).sum())


def chunk_bounds(size: int) -> list[tuple[int, int]]:
    """Chunks that cover ``size`` bytes without gap or overlap."""
    cuts = list(range(0, size, CHUNK_BYTES)) or [0]
    if len(cuts) > 1 and size - cuts[-1] < CHUNK_BYTES // 2:
        cuts.pop()
    return list(zip(cuts, [*cuts[1:], size], strict=True))


def judge(data: bytes, compressor: zstandard.ZstdCompressor) -> tuple[float, float, float, str | None]:
    """Document ratio, highest and lowest chunk ratio, and the first broken limit."""
    if not data:
        return 0.0, 0.0, 0.0, None
    ratio = len(data) / len(compressor.compress(data))
    chunks = [ratio]
    if len(data) >= CHUNK_BYTES * 3 // 2:
        chunks = [(b - a) / len(compressor.compress(data[a:b])) for a, b in chunk_bounds(len(data))]
    _, low, high = DOCUMENT_BANDS[bisect_right(DOCUMENT_BANDS, (len(data), np.inf)) - 1]
    reason = None
    if ratio > high:
        reason = "repetitive document"
    elif ratio < low:
        reason = "incompressible document"
    elif len(data) >= CHUNK_BYTES and max(chunks) > CHUNK_BAND[1]:
        reason = "repetitive chunk"
    elif len(data) >= CHUNK_BYTES and min(chunks) < CHUNK_BAND[0]:
        reason = "incompressible chunk"
    return ratio, max(chunks), min(chunks), reason


def _rows(columns: dict[str, list]) -> dict[str, list]:
    compressor = zstandard.ZstdCompressor(level=LEVEL)
    out: dict[str, list] = {name.split()[0]: [] for name in SCHEMA.split(",")}
    for doc_id, text in zip(columns["doc_id"], columns["text"], strict=True):
        text = text or ""
        data = text.encode()
        words = data.split()
        lines = [line for line in data.split(b"\n") if line.strip()]
        repeats = repeated_words(words)
        failed = len(words) < 10 or 100 * repeats > 20 * len(words)
        ratio, most, least, reason = judge(data, compressor)
        spaces, symbols = (len(data) - len(data.translate(None, x)) for x in (_SPACES, _SYMBOLS))
        values = (
            doc_id, len(words), len(text) - spaces, symbols,
            len(lines) - len(set(lines)), repeats, failed, not failed and reason is None,
            ratio, most, least, "word rules" if failed else reason,
        )
        for column, value in zip(out.values(), values, strict=True):
            column.append(value)
    return out


def compression_quality(docs: DataFrame) -> DataFrame:
    """One row per row of ``docs`` (doc_id, text): word figures, ratios and a verdict.

    ``kept`` is false when the word rules fail (fewer than ten words, or over a
    fifth of them in repeated five-word windows) or a compression limit breaks;
    ``reason`` names it. A null text counts as empty and fails the word rules.
    Repeated rows are judged one by one; other columns are ignored.
    """
    return map_rows(docs.select("doc_id", "text"), _rows, SCHEMA)
