"""Language-model scores from a weighted backoff automaton of word pairs.

The states are the root and every training word, which stands for having just
read it. An arc from a word's state carries the smoothed probability of a word
that followed it in training. Any other word is reached over the state's failure
arc: its weight times the word's probability at the root. A text is read once
from left to right, the state carried along and log probabilities added.

Counts cover the whole corpus and don't fit on one machine. Documents are packed
into blocks. A block sends out each distinct pair (or word) with its count, the
totals over all blocks are added up elsewhere, and come back to it. Pairs go
first: from their totals each block knows what its tokens give to the arcs of
their states, and sends that along with the words. The automaton that scores a
block holds the states and arcs that its texts can take.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trialspark.llm.common import lower_words, map_groups, map_rows, pack, pack_keys, parts_for, stored, unpack, unpack_keys

#: Text bytes in a block.
BLOCK_BYTES = 4 << 20
#: Arcs need this many occurrences; each gives DISCOUNT of them to the failure arc.
LEAST_PAIRS, DISCOUNT = 2, 0.75
#: Fingerprints are not negative.
POSITIVE = (1 << 63) - 1
#: The token behind each text; also the state in which a text begins.
END = xxhash.xxh3_64_intdigest(b"\n") & POSITIVE
#: An odd factor that tells the first word of a pair from the second.
FIRST = 0x1E3779B97F4A7C17


def tokens(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """Word fingerprints of all texts, each text closed by END, and the tokens of each."""
    out, sizes = [], []
    for text in texts:
        words = lower_words(text)
        out += [xxhash.xxh3_64_intdigest(w) & POSITIVE for w in words]
        out.append(END)
        sizes.append(len(words) + 1)
    return np.array(out, np.int64), np.array(sizes, np.int64)


def blocks(docs: DataFrame) -> DataFrame:
    """Consecutive rows of ``docs`` (doc_id, held_out, text) as blocks.

    A block has its rows' ids, ``apart`` (held out) and ``sizes`` (tokens), its
    distinct ``words``, and the place among them of each token.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            size = np.cumsum([len(t.as_buffer()) if t.is_valid else 0 for t in batch.column(2).cast(pa.binary())])
            cuts = [0, *(np.flatnonzero(np.diff(size // BLOCK_BYTES)) + 1).tolist(), batch.num_rows]
            for a, b in zip(cuts, cuts[1:]):
                if b > a:
                    ids, apart, texts = (batch.column(k).slice(a, b - a).to_pylist() for k in range(3))
                    own, sizes = tokens(texts)
                    words, places = np.unique(own, return_inverse=True)
                    yield pa.RecordBatch.from_arrays(
                        [
                            pa.array([ids], pa.list_(pa.int64())), pa.array([apart], pa.list_(pa.bool_())), pa.array([sizes], pa.list_(pa.int64())),
                            pa.array([pack_keys(words)], pa.binary()), pa.array([pack(places.astype(np.int32))], pa.binary()),
                        ],
                        names=["ids", "apart", "sizes", "words", "places"],
                    )

    packed = docs.select("doc_id", "held_out", "text").mapInArrow(
        run, "ids array<long>, apart array<boolean>, sizes array<long>, words binary, places binary"
    )
    return stored(packed.withColumn("block", F.monotonically_increasing_id()), "blocks", file_rows=1)


def pairs_of(words: np.ndarray, places: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Fingerprints of a block's distinct pairs, and the place among them of the pair that each token ends.

    The block's last token is END, so its first text begins in that state too.
    """
    own = words[places]
    return np.unique((np.roll(own, 1) * FIRST + own) & POSITIVE, return_inverse=True)


SENT = "block long, part int, keys binary, counts binary"


def send(block: int, keys: np.ndarray, counts: np.ndarray, n_parts: int, out: dict[str, list]) -> None:
    """Add a row for each part that takes some of a block's keys, with their rows of ``counts``."""
    part = keys % n_parts
    order = np.argsort(part, kind="stable")
    parts, starts = np.unique(part[order], return_index=True)
    for p, own in zip(parts.tolist(), np.split(order, starts[1:]), strict=True):
        for column, value in zip(out.values(), (block, p, pack_keys(keys[own]), pack(counts[own])), strict=True):
            column.append(value)


def totals(sent: DataFrame, width: int) -> DataFrame:
    """For each row of ``sent``, its keys' ``width`` counts over all blocks.

    ``distinct`` and ``occurrences`` add up to the keys seen in training and their first counts.
    """

    def run(rows: pd.DataFrame) -> pd.DataFrame:
        keys = [unpack_keys(k) for k in rows["keys"]]
        known, at = np.unique(np.concatenate(keys), return_inverse=True)
        counts = np.concatenate([unpack(c, float).reshape(-1, width) for c in rows["counts"]])
        total = np.column_stack([np.bincount(at, own, len(known)) for own in counts.T])
        back = np.split(total[at], np.cumsum([len(k) for k in keys])[:-1])
        rest = [0] * (len(rows) - 1)
        return pd.DataFrame({
            "block": rows["block"], "part": rows["part"], "totals": [pack(x) for x in back],
            "distinct": [int((total[:, 0] > 0).sum()), *rest], "occurrences": [int(total[:, 0].sum()), *rest],
        })

    schema = "block long, part int, totals binary, distinct long, occurrences long"
    return stored(sent.groupBy("part").applyInPandas(run, schema), "totals")


def answers(totals: pa.Table) -> list[dict]:
    """What came back to one block, in the order of the parts."""
    return totals.select(["part", "totals"]).sort_by("part").to_pylist()


def received(keys: np.ndarray, n_parts: int, parts: list[dict], width: int, kind: type = float) -> np.ndarray:
    """The totals of a block's keys, one row for each count, from the parts they were sent to."""
    out = np.empty((len(keys), width), kind)
    out[np.argsort(keys % n_parts, kind="stable")] = np.concatenate([unpack(p["totals"], kind).reshape(-1, width) for p in parts])
    return out.T


def score_texts(docs: DataFrame) -> DataFrame:
    """Scores for each row of ``docs`` (doc_id, held_out, text), learned from those not held out.

    Returns doc_id, held_out, n_tokens, n_known (tokens seen in training),
    train_tokens, base_score (log10 probability of the tokens one by one, add-one
    smoothed) and score (that of the automaton). A null text is an empty one: just
    its end. Repeated rows count and are scored one by one; other columns are
    ignored. With nothing to learn from, every token is unknown.
    """
    packed = blocks(docs)
    n_parts = parts_for(docs, task_bytes=2 * BLOCK_BYTES)

    def read(columns: dict[str, list]) -> Iterator[tuple[np.ndarray, ...]]:
        """Words, places and sizes of each block, and which tokens are learned from."""
        for apart, sizes, words, places in zip(*(columns[c] for c in ("apart", "sizes", "words", "places")), strict=True):
            yield unpack_keys(words), unpack(places, np.int32), np.array(sizes), np.repeat(~np.array(apart, bool), sizes)

    def send_pairs(columns: dict[str, list]) -> dict[str, list]:
        out: dict[str, list] = {c.split()[0]: [] for c in SENT.split(", ")}
        for block, (words, places, _, learned) in zip(columns["block"], read(columns), strict=True):
            keys, at = pairs_of(words, places)
            send(block, keys, np.bincount(at, learned, len(keys)), n_parts, out)
        return out

    def send_words(own: pa.Table, back: pa.Table) -> dict[str, list]:
        """Each word's count, and its tokens' share of what the arcs from its state keep after the discount."""
        out: dict[str, list] = {c.split()[0]: [] for c in SENT.split(", ")}
        columns = own.to_pydict()
        for block, (words, places, _, learned) in zip(columns["block"], read(columns), strict=True):
            keys, at = pairs_of(words, places)
            followed = received(keys, n_parts, answers(back), 1)[0][at]
            kept = np.where(followed >= LEAST_PAIRS, 1 - DISCOUNT / np.maximum(followed, 1), 0) * learned
            counts = [np.bincount(places, learned, len(words)), np.bincount(np.roll(places, 1), kept, len(words))]
            send(block, words, np.column_stack(counts), n_parts, out)
        return out

    pair_totals = totals(map_rows(packed.drop("ids"), send_pairs, SENT, rows=1), 1)
    word_totals = totals(map_groups(packed.drop("ids"), pair_totals.select("block", "part", "totals"), "block", send_words, SENT), 2)
    n_types, n_train = (n or 0 for n in word_totals.agg(F.sum("distinct"), F.sum("occurrences")).first())

    def score(own: pa.Table, back: pa.Table) -> dict[str, list]:
        out: dict[str, list] = {k: [] for k in ("doc_id", "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score")}
        columns = own.to_pydict()
        pair_parts, word_parts = (answers(back.filter(pc.equal(back["of_words"], kind))) for kind in (False, True))
        for ids, apart, (words, places, sizes, _) in zip(columns["ids"], columns["apart"], read(columns), strict=True):
            keys, at = pairs_of(words, places)
            followed = received(keys, n_parts, pair_parts, 1)[0][at]
            count, kept = received(words, n_parts, word_parts, 2)[:, places]
            seen = np.maximum(np.roll(count, 1), 1)
            root = (count + 1) / (n_train + n_types + 1)
            arc = np.where(followed >= LEAST_PAIRS, (followed - DISCOUNT) / seen, 0)
            failure = 1 - np.roll(kept, 1) / seen
            starts = np.cumsum(sizes) - sizes
            sums = [np.add.reduceat(x, starts).tolist() for x in ((count > 0).astype(np.int64), np.log10(root), np.log10(arc + failure * root))]
            for column, values in zip(out.values(), (ids, apart, sizes.tolist(), sums[0], [n_train] * len(ids), *sums[1:]), strict=True):
                column += values
        return out

    back = pair_totals.withColumn("of_words", F.lit(False)).unionByName(word_totals.withColumn("of_words", F.lit(True)))
    return map_groups(
        packed, back.select("block", "part", "totals", "of_words"), "block", score,
        "doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double",
    )
