"""Quality classifier: a small convolutional network over bytes, in numpy.

Learned filters read every byte of a document. Their activations are averaged
over overlapping chunks that cover the whole text, each filter keeps its highest
and lowest chunk, and a hidden layer combines those into one probability. The
size of the model doesn't depend on the corpus, so it travels to the tasks with
the function that scores.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trialspark.llm.common import map_rows

WIDTH, FILTERS, HIDDEN = 4, 16, 16
#: A chunk is CELLS cells of CELL bytes; the next chunk starts one cell later.
CELL, CELLS = 32, 4
#: The most labelled documents of each class to learn from, and their most bytes.
SAMPLE_PER_CLASS, SAMPLE_BYTES = 1000, 16_384
#: Rounds over all of them, more where that makes fewer than LEAST_STEPS steps.
EPOCHS, LEAST_STEPS, BATCH, RATE = 14, 300, 50, 0.004


@dataclass
class Net:
    filters: np.ndarray  # WIDTH x 256 x FILTERS, a weight for each byte at each place
    offsets: np.ndarray
    hidden: np.ndarray
    hidden_offsets: np.ndarray
    last: np.ndarray
    last_offset: np.ndarray

    def parts(self) -> list[np.ndarray]:
        return list(vars(self).values())


def new_net(seed: int = 7) -> Net:
    rng = np.random.default_rng(seed)
    f = lambda *shape, scale: (rng.standard_normal(shape) * scale).astype(np.float32)
    return Net(
        f(WIDTH, 256, FILTERS, scale=0.5), np.zeros(FILTERS, np.float32),
        f(2 * FILTERS, HIDDEN, scale=0.3), np.zeros(HIDDEN, np.float32),
        f(HIDDEN, scale=0.3), np.zeros(1, np.float32),
    )


def padded(text: str | None) -> np.ndarray:
    """The text's bytes, filled with spaces to at least one chunk of whole cells."""
    data = (text or "").encode()
    size = max(CELLS, -(-len(data) // CELL)) * CELL
    return np.frombuffer(data.ljust(size + WIDTH - 1, b" "), np.uint8)


def cells_of(net: Net, data: np.ndarray) -> np.ndarray:
    """Mean activation of each filter in each cell."""
    n = len(data) - WIDTH + 1
    total = net.filters[0][data[:n]]
    for k in range(1, WIDTH):
        total += net.filters[k][data[k : k + n]]
    total += net.offsets
    np.maximum(total, 0, out=total)
    return total.reshape(-1, CELL, FILTERS).mean(axis=1)


def pooled(net: Net, data: np.ndarray, block: int = 1 << 16) -> tuple[np.ndarray, np.ndarray]:
    """Highest and lowest chunk mean of each filter, and the chunks that gave them."""
    cells = np.concatenate([cells_of(net, data[i : i + block + WIDTH - 1]) for i in range(0, len(data) - WIDTH + 1, block)])
    chunks = sum(cells[k : len(cells) - CELLS + 1 + k] for k in range(CELLS)) / CELLS
    at = np.concatenate([chunks.argmax(axis=0), chunks.argmin(axis=0)])
    return chunks[at, np.tile(np.arange(FILTERS), 2)], at


def combine(net: Net, features: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    hidden = np.tanh(features @ net.hidden + net.hidden_offsets)
    return hidden, 1 / (1 + np.exp(-np.clip(hidden @ net.last + net.last_offset[0], -30, 30)))


def gradients(net: Net, texts: list[np.ndarray], labels: np.ndarray, weights: np.ndarray) -> list[np.ndarray]:
    """Of the weighted log loss; only the bytes of the pooled chunks carry any to the filters."""
    both = [pooled(net, x) for x in texts]
    features = np.array([x for x, _ in both])
    hidden, p = combine(net, features)
    d_out = ((p - labels) * weights / len(texts)).astype(np.float32)
    d_hidden = np.outer(d_out, net.last) * (1 - hidden**2)
    d_features = d_hidden @ net.hidden.T / (CELL * CELLS)
    d_filters, d_offsets = np.zeros_like(net.filters), np.zeros_like(net.offsets)
    span = np.arange(CELL * CELLS + WIDTH - 1)
    for f in range(2 * FILTERS):
        k = f % FILTERS
        data = np.array([x[at[f] * CELL + span] for x, (_, at) in zip(texts, both, strict=True)])
        n = CELL * CELLS
        active = sum(net.filters[j, data[:, j : j + n], k] for j in range(WIDTH)) + net.offsets[k] > 0
        flow = active * d_features[:, f : f + 1]
        d_offsets[k] += flow.sum()
        for j in range(WIDTH):
            d_filters[j, :, k] += np.bincount(data[:, j : j + n].ravel(), flow.ravel(), 256).astype(np.float32)
    return [d_filters, d_offsets, features.T @ d_hidden, d_hidden.sum(axis=0), hidden.T @ d_out, d_out.sum(keepdims=True)]


def fit(texts: list[str], labels: list[int], seed: int = 7) -> Net:
    """Learn from labelled texts by stochastic gradient descent with Adam steps."""
    net = new_net(seed)
    y = np.array(labels, np.float32)
    if not len(y):
        return net
    share = min(max(float(y.mean()), 0.01), 0.99)
    weights = np.where(y == 1, 0.5 / share, 0.5 / (1 - share))
    data, rng = [padded(t) for t in texts], np.random.default_rng(seed)
    first, second, step = [np.zeros_like(p) for p in net.parts()], [np.zeros_like(p) for p in net.parts()], 0
    epochs = max(EPOCHS, -(-LEAST_STEPS // -(-len(y) // BATCH)))
    for epoch in range(epochs):
        order = rng.permutation(len(y))
        rate = RATE * (1 - epoch / epochs) + RATE / 20
        for at in range(0, len(y), BATCH):
            own, step = order[at : at + BATCH], step + 1
            found = gradients(net, [data[i] for i in own], y[own], weights[own])
            for p, g, m, v in zip(net.parts(), found, first, second, strict=True):
                m += 0.1 * (g - m)
                v += 0.001 * (g * g - v)
                p -= rate * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.999**step)) + 1e-8)
    return net


def learn(docs: DataFrame, labels: DataFrame, may_learn: Column | None = None) -> Net:
    """Fit on at most SAMPLE_PER_CLASS labelled documents of each class.

    ``may_learn`` is a condition on doc_id that rows must meet. Documents over
    SAMPLE_BYTES are not learned from, though all are scored. The same rows are
    chosen each time: the first by a hash of their id. Without any labelled row
    the model is untrained.
    """
    known = labels.where("quality in (0, 1)").select(F.col("doc_id").cast("long"), F.col("quality").cast("int").alias("quality"))
    if may_learn is not None:
        known = known.where(may_learn)
    known = known.groupBy("doc_id").agg(F.min("quality").alias("quality"))
    # Ids and lengths alone decide which texts travel.
    sized = docs.where(F.octet_length("text") <= SAMPLE_BYTES).select("doc_id", F.xxhash64("text").alias("content"))
    chosen = []
    for label in (0, 1):
        own = sized.join(known.where(F.col("quality") == label), "doc_id").distinct()
        chosen += own.orderBy(F.xxhash64("doc_id"), "doc_id", "content").limit(SAMPLE_PER_CLASS).collect()
    if not chosen:
        return fit([], [])
    # An Arrow table needs no Python workers of its own kind, which would stay beside those that score.
    kinds = pa.schema([("doc_id", pa.int64()), ("content", pa.int64()), ("quality", pa.int32())])
    rows = docs.sparkSession.createDataFrame(pa.Table.from_pylist([r.asDict() for r in chosen], kinds))
    texts = docs.select(F.col("doc_id").cast("long"), "text", F.xxhash64("text").alias("content")).join(F.broadcast(rows), ["doc_id", "content"])
    found = sorted(texts.dropDuplicates(["doc_id", "content"]).collect(), key=lambda r: (r["doc_id"], r["content"]))
    return fit([r["text"] for r in found], [r["quality"] for r in found])


def score(docs: DataFrame, net: Net) -> DataFrame:
    """(doc_id, score) for each row of ``docs``; score: how likely the quality label is 1.

    A null text scores as an empty one. Only the text has any influence.
    """

    def run(columns: dict[str, list]) -> dict[str, list]:
        features = np.array([pooled(net, padded(t))[0] for t in columns["text"]])
        return {"doc_id": columns["doc_id"], "score": combine(net, features)[1].astype(float).tolist()}

    return map_rows(docs.select("doc_id", "text"), run, "doc_id long, score double")


def keep_good(docs: DataFrame, net: Net, threshold: float = 0.5) -> DataFrame:
    """The rows of ``docs`` that score at least ``threshold``, all columns unchanged."""

    def run(batches):
        for batch in batches:
            column = batch.column(batch.schema.get_field_index("text"))
            keep = []
            for start in range(0, len(column), 500):
                texts = column.slice(start, 500).to_pylist()
                keep += (combine(net, np.array([pooled(net, padded(t))[0] for t in texts]))[1] >= threshold).tolist()
            yield batch.filter(pa.array(keep, pa.bool_()))

    return docs.mapInArrow(run, docs.schema)
