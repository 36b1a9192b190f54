"""Find documents that hold benchmark passages, also with some words replaced.

A spaced seed is a fixed pattern of token positions; the positions between them
may hold anything. Seeds of the benchmark items are joined with those at every
position of every document. Around each hit the item is laid over the document,
and the tokens that agree are counted. All of it is DataFrame work.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trialspark.llm.common import free_name

#: Positions that must agree. Each pattern leaves out whole residue classes, so a
#: word replaced every five (or every four) words still leaves hits.
SEEDS = ((0, 1, 3, 5, 8, 10), (0, 1, 4, 5, 8, 9))
SPAN = 1 + max(map(max, SEEDS))
#: A denser pattern for items under SHORT tokens, where few changes can hit every place of the others.
SHORT_SEED, SHORT = (0, 1, 2, 4), 26
#: An item counts as held when this share of its tokens agrees, or this many do.
LEAST_SHARE, LEAST_TOKENS = 0.5, 13
#: Seed hashes that may be sent to every task (16 bytes each); more are shuffled.
SENT_SEEDS = 2_000_000


def tokens(text: str) -> Column:
    """Lower-case runs of letters and digits."""
    return F.split(F.lower(F.regexp_replace(text, "^[^\\p{L}\\p{N}]+|[^\\p{L}\\p{N}]+$", "")), "[^\\p{L}\\p{N}]+")


def seeds(df: DataFrame, patterns: list[tuple[tuple[int, ...], Column]], *keep: str) -> DataFrame:
    """A row for each seed hash at each position of ``_tokens``, by the patterns whose condition holds."""
    last = F.size("_tokens") - min(max(p) + 1 for p, _ in patterns)
    placed = df.where(last >= 0).select(*keep, "_tokens", F.explode(F.sequence(F.lit(0), last)).alias("_at"))
    hashes = [
        F.when(applies & (F.col("_at") + max(p) < F.size("_tokens")), F.xxhash64(F.lit(k), *(F.get("_tokens", F.col("_at") + i) for i in p)))
        for k, (p, applies) in enumerate(patterns)
    ]
    return placed.select(*keep, "_at", F.explode(F.array(*hashes)).alias("_seed")).where(F.col("_seed").isNotNull())


def benchmark_overlaps(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """One row per document and benchmark item that it holds.

    Takes doc_id and text of ``docs``, item_id and text of ``benchmark``; returns
    doc_id, item_id, start (token of the document where the item begins, negative
    if its beginning is cut off), n_tokens (of the item) and n_equal. Documents
    without any item have no row. Null texts hold nothing, and an item without
    tokens is in no document. Of items under SPAN tokens only exact copies count.
    Rows that share an id are searched one by one and reported together.
    """
    items = benchmark.select("item_id", tokens("text").alias("_tokens")).where("_tokens[0] != ''").distinct()
    size = F.size("_tokens")
    whole = [r[0] for r in items.where(size < SPAN).select(size).distinct().sort(size).collect()]  # SPAN - 1 lengths at most
    by_size = [*((seed, size >= SPAN) for seed in SEEDS), (SHORT_SEED, (size >= SPAN) & (size < SHORT)), *((tuple(range(n)), size == n) for n in whole)]
    wanted = seeds(items, by_size, "item_id", "_tokens").withColumnRenamed("_at", "_item_at").withColumnRenamed("_tokens", "_item")
    known = wanted.select("_seed").distinct()
    if known.count() <= SENT_SEEDS:
        known = F.broadcast(known)
    own = docs.select("doc_id", "text").where(F.length("text") >= 2 * min([SPAN, *whole]) - 1)
    everywhere = [(pattern, F.lit(True)) for pattern, _ in by_size]
    hits = seeds(own.select("doc_id", tokens("text").alias("_tokens")), everywhere, "doc_id").join(known, "_seed", "left_semi")
    places = hits.join(wanted, "_seed").select("doc_id", "item_id", "_item", (F.col("_at") - F.col("_item_at")).alias("start")).distinct()
    agree = F.size(
        F.filter(
            F.sequence(F.lit(0), F.size("_item") - 1),
            lambda k: (F.col("start") + k >= 0) & (F.get("_tokens", F.greatest(F.lit(0), F.col("start") + k)) == F.get("_item", k)),
        )
    )
    by_doc = places.groupBy("doc_id").agg(F.collect_set(F.struct("item_id", "_item", "start")).alias("_places"))
    laid = (
        own.withColumnRenamed("doc_id", "_id").join(by_doc, F.col("_id").eqNullSafe(F.col("doc_id")))
        .select("doc_id", tokens("text").alias("_tokens"), "_places")
        .select("doc_id", "_tokens", F.inline("_places"))
        .select("doc_id", "item_id", "start", F.size("_item").alias("n_tokens"), agree.alias("n_equal"))
        .where(
            (F.col("n_equal") >= LEAST_TOKENS)
            | (F.col("n_equal") >= F.when(F.col("n_tokens") < SPAN, 1.0).otherwise(LEAST_SHARE) * F.col("n_tokens"))
        )
    )
    best = F.max(F.struct("n_equal", -F.col("start"), "n_tokens")).alias("b")
    return laid.groupBy("doc_id", "item_id").agg(best).select(
        "doc_id", "item_id", (-F.col("b.col2")).alias("start"), "b.n_tokens", "b.n_equal"
    )


def without_benchmark(docs: DataFrame, benchmark: DataFrame, least_tokens: int = SPAN) -> DataFrame:
    """The rows of ``docs`` that hold no benchmark item, all columns unchanged.

    Items under ``least_tokens`` tokens don't count: everyday phrases hold them by chance.
    """
    held = benchmark_overlaps(docs, benchmark.where(F.size(tokens("text")) >= least_tokens))
    leaked_id = free_name(docs, "_leaked")
    leaked = held.select(F.col("doc_id").alias(leaked_id)).distinct()
    return docs.join(leaked, docs["doc_id"].eqNullSafe(leaked[leaked_id]), "left_anti")
