"""Group documents whose sets of word shingles are similar, through PartEnum signatures.

Two sets with a Jaccard similarity of at least LIMIT differ in few elements for
their size. The hash domain of the elements is cut into more partitions than
that, so at least one partition holds the same elements in both. A signature is
the content of one partition, or, for small sets, of two out of three
neighbouring partitions, which may then hide one difference. Sets of about one
size use the same partitions. Documents that share a signature are compared
exactly, and components of similar documents get one label.

Equal sets are found by a digest and only one of each is compared. The sets that
share a signature are dealt into SLICES; each set is compared with the one of
every slice that shares most with others. In a large group those are the documents
that its near copies derive from, which joins the group without comparing all pairs.

Two similar sets may still lie in different components, if none of their signatures
made them meet. Both then share enough signatures, and three quarters of their
shingles, with sets of other components. The few such sets are joined on the rarest
shingles that they share, so no link between two components is lost.
"""

from __future__ import annotations

import numpy as np
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trialspark.llm.common import free_name, lower_words, map_rows, stored, those_in

SHINGLE = 5
#: Similar: 100 * intersection >= LIMIT * union.
LIMIT = 75
#: Sets below this size use two out of three partitions as a signature.
SMALL = 64
#: Partitions over the least number that works, so that empty ones don't matter.
SPARE = 1.15
#: Parts of a signature's sets, each with its own hub, and hubs that a set is compared with at most.
SLICES, HUBS = 8, 2

_FACTORS = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0xD6E8FEB86659FD93, 0xA0761D6478BD642F], np.uint64)


def mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def shingles(text: str | None) -> np.ndarray:
    """Sorted 64-bit fingerprints of the distinct shingles; a shorter text is one shingle."""
    words = lower_words(text)
    if not words:
        return np.zeros(0, np.uint64)
    if len(words) < SHINGLE:
        return np.array([xxhash.xxh3_64_intdigest(b" ".join(words), seed=len(words))], np.uint64)
    hashed = np.array([xxhash.xxh3_64_intdigest(w) for w in words], np.uint64)
    n = len(words) - SHINGLE + 1
    joined = hashed[:n] * _FACTORS[0]
    for k in range(1, SHINGLE):
        joined = mixed(joined) + hashed[k : n + k] * _FACTORS[k]
    return np.unique(mixed(joined))


def similar(a: np.ndarray, b: np.ndarray) -> bool:
    common = len(np.intersect1d(a, b, assume_unique=True))
    return 100 * common >= LIMIT * (len(a) + len(b) - common)


def bands(size: int) -> list[int]:
    """Size bands a set takes part in: its own, and the next if a similar set can lie there."""
    own = size.bit_length()
    return [own, own + 1] if 100 * size >= LIMIT << own else [own]


def signatures(own: np.ndarray) -> tuple[list[np.ndarray], int]:
    """Signatures of one set, and how many of them must be shared for a similar set to exist."""
    out, need = [], 1 << 30
    for band in bands(len(own)):
        largest = (1 << band) - 1
        most = 2 * largest * (100 - LIMIT) // (100 + LIMIT)  # differences between similar sets of this band
        most_own = len(own) * (100 - LIMIT) // LIMIT  # and from any set similar to this one
        parts = int((most + 1) * SPARE) + 1
        part = (mixed(own ^ np.uint64(band)) >> np.uint64(33)).astype(np.int64) % parts
        low = np.bincount(part, (own & np.uint64(0xFFFFFFFF)).astype(np.float64), parts).astype(np.uint64)
        high = np.bincount(part, (own >> np.uint64(32)).astype(np.float64), parts).astype(np.uint64)
        content = mixed(low + mixed(high + np.uint64(1)))
        held = np.bincount(part, minlength=parts) > 0
        tag = np.arange(parts, dtype=np.uint64) * np.uint64(64) + np.uint64(band)
        found = mixed(content + mixed(tag))
        spared = int(held.sum()) - min(most, most_own)
        if spared > 0:
            found = found[held]  # differences can't reach every partition with elements
        if largest < SMALL:
            first = np.arange(0, parts - 2, 3)
            for i, j in ((0, 1), (0, 2), (1, 2)):
                both = content[first + i] + mixed(content[first + j] + np.uint64(1 + i + 3 * j)) + tag[first]
                found = np.concatenate([found, mixed(both)[held[first + i] & held[first + j]]])
        out.append(found)
        need = min(need, max(1, spared))
    return out, need


def _set_rows(columns: dict[str, list]) -> dict[str, list]:
    sets = [shingles(t) for t in columns["text"]]
    digest = [xxhash.xxh3_128_digest(s.tobytes()) if len(s) else None for s in sets]
    return {"doc_id": columns["doc_id"], "text_hash": columns["text_hash"], "n_shingles": list(map(len, sets)), "set_digest": digest}


def _signature_rows(columns: dict[str, list]) -> dict[str, list]:
    sets = [shingles(t) for t in columns["text"]]
    found = [signatures(own) if len(own) else ([], 1) for own in sets]
    return {
        "doc_id": columns["doc_id"], "size": list(map(len, sets)), "need": [need for _, need in found],
        "signatures": [np.concatenate(s).view(np.int64) if s else [] for s, _ in found],
    }


def _pair_rows(columns: dict[str, list]) -> dict[str, list]:
    known: dict[str, np.ndarray] = {}
    out: dict[str, list] = {"a": [], "b": []}
    for a, b, x, y in zip(columns["a"], columns["b"], columns["text_a"], columns["text_b"], strict=True):
        for text in (x, y):
            if text not in known:
                known[text] = shingles(text)
        if similar(known[x], known[y]):
            out["a"].append(a)
            out["b"].append(b)
    return out


def components(links: DataFrame) -> DataFrame:
    """(node, component) of every node in ``links`` (a, b): the smallest node that links lead to.

    Each round hangs a node and all its neighbours on the smallest of them, which
    also shortens paths, until every node hangs on one that hangs on nothing.
    """
    edges = stored(links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    while True:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"))
        # A node and all its neighbours now hang on the smallest of them.
        moved = both.join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        following = stored(moved.unionByName(least.select("a", F.col("m").alias("b"))).where("a != b").distinct(), "links")
        heads = following.select(F.col("b").alias("a")).distinct()
        unsettled = following.groupBy("a").agg(F.count("*").alias("n")).where("n > 1").select("a").unionByName(
            following.select("a").distinct().join(heads, "a", "left_semi")
        )
        edges = following
        if unsettled.isEmpty():
            roots = edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(roots)


def shared_signatures(docs: DataFrame) -> DataFrame:
    """(signature, doc_id, size, need, n): signatures that ``n`` > 1 documents hold."""
    made = map_rows(docs.select("doc_id", "text"), _signature_rows, "doc_id long, size int, need int, signatures array<long>")
    rows = made.select("doc_id", "size", "need", F.explode("signatures").alias("signature"))
    # A document has many signatures, so one of them can't hold a large part of all rows.
    alike = F.count("*").over(Window.partitionBy("signature"))
    return stored(rows.withColumn("n", alike).where("n > 1"), "shared")


def hub_pairs(shared: DataFrame) -> DataFrame:
    """Pairs (a, b) of each document and the hubs of its signatures, if sets of their sizes can be similar."""
    able = shared.groupBy("doc_id").agg(F.count("*").alias("c"), F.min("need").alias("need"), F.sum("n").alias("weight")).where("c >= need")
    ranked = shared.select("signature", "doc_id", "size").join(able.select("doc_id", "weight"), "doc_id")
    hubs = ranked.groupBy("signature", F.pmod(F.xxhash64("doc_id"), F.lit(SLICES)).alias("slice")).agg(F.max(F.struct("weight", "doc_id", "size")).alias("hub"))
    pairs = ranked.join(hubs.select("signature", F.col("hub.doc_id").alias("hub"), F.col("hub.size").alias("hub_size")), "signature").where("doc_id != hub")
    pairs = pairs.where(100 * F.least("size", "hub_size") >= LIMIT * F.greatest("size", "hub_size"))
    # The hubs that share most with a document are the likeliest to be similar.
    best = F.row_number().over(Window.partitionBy("doc_id").orderBy(F.desc("c"), "hub"))
    pairs = pairs.groupBy("doc_id", "hub").agg(F.count("*").alias("c")).withColumn("best", best).where(F.col("best") <= HUBS)
    return pairs.select(F.greatest("doc_id", "hub").alias("a"), F.least("doc_id", "hub").alias("b")).distinct()


def _element_rows(columns: dict[str, list]) -> dict[str, list]:
    sets = [shingles(t) for t in columns["text"]]
    return {
        "doc_id": columns["doc_id"], "component": columns["component"], "size": list(map(len, sets)),
        "version": [xxhash.xxh3_64_intdigest(s.tobytes()) >> 1 for s in sets], "elements": [s.view(np.int64) for s in sets],
    }


def bridging_pairs(docs: DataFrame, shared: DataFrame, grouped: DataFrame) -> DataFrame:
    """Pairs (a, b) that may be similar although ``grouped`` (node, component) has them apart.

    Holds every similar pair across components: such a pair shares its signatures,
    none of them with itself alone, and most of its shingles. Of the shingles that
    both hold, the rarest has at least as many others behind it, in order of
    frequency, as similar sets of their sizes must share.
    """
    placed = shared.where("n > 2").join(grouped, F.col("doc_id") == F.col("node"), "left").select(
        "signature", "doc_id", "need", F.coalesce("component", "doc_id").alias("component")
    )
    apart = (F.min("component") != F.max("component")).alias("apart")
    mixed = placed.groupBy("signature").agg(apart).where("apart").select("signature")
    open_docs = placed.join(mixed, "signature").groupBy("doc_id", "component").agg(F.count("*").alias("c"), F.min("need").alias("need")).where("c >= need")
    open_docs = stored(open_docs.select("doc_id", "component"), "open")
    texts, _ = those_in(docs.select("doc_id", "text"), open_docs, "doc_id")
    sets = map_rows(
        texts.join(open_docs, "doc_id").select("doc_id", "component", "text"), _element_rows,
        "doc_id long, component long, size int, version long, elements array<long>",
    )
    rows = stored(sets.select("doc_id", "component", "size", "version", F.explode("elements").alias("element")), "elements")
    common = rows.groupBy("element").agg(F.count("*").alias("n"), apart).where("apart").select("element", "n")
    behind = F.row_number().over(Window.partitionBy("doc_id", "version").orderBy(F.desc("n"), "element"))
    early = stored(rows.join(common, "element").withColumn("rest", behind).where(100 * F.col("rest") >= LIMIT * F.col("size")), "rarest")
    x, y = (early.select("element", *(F.col(c).alias(f"{c}_{side}") for c in ("doc_id", "component", "size", "rest"))) for side in "ab")
    enough = (100 + LIMIT) * F.least("rest_a", "rest_b") >= LIMIT * (F.col("size_a") + F.col("size_b"))
    return x.join(y, "element").where(F.col("component_a") > F.col("component_b")).where(enough).select(
        F.col("doc_id_a").alias("a"), F.col("doc_id_b").alias("b")
    ).distinct()


def links(docs: DataFrame, pairs: DataFrame) -> DataFrame:
    """Those of ``pairs`` (a, b) whose documents are similar, found by comparing whole sets."""
    ids = pairs.select(F.explode(F.array("a", "b")).alias("doc_id"))
    texts, _ = those_in(docs.where("text is not null").select("doc_id", "text"), ids, "doc_id")
    compared = pairs.join(texts.select(F.col("doc_id").alias("a"), F.col("text").alias("text_a")), "a").join(
        texts.select(F.col("doc_id").alias("b"), F.col("text").alias("text_b")), "b"
    )
    return map_rows(compared.select("a", "b", "text_a", "text_b"), _pair_rows, "a long, b long")


def similar_groups(docs: DataFrame) -> DataFrame:
    """(doc_id, n_shingles, component_id) for each row of ``docs`` (doc_id, text).

    ``component_id`` is the smallest doc_id that links between similar documents
    lead to, itself included. Texts without a word (null, empty, white space) have
    no set and are linked with nothing. Rows that share an id count as versions of
    one document: a link of one is a link of all. A null id is linked with
    nothing and has a null component. Other columns are ignored.
    """
    known = docs.select("doc_id", "text")
    named = known.where("doc_id is not null")
    hashed = known.withColumn("text_hash", F.xxhash64("text"))
    sets = stored(map_rows(hashed, _set_rows, "doc_id long, text_hash long, n_shingles long, set_digest binary"), "sets")
    equal = sets.where("set_digest is not null").groupBy("set_digest").agg(F.min("doc_id").alias("_first"), F.count("*").alias("_n"))
    twins = sets.join(equal.where("_n > 1"), "set_digest").select("doc_id", "text_hash", "_first").where("doc_id is not null").distinct()
    twins = stored(twins, "twins")
    copies = twins.where("doc_id != _first").select("doc_id", "text_hash")
    shared = shared_signatures(hashed.where("doc_id is not null").join(copies, ["doc_id", "text_hash"], "left_anti"))
    found = links(named, stored(hub_pairs(shared), "pairs"))
    grouped = components(found.unionByName(twins.select(F.col("doc_id").alias("a"), F.col("_first").alias("b"))))
    across = stored(links(named, stored(bridging_pairs(named, shared, grouped), "pairs")), "across")
    for end in ("a", "b"):
        across = across.join(grouped, F.col(end) == F.col("node"), "left").withColumn(end, F.coalesce("component", end)).select("a", "b")
    merged = components(across).select(F.col("node").alias("part"), F.col("component").alias("whole"))
    joined = sets.join(grouped, F.col("doc_id") == F.col("node"), "left").withColumn("part_id", F.coalesce("component", "doc_id"))
    return joined.join(merged, F.col("part_id") == F.col("part"), "left").select(
        "doc_id", "n_shingles", F.coalesce("whole", "part_id").alias("component_id")
    )


def keep_one_of_each(docs: DataFrame) -> DataFrame:
    """``docs`` with one document of each similar group, the one with the smallest id.

    All columns stay as they are; rows without an id or without words are kept.
    """
    name = free_name(docs, "other")
    others = stored(similar_groups(docs).where("doc_id != component_id").select(F.col("doc_id").alias(name)).distinct(), "others")
    possible, rest = those_in(docs, others.withColumnRenamed(name, "doc_id"), "doc_id")
    return possible.join(others, F.col("doc_id") == F.col(name), "left_anti").unionByName(rest)
