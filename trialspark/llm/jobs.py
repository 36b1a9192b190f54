"""Queries that apply the text operators to the tables of a data folder.

Each function takes ``(spark, data_dir)``, reads whole tables and returns the
operator's full result.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def piece_model() -> str:
    """The SentencePiece vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def held_out(parts: int, part: int) -> F.Column:
    """Whether a document is kept from learning: its id's checksum falls into ``part`` of ``parts``."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % parts == part, F.lit(False))


def balanced_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents in 24 shards of near-equal bytes, equal texts together."""
    from trialspark.llm.sharding import balanced_shards as shards

    return shards(read(spark, data_dir, "documents")).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )


def piece_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Vocabulary ids of every document."""
    from trialspark.llm.piece_tokens import encode_texts

    return encode_texts(read(spark, data_dir, "documents"), piece_model())


def similar_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Components of documents with similar word shingles."""
    from trialspark.llm.similar_sets import similar_groups as groups

    return groups(read(spark, data_dir, "documents"))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of every web page."""
    from trialspark.llm.host_boilerplate import extract_main_text

    return extract_main_text(read(spark, data_dir, "pages")).withColumn("n_chars", F.length("text").cast("long"))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of every document, learned from two thirds of the labels."""
    from trialspark.llm.quality_net import learn, score

    docs, apart = read(spark, data_dir, "documents"), held_out(3, 1)
    scored = score(docs, learn(docs, read(spark, data_dir, "labels"), ~apart))
    return scored.select("doc_id", apart.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the passages that an earlier one holds."""
    from trialspark.llm.repeated_passages import remove_repeated_passages

    return remove_repeated_passages(read(spark, data_dir, "documents").select("doc_id", "text"))


def benchmark_overlaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that hold benchmark items."""
    from trialspark.llm.benchmark_overlap import benchmark_overlaps as overlaps

    return overlaps(read(spark, data_dir, "documents"), read(spark, data_dir, "benchmark"))


def compression_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Word figures and compression verdict of every document."""
    from trialspark.llm.compression_rules import compression_quality as rules

    return rules(read(spark, data_dir, "documents"))


def language_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log probability of every document, learned from six sevenths of them."""
    from trialspark.llm.backoff_model import score_texts

    return score_texts(read(spark, data_dir, "documents").withColumn("held_out", held_out(7, 2)))


def repeated_strings(spark: SparkSession, data_dir: str) -> DataFrame:
    """What every document keeps once strings found elsewhere are removed."""
    from trialspark.llm.repeated_strings import remove_repeated_strings

    cut = remove_repeated_strings(read(spark, data_dir, "documents"))
    size = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long")
    return cut.select(
        "doc_id", size.alias("n_bytes"), (size - F.octet_length("kept")).alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"),
    )


def middle_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Digests of every document rearranged for learning to fill in the middle, and restored."""
    from trialspark.llm.middle_fill import fill_in_middle_digests

    return fill_in_middle_digests(read(spark, data_dir, "documents"))


def private_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where personal data stand in every document.

    The counts and ``base_sha256`` are those of the usual notations, ``spans`` also
    lists what the trained network adds.
    """
    from trialspark.llm.private_spans import KINDS, learn_from
    from trialspark.llm.private_spans import private_spans as spans_of

    docs = read(spark, data_dir, "documents")
    found = spans_of(docs, learn_from(docs))
    kinds = F.array(*map(F.lit, KINDS))
    ranked = lambda spans: F.array_sort(F.transform(spans, lambda s: F.struct(s.start, F.array_position(kinds, s.kind), s.end, s.kind)))
    written = lambda spans: F.array_join(F.transform(ranked(spans), lambda s: F.concat_ws(":", s.kind, s.start, s.end)), ",")
    count = lambda kind: F.size(F.filter("usual", lambda s: s.kind == kind)).cast("long").alias(f"n_{kind}")
    return found.select(
        "doc_id", *map(count, KINDS), F.sha2(written(F.col("usual")), 256).alias("base_sha256"), written(F.concat("usual", "added")).alias("spans")
    )
