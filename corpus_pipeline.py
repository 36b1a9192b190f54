"""Turn raw documents into token ids for training, in five stages.

Each stage takes ``(spark, docs, data_dir)`` and returns the documents it keeps,
with the columns of ``documents``; the last returns token ids. ``run`` writes the
result of every stage to the shared folder and hands the written table on, so a
failure repeats one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trialspark.llm import benchmark_overlap, piece_tokens, quality_net, repeated_passages, similar_sets
from trialspark.llm.common import stored
from trialspark.llm.jobs import piece_model, read

#: Documents below this quality score go: those that the classifier calls bad.
LEAST_QUALITY = 0.5
#: Documents that travel to Python at once. They are long, and both sides hold a whole batch for each task.
BATCH_ROWS = 1000


def in_small_batches(spark: SparkSession) -> None:
    """Let the session send at most BATCH_ROWS rows to Python at once; a lower setting stays."""
    name = "spark.sql.execution.arrow.maxRecordsPerBatch"
    if not 0 < int(spark.conf.get(name)) <= BATCH_ROWS:
        spark.conf.set(name, BATCH_ROWS)


def drop_low_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the classifier, learned from all labels, doesn't reject."""
    in_small_batches(spark)
    net = quality_net.learn(docs, read(spark, data_dir, "labels"))
    return quality_net.keep_good(docs, net, LEAST_QUALITY)


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group with similar word shingles."""
    in_small_batches(spark)
    return similar_sets.keep_one_of_each(docs)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without the passages an earlier one holds; those left without text go."""
    in_small_batches(spark)
    cut = repeated_passages.remove_repeated_passages(docs)
    left = cut.where((F.size("removed") == 0) | F.col("text").rlike("\\S"))
    return left.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    return benchmark_overlap.without_benchmark(docs, read(spark, data_dir, "benchmark"))


def encode(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Vocabulary ids of each document."""
    in_small_batches(spark)
    return piece_tokens.encode_texts(docs, piece_model())


STAGES = [
    ("quality classifier", drop_low_quality),
    ("near copies", drop_near_copies),
    ("repeated passages", cut_repeated_passages),
    ("benchmark leaks", drop_benchmark_leaks),
    ("token ids", encode),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table of a data folder."""
    docs = read(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
