"""The corpus pipeline: from raw documents to token shards for training a language model.

Each stage takes ``(spark, docs, tables_dir)`` and returns a DataFrame, which is stored as Parquet and
read again as the next stage's documents.  ``tables_dir`` holds the tables ``documents``, ``labels`` and
``benchmark``.
"""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postpulse.llm import benchmark_search, near_duplicates, source_mix, token_shards, toxicity
from postpulse.llm.queries import new_folder


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that a classifier fitted on the labelled ones takes for toxic go."""
    labels = spark.read.parquet(posixpath.join(tables_dir, "labels.parquet"))
    scored = toxicity.with_toxicity(docs, toxicity.train(docs, labels), into="_toxicity")
    return scored.where("_toxicity < 0.5").drop("_toxicity")


def drop_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of near duplicates stays."""
    return near_duplicates.drop_near_duplicates(docs)


def drop_benchmark_texts(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that hold ten consecutive words of a benchmark item go."""
    benchmark = spark.read.parquet(posixpath.join(tables_dir, "benchmark.parquet"))
    return benchmark_search.drop_contaminated(docs, benchmark)


def mix_to_weights(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Each document as often as the mix of sources takes it; documents without words stay once."""
    return source_mix.apply_mix(docs)


def encode(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The mix as token ids in compressed shards; returns the index of the shards."""
    path = new_folder(spark, "corpus")
    token_shards.write_shards(docs, path)
    return token_shards.read_shards(spark, path).withColumn("path", F.lit(path))


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_copies),
    ("benchmark decontamination", drop_benchmark_texts),
    ("source mix", mix_to_weights),
    ("token shards", encode),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents and return the last one's table."""
    docs = spark.read.parquet(posixpath.join(tables_dir, "documents.parquet"))
    root = new_folder(spark, "pipeline")
    for i, (_, stage) in enumerate(STAGES):
        path = posixpath.join(root, str(i))
        stage(spark, docs, tables_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
