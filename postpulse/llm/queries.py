"""The operators of this package applied to a folder of tables.

Each query takes ``(spark, tables_dir)`` and reads the whole of its table.
"""

from __future__ import annotations

import posixpath
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from postpulse.llm import (
    benchmark_search,
    fingerprints,
    near_duplicates,
    packing,
    repeated_passages,
    source_mix,
    token_counts,
    token_shards,
    toxicity,
    url_filter,
)
from postpulse.session import shared_dir


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(posixpath.join(tables_dir, f"{name}.parquet"))


def _remainder(doc_id: Column, divisor: int) -> Column:
    """Splits documents into folds by a checksum of their id as text."""
    return F.crc32(doc_id.cast("string").cast("binary")) % divisor


def new_folder(spark: SparkSession, job: str) -> str:
    """A new folder for one run's files, in the folder that the cluster shares."""
    return posixpath.join(shared_dir(spark), "postpulse", job, uuid.uuid4().hex)


def encode_to_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all documents as token ids in compressed shards, and index the shards by reading them."""
    path = new_folder(spark, "token_shards")
    token_shards.write_shards(_table(spark, tables_dir, "documents"), path)
    return token_shards.read_shards(spark, path)


def score_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity scores of all documents; a fifth of the labelled ones is held out of the fit."""
    docs, labels = _table(spark, tables_dir, "documents"), _table(spark, tables_dir, "labels")
    model = toxicity.train(docs, labels.where(_remainder(F.col("doc_id"), 5) != 0))
    scored = toxicity.with_toxicity(docs, model, keep=["doc_id"])
    held_out = F.coalesce(_remainder(F.col("doc_id"), 5) == 0, F.lit(False))
    return scored.select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted")
    )


def mix_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of each document a mix of all sources to target weights takes."""
    plan = source_mix.plan_mix(_table(spark, tables_dir, "documents"))
    return plan.select("doc_id", "size", "source_size", "target", "taken", "repeats", "finish")


def count_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bytes and tokens of each document, and whether it exceeds a context of 512 tokens."""
    docs = _table(spark, tables_dir, "documents")
    docs = docs.select("doc_id", "text", F.coalesce(F.octet_length("text"), F.lit(0)).cast("bigint").alias("n_bytes"))
    counted = token_counts.with_token_count(docs, keep=["doc_id", "n_bytes"])
    return counted.withColumn("over_limit", F.col("n_tokens") > 512)


def find_benchmark_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which documents hold ten-word windows of benchmark items, and how many words of them."""
    docs, benchmark = _table(spark, tables_dir, "documents"), _table(spark, tables_dir, "benchmark")
    found = benchmark_search.find_passages(docs, benchmark, keep=["doc_id"])
    items, hit = F.col("passages.items"), benchmark_search.n_hit(F.col("passages"))
    return found.select(
        "doc_id",
        F.col("passages.n_words").alias("n_words"),
        hit.alias("n_hit"),
        F.size(items).cast("bigint").alias("n_items"),
        F.sha2(F.array_join(items, ","), 256).alias("items_sha256"),
        (F.size("passages.spans") > 0).alias("contaminated"),
    )


def link_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The near-duplicate component of each document, on three-word shingles at a similarity of 0.85."""
    docs = _table(spark, tables_dir, "documents")
    members, found = near_duplicates.near_duplicates(docs, shingle=3, similarity=0.85)
    named = members.join(found, "digest", "left")
    component = F.when(F.col("digest").isNull(), F.col("doc_id")).otherwise(F.col("component_id"))
    return named.select(
        "doc_id",
        F.col("size").alias("n_shingles"),
        component.alias("component_id"),
        F.col("doc_id").eqNullSafe(component).alias("kept"),
    )


def fingerprint_edits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprints of each document and of an edited version, and how alike they are."""
    return fingerprints.compare_with_edits(_table(spark, tables_dir, "documents"))


#: Verdicts on hosts and paths that are known beforehand.
URL_RULES = (
    ("allow", "org/"),
    ("block", "example.org/es/"),
    ("block", "example.org/en/1"),
    ("allow", "com/fr/"),
    ("block", "com/de/"),
)


def judge_urls(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether to allow or block each page's URL, by the rules above or by a classifier trained on them."""
    pages = _table(spark, tables_dir, "pages")
    return url_filter.judge_urls(pages, URL_RULES, keep=["page_id"])


def remove_repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of each document without strings of 200 bytes that occur twice in the corpus."""
    found = repeated_passages.remove_repeats(_table(spark, tables_dir, "documents"), keep=["doc_id"])
    return found.select("doc_id", *[f"repeats.{c}" for c in ("n_bytes", "n_removed", "n_spans", "kept_sha256")])


def pack_into_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents in 24 shards of near-equal bytes, with equal texts in one shard."""
    docs = _table(spark, tables_dir, "documents")
    checksum = F.crc32(F.coalesce("text", F.lit("")).cast("binary")).alias("text_crc32")
    packed = packing.assign_shards(docs.select("doc_id", "text", checksum), shards=24, keep=["doc_id", "text_crc32"])
    law, grown = F.lit("bytes").alias("law"), F.lit(None).cast("int").alias("grown_shard")
    return packed.select("doc_id", "size", "text_crc32", law, "shard", "slot", grown)
