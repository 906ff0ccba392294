"""Jobs that each run one operator on a dataset's full `documents` table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starloom.llm import quality, toxicity
from starloom.llm.corpus import HOLDOUT_CONDITION, read_documents, read_labels
from starloom.llm.exact_dedup import find_exact_duplicate_groups
from starloom.llm.language import train_language_model
from starloom.llm.line_dedup import apply_keep_bitmaps, build_keep_bitmaps
from starloom.llm.mixing import resample_documents, compute_sampling_rates
from starloom.llm.packing import pack_documents
from starloom.llm.sharding import assign_shards
from starloom.llm.simhash import find_near_duplicate_groups
from starloom.llm.tokens import Tokenizer


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the lowest id in its near-duplicate group."""
    return find_near_duplicate_groups(read_documents(spark, data_dir)).selectExpr(
        "doc_key.doc_id",
        "format_string('%016x', fingerprint) AS fingerprint",
        "first.doc_id AS component_id",
        "doc_key = first AS kept",
    )


def packed_batches(
    spark: SparkSession, data_dir: str, vocabulary: str | None = None
) -> DataFrame:
    """Split documents into token sequences and batch them to minimise padding."""
    return pack_documents(read_documents(spark, data_dir), Tokenizer(vocabulary))


def repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate lines found in three or more documents; return line counts and text hashes."""
    docs = read_documents(spark, data_dir).select("doc_id", "text")
    return apply_keep_bitmaps(docs, build_keep_bitmaps(docs)).selectExpr(
        "doc.doc_id",
        "n_lines",
        "n_dropped",
        "sha2(nvl(kept_text, ''), 256) AS kept_sha256",
    )


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the one retained from its exact-duplicate group."""
    groups = find_exact_duplicate_groups(read_documents(spark, data_dir))
    return groups.withColumnRenamed("digest", "text_sha256")


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a quality classifier on the non-holdout labels and score every document."""
    labels = read_labels(spark, data_dir, "quality").filter(f"NOT {HOLDOUT_CONDITION}")
    scores = quality.score_quality(read_documents(spark, data_dir), labels)
    return scores.selectExpr("doc_key.doc_id", "*").selectExpr(
        "doc_id",
        f"{HOLDOUT_CONDITION} AS held_out",
        "score",
        f"score >= {quality.THRESHOLD}D AS kept",
        "content_score",
        "metadata_score",
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a toxicity classifier on the non-holdout labels and score every document."""
    docs = read_documents(spark, data_dir)
    labels = read_labels(spark, data_dir, "toxic").filter(f"NOT {HOLDOUT_CONDITION}")
    model = toxicity.train_toxicity_model(docs, labels)
    return docs.select("doc_id", model.score("text").alias("score")).selectExpr(
        "doc_id",
        f"{HOLDOUT_CONDITION} AS held_out",
        "score",
        f"int(score >= {toxicity.THRESHOLD}D) AS predicted",
    )


def document_shards(spark: SparkSession, data_dir: str, shards: int = 24) -> DataFrame:
    """Assign documents to shards of equal byte size, by language, source and length."""
    return assign_shards(read_documents(spark, data_dir), shards=shards).selectExpr(
        "doc_key.doc_id",
        "size",
        "crc32 AS text_crc32",
        "'bytes' AS law",
        "shard",
        "slot",
        "int(NULL) AS grown_shard",
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on the non-holdout documents and predict the language of every document."""
    docs = read_documents(spark, data_dir)
    model = train_language_model(docs.filter(f"NOT {HOLDOUT_CONDITION}"))
    return docs.select("doc_id", model.identify("text").alias("verdict")).selectExpr(
        "doc_id",
        f"{HOLDOUT_CONDITION} AS held_out",
        "verdict.lang AS lang_pred",
        "verdict.score",
        "verdict.ambiguous",
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample and shuffle documents, weighting each source by the square root of its size."""
    docs = read_documents(spark, data_dir)
    return resample_documents(docs, compute_sampling_rates(docs)).select(
        "doc.*", "rate", "copy", "shuffle_key"
    )
