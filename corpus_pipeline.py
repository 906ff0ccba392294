"""Pipeline that turns raw documents into training batches.

Every stage takes the Spark session, the output of the previous stage, and the dataset directory.
All but the last return only the columns of `documents`. See each stage's operator for how it
handles nulls, empty and long texts, duplicate rows and empty tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starloom.llm.corpus import read_documents, read_labels
from starloom.llm.line_dedup import drop_repeated_lines
from starloom.llm.mixing import resample_documents, compute_sampling_rates
from starloom.llm.packing import pack_documents
from starloom.llm.quality import drop_low_quality
from starloom.llm.simhash import drop_near_duplicates
from starloom.llm.tokens import Tokenizer
from starloom.runtime import scratch_table

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop low-quality documents using a classifier co-trained on the dataset's labels."""
    return drop_low_quality(docs.select(COLUMNS), read_labels(spark, sf_dir, "quality"))


def deduplicate_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines shared across documents and recompute `n_chars`. No documents are dropped."""
    deduplicated = drop_repeated_lines(docs.select("doc_id", "text", "lang", "source"))
    return deduplicated.selectExpr("*", "bigint(length(text)) AS n_chars")


def deduplicate_near_copies(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest ID in each group of near-duplicates."""
    return drop_near_duplicates(docs.select(COLUMNS))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample and shuffle documents, weighting each source by the square root of its size.

    Upsampled rows keep their original ID.
    """
    return resample_documents(
        docs.select(COLUMNS), compute_sampling_rates(docs)
    ).select("doc.*")


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the tokens of every row into batches. Each sequence includes its `input_ids`."""
    return pack_documents(docs, Tokenizer())


STAGES = [
    ("quality_classifier", filter_quality),
    ("line_dedup", deduplicate_lines),
    ("simhash_near_dedup", deduplicate_near_copies),
    ("source_mixing", mix_sources),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents`, materializing each result to shared storage."""
    docs = read_documents(spark, sf_dir)
    for _, stage in STAGES:
        docs = scratch_table(stage(spark, docs, sf_dir))
    return docs
