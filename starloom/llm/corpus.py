"""Corpus table readers and the document key shared by all operators.

A document is a distinct (`doc_id`, `text`) pair, which `doc_key` identifies without storing the
text. Rows that match on both are the same document, while different texts stay distinct even with a
null or reused ID. Null text is treated as empty. Operators work on a projection of their input, so
extra input columns never collide with the operators' own column names.
"""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import DataFrame, SparkSession

from starloom.operators.skew import build_hot_group_predicate, skew_join

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)

TEXT_EXPR = "nvl(text, '')"
DOC_KEY = (
    f"named_struct('doc_id', doc_id, 'text_hash', xxhash64({TEXT_EXPR})) AS doc_key"
)
# The jobs hold out a quarter of the documents from training for model evaluation.
HOLDOUT_CONDITION = "(crc32(string(doc_id)) % 4 <=> 2)"


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.schema(DOCUMENTS_SCHEMA).parquet(f"{data_dir}/documents.parquet")


def read_labels(spark: SparkSession, data_dir: str, label_col: str) -> DataFrame:
    """Read `doc_id` and `label_col`, aliased to `label`, from the dataset's labels."""
    labels = spark.read.parquet(f"{data_dir}/labels.parquet")
    return labels.select("doc_id", labels[label_col].alias("label"))


def key_by_document(docs: DataFrame) -> DataFrame:
    """Return each row's `doc_key`, with its original columns nested in a `doc` struct."""
    return docs.selectExpr(DOC_KEY, "struct(*) AS doc")


def join_by_document(
    docs: DataFrame, results: DataFrame, how: str = "inner"
) -> DataFrame:
    """Join `key_by_document(docs)` to one result per `doc_key`, handling skew from duplicates.

    A hot `doc_key` implies a hot `doc_id`, so the texts are scanned for skew only if an ID is hot.
    """
    if build_hot_group_predicate(docs, ["doc_id"]):
        return skew_join(
            key_by_document(docs), results, "doc_key", how, spread_by="doc_key"
        )
    return key_by_document(docs).join(results, "doc_key", how)


def ascii_lower(text: str) -> str:
    """Build an expression that lowercases ASCII letters only."""
    return f"translate({text}, '{ascii_uppercase}', '{ascii_lowercase}')"


def deterministic_uniform(*seeds: str | int) -> str:
    """Build an expression for a deterministic pseudorandom number in [0, 1)."""
    return (
        f"(shiftrightunsigned(xxhash64({', '.join(map(str, seeds))}), 11) / {2**53}D)"
    )
