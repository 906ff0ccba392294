"""Small test corpora. All text is synthetic."""

from __future__ import annotations

import random
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from starloom.llm.corpus import DOCUMENTS_SCHEMA
from starloom.runtime import create_small_df

# Column names that the operators use internally.
CONFLICTING_COLUMNS = """
    blank bucket component content copies copy digest doc doc_key draw fingerprint first hashes keep
    keys label origin place rate row_no salt score seen shard size slot start tokens weight x0
""".split()


def generate_text(
    seed: int, num_words: int = 60, syllables: str = "ba de ki lo mu na pe ri so tu"
) -> str:
    """Generate sentences of random words built from the given syllables."""
    rng = random.Random(seed)
    parts = syllables.split()
    words = ["".join(rng.choices(parts, k=rng.randint(1, 4))) for _ in range(num_words)]
    return " ".join(
        " ".join(words[i : i + 8]).capitalize() + "." for i in range(0, num_words, 8)
    )


LONG_TEXT = "\n".join(generate_text(line, 40) for line in range(10_000))

EDGE_CASE_ROWS = [
    (-(2**63), None, None, None, None),
    (2**63 - 1, "", "en", "web", 0),
    (9001, " \t\n\x0b\x0c\r", "en", None, 6),
    (9002, "12 + 34 = 46 ?!", None, "web", 15),
    (9003, "Ünï çödé \x00    漢字 😀 <|endoftext|>", "zh", "", 34),
    (9004, LONG_TEXT, "en", "books", len(LONG_TEXT)),
    (9005, generate_text(9005), "en", "web", 400),
    (9005, generate_text(9005), "en", "web", 400),
    (9006, generate_text(1), "en", "web", 400),
    (9006, generate_text(2), "en", "web", 400),
    (None, generate_text(3), "en", "web", 400),
    (None, None, None, None, None),
]


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Build a DataFrame from (id, text) rows with optional language, source and length."""
    padded_rows = [
        (*row, *("en", "web", len(row[1] or ""))[len(row) - 2 :]) for row in rows
    ]
    return create_small_df(spark, padded_rows, DOCUMENTS_SCHEMA)


def with_conflicting_columns(docs: DataFrame) -> DataFrame:
    return docs.withColumns(dict.fromkeys(CONFLICTING_COLUMNS, expr("map('extra', 1)")))


def edge_case_documents(
    spark: SparkSession, extra_rows: Iterable[tuple] = ()
) -> DataFrame:
    """Build documents with nulls, blank and long texts, duplicate rows and ids, and column clashes."""
    return with_conflicting_columns(documents(spark, [*EDGE_CASE_ROWS, *extra_rows]))


def labels(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    return create_small_df(spark, rows, "doc_id bigint, label int")


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
