"""Data skew tests in which duplicate rows of one document make up most of the table."""

import re

import pytest
from pyspark.sql.functions import spark_partition_id

from starloom.llm.corpus import join_by_document, key_by_document
from starloom.llm.line_dedup import drop_repeated_lines
from starloom.llm.quality import drop_low_quality
from starloom.llm.simhash import drop_near_duplicates
from starloom.runtime import scratch_table
from tests.compare import assert_rows
from tests.llm.documents import (
    documents,
    labels,
    get_physical_plan,
    generate_text,
    with_conflicting_columns,
)

NUM_FILES = 12
DUPLICATE_ROWS = [(None, generate_text(0))] * 600
UNIQUE_ROWS = [(n, generate_text(n)) for n in range(1, 301)]


@pytest.fixture(autouse=True)
def plans_of_a_large_table(configure):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.files.minPartitionNum": str(NUM_FILES),
        }
    )


def write_documents(spark, rows):
    return with_conflicting_columns(
        scratch_table(documents(spark, rows).repartition(NUM_FILES))
    )


def max_partition_rows(df):
    return max(
        partition["count"]
        for partition in df.groupBy(spark_partition_id()).count().collect()
    )


def test_line_dedup_spreads_duplicates_across_partitions(spark):
    deduped_df = drop_repeated_lines(
        write_documents(spark, DUPLICATE_ROWS + UNIQUE_ROWS)
    )
    assert_rows(deduped_df.select("doc_id", "text"), DUPLICATE_ROWS + UNIQUE_ROWS)
    assert max_partition_rows(deduped_df.filter("text <> ''")) < len(DUPLICATE_ROWS)


def test_quality_filter_avoids_skew_from_retained_and_dropped_duplicates(spark):
    blank_rows = [(7000, None)] * 600
    filtered_df = drop_low_quality(
        write_documents(spark, DUPLICATE_ROWS + blank_rows + UNIQUE_ROWS),
        labels(spark, []),
    )
    assert_rows(filtered_df.select("doc_id", "text"), DUPLICATE_ROWS + UNIQUE_ROWS)
    assert max_partition_rows(filtered_df) < len(DUPLICATE_ROWS)


def test_near_dedup_partially_deduplicates_before_shuffle(spark):
    deduped_df = drop_near_duplicates(
        write_documents(spark, DUPLICATE_ROWS + UNIQUE_ROWS)
    )
    assert re.search(
        r"Exchange hashpartitioning\(doc_key.*\n.*GroupLimit.*Partial",
        get_physical_plan(deduped_df),
    )
    assert_rows(deduped_df.select("doc_id", "text"), DUPLICATE_ROWS[:1] + UNIQUE_ROWS)


@pytest.mark.parametrize(
    "rows", [UNIQUE_ROWS, [(None, text) for _, text in UNIQUE_ROWS]]
)
def test_distinct_texts_are_not_salted_even_with_shared_id(spark, rows):
    docs = write_documents(spark, rows)
    joined = join_by_document(
        docs, key_by_document(docs).selectExpr("doc_key", "length(doc.text) AS size")
    )
    assert "Generate" not in get_physical_plan(joined)
    assert_rows(
        joined.select("doc.text", "size"), [(text, len(text)) for _, text in rows]
    )
