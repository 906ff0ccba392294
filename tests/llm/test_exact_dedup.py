import hashlib

import pytest

from starloom.expected import expected_sql
from starloom.llm import exact_dedup, jobs
from starloom.llm.exact_dedup import find_exact_duplicate_groups
from starloom.runtime import scratch_table
from tests.compare import assert_matches_sql, assert_rows
from tests.llm.documents import (
    LONG_TEXT,
    documents,
    edge_case_documents,
    get_physical_plan,
)


@pytest.fixture
def written(monkeypatch):
    """Capture the DataFrames passed to `scratch_table`, before they are materialized."""
    captured_dfs = []

    def scratch_table_spy(df):
        captured_dfs.append(df)
        return scratch_table(df)

    monkeypatch.setattr(exact_dedup, "scratch_table", scratch_table_spy)
    return captured_dfs


def test_job_matches_reference_sql(spark, medium_data):
    result = jobs.exact_duplicates(spark, medium_data)
    assert_matches_sql(result, medium_data, expected_sql(jobs.exact_duplicates))


@pytest.mark.parametrize("copies_per_salt", [1, 1000])
def test_keeps_one_row_per_duplicate_group_with_edge_cases(spark, copies_per_salt):
    rows = [(1, "Ab É"), (2, "aB É"), (3, "ab é"), (4, "ab É "), (5, LONG_TEXT + "!")]
    groups = find_exact_duplicate_groups(
        edge_case_documents(spark, rows), copies_per_salt=copies_per_salt
    )
    assert (
        groups.filter("group_size = 3").first().digest == hashlib.sha256().hexdigest()
    )
    singleton_ids = (3, 4, 5, 9001, 9002, 9003, 9004, 9006, 9006, None)
    assert_rows(
        groups.drop("digest"),
        [
            (1, 2, 2, False),
            (2, 2, 2, True),
            (9005, 9005, 2, True),
            (9005, 9005, 2, False),
            (2**63 - 1, 2**63 - 1, 3, True),
            (-(2**63), 2**63 - 1, 3, False),
            (None, 2**63 - 1, 3, False),
            *((doc_id, doc_id, 1, True) for doc_id in singleton_ids),
        ],
    )


@pytest.mark.parametrize("digest", ["'the same for all'", "right(content, 2)"])
@pytest.mark.parametrize("copies_per_salt", [2, 1000])
def test_hash_collisions_do_not_merge_different_texts(spark, digest, copies_per_salt):
    docs = spark.range(0, 600, 1, 5).selectExpr(
        "id AS doc_id", "string(1000 + id % 200) AS text"
    )
    assert_rows(
        find_exact_duplicate_groups(docs, digest, copies_per_salt).drop("digest"),
        [(n, 400 + n % 200, 3, n >= 400) for n in range(600)],
    )


def test_hot_key_is_partially_aggregated_and_salted(spark, written):
    docs = spark.range(0, 2400, 1, 8).selectExpr(
        "id doc_id", "IF(id % 3 = 0, 'Hot', hex(id)) text"
    )
    assert_rows(
        find_exact_duplicate_groups(docs, copies_per_salt=200).drop("digest"),
        [(n, n, 1, True) if n % 3 else (n, 2397, 800, n == 2397) for n in range(2400)],
    )
    _, aggregated = written
    plan = get_physical_plan(aggregated)
    assert plan.count("Exchange") - plan.count("BroadcastExchange") == 1
    assert "partial_collect_list" in plan
    salted = aggregated.filter("content = 'hot'").select("salt", "copies")
    assert_rows(salted, [(salt, 200) for salt in range(4)])


def test_salt_count_depends_on_group_size_not_partition_count(
    spark, written, configure
):
    configure({"spark.sql.shuffle.partitions": "1"})
    docs = spark.range(0, 36_000, 1, 12).selectExpr(
        "id doc_id", "IF(id % 3 = 0, '', hex(id)) text"
    )
    assert (
        find_exact_duplicate_groups(docs).filter("group_size = 12000").count() == 12_000
    )
    assert (
        written[-1].selectExpr("max(size(members))").first()[0]
        == exact_dedup.COPIES_PER_SALT
    )


def test_salted_digests_are_capped_at_broadcast_limit(spark, written, monkeypatch):
    monkeypatch.setattr(exact_dedup, "MAX_SALTED_DIGESTS", 4)
    docs = spark.range(0, 600, 1, 4).selectExpr(
        "id doc_id", "hex(id % 2 * (id % 100)) text"
    )
    assert (
        find_exact_duplicate_groups(docs, copies_per_salt=1).filter("kept").count()
        == 51
    )
    assert_rows(written[0].select("salts"), [(2,)])


def test_empty_input_returns_no_groups(spark):
    assert find_exact_duplicate_groups(documents(spark, [])).collect() == []
