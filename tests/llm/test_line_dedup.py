import re

import pytest

from starloom.expected import expected_sql
from starloom.llm import jobs
from starloom.llm.line_dedup import drop_repeated_lines, build_keep_bitmaps
from tests.compare import assert_matches_sql, assert_rows, collect_rows
from tests.llm.documents import (
    EDGE_CASE_ROWS,
    documents,
    edge_case_documents,
    get_physical_plan,
)

FOOTER = "All rights reserved by nobody"


def test_job_matches_reference_sql(spark, medium_data):
    result = jobs.repeated_lines(spark, medium_data)
    assert_matches_sql(result, medium_data, expected_sql(jobs.repeated_lines))


def test_repeated_line_is_kept_only_in_highest_doc_id(spark):
    short_line = "😀" * 19
    multibyte_line = "é" * 20
    two_doc_line = "This line is in two documents"
    docs = documents(
        spark,
        [
            (
                1,
                f"{FOOTER}\n{two_doc_line}\n{two_doc_line}\n{short_line}\n{multibyte_line}\n",
            ),
            (
                2,
                f"\x0b {FOOTER.upper()}\x0c\t\r\n{short_line}\n{multibyte_line.upper()}\n {FOOTER}",
            ),
            (3, f"{multibyte_line}\n{FOOTER}"),
            (4, f"{FOOTER}\n{two_doc_line}\n{short_line}\n{multibyte_line}\n{FOOTER}"),
            (None, f"own\n{FOOTER}"),
        ],
    )
    assert_rows(
        drop_repeated_lines(docs).select("doc_id", "text"),
        [
            (1, f"{two_doc_line}\n{two_doc_line}\n{short_line}\n"),
            (2, f"{short_line}\n{multibyte_line.upper()}\n {FOOTER}"),
            (3, ""),
            (4, f"{FOOTER}\n{two_doc_line}\n{short_line}\n{multibyte_line}\n{FOOTER}"),
            (None, "own"),
        ],
    )


@pytest.mark.parametrize("broadcast_threshold", ["10m", "-1"])
def test_bitmaps_are_run_length_encoded_with_and_without_hot_lines(
    spark, configure, broadcast_threshold
):
    configure({"spark.sql.autoBroadcastJoinThreshold": broadcast_threshold})
    rows = [
        (n, f"a\nb\n{FOOTER}\n{FOOTER}\nc\nShared by the trio {n // 3}")
        for n in range(90)
    ]
    bitmaps = build_keep_bitmaps(documents(spark, rows))
    actual = {
        b.doc_key.doc_id: (b.n_lines, b.n_dropped, b.keep) for b in bitmaps.collect()
    }
    assert actual.pop(89) == (6, 0, [(0, 5)])
    assert actual == {
        n: (6, 2, [(0, 1), (4, 5)]) if n % 3 == 2 else (6, 3, [(0, 1), (4, 4)])
        for n in range(89)
    }


def test_plan_range_partitions_hashes_once_without_python_udfs(spark):
    plan = get_physical_plan(build_keep_bitmaps(documents(spark, [(1, FOOTER)])))
    assert re.findall(r"Exchange (\w+)", plan) == [
        "hashpartitioning",
        "rangepartitioning",
    ]
    assert not re.search(r"Python|Arrow|\btext#", plan)


def test_edge_case_rows_are_unchanged_and_duplicate_rows_count_once(spark):
    extra_rows = [(1, FOOTER), (1, FOOTER), (2, FOOTER)]
    docs = edge_case_documents(spark, extra_rows)
    deduped = drop_repeated_lines(docs)
    assert deduped.columns == docs.columns
    assert_rows(
        deduped.select("doc_id", "text"),
        [row[:2] for row in EDGE_CASE_ROWS + extra_rows],
    )


def test_drops_alternating_repeated_lines_from_large_document(spark):
    unique_lines = [str(number) for number in range(60_000)]
    docs = documents(
        spark, [(1, f"\n{FOOTER}\n".join(unique_lines)), (2, FOOTER), (3, FOOTER)]
    )
    assert collect_rows(drop_repeated_lines(docs).select("text")).keys() == {
        ("\n".join(unique_lines),),
        ("",),
        (FOOTER,),
    }


def test_empty_input_returns_no_bitmaps(spark):
    assert build_keep_bitmaps(documents(spark, [])).collect() == []
