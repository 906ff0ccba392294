from collections import Counter

import pytest
from pyspark.sql.functions import array, col

from starloom.llm.signatures import (
    SAMPLE_BYTES,
    NUM_SAMPLES,
    estimate_similarity,
    signature,
    signatures,
)
from starloom.runtime import create_small_df
from tests.llm.documents import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    documents,
    edge_case_documents,
    generate_text,
)


def generalised_jaccard(a, b):
    left = Counter(a.lower().split())
    right = Counter(b.lower().split())
    return (left & right).total() / (left | right).total()


def test_collision_rate_approximates_generalised_jaccard_similarity(spark):
    pairs = [
        ("a", "b"),
        ("One two", "two  ONE"),
        ("a", "a a a a"),
        ("a " * 9 + "b", "a " + "b " * 9),
        ("a " * 700 + "b c", "a " * 1000 + "c d"),
        (generate_text(1, 300), generate_text(2, 300)),
        (generate_text(1, 300), generate_text(1, 200) + generate_text(3, 100)),
    ]
    signatures_df = create_small_df(spark, pairs, "a string, b string").select(
        signatures(array("a", "b"), samples=4000).alias("both")
    )
    rates = signatures_df.select(
        estimate_similarity(col("both")[0], col("both")[1])
    ).collect()
    expected = [generalised_jaccard(*pair) for pair in pairs]
    assert [rate for (rate,) in rates] == pytest.approx(expected, abs=0.025)
    assert rates[:2] == [(0.0,), (1.0,)]


def test_signature_is_independent_of_arrow_batching(spark, configure):
    def collect_signatures():
        return [
            row[0]
            for row in edge_case_documents(spark).select(signature("text")).collect()
        ]

    batched = collect_signatures()
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "1"})
    assert collect_signatures() == batched
    zero_signature = bytes(NUM_SAMPLES * SAMPLE_BYTES)
    assert [value == zero_signature for value in batched] == [
        not (r[1] or "").split() for r in EDGE_CASE_ROWS
    ]


def test_signature_does_not_truncate_long_text(spark):
    pair = create_small_df(
        spark, [(LONG_TEXT, LONG_TEXT + " end" * 400_000)], "a string, b string"
    )
    signatures_df = pair.select(signature("a").alias("a"), signature("b").alias("b"))
    assert signatures_df.select(
        estimate_similarity(signatures_df.a, signatures_df.b)
    ).first()[0] == pytest.approx(0.5, abs=0.2)


def test_empty_input_returns_no_signatures(spark):
    assert documents(spark, []).select(signature("text")).collect() == []
