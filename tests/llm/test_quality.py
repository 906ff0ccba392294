import numpy as np

from starloom.llm import jobs
from starloom.llm.corpus import read_labels
from starloom.llm.quality import CoTrainingConfig, drop_low_quality, score_quality
from tests.compare import assert_rows
from tests.llm.documents import (
    EDGE_CASE_ROWS,
    documents,
    labels,
    edge_case_documents,
    generate_text,
)

# Syllables used to generate two kinds of synthetic spam.
KNOWN_SPAM = "zx qq xw vk wz kv qz vv"
NEW_SPAM = "yj hh gy jy fh cg hj yf"


def test_quality_job_is_accurate_on_held_out_documents(spark, medium_data):
    scored = jobs.quality_scores(spark, medium_data).filter("held_out")
    rows = scored.join(read_labels(spark, medium_data, "quality"), "doc_id").collect()
    for label in (0, 1):
        assert np.mean([row.kept == label for row in rows if row.label == label]) > 0.93
    assert np.mean([(row.score - row.label) ** 2 for row in rows]) < 0.03


def test_content_model_learns_unlabelled_spam_by_co_training_with_metadata(spark):
    rows = [(n, generate_text(n), "en", "library") for n in range(100)]
    rows += [
        (n, generate_text(n, 60, KNOWN_SPAM), "en", "farm") for n in range(100, 120)
    ]
    rows += [
        (n, generate_text(n, 60, f"{NEW_SPAM} ba de"), "en", "farm")
        for n in range(200, 300)
    ]
    labels_df = labels(spark, [(n, int(n < 100)) for n in range(80, 120)])

    def compute_content_scores(num_rounds):
        config = CoTrainingConfig(exchanges=num_rounds, confidence=0.6)
        scores = score_quality(documents(spark, rows), labels_df, config).collect()
        return np.array([row.content_score for row in sorted(scores)])

    baseline = compute_content_scores(0)
    co_trained = compute_content_scores(2)
    assert co_trained[120:].mean() < 0.2 < 0.4 < baseline[120:].mean()
    assert co_trained[:100].min() > 0.5


def test_edge_case_rows_are_scored_and_blank_texts_score_zero(spark):
    rows = [
        (n, generate_text(n) if n % 2 else generate_text(n, 60, KNOWN_SPAM).upper())
        for n in range(10, 50)
    ]
    edge_case_labels = [
        (None, 1),
        (9001, 1),
        (9002, None),
        (9003, 7),
        (9005, 1),
        (9006, 0),
        (9006, 1),
    ]
    labels_df = labels(spark, [(n, n % 2) for n, _ in rows] + edge_case_labels)
    scores = score_quality(
        edge_case_documents(spark, rows), labels_df, CoTrainingConfig(exchanges=1)
    ).collect()
    assert len(scores) == len(rows) + len(EDGE_CASE_ROWS)
    assert all(0 <= value <= 1 for row in scores for value in row[1:])
    assert {s.doc_key.doc_id for s in scores if s.score == 0} == {
        -(2**63),
        2**63 - 1,
        9001,
        None,
    }
    assert [s.score > 0.5 for s in scores if s.doc_key.doc_id in (9005, 9006)] == [
        True
    ] * 4


def test_drops_only_blank_documents_when_a_label_class_is_missing(spark):
    docs = edge_case_documents(spark)
    filtered_df = drop_low_quality(docs, labels(spark, [(9005, 0)]))
    assert filtered_df.columns == docs.columns
    assert_rows(
        filtered_df.select("doc_id"),
        [row[:1] for row in EDGE_CASE_ROWS if (row[1] or "").strip()],
    )


def test_empty_input_returns_no_scores(spark):
    assert (
        score_quality(documents(spark, []), labels(spark, [(1, 0), (2, 1)])).collect()
        == []
    )
