from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from starloom.llm import texts
from starloom.llm.linear import fit_logistic, fit_svm, sigmoid
from starloom.llm.sampling import sample_labelled_rows
from tests.compare import collect_rows
from tests.llm.documents import generate_text


def test_logistic_regression_recovers_true_weights():
    features = np.random.default_rng(0).normal(size=(500, 3))
    model = fit_logistic(features, sigmoid(features @ [2, -1, 0] + 0.5), penalty=1e-6)
    assert [*model.weights, model.bias] == pytest.approx([2, -1, 0, 0.5], abs=0.03)


def test_svm_maximizes_margin():
    features = np.array([[-9.0], [1.0], [3.0], [4.0]])
    model = fit_svm(features, np.array([False, False, True, True]), penalty=1e-3)
    assert model.margins(features) == pytest.approx([-11, -1, 1, 2], abs=0.05)


def test_ngram_counts_are_independent_of_chunk_boundaries(monkeypatch):
    rows = pa.array([generate_text(1), "", "é", generate_text(2, 500)])
    expected = texts.ngram_profiles(rows, (1, 2, 4), 8)
    monkeypatch.setattr(texts, "STRETCH", 7)
    assert (texts.ngram_profiles(rows, (1, 2, 4), 8) == expected).all()
    assert (texts.ngram_profiles(rows[3:], (1, 2, 4), 8) == expected[3]).all()


def test_sample_is_capped_per_label_and_independent_of_partitioning(spark):
    docs = spark.range(5000).selectExpr("id AS doc_id", "string(id) AS text")
    labels_df = spark.range(9000).selectExpr(
        "id AS doc_id", "int(id % 500 = 0) AS label"
    )
    sample = collect_rows(sample_labelled_rows(docs, labels_df, 20))
    assert Counter(row[2:] for row in sample.elements()) == {
        (0, 4990 / 20): 20,
        (1, 1.0): 10,
    }
    assert (
        collect_rows(
            sample_labelled_rows(docs.union(docs).repartition(5), labels_df, 20)
        )
        == sample
    )
