from collections import Counter
from math import exp, factorial

import numpy as np
import pytest

from starloom.llm.mixing import resample_documents, compute_sampling_rates
from starloom.runtime import create_small_df
from tests.llm.documents import documents, edge_case_documents


@pytest.fixture(scope="module")
def skewed(spark):
    source = "CASE WHEN id < 16000 THEN 'web' WHEN id < 20000 THEN 'books' END"
    return spark.range(21_000).selectExpr(
        "id AS doc_id", "string(id) AS text", f"{source} source"
    )


def test_resampling_matches_target_shares_with_poisson_counts_in_random_order(
    spark, skewed
):
    rates = compute_sampling_rates(skewed, {"web": 2, "books": 2, None: 1, "absent": 5})
    sampled = (
        resample_documents(skewed, rates)
        .select("doc.doc_id", "doc.source", "copy")
        .collect()
    )
    source_counts = Counter(row.source for row in sampled)
    assert source_counts == pytest.approx(
        {"web": 8400, "books": 8400, None: 4200}, rel=0.05
    )

    copies = Counter(row.doc_id for row in sampled)
    assert {(r.doc_id, r.copy) for r in sampled} == {
        (d, c) for d in copies for c in range(copies[d])
    }
    histogram = Counter(copies[doc_id] for doc_id in range(16_000, 20_000))
    poisson = [2.1**count * exp(-2.1) / factorial(count) for count in range(8)]
    assert [histogram[count] / 4000 for count in range(8)] == pytest.approx(
        poisson, abs=0.02
    )
    assert (
        abs(np.corrcoef(range(len(sampled)), [row.doc_id for row in sampled])[0, 1])
        < 0.03
    )


def test_default_weights_are_proportional_to_sqrt_of_source_size(skewed):
    rates = (
        compute_sampling_rates(skewed, epochs=2)
        .select("source", "target_weight", "rate")
        .collect()
    )
    assert {row[0]: row[1] for row in rates} == pytest.approx(
        {"web": 4 / 7, "books": 2 / 7, None: 1 / 7}
    )
    assert {row[0]: row[2] for row in rates} == pytest.approx(
        {"web": 1.5, "books": 3, None: 6}
    )


def test_resampling_depends_on_seed_not_partitioning(skewed, configure):
    rates = compute_sampling_rates(skewed, epochs=0.1)

    def collect_sample(docs, seed):
        return (
            resample_documents(docs, rates, seed).select("doc.doc_id", "copy").collect()
        )

    baseline = collect_sample(skewed, 0)
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.shuffle.partitions": "7",
        }
    )
    assert (
        baseline
        == collect_sample(skewed.repartition(3), 0)
        != collect_sample(skewed, 1)
    )


def test_supports_high_sampling_rate_and_excludes_unweighted_sources(spark):
    docs = documents(spark, [(1, "rare", "en", "gold"), (2, "other", "en", "web")])
    sampled = resample_documents(
        docs, compute_sampling_rates(docs, {"gold": 1}, epochs=25_000)
    ).collect()
    assert {row.doc.doc_id for row in sampled} == {1}
    assert sorted(row.copy for row in sampled) == list(range(len(sampled)))
    assert len(sampled) == pytest.approx(50_000, rel=0.02)


def test_resampling_preserves_all_columns_of_edge_case_rows(spark, configure):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    docs = edge_case_documents(spark)
    rates = [(source, 8.0) for source in (None, "", "web", "books")]
    sampled = resample_documents(
        docs, create_small_df(spark, rates, "source string, rate double")
    ).select("doc.*")
    assert sampled.dtypes == docs.dtypes
    exprs = ("doc_id", "md5(text)", "source", "copy.extra", "rate.extra")
    assert set(sampled.selectExpr(*exprs).collect()) == set(
        docs.selectExpr(*exprs).collect()
    )


def test_empty_input_returns_empty_sample(spark):
    docs = documents(spark, [])
    assert resample_documents(docs, compute_sampling_rates(docs)).collect() == []


@pytest.mark.parametrize("weights", [{"web": -1}, {"web": float("nan")}, {"absent": 1}])
def test_rejects_invalid_weights(spark, weights):
    with pytest.raises(ValueError, match="[Ww]eight"):
        compute_sampling_rates(documents(spark, [(1, "text")]), weights)
