import random
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from starloom.llm import jobs
from starloom.llm.corpus import read_labels
from starloom.llm.subsequences import DECAY, MAX_SKIPS, Landmarks, split_sentences
from starloom.llm.toxicity import THRESHOLD, train_toxicity_model
from tests.llm.documents import (
    EDGE_CASE_ROWS,
    documents,
    labels,
    edge_case_documents,
    generate_text,
)

# These insults and their obfuscated variants below are synthetic test data.
INSULTS = ["nitwit", "blockhead", "dimwitted", "scoundrel"]
LOOKALIKES = ["block", "round"]


def text_with_words(seed, extra_words):
    rng = random.Random(seed)
    words = generate_text(seed, 40).split()
    for word in extra_words:
        words.insert(rng.randrange(len(words)), word)
    return " ".join(words)


def predict_scores(model, docs):
    return [row[0] for row in docs.select(model.score("text")).collect()]


@pytest.fixture(scope="module")
def model(spark):
    extra_words = [
        LOOKALIKES if n % 3 else [INSULTS[n % 4]] * (1 + n % 2) for n in range(300)
    ]
    rows = [(n, text_with_words(n, words)) for n, words in enumerate(extra_words)]
    edge_case_labels = [
        (None, 1),
        (9001, 1),
        (9002, None),
        (9003, 0),
        (9005, 0),
        (9006, 0),
        (9006, 1),
    ]
    labels_df = labels(
        spark, [(n, int(n % 3 == 0)) for n in range(300)] + edge_case_labels
    )
    return train_toxicity_model(edge_case_documents(spark, rows), labels_df)


def test_kernel_counts_shared_subsequences_with_gap_decay():
    def featurize(word):
        padded, weights, sum_squares = f" {word} ", Counter(), 0
        for length, max_skips in MAX_SKIPS.items():
            for indices in combinations(range(len(padded)), length):
                if (skips := indices[-1] - indices[0] + 1 - length) <= max_skips:
                    weights["".join(padded[i] for i in indices)] += DECAY**skips
                    sum_squares += DECAY ** (2 * skips)
        return Counter(
            {
                subsequence: weight / sum_squares**0.5
                for subsequence, weight in weights.items()
            }
        )

    words = ["nitwit", "nitxwit", "twit", "banana", "éléphant", "of", "a"]
    expected = np.array(
        [
            [sum(w * featurize(b)[s] for s, w in featurize(a).items()) for b in words]
            for a in words
        ]
    )
    landmarks = Landmarks(pa.array(words))
    coefficients = np.linspace(-1, 2, len(words))
    assert landmarks.kernel(pa.array(words)) == pytest.approx(expected, abs=1e-5)
    expansion = landmarks.expansion(pa.array(words), coefficients)
    assert expansion == pytest.approx(expected @ coefficients, abs=1e-5)


def test_sentences_are_normalized_and_chunked_without_losing_words():
    words = [first + second for first in "abcde" for second in "xyz"]
    texts = pa.array(
        ["A B.A.D day! So so w o r s e?\nI a", "", "42 ...", " ".join(words)]
    )
    sentences, text_indices = split_sentences(texts)
    assert text_indices.tolist() == [0, 0, 0, 3, 3]
    assert sentences[:3].to_pylist() == [
        ["a", "bad", "day"],
        ["so", "worse"],
        ["i", "a"],
    ]
    assert sentences[3:].to_pylist() == [words[:12], words[12:]]


def test_detects_obfuscated_insults_without_false_positives(spark, model):
    obfuscated = [
        "n i t w i t",
        "b.l.o.c.k.h.e.a.d",
        "DIM-witted",
        "scouundrel",
        "blockxhead",
    ]
    toxic = [
        text_with_words(1000 + n, [word, word]) for n, word in enumerate(obfuscated)
    ]
    clean = [text_with_words(2000 + n, LOOKALIKES) for n in range(50)]
    scores = predict_scores(model, documents(spark, enumerate(toxic + clean)))
    assert [score >= THRESHOLD for score in scores] == [True] * 5 + [False] * 50


def test_edge_case_rows_are_scored_and_long_text_is_not_truncated(spark, model):
    long_text = max((row[1] or "" for row in EDGE_CASE_ROWS), key=len)
    toxic_suffix = " ".join(text_with_words(n, INSULTS) for n in range(200))
    *edge_case_scores, toxic_score = predict_scores(
        model, edge_case_documents(spark, [(1, f"{long_text} {toxic_suffix}")])
    )
    assert [score > 0 for score in edge_case_scores] == [
        any(map(str.isalpha, r[1] or "")) for r in EDGE_CASE_ROWS
    ]
    assert max(edge_case_scores) < THRESHOLD < toxic_score


@pytest.mark.parametrize("rows", [[], [(1, "only clean words")]])
def test_scores_are_zero_without_toxic_training_examples(spark, rows):
    untrained_model = train_toxicity_model(
        documents(spark, rows), labels(spark, [(1, 0), (2, 1)])
    )
    assert predict_scores(
        untrained_model, documents(spark, [(1, "nitwit"), (2, None)])
    ) == [0, 0]


def test_toxicity_job_is_accurate_on_held_out_documents(spark, medium_data):
    scored = jobs.toxicity_scores(spark, medium_data).filter("held_out")
    rows = scored.join(read_labels(spark, medium_data, "toxic"), "doc_id").collect()
    assert np.mean([row.predicted for row in rows if row.label == 1]) > 0.7
    assert np.mean([row.predicted for row in rows if row.label == 0]) < 0.05
