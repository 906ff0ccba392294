from itertools import combinations

import numpy as np
import pytest

from starloom.llm import jobs
from starloom.llm.corpus import read_documents
from starloom.llm.language import build_codewords, decode, train_language_model
from tests.llm.documents import (
    EDGE_CASE_ROWS,
    documents,
    edge_case_documents,
    generate_text,
)

# Synthetic test languages, each defined by its syllables.
SYLLABLES = {
    "en": "ba de ki lo mu na pe ri so tu",
    "aa": "ab ed ik ol um an ep ir os ut",
    "bb": "sch ung ei ver ge lich ä zu",
    "cc": "да не по ст ов ра ли",
    "dd": "的 一 是 在 不 了 有",
    "ee": "eau ou ré que ai oi é",
    "ff": "ba de ki wy zz qo xe",
}


def predict_languages(model, docs):
    return [row[0] for row in docs.select(model.identify("text")).collect()]


@pytest.mark.parametrize("languages", [2, 3, 4, 5, 6, 17, 100])
def test_codeword_hamming_distance_exceeds_half_the_length(languages):
    codewords = build_codewords(languages)
    assert (
        min(np.sum(a != b) for a, b in combinations(codewords, 2))
        > codewords.shape[1] / 2
    )
    assert (codewords.min(axis=0) < codewords.max(axis=0)).all()


def test_decode_corrects_single_bit_errors_and_downweights_unreliable_bits():
    codewords = build_codewords(4)
    single_bit_errors = 3.0 * codewords[2] * (1 - 2 * np.eye(7))
    assert (
        decode(single_bit_errors, codewords, np.ones(codewords.shape)).argmax(axis=1)
        == 2
    ).all()

    equidistant = 3.0 * codewords[0]
    flipped_bits = np.flatnonzero(codewords[0] != codewords[1])[:2]
    equidistant[flipped_bits] *= -1
    reliability = np.ones(codewords.shape)
    assert decode(equidistant[None], codewords, reliability)[0, 0] <= 0.5
    reliability[0, flipped_bits] = 0.1
    assert decode(equidistant[None], codewords, reliability)[0, 0] > 0.9


def test_learns_seven_languages_with_edge_cases_and_flags_mixed_text_as_ambiguous(
    spark,
):
    def make_samples(seeds, num_words):
        pairs = [(seed, lang) for seed in seeds for lang in SYLLABLES]
        return [
            (n, generate_text(s, num_words, SYLLABLES[lang]), lang)
            for n, (s, lang) in enumerate(pairs)
        ]

    model = train_language_model(
        edge_case_documents(spark, make_samples(range(40), 50)), max_documents=200
    )
    held_out = make_samples(range(100, 110), 12)
    predictions = predict_languages(model, documents(spark, held_out))
    assert [pred.lang for pred in predictions] == [lang for _, _, lang in held_out]
    assert sum(pred.ambiguous for pred in predictions) <= 2

    mixed = [
        generate_text(1, n, SYLLABLES["bb"])
        + generate_text(1, 200 - n, SYLLABLES["ee"])
        for n in range(200)
    ]
    flags = [
        pred.ambiguous
        for pred in predict_languages(model, documents(spark, enumerate(mixed)))
    ]
    assert any(flags[50:150]) and not any(flags[:10] + flags[-10:])

    for row, pred in zip(
        EDGE_CASE_ROWS,
        predict_languages(model, edge_case_documents(spark)),
        strict=True,
    ):
        if any(map(str.isalpha, row[1] or "")):
            assert pred.lang in model.languages and 0 < pred.score <= 1
        else:
            assert pred == ("und", 0.0, True)


def test_handles_single_language_and_empty_training_sets(spark):
    docs = documents(
        spark, [(1, "some words", "xx"), (2, "1234", "yy"), (3, "more", None)]
    )
    assert [p.lang for p in predict_languages(train_language_model(docs), docs)] == [
        "xx",
        "und",
        "xx",
    ]
    empty_model = train_language_model(documents(spark, []))
    assert [pred.lang for pred in predict_languages(empty_model, docs)] == ["und"] * 3


def test_job_accuracy_on_held_out_documents(spark, medium_data):
    predictions = jobs.document_languages(spark, medium_data).filter("held_out")
    rows = predictions.join(read_documents(spark, medium_data), "doc_id").collect()
    assert (
        len(rows) > 200 and np.mean([row.lang_pred == row.lang for row in rows]) > 0.98
    )
