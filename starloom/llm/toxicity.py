"""Toxicity scoring with a sentence-level string-kernel support vector machine (SVM).

The subsequence kernel is robust to gaps and inserted characters. The Nystroem approximation maps it
to one feature per landmark, so the SVM trains as a linear model and scores a corpus in one pass
without a shuffle. A text's score is calibrated from the margins of all its sentences.
"""

from __future__ import annotations

import random
from dataclasses import dataclass
from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, desc, expr, lit

from starloom.llm.corpus import deterministic_uniform
from starloom.llm.linear import LinearModel, calibrate, fit_svm, sigmoid
from starloom.llm.sampling import sample_labelled_rows, sample_per_class
from starloom.llm.subsequences import Landmarks, split_sentences
from starloom.llm.texts import text_udf
from starloom.runtime import temporary_table

THRESHOLD = 0.3

L2_PENALTY = 0.3
# Longer tokens are not real words. They are scored, but not collected for training.
MAX_TRAINING_WORD = 64
# Maximum number of toxic sentences to augment by inserting a letter into their most toxic word.
OBFUSCATED_SENTENCES = 500

# A sentence's terms are its words and their character 6-grams, including the surrounding spaces.
_TERMS_EXPR = r"""concat(
    split(sentence, ' '), regexp_extract_all(concat(' ', sentence, ' '), '(?=(.\\S{4}.))'))"""
# A term indicates toxicity if it is over MIN_LIFT times as frequent in toxic documents and its
# log-likelihood ratio against chance is at least MIN_EVIDENCE. Only the top MAX_TERMS are used.
MIN_LIFT = 5
MIN_EVIDENCE = 9
MAX_TERMS = 10_000
# Each document is split into this many parts. A term counts once per part, to dampen repetition.
PARTS = 3


@dataclass(frozen=True)
class ToxicityTrainingConfig:
    """Training settings. At most `max_documents` are sampled, half of them per label.

    The initial fit uses up to `max_sentences` per label. Each of the `refits` adds the
    `hard_sentences` highest-scoring clean sentences as hard negatives and reselects `landmarks`.
    """

    max_documents: int = 4000
    max_sentences: int = 3000
    hard_sentences: int = 1000
    refits: int = 2
    landmarks: int = 768


@dataclass(frozen=True)
class SentenceSVM:
    """An SVM represented as a weighted sum of kernel values against its landmarks."""

    landmarks: Landmarks
    coefficients: np.ndarray
    bias: float

    def word_scores(self, words: pa.StringArray) -> np.ndarray:
        return self.landmarks.expansion(words, self.coefficients)

    def margins(self, sentences: pa.ListArray) -> np.ndarray:
        """Return margins (about 1 if toxic, -1 if clean), scoring each distinct word once."""
        words = sentences.flatten().dictionary_encode()
        scores = self.word_scores(words.dictionary)[words.indices.to_numpy()]
        return (
            np.bincount(sentences.value_parent_indices(), scores, len(sentences))
            + self.bias
        )

    def margin(self, sentence: Column | str) -> Column:
        """Return the margin of a sentence produced by `extract_sentences`."""
        margin_udf = text_udf(
            lambda batch: pa.array(self.margins(_split_on_spaces(batch))), "double"
        )
        return margin_udf(sentence)

    def summaries(self, texts: pa.StringArray) -> np.ndarray:
        """Return each text's max margin and smoothed log count and fraction of toxic sentences."""
        sentences, text_indices = split_sentences(texts)
        margins = self.margins(sentences).clip(-1, 1)
        max_margins = np.full(len(texts), -1.0)
        np.maximum.at(max_margins, text_indices, margins)
        # Cubing weights a toxic sentence as 1 and a borderline one as far less than 0.5.
        toxic_counts = (
            np.bincount(text_indices, ((margins + 1) / 2) ** 3, len(texts)) + 0.1
        )
        total_counts = np.bincount(text_indices, minlength=len(texts)) + 8
        return np.column_stack(
            [max_margins, np.log(toxic_counts), np.log(toxic_counts / total_counts)]
        )


@dataclass(frozen=True)
class ToxicityModel:
    machine: SentenceSVM | None = None
    calibration: LinearModel | None = None

    def score(self, text: Column | str) -> Column:
        """Return the probability that a whole text, of any length, is toxic.

        Identical texts get identical scores. Null texts and texts without letters score 0, as
        does every text if the model had no usable training data.
        """
        return text_udf(self._scores, "double")(text) if self.machine else lit(0.0)

    def _scores(self, texts: pa.StringArray) -> pa.Array:
        scores = sigmoid(self.calibration.margins(self.machine.summaries(texts)))
        # Round off floating-point noise, which depends on the summation order within a chunk.
        return pc.if_else(pc.match_substring_regex(texts, r"\pL"), scores.round(9), 0.0)


def extract_sentences(text: Column | str) -> Column:
    """Split a text into sentences in the SVM's input format: lower-case, single-spaced words."""

    def split_batch(texts: pa.StringArray) -> pa.ListArray:
        words, text_indices = split_sentences(texts)
        offsets = np.searchsorted(text_indices, np.arange(len(texts) + 1))
        return pa.ListArray.from_arrays(offsets, pc.binary_join(words, " "))

    return text_udf(split_batch, "array<string>")(text)


def _split_on_spaces(sentences: pa.StringArray) -> pa.ListArray:
    return pc.split_pattern(sentences, " ")


def train_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    config: ToxicityTrainingConfig = ToxicityTrainingConfig(),
) -> ToxicityModel:
    """Train on the `text` of documents, or of single sentences, with a `label` of 1 or 0.

    Null ids and null or conflicting labels are dropped, repeated ids are deduplicated, and other
    columns are ignored. Without both toxic and clean sentences, as in an empty table, the model
    scores every text as 0.
    """
    labels = labels.selectExpr("doc_id", "int(label) AS label").filter(
        "label IN (0, 1)"
    )
    sample = sample_labelled_rows(
        docs.select("doc_id", "text"), labels, config.max_documents // 2
    )
    with temporary_table(sample) as sample:
        distinct_docs = sample.selectExpr(
            "xxhash64(text) AS document", "text", "label"
        ).distinct()
        doc_sentences = distinct_docs.select(
            "document", "label", extract_sentences("text").alias("sentences")
        )
        with temporary_table(doc_sentences) as doc_sentences:
            svm = fit_sentence_svm(label_sentences(doc_sentences), config)
        if svm is None:
            return ToxicityModel()
        summary_udf = text_udf(
            lambda texts: pa.array(svm.summaries(texts).tolist()), "array<double>"
        )
        rows = (
            sample.withColumn("text", summary_udf("text")).toArrow().sort_by("doc_id")
        )
    is_toxic = rows["label"].to_numpy() == 1
    weights = rows["weight"].to_numpy()
    return ToxicityModel(
        svm, calibrate(np.array(rows["text"].to_pylist()), is_toxic, weights)
    )


def label_sentences(docs: DataFrame) -> DataFrame:
    """Derive `sentence` and `label` rows from each `document`'s `label` and `sentences`.

    Every sentence of a clean document is labelled clean. Most sentences of a toxic document are
    not toxic, so only those with its strongest evidence are labelled, or its only sentence.
    """
    part_expr = f"filter(sentences, (sentence, place) -> place % {PARTS} = part)"
    part_terms_expr = (
        f"array_distinct(flatten(transform({part_expr}, sentence -> {_TERMS_EXPR})))"
    )
    num_toxic, num_docs = docs.selectExpr("nvl(sum(label), 0)", "count(*)").first()
    toxic_prior = f"{(num_toxic + 1) / (num_docs + 2)}D"
    log_likelihood_ratio = (
        f"toxic * ln(toxic / (toxic + clean) / {toxic_prior})"
        f" + nvl(clean * ln(clean / (toxic + clean) / (1 - {toxic_prior})), 0)"
    )
    toxic_terms = (
        docs.selectExpr("*", f"explode(sequence(0, {PARTS - 1})) AS part")
        .selectExpr("label", f"explode({part_terms_expr}) AS piece")
        .groupBy("piece")
        .agg(expr("sum(label) AS toxic"), expr("sum(1 - label) AS clean"))
        .filter(
            f"toxic > {PARTS} AND toxic / {toxic_prior} > {MIN_LIFT} * clean / (1 - {toxic_prior})"
        )
        .selectExpr("piece", f"{log_likelihood_ratio} AS evidence")
        .filter(f"evidence >= {MIN_EVIDENCE}")
        .orderBy(desc("evidence"), "piece")
        .limit(MAX_TERMS)
    )
    inherits_label = "(label = 0 OR size(sentences) = 1)"
    toxic_sentences = (
        docs.filter(f"NOT {inherits_label}")
        .selectExpr("document", "label", "explode(sentences) AS sentence")
        .selectExpr("*", f"explode({_TERMS_EXPR}) AS piece")
        .join(broadcast(toxic_terms), "piece")
        .selectExpr("*", "max(evidence) OVER (PARTITION BY document) AS strongest")
        .filter("2 * evidence >= strongest")
        .select("sentence", "label")
    )
    return (
        docs.filter(inherits_label)
        .selectExpr("explode(sentences) AS sentence", "label")
        .union(toxic_sentences)
    )


def fit_sentence_svm(
    labelled: DataFrame, config: ToxicityTrainingConfig = ToxicityTrainingConfig()
) -> SentenceSVM | None:
    """Fit the SVM to `sentence` and `label` rows. Return None unless both labels are present."""
    filtered = labelled.filter(
        rf"sentence NOT RLIKE '(?<!\\S)\\S{{{MAX_TRAINING_WORD + 1}}}'"
    )
    with temporary_table(filtered.select("sentence", "label").distinct()) as labelled:
        sample = sample_per_class(
            labelled, ["label"], config.max_sentences, deterministic_uniform("sentence")
        )
        sample = sorted(sample.collect())
        toxic, clean = (
            [row.sentence for row in sample if row.label == label] for label in (1, 0)
        )
        if not toxic or not clean:
            return None
        svm = _fit(toxic, clean, config.landmarks, None)
        for _ in range(config.refits):
            hard_negatives = (
                labelled.filter("label = 0")
                .select("sentence", F.round(svm.margin("sentence"), 9).alias("margin"))
                .orderBy(desc("margin"), "sentence")
                .take(config.hard_sentences)
            )
            clean = sorted({*clean, *(row.sentence for row in hard_negatives)})
            obfuscated = _obfuscate_sentences(
                toxic[:: ceil(len(toxic) / OBFUSCATED_SENTENCES)], svm
            )
            svm = _fit(toxic + obfuscated, clean, config.landmarks, svm)
    return svm


def _obfuscate_sentences(sentences: list[str], svm: SentenceSVM) -> list[str]:
    """Insert a random letter into the most toxic word of each sentence."""
    vocabulary = sorted(
        {word for sentence in sentences for word in sentence.split(" ")}
    )
    scores = dict(zip(vocabulary, svm.word_scores(pa.array(vocabulary)), strict=True))
    letters = sorted(set("".join(vocabulary)))
    rng = random.Random(0)
    obfuscated = []
    for sentence in sentences:
        top_word = max(sentence.split(" "), key=scores.get)
        pos = rng.randrange(1, max(len(top_word), 2))
        obfuscated.append(
            sentence.replace(
                top_word, top_word[:pos] + rng.choice(letters) + top_word[pos:]
            )
        )
    return obfuscated


def _fit(
    toxic: list[str],
    clean: list[str],
    num_landmarks: int,
    previous_svm: SentenceSVM | None,
) -> SentenceSVM:
    sentences = _split_on_spaces(pa.array(toxic + clean))
    words = sentences.flatten().dictionary_encode()
    sentence_word_ids = np.split(
        words.indices.to_numpy(), sentences.offsets.to_numpy()[1:-1]
    )
    landmark_ids = _choose_landmarks(
        words.dictionary, sentence_word_ids, len(toxic), num_landmarks, previous_svm
    )
    landmarks = Landmarks(words.dictionary.take(landmark_ids))
    kernel = landmarks.kernel(words.dictionary)

    # Nystroem features: landmark kernel values times the inverse square root of their Gram matrix.
    eigvals, eigvecs = np.linalg.eigh(kernel[landmark_ids].astype(np.float64))
    whitening = (eigvecs[:, eigvals > 1e-4] / np.sqrt(eigvals[eigvals > 1e-4])).astype(
        np.float32
    )
    features = (
        np.array([kernel[ids].sum(axis=0) for ids in sentence_word_ids]) @ whitening
    )
    svm = fit_svm(features, np.arange(len(features)) < len(toxic), L2_PENALTY)
    return SentenceSVM(landmarks, whitening @ svm.weights, svm.bias)


def _choose_landmarks(
    words: pa.StringArray,
    sentence_word_ids: list[np.ndarray],
    num_toxic: int,
    num_landmarks: int,
    previous_svm: SentenceSVM | None,
) -> np.ndarray:
    """Select words from both sides of the decision boundary to use as one-word sentences.

    Up to half are the words that most often score highest within one of the first `num_toxic`
    sentences. The rest are the highest-scoring words in clean sentences.
    """
    toxic_counts, clean_counts = (
        np.bincount(np.concatenate(subset), minlength=len(words))
        for subset in (sentence_word_ids[:num_toxic], sentence_word_ids[num_toxic:])
    )
    scores = (
        previous_svm.word_scores(words)
        if previous_svm
        else toxic_counts / (clean_counts + 1)
    )
    top_counts = np.bincount(
        [ids[scores[ids].argmax()] for ids in sentence_word_ids[:num_toxic]]
    )
    positives = np.argsort(-top_counts, kind="stable")[
        : min(num_landmarks // 2, np.count_nonzero(top_counts))
    ]
    ranked = np.argsort(-scores, kind="stable")
    hard_negatives = ranked[(clean_counts[ranked] > 0) & ~np.isin(ranked, positives)]
    return np.append(positives, hard_negatives[: num_landmarks - len(positives)])
