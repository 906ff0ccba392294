"""Language identification using error-correcting output codes.

Each language has a codeword, and one binary n-gram classifier predicts each bit. Codewords have a
large Hamming distance, so decoding tolerates a few bit errors. Decoding is loss-weighted
(Escalera, Pujol and Radeva, 2010): each bit is weighted by its classifier's confidence and by that
classifier's training accuracy on the candidate language.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame

from starloom.llm.linear import LinearModel, fit_logistic
from starloom.llm.sampling import sample_labelled_rows
from starloom.llm.texts import (
    from_binary,
    ngram_profiles,
    text_udf,
    to_binary,
    normalise_rows,
)

UNDETERMINED = "und"
MAX_TRAINING_DOCUMENTS = 4000
# A prediction is ambiguous if the top two probabilities differ by less than this margin.
MIN_SCORE_MARGIN = 0.5

NGRAM_ORDERS = (2, 3, 4)
FEATURE_BITS = 12
L2_PENALTY = 0.05
# Up to this many languages, use an exhaustive code with one bit per possible binary split.
MAX_EXHAUSTIVE_LANGUAGES = 5

# Treat non-letter ASCII characters as word separators.
_LETTER_TRANSLATION_TABLE = bytes(
    byte if byte > 127 or chr(byte).isalpha() else ord(" ") for byte in range(256)
)
_PREDICTION_SCHEMA = "lang string, score double, ambiguous boolean"


def build_codewords(num_languages: int) -> np.ndarray:
    """Return one +1/-1 codeword per language. Any two differ in at least half of their bits."""
    if num_languages <= MAX_EXHAUSTIVE_LANGUAGES:
        rows = (1 << np.arange(num_languages)) >> 1
    else:
        rows = np.arange(num_languages)
    # These are rows of a Hadamard matrix, without its constant column.
    columns = np.arange(1, 1 << int(rows.max(initial=0)).bit_length())
    return np.where(np.bitwise_count(rows[:, None] & columns) % 2, -1, 1)


def decode(
    margins: np.ndarray, codewords: np.ndarray, reliability: np.ndarray
) -> np.ndarray:
    """Return language probabilities per text, as a softmax of negated weighted codeword losses."""
    weights = reliability * codewords.shape[1] / reliability.sum(axis=1, keepdims=True)
    losses = np.einsum(
        "tb,lb->tl", np.logaddexp(0, -margins), weights * (codewords > 0)
    )
    losses += np.einsum(
        "tb,lb->tl", np.logaddexp(0, margins), weights * (codewords < 0)
    )
    odds = np.exp(losses.min(axis=1, keepdims=True) - losses)
    return odds / odds.sum(axis=1, keepdims=True)


@dataclass(frozen=True)
class LanguageModel:
    """A language classifier. `reliability` is the training accuracy per language and bit."""

    languages: list[str]
    classifiers: list[LinearModel]
    reliability: np.ndarray

    def identify(self, text: Column | str) -> Column:
        """Classify the full text and return a struct of `lang`, `score` (0 to 1) and `ambiguous`.

        Null texts and texts without letters are `und` and ambiguous, with score 0. The same applies
        to all texts if the model has no languages. Ties go to the first language in sorted order.
        """
        return text_udf(self._verdicts, _PREDICTION_SCHEMA)(text)

    def _verdicts(self, texts: pa.StringArray) -> pa.StructArray:
        # Column 0 is `und`, so argmax selects it when all probabilities are zero.
        probs = np.zeros((len(texts), 1 + max(len(self.languages), 1)))
        if self.languages:
            margins = _compute_margins(
                self.classifiers, normalise_rows(_compute_profiles(texts))
            )
            has_letters = pc.match_substring_regex(texts, r"\pL").to_numpy(
                zero_copy_only=False
            )
            codewords = build_codewords(len(self.languages))
            probs[has_letters, 1:] = decode(margins, codewords, self.reliability)[
                has_letters
            ]
        second_best, best = np.sort(probs)[:, -2:].T
        predicted_langs = pa.array([UNDETERMINED, *self.languages]).take(
            probs.argmax(axis=1)
        )
        return pa.StructArray.from_arrays(
            [
                predicted_langs,
                pa.array(best),
                pa.array(best - second_best < MIN_SCORE_MARGIN),
            ],
            ["lang", "score", "ambiguous"],
        )


def train_language_model(
    docs: DataFrame, max_documents: int = MAX_TRAINING_DOCUMENTS
) -> LanguageModel:
    """Train on the full `text` and `lang` of up to `max_documents`, split evenly by language.

    Rows with a null id, a null language or no letters are excluded. Duplicate ids are used once,
    and other columns are ignored. Empty input produces a model with no languages.
    """
    docs_with_letters = docs.select("doc_id", "text", "lang").filter(
        r"text RLIKE '\\p{L}'"
    )
    labels = docs.selectExpr("doc_id", "string(lang) AS label").dropna()
    num_langs = labels.select("label").distinct().count()
    if num_langs > max_documents:
        raise ValueError(
            f"{max_documents} documents cannot teach {num_langs} languages"
        )
    profile_udf = text_udf(lambda texts: to_binary(_compute_profiles(texts)), "binary")
    sample = (
        sample_labelled_rows(
            docs_with_letters.drop("lang"), labels, max_documents // max(num_langs, 1)
        )
        .select("doc_id", "label", profile_udf("text").alias("profile"))
        .toArrow()
        .sort_by("doc_id")
    )
    if not sample.num_rows:
        return LanguageModel([], [], np.empty((0, 0)))

    features = normalise_rows(from_binary(sample["profile"]))
    languages, lang_ids = np.unique(sample["label"].to_numpy(), return_inverse=True)
    bits = build_codewords(len(languages))[lang_ids] > 0
    classifiers = [fit_logistic(features, bit, L2_PENALTY) for bit in bits.T]
    is_correct = (_compute_margins(classifiers, features) > 0) == bits
    num_correct = np.array(
        [is_correct[lang_ids == i].sum(axis=0) for i in range(len(languages))]
    )
    reliability = (num_correct + 1) / (np.bincount(lang_ids)[:, None] + 2)
    return LanguageModel(languages.tolist(), classifiers, reliability)


def _compute_profiles(texts: pa.StringArray) -> np.ndarray:
    padded = pc.binary_join_element_wise("", pc.utf8_lower(texts), "", " ")
    return ngram_profiles(padded, NGRAM_ORDERS, FEATURE_BITS, _LETTER_TRANSLATION_TABLE)


def _compute_margins(
    classifiers: list[LinearModel], features: np.ndarray
) -> np.ndarray:
    margins = [classifier.margins(features) for classifier in classifiers]
    return np.reshape(margins, (len(classifiers), len(features))).T
