"""Semi-supervised quality classification using co-training (Blum and Mitchell, 1998).

Each document has two feature views. The content view holds the character n-grams of its text. The
metadata view holds its source, language and layout features. Each view has a classifier, whose
confident predictions on unlabelled documents become pseudo-labels for the other. The final
classifiers are calibrated and combined.

Texts are read once, into a table of about a kilobyte per document, which all later passes scan.
"""

from __future__ import annotations

import string
import zlib
from collections.abc import Mapping
from dataclasses import dataclass
from math import log2, sqrt

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, broadcast, col, exp, lit, when

from starloom.llm.corpus import (
    DOC_KEY,
    TEXT_EXPR,
    join_by_document,
    deterministic_uniform,
)
from starloom.llm.linear import LinearModel, calibrate, fit_logistic
from starloom.llm.sampling import sample_labelled_rows, sample_per_class
from starloom.llm.texts import (
    from_binary,
    ngram_profiles,
    text_udf,
    to_binary,
    normalise_rows,
)
from starloom.runtime import scratch_table

THRESHOLD = 0.5

NGRAM_ORDERS = (1, 2, 3)
FEATURE_BITS = 10
# Ramp basis functions per layout feature, so that a linear model can penalise both extremes.
RAMPS = 16
CALIBRATION_FOLDS = 4
PSEUDO_LABEL_WEIGHT = 0.25

L2_PENALTIES = {"content": 0.01, "metadata": 0.3}
VIEWS = tuple(L2_PENALTIES)

# Character classes whose relative frequencies are used as layout features.
_CHARACTER_CLASSES = [
    chars.encode()
    for chars in (
        string.ascii_uppercase,
        string.digits,
        string.punctuation,
        ".,",
        string.whitespace,
    )
]


@dataclass(frozen=True)
class CoTrainingConfig:
    """Co-training settings. Training uses at most `max_labelled` labelled rows, half per class.

    In each of the `exchanges` rounds, each view pseudo-labels up to `per_exchange` documents per
    class for the other, sampled from its predictions with a probability of at least `confidence`.
    """

    max_labelled: int = 4000
    exchanges: int = 3
    per_exchange: int = 200
    confidence: float = 0.9


@dataclass(frozen=True)
class QualityModel:
    """Per-view classifiers that output calibrated log odds, and the model that combines them."""

    classifiers: Mapping[str, LinearModel]
    combination: LinearModel


def build_document_views(docs: DataFrame) -> DataFrame:
    """Return `doc_key`, `doc_id`, a `blank` flag and the `content` and `metadata` views per row."""
    features_udf = text_udf(_extract_text_features, "content binary, layout binary")
    category_hashes = [
        f"unhex(lpad(hex(xxhash64({name}) & 255), 2, '0'))"
        for name in ("source", "lang")
    ]
    features = docs.select(
        "doc_id", "text", "source", "lang", features_udf("text").alias("seen")
    )
    return features.selectExpr(
        DOC_KEY,
        "doc_id",
        rf"{TEXT_EXPR} NOT RLIKE '\\S' AS blank",
        "seen.content",
        f"concat({', '.join(category_hashes)}, seen.layout) AS metadata",
    )


def _extract_text_features(texts: pa.StringArray) -> pa.StructArray:
    content = ngram_profiles(texts, NGRAM_ORDERS, FEATURE_BITS)
    layout = np.array(
        [_extract_layout_features(text) for text in texts.cast(pa.binary()).to_pylist()]
    )
    layout = np.rint(255 * layout.clip(0, 1)).astype(np.uint8)
    return pa.record_batch(
        {"content": to_binary(content), "layout": to_binary(layout)}
    ).to_struct_array()


def _extract_layout_features(text: bytes) -> list[float]:
    """Return size, line and word length, repetition and typography features, roughly in [0, 1]."""
    words = text.split()
    size, word_count = len(text) + 1, len(words) + 1
    return [
        log2(size) / 20,
        log2(size / (text.count(b"\n") + 1)) / 16,
        log2(size / word_count) / 6,
        len(set(words)) / word_count,
        len(zlib.compress(text, 1)) / size,
        *(
            sqrt((len(text) - len(text.translate(None, chars))) / size)
            for chars in _CHARACTER_CLASSES
        ),
    ]


def _decode_features(view: str, encoded: pa.Array | pa.ChunkedArray) -> np.ndarray:
    values = from_binary(encoded)
    if view == "content":
        return normalise_rows(values)
    category_hashes = values[:, :2, None]
    layout = values[:, 2:, None] * np.float32(RAMPS / 255)
    parts = [
        category_hashes == np.arange(256),
        (layout - np.arange(RAMPS, dtype=np.float32)).clip(0, 1),
    ]
    return np.hstack(
        [part.reshape(len(values), -1) for part in parts], dtype=np.float32
    )


def _margin_column(view: str, classifier: LinearModel) -> Column:
    @arrow_udf("double")
    def margin(encoded: pa.Array) -> pa.Array:
        chunks = (
            encoded[start : start + 1024] for start in range(0, len(encoded), 1024)
        )
        return pa.array(
            np.concatenate(
                [classifier.margins(_decode_features(view, c)) for c in chunks]
            )
        )

    return margin(view)


def co_train(
    views: DataFrame, labels: DataFrame, config: CoTrainingConfig = CoTrainingConfig()
) -> QualityModel | None:
    """Train on the output of `build_document_views` and labels (1 for good, 0 for bad).

    Returns None unless both classes are present.
    """
    labels = labels.selectExpr("doc_id", "int(label) AS label").filter(
        "label IN (0, 1)"
    )
    views = views.filter("NOT blank")
    labelled = sample_labelled_rows(views, labels, config.max_labelled // 2).toArrow()
    if len(pc.unique(labelled["label"])) < 2:
        return None
    labelled = labelled.sort_by([("label", "ascending"), ("doc_id", "ascending")])
    # Labelled documents that were not sampled are treated as unlabelled.
    sampled_ids = views.sparkSession.createDataFrame(labelled.select(["doc_id"]))
    unlabelled = views.join(broadcast(sampled_ids), "doc_id", "left_anti")

    trainers = {view: _ViewTrainer(view, labelled) for view in VIEWS}
    for iteration in range(config.exchanges):
        classifiers = {view: trainer.fit() for view, trainer in trainers.items()}
        for row in _select_pseudo_labels(
            unlabelled, classifiers, config, iteration
        ).collect():
            trainers[row.student].lessons[row.document] = row.seen, row.label

    calibrated = {view: trainer.calibrated() for view, trainer in trainers.items()}
    log_odds = np.column_stack([out_of_fold for _, out_of_fold in calibrated.values()])
    combination = calibrate(
        log_odds, labelled["label"].to_numpy() == 1, labelled["weight"].to_numpy()
    )
    return QualityModel(
        {view: model for view, (model, _) in calibrated.items()}, combination
    )


def _select_pseudo_labels(
    unlabelled: DataFrame,
    classifiers: Mapping[str, LinearModel],
    config: CoTrainingConfig,
    iteration: int,
) -> DataFrame:
    """Sample pseudo-labels for each `student` view from the other view's confident predictions.

    If the two views confidently disagree, only the more confident prediction is used.
    """
    min_margin = np.log(config.confidence / (1 - config.confidence))
    margins = {
        f"{view}_margin": _margin_column(view, classifiers[view]) for view in VIEWS
    }
    stack_args = ", ".join(
        f"'{student}', {student}, {student}_margin, {teacher}_margin"
        for student, teacher in (VIEWS, VIEWS[::-1])
    )
    candidates = (
        unlabelled.withColumns(margins)
        .selectExpr(
            "doc_key", f"stack(2, {stack_args}) AS (student, seen, own, taught)"
        )
        .filter(f"abs(taught) >= {min_margin}D AND (own + taught) * taught > 0")
        .selectExpr(
            "xxhash64(doc_key) AS document",
            "student",
            "seen",
            "int(taught > 0) AS label",
        )
    )
    uniform_expr = deterministic_uniform("document", iteration)
    return sample_per_class(
        candidates, ["student", "label"], config.per_exchange, uniform_expr
    )


class _ViewTrainer:
    """Trains one view on the labelled sample and the other view's pseudo-labels (`lessons`)."""

    def __init__(self, view: str, labelled: pa.Table):
        self.view = view
        self.features = _decode_features(view, labelled[view])
        self.good = labelled["label"].to_numpy() == 1
        self.weights = labelled["weight"].to_numpy()
        self.lessons: dict[int, tuple[bytes, int]] = {}

    def fit(self, rows: np.ndarray | slice = slice(None)) -> LinearModel:
        features = self.features[rows]
        targets = self.good[rows]
        weights = np.ones(len(targets))
        if self.lessons:
            encoded, labels = zip(
                *(self.lessons[key] for key in sorted(self.lessons)), strict=True
            )
            features = np.vstack(
                [features, _decode_features(self.view, pa.array(encoded, pa.binary()))]
            )
            targets = np.append(targets, labels)
            weights = np.append(weights, np.full(len(labels), PSEUDO_LABEL_WEIGHT))
        return fit_logistic(features, targets, L2_PENALTIES[self.view], weights)

    def calibrated(self) -> tuple[LinearModel, np.ndarray]:
        """Return the calibrated classifier and the out-of-fold log odds of each labelled row."""
        model = self.fit()
        margins = model.margins(self.features)
        folds = np.arange(len(margins)) % CALIBRATION_FOLDS
        for fold in range(CALIBRATION_FOLDS):
            held_out = folds == fold
            if len(set(self.good[~held_out])) == 2:
                margins[held_out] = self.fit(~held_out).margins(self.features[held_out])
        calibrator = calibrate(margins[:, None], self.good, self.weights)
        (slope,) = calibrator.weights
        calibrated_model = LinearModel(
            slope * model.weights, slope * model.bias + calibrator.bias
        )
        return calibrated_model, calibrator.margins(margins[:, None])


def score_quality(
    docs: DataFrame, labels: DataFrame, config: CoTrainingConfig = CoTrainingConfig()
) -> DataFrame:
    """Return `doc_key`, `content_score`, `metadata_score` and the combined `score` for each row.

    Scores are probabilities that the full, untruncated text is good. Null, empty and blank texts
    score 0. A null source or language is treated as a regular value. Null and conflicting labels
    are ignored, and all non-blank texts score 0.5 unless both classes are labelled. Duplicate rows
    get identical scores, other columns are ignored, and empty input produces empty output.
    """
    views = scratch_table(build_document_views(docs))
    model = co_train(views, labels, config)
    if model:
        log_odds = {
            view: _margin_column(view, model.classifiers[view]) for view in VIEWS
        }
        terms = zip(model.combination.weights.tolist(), VIEWS, strict=True)
        combined = (
            sum(weight * col(view) for weight, view in terms) + model.combination.bias
        )
    else:
        log_odds = dict.fromkeys(VIEWS, lit(0.0))
        combined = lit(0.0)

    def to_probability(margin: Column) -> Column:
        return when(col("blank"), 0.0).otherwise(1 / (1 + exp(-margin)))

    return views.withColumns(log_odds).select(
        "doc_key",
        *(to_probability(col(view)).alias(f"{view}_score") for view in VIEWS),
        to_probability(combined).alias("score"),
    )


def drop_low_quality(
    docs: DataFrame, labels: DataFrame, threshold: float = THRESHOLD
) -> DataFrame:
    """Filter `docs` to rows scoring at least `threshold` in `score_quality`, keeping all columns.

    A document duplicated across sources or languages is dropped if any of its rows scores too low.
    """
    rejected = score_quality(docs, labels).filter(col("score") < threshold)
    rejected = scratch_table(rejected.select("doc_key").distinct())
    return join_by_document(docs, rejected, "left_anti").select("doc.*")
