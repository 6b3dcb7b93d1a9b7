"""A quality classifier co-trained on two feature views of a document (Blum and Mitchell, 1998).

One least-squares classifier uses content features and the other page metadata. In each round, each trains on the
labelled documents plus the other's high-confidence pseudo-labels. A round scans the feature table once and collects
only Gram matrices. Held-out labels are used to calibrate each view and to fit the blend weights.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import product
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickframe.llm.arrays import numbers
from tickframe.llm.columns import null_to_empty, stash_columns, restore_columns
from tickframe.llm.quality_views import (
    FEATURE_DIMENSIONS,
    learn_lexicon,
    to_feature_matrix,
    views,
)
from tickframe.sources.workspace import Workspace

_TEACHER_BY_VIEW = {"content": "page", "page": "content"}
_UNLABELLED = -1
_NUM_FOLDS = 4

# Priors for the calibration models: an intercept followed by one weight per feature.
_VIEW_PRIOR = (0, 4)
_BLEND_PRIOR = (0, 0.5, 0.5)
_OFFENCE_PRIOR = (-5, 2, 3)


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(log_odds / 2)) / 2


def _fit_logistic_regression(
    features: np.ndarray,
    labels: np.ndarray,
    prior: Sequence[float],
    reg_param: float = 0.2,
) -> np.ndarray:
    """Fit a small logistic regression with damped Newton steps, L2-regularized towards the ``prior`` weights."""
    features = features[labels != _UNLABELLED]
    labels = labels[labels != _UNLABELLED]
    weights = np.array(prior, float)
    for _ in range(200):
        probs = _sigmoid(features @ weights)
        hessian = (features.T * probs * (1 - probs)) @ features + reg_param * np.eye(
            len(weights)
        )
        gradient = features.T @ (probs - labels) + reg_param * (weights - prior)
        step = np.linalg.solve(hessian, gradient)
        weights -= step / (1 + np.sqrt(abs(step @ gradient)))
    return weights


class QualityModel(NamedTuple):
    """Calibrated log-odds weights for each view, for their ``blend``, and for toxicity based on the ``lexicon``."""

    weights: dict[str, np.ndarray]
    blend: np.ndarray
    lexicon: np.ndarray
    pseudo_labels: list[dict[str, int]]

    def score(self, docs: DataFrame, threshold: float = 0.5) -> DataFrame:
        """Score documents with the columns ``text``, ``source``, ``lang`` and ``n_chars``, without a shuffle.

        Adds the probabilities ``content_score``, ``page_score``, ``quality_score`` (their blend) and ``toxic_score``,
        plus ``kept`` (quality meets ``threshold`` and not toxic), overwriting input columns of the same name. A null
        text is treated as empty, a null ``n_chars`` as the text length, and a null source or language as another
        category. Duplicate rows get the same scores, and empty input returns an empty DataFrame.
        """

        def log_odds(name: str) -> Column:
            terms = F.zip_with(
                F.col("views")[name],
                F.lit(self.weights[name].tolist()),
                lambda x, weight: x * weight,
            )
            return F.aggregate(terms, F.lit(0.0), lambda acc, term: acc + term)

        intercept, content_weight, page_weight = self.blend.tolist()
        df = stash_columns(docs, views=views(self.lexicon)).withColumns(
            {name: log_odds(name) for name in FEATURE_DIMENSIONS}
        )
        logits = {
            "content_score": F.col("content"),
            "page_score": F.col("page"),
            "quality_score": intercept
            + content_weight * F.col("content")
            + page_weight * F.col("page"),
            "toxic_score": F.col("offence"),
        }
        df = df.withColumns(
            {name: 1 / (1 + F.exp(-logit)) for name, logit in logits.items()}
        )
        should_keep = (F.col("quality_score") >= threshold) & (
            F.col("toxic_score") < 0.5
        )
        return restore_columns(
            df.withColumn("kept", should_keep), docs, *logits, "kept"
        )


@dataclass(frozen=True)
class CoTraining:
    """Co-training estimator and its hyperparameters.

    A view emits a pseudo-label when its predicted probability is at least ``confidence``. Per class, the total weight
    of pseudo-labels is capped at ``pseudo_weight`` times that of the true labels. ``sample_size`` limits the labelled
    rows used for calibration and for learning the toxicity lexicon; all other steps use every document.
    """

    rounds: int = 3
    confidence: float = 0.95
    pseudo_weight: float = 0.5
    ridge: float = 0.05
    sample_size: int = 20_000

    def fit(self, docs: DataFrame, labels: DataFrame) -> QualityModel:
        """Train on all ``docs``, some of which have ``labels`` (``doc_id``, ``quality`` and ``toxic``, each 0 or 1).

        Null labels count as missing. Duplicate labels for an id resolve to the minimum quality and maximum toxicity.
        Labels with no matching document are ignored. Without any labels, every document scores 0.5 and is kept.
        """
        labels = labels.groupBy("doc_id").agg(
            F.min("quality").alias("quality"), F.max("toxic").alias("toxic")
        )
        # Split on the text hash so that exact duplicates cannot leak between the training and held-out sets.
        is_held_out = F.pmod(F.xxhash64(null_to_empty("text")), F.lit(_NUM_FOLDS)) == 0
        label_sample = labels.dropna(subset="toxic").join(
            docs.select("doc_id"), "doc_id", "left_semi"
        )
        label_sample = label_sample.orderBy(F.xxhash64("doc_id")).limit(
            self.sample_size
        )
        lexicon = learn_lexicon(
            docs.select("doc_id", "text")
            .filter(~is_held_out)
            .join(F.broadcast(label_sample), "doc_id")
        )

        features_df = docs.select(
            "doc_id", is_held_out.alias("held_out"), views(lexicon).alias("views")
        )
        features_df = features_df.join(labels, "doc_id", "left")
        label_cols = (
            F.coalesce(F.col(name).cast("int"), F.lit(_UNLABELLED)).alias(name)
            for name in ("quality", "toxic")
        )
        workspace = Workspace(docs.sparkSession)
        try:
            return self._co_train(
                workspace.pin(
                    features_df.select("doc_id", "held_out", *label_cols, "views.*")
                ),
                lexicon,
            )
        finally:
            workspace.discard()

    def _co_train(self, features_df: DataFrame, lexicon: np.ndarray) -> QualityModel:
        held_out = features_df.filter(
            F.col("held_out") & (F.greatest("quality", "toxic") != _UNLABELLED)
        )
        sampled_ids = (
            held_out.select("doc_id")
            .distinct()
            .orderBy(F.xxhash64("doc_id"))
            .limit(self.sample_size)
        )
        held_out = (
            held_out.join(F.broadcast(sampled_ids), "doc_id")
            .dropDuplicates(["doc_id"])
            .toArrow()
            .sort_by("doc_id")
        )
        true_labels = numbers(held_out["quality"])
        ones = np.ones(len(held_out))

        weights, pseudo_counts = {}, []
        for _ in range(1 + self.rounds):
            moments, weights = self._moments(features_df, weights), {}
            pseudo_counts.append(
                {
                    view: round(moments[view][1, :, 0, 0].sum())
                    for view in _TEACHER_BY_VIEW
                }
            )
            for view in _TEACHER_BY_VIEW:
                coefficients = self._least_squares(moments[view])
                scores = np.column_stack(
                    [ones, to_feature_matrix(held_out, view) @ coefficients]
                )
                intercept, slope = _fit_logistic_regression(
                    scores, true_labels, _VIEW_PRIOR
                )
                weights[view] = (
                    slope * coefficients + intercept * np.eye(len(coefficients))[0]
                )

        calibrated_logits = np.column_stack(
            [
                ones,
                *(
                    to_feature_matrix(held_out, view) @ weights[view]
                    for view in _TEACHER_BY_VIEW
                ),
            ]
        )
        weights["offence"] = _fit_logistic_regression(
            to_feature_matrix(held_out, "offence"),
            numbers(held_out["toxic"]),
            _OFFENCE_PRIOR,
        )
        return QualityModel(
            weights,
            _fit_logistic_regression(calibrated_logits, true_labels, _BLEND_PRIOR),
            lexicon,
            pseudo_counts[1:],
        )

    def _moments(
        self, features_df: DataFrame, weights: dict[str, np.ndarray]
    ) -> dict[str, np.ndarray]:
        """Compute each view's Gram matrices (sums of feature outer products), indexed by ``[is_pseudo, label]``."""
        confidence = self.confidence

        def init_moments() -> dict[str, np.ndarray]:
            return {
                view: np.zeros(
                    (2, 2, FEATURE_DIMENSIONS[view], FEATURE_DIMENSIONS[view])
                )
                for view in _TEACHER_BY_VIEW
            }

        def aggregate_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            sums = init_moments()
            for batch, (view, teacher) in (
                (batch, pair) for batch in batches for pair in _TEACHER_BY_VIEW.items()
            ):
                true_labels = numbers(batch["quality"])
                features = to_feature_matrix(batch, view)
                teacher_probs = (
                    _sigmoid(to_feature_matrix(batch, teacher) @ weights[teacher])
                    if weights
                    else np.full(len(batch), 0.5)
                )
                pseudo_mask = (true_labels == _UNLABELLED) & (
                    np.maximum(teacher_probs, 1 - teacher_probs) >= confidence
                )
                train_labels = np.where(
                    numbers(batch["held_out"]), _UNLABELLED, true_labels
                )
                labels = train_labels, np.where(
                    pseudo_mask, teacher_probs > 0.5, _UNLABELLED
                )
                for is_pseudo, label in product(range(2), range(2)):
                    class_features = features[labels[is_pseudo] == label]
                    sums[view][is_pseudo, label] += class_features.T @ class_features
            for view, values in sums.items():
                flat_indices = np.flatnonzero(np.triu(values))
                yield pa.record_batch(
                    {
                        "view": pa.repeat(view, len(flat_indices)),
                        "cell": flat_indices,
                        "value": values.flat[flat_indices],
                    }
                )

        input_df = features_df.select("quality", "held_out", *_TEACHER_BY_VIEW)
        partial_sums = input_df.mapInArrow(
            aggregate_partition, "view string, cell long, value double"
        )
        upper_triangles = init_moments()
        for view, flat_index, value in (
            partial_sums.groupBy("view", "cell").sum("value").collect()
        ):
            upper_triangles[view].flat[flat_index] = value
        return {
            view: values + np.triu(values, 1).swapaxes(2, 3)
            for view, values in upper_triangles.items()
        }

    def _least_squares(self, moments: np.ndarray) -> np.ndarray:
        """Fit ridge regression to -1 (bad) and 1 (good). Feature 0 is always 1, so row 0 holds the feature sums."""
        true_counts, pseudo_counts = moments[:, :, 0, 0]
        scale = np.minimum(
            self.pseudo_weight * true_counts / np.maximum(pseudo_counts, 1), 1
        )
        neg_gram, pos_gram = moments[0] + scale[:, None, None] * moments[1]
        return np.linalg.solve(
            neg_gram + pos_gram + self.ridge * np.eye(len(pos_gram)),
            pos_gram[0] - neg_gram[0],
        )
