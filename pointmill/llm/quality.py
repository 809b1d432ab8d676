"""A quality classifier: kernel ridge regression over text statistics, with calibrated scores.

Random Fourier features (Rahimi and Recht, 2007) approximate a Gaussian kernel. The normal equations
are aggregated per partition, so training uses every labelled row and executors return only
fixed-size matrices. Isotonic regression on out-of-fold scores calibrates them to probabilities.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from pointmill.llm.arrays import pack_lists, row_bounds, sliced_udf
from pointmill.llm.labels import average_labels_by_id
from pointmill.llm.scratch import scratch
from pointmill.llm.text_statistics import STATISTICS, compute_text_statistics

FOLDS = 4

# Bin width for calibration. Ridge scores are clipped to [-1, 2] before binning.
CALIBRATION_STEP = 0.005

# Z-scores are clipped to this limit so one outlier statistic cannot put a text far from all
# training examples.
MAX_DEVIATION = 4.0

# Lower bound that stops standardisation from amplifying noise in near-constant statistics.
MIN_STDDEV = 0.05

_LOG_WORDS_INDEX = STATISTICS.index("log_words")


@dataclass(frozen=True, eq=False)
class FourierFeatures:
    """Random Fourier feature map that approximates a Gaussian kernel, plus an intercept term."""

    centre: np.ndarray
    spread: np.ndarray
    frequencies: np.ndarray

    @property
    def width(self) -> int:
        """The number of features."""
        return 2 * self.frequencies.shape[1] + 1

    def __call__(self, statistics: np.ndarray) -> np.ndarray:
        z_scores = np.clip(
            (statistics - self.centre) / self.spread, -MAX_DEVIATION, MAX_DEVIATION
        )
        angles = z_scores @ self.frequencies
        features = np.hstack([np.cos(angles), np.sin(angles)]) / np.sqrt(
            angles.shape[1]
        )
        return np.column_stack([features, np.ones(len(features))])


@dataclass(frozen=True, eq=False)
class QualityModel:
    """Ridge weights and a monotonic curve mapping `ridge_scores` to probabilities (`chances`)."""

    features: FourierFeatures
    weights: np.ndarray
    ridge_scores: np.ndarray
    chances: np.ndarray

    def score(self, text: Column | str) -> Column:
        """Return the probability that a text is high quality, or 0 if it is null or has no words.

        The score is computed from the full text and depends on no other input.
        """
        return sliced_udf(self._score, "double")(text)

    def _score(self, texts: pa.Array) -> pa.Array:
        statistics = compute_text_statistics(texts)
        raw_scores = self.features(statistics) @ self.weights
        # Round away floating-point noise that depends on the row's position in its batch.
        probabilities = np.interp(raw_scores, self.ridge_scores, self.chances).round(9)
        return pa.array(
            np.where(statistics[:, _LOG_WORDS_INDEX] > 0, probabilities, 0.0)
        )


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "quality",
    frequencies: int = 128,
    bandwidth: float = 5.0,
    ridge: float = 0.05,
    seed: int = 0,
) -> QualityModel:
    """Fit a quality model on every document that `labels` marks as good (1) or bad (0).

    `bandwidth` is the kernel bandwidth, in standard deviations of the statistics. Statistics are
    computed map-side, so the text is never shuffled.

    Null ids, null labels and texts without words are excluded. Multiple labels for one id are
    averaged, and duplicate documents count once per occurrence. Other columns are ignored.
    With no training examples, the model scores every text that contains words as 0.5.
    """
    statistics_udf = sliced_udf(_statistics_as_lists, "array<double>")
    doc_stats = docs.select(
        F.col(id_col).alias("id"), statistics_udf(text_col).alias("statistics")
    )
    # Assign duplicate texts to the same fold to prevent leakage between folds.
    fold = F.pmod(F.xxhash64("statistics"), F.lit(FOLDS)).alias("fold")
    labelled = doc_stats.join(average_labels_by_id(labels, id_col, label_col), "id")

    with scratch(docs.sparkSession) as store:
        examples = store(labelled.select("statistics", "label", fold))
        examples = examples.filter(F.col("statistics")[_LOG_WORDS_INDEX] > 0)
        projection = np.random.default_rng(seed).normal(
            size=(len(STATISTICS), frequencies)
        )
        features = FourierFeatures(*_compute_moments(examples), projection / bandwidth)
        fold_equations = _build_normal_equations(examples, features)
        total_equations = fold_equations.sum(axis=0)
        oof_weights = np.array(
            [
                _solve_ridge(total_equations - held_out, ridge)
                for held_out in fold_equations
            ]
        )
        curve = fit_isotonic_curve(
            _collect_calibration_bins(examples, features, oof_weights)
        )
    return QualityModel(features, _solve_ridge(total_equations, ridge), *curve)


def fit_isotonic_curve(
    bins: list[tuple[float, float, int]],
) -> tuple[np.ndarray, np.ndarray]:
    """Fit an isotonic calibration curve using the pool adjacent violators algorithm.

    `bins` holds (score, label sum, row count) tuples, sorted by score.
    """
    if not bins:
        return np.zeros(1), np.full(1, 0.5)
    pools: list[tuple[float, int, int]] = []
    for _, label_sum, n_rows in bins:
        n_bins = 1
        while pools and pools[-1][0] * n_rows >= label_sum * pools[-1][1]:
            prev_sum, prev_rows, prev_bins = pools.pop()
            label_sum, n_rows, n_bins = (
                label_sum + prev_sum,
                n_rows + prev_rows,
                n_bins + prev_bins,
            )
        pools.append((label_sum, n_rows, n_bins))
    probabilities = [
        label_sum / n_rows for label_sum, n_rows, n_bins in pools for _ in range(n_bins)
    ]
    return np.array([score for score, _, _ in bins]), np.array(probabilities)


def _statistics_as_lists(texts: pa.Array) -> pa.Array:
    statistics = compute_text_statistics(texts)
    return pack_lists(statistics.ravel(), row_bounds(statistics))


def _as_matrix(statistics: pa.Array) -> np.ndarray:
    return np.asarray(statistics.flatten()).reshape(-1, len(STATISTICS))


def _compute_moments(examples: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    columns = [F.col("statistics")[i] for i in range(len(STATISTICS))]
    moments = examples.select(*map(F.avg, columns), *map(F.stddev_pop, columns)).first()
    mean, stddev = np.array([value or 0.0 for value in moments]).reshape(2, -1)
    return mean, np.maximum(stddev, MIN_STDDEV)


def _build_normal_equations(
    examples: DataFrame, features: FourierFeatures
) -> np.ndarray:
    """Compute each fold's Gram matrix `X.T @ X`, with `X.T @ y` appended as the last column."""
    shape = (FOLDS, features.width, features.width + 1)

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(shape)
        for batch in batches:
            statistics = _as_matrix(batch["statistics"])
            labels = batch["label"].to_numpy()
            for fold in range(FOLDS):
                fold_mask = batch["fold"].to_numpy() == fold
                design_matrix = features(statistics[fold_mask])
                total[fold] += design_matrix.T @ np.column_stack(
                    [design_matrix, labels[fold_mask]]
                )
        if total.any():
            yield pa.record_batch({"total": [total.tobytes()]})

    partial_sums = examples.mapInArrow(sum_partition, "total binary").rdd
    matrices = partial_sums.map(lambda row: np.frombuffer(row.total).reshape(shape))
    return np.zeros(shape) + matrices.treeAggregate(0.0, np.add, np.add, depth=3)


def _solve_ridge(equations: np.ndarray, ridge: float) -> np.ndarray:
    return np.linalg.solve(
        equations[:, :-1] + ridge * np.eye(len(equations)), equations[:, -1]
    )


def _out_of_fold_scores(
    features: FourierFeatures,
    without_fold: np.ndarray,
    statistics: pa.Array,
    folds: pa.Array,
) -> pa.Array:
    scores_by_model = features(_as_matrix(statistics)) @ without_fold.T
    return pa.array(
        np.clip(scores_by_model[np.arange(len(folds)), folds.to_numpy()], -1, 2)
    )


def _collect_calibration_bins(
    examples: DataFrame, features: FourierFeatures, without_fold: np.ndarray
) -> list[Row]:
    score_udf = sliced_udf(
        partial(_out_of_fold_scores, features, without_fold), "double"
    )
    bins = (
        examples.select(score_udf("statistics", "fold").alias("score"), "label")
        .groupBy(
            (F.round(F.col("score") / CALIBRATION_STEP) * CALIBRATION_STEP).alias(
                "score"
            )
        )
        .agg(F.sum("label"), F.count("*"))
    )
    return sorted(bins.collect())
