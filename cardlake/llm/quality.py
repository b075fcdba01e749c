"""A quality classifier: kernel ridge regression on text statistics, with calibrated scores.

Random Fourier features approximate the Gaussian kernel with a fixed-width dot product. Each
partition computes partial sums of the normal equations, so the fit uses every labelled row and
shuffles only those sums. Isotonic regression on leave-one-out scores then calibrates the scores
into probabilities.
"""

from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, count, expr, greatest, lit, stddev_pop, struct

from cardlake.llm.text_statistics import STATISTICS, compute_text_statistics
from cardlake.llm.words import map_texts
from cardlake.operators.joins import prepare_lookup_table
from cardlake.session import ship_module_to_executors
from cardlake.sources.scratch import materialize, scratch_scope

ship_module_to_executors(__name__)

THRESHOLD = 0.3

# Floor on the standard deviation, so scaling does not amplify noise in near-constant statistics.
_MIN_SPREAD = 0.05


@dataclass(frozen=True)
class FourierFeatures:
    """Random Fourier features that approximate a Gaussian kernel over standardised statistics."""

    frequencies: np.ndarray

    @classmethod
    def draw(
        cls, stddevs: np.ndarray, width: int, bandwidth: float, seed: int
    ) -> "FourierFeatures":
        samples = np.random.default_rng(seed).standard_normal(
            (len(stddevs), width // 2)
        )
        return cls(samples / (bandwidth * stddevs[:, None]))

    @property
    def width(self) -> int:
        return 2 * self.frequencies.shape[1]

    def __call__(self, statistics: np.ndarray) -> np.ndarray:
        angles = statistics @ self.frequencies
        return np.hstack([np.cos(angles), np.sin(angles)]) * np.sqrt(2 / self.width)


@dataclass(frozen=True)
class QualityModel:
    """A ridge model with the positive class prior as its intercept, and its calibration curve."""

    features: FourierFeatures
    prior: float
    weights: np.ndarray
    raw_scores: tuple[float, ...] = (0.0, 1.0)
    probabilities: tuple[float, ...] = (0.0, 1.0)

    def _score_texts(self, texts: pa.Array) -> pa.Array:
        scores = (
            self.prior + self.features(compute_text_statistics(texts)) @ self.weights
        )
        # Round off floating-point noise, which depends on a row's position in the matrix product.
        return pa.array(np.interp(scores, self.raw_scores, self.probabilities).round(9))

    def score(self) -> Column:
        """Return the probability that the row's `text` is high quality."""
        return map_texts(self._score_texts, "double")


def _compute_statistics_arrays(texts: pa.Array) -> pa.Array:
    rows = pa.FixedSizeListArray.from_arrays(
        compute_text_statistics(texts).ravel(), len(STATISTICS)
    )
    return rows.cast(pa.list_(pa.float64()))


def _build_design_matrix(
    model: QualityModel, batch: pa.RecordBatch
) -> tuple[np.ndarray, np.ndarray]:
    statistics = batch["statistics"].flatten().to_numpy().reshape(-1, len(STATISTICS))
    return model.features(statistics), batch["label"].to_numpy() - model.prior


def _normal_equations(
    model: QualityModel, partition: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield the flattened entries of X'[X y] for one partition."""
    total = 0
    for batch in partition:
        design, target = _build_design_matrix(model, batch)
        total = total + design.T @ np.column_stack([design, target])
    if np.ndim(total):
        yield pa.record_batch({"cell": np.arange(total.size), "value": total.ravel()})


def _leave_one_out_scores(
    model: QualityModel, inverse: np.ndarray, partition: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield the score each example would get from a ridge model fitted on all other examples."""
    for batch in partition:
        design, target = _build_design_matrix(model, batch)
        leverage = ((design @ inverse) * design).sum(axis=1)
        raw_scores = model.prior + (design @ model.weights - leverage * target) / (
            1 - leverage
        )
        yield pa.record_batch({"raw": raw_scores, "label": batch["label"]})


def _calibrate_model(model: QualityModel, scores_df: DataFrame) -> QualityModel:
    """Fit an isotonic calibration curve from score to label, using at most 3,001 score bins."""
    bins_df = scores_df.groupBy(
        expr("round(least(greatest(raw, -1D), 2D), 3) AS raw")
    ).agg(avg("label").alias("label"), count("*").alias("weight"))
    calibrator = IsotonicRegression(featuresCol="raw", weightCol="weight").fit(
        materialize(bins_df)
    )
    raw_scores = tuple(calibrator.boundaries)
    probabilities = tuple(calibrator.predictions)
    return replace(model, raw_scores=raw_scores, probabilities=probabilities)


@scratch_scope()
def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    *,
    width: int = 256,
    bandwidth: float = 5.0,
    ridge: float = 0.1,
    seed: int = 42,
) -> QualityModel:
    """Fit the classifier on `labels` (`doc_id`, `quality`), where 1 is high quality and 0 is low.

    `bandwidth` is the kernel bandwidth, in standard deviations over all `docs`. Null and unmatched
    labels are ignored, and multiple labels for one id are averaged. If only one class is present,
    every score equals that class. With no training examples, every score is 0.5.
    """
    statistics = map_texts(_compute_statistics_arrays, "array<double>")
    stats_df = materialize(docs.select("doc_id", statistics.alias("statistics")))
    stddev_cols = (
        stddev_pop(F.col("statistics")[index]) for index in range(len(STATISTICS))
    )
    stddevs = stats_df.agg(
        *(greatest(col, lit(_MIN_SPREAD)) for col in stddev_cols)
    ).first()
    features = FourierFeatures.draw(np.array(stddevs), width, bandwidth, seed)

    avg_labels_df = (
        labels.filter("quality IN (0, 1)")
        .groupBy("doc_id")
        .agg(avg("quality").alias("label"))
    )
    train_df = materialize(stats_df.join(prepare_lookup_table(avg_labels_df), "doc_id"))
    [prior] = train_df.agg(avg("label")).first()
    model = QualityModel(
        features, 0.5 if prior is None else prior, np.zeros(features.width)
    )
    if prior is None:
        return model

    partials_df = train_df.mapInArrow(
        partial(_normal_equations, model), "cell long, value double"
    )
    sums = (
        partials_df.groupBy("cell")
        .agg(F.sum("value").alias("value"))
        .toArrow()
        .sort_by("cell")
    )
    equations = sums["value"].to_numpy().reshape(features.width, -1)
    # Invert by eigendecomposition: OpenBLAS's threaded LU can deadlock after forking the JVM.
    inverse = np.linalg.pinv(
        equations[:, :-1] + ridge * np.eye(features.width), hermitian=True
    )
    model = replace(model, weights=inverse @ equations[:, -1])
    loo_scorer = partial(_leave_one_out_scores, model, inverse)
    return _calibrate_model(
        model, train_df.mapInArrow(loo_scorer, "raw double, label double")
    )


def score_quality(
    docs: DataFrame, model: QualityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Add `score` (0 to 1) and `predicted` (1 if the score is at least `threshold`, else 0).

    The score depends only on the full text, so duplicate rows get the same score. Null text is
    scored as an empty string. Empty input returns no rows.
    All other columns are preserved, unless they share a name with an output column.
    """
    scored_df = docs.withColumn("score", model.score())
    return scored_df.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def drop_low_quality(
    docs: DataFrame, model: QualityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Return the documents for which `score_quality` predicts 1, with their columns unchanged."""
    scored_df = score_quality(
        docs.select("text", struct("*").alias("row")), model, threshold
    )
    return scored_df.filter("predicted = 1").select("row.*")
