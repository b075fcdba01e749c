"""Test model metrics against brute-force pairwise calculations."""

import math
from random import Random
from statistics import mean

import pytest

from cardlake.ml import metrics
from cardlake.sources.datasets import create_small_df

SCORE_DISTRIBUTIONS = {
    "spread out": lambda rng, label: rng.betavariate(1 + label, 2),
    "tied": lambda rng, label: rng.choice([0.0, 0.5, 0.5, float(label)]),
    "crowded": lambda rng, label: 0.5 + math.ulp(0.5) * rng.randrange(20 + 20 * label),
    "tiny": lambda rng, label: 10.0 ** -rng.randrange(100, 320 - 100 * label),
}


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    rng = Random(2)
    labels = [int(rng.random() < 0.2) for _ in range(300)]
    scores = [
        (name, label, SCORE_DISTRIBUTIONS[name](rng, label))
        for name in SCORE_DISTRIBUTIONS
        for label in labels
    ]
    return [(*row, int(row[2] > 0.5)) for row in scores]


@pytest.fixture
def scored(spark, rows):
    schema = "shape string, class int, fraud_probability double, fraud_label int"
    return create_small_df(spark, schema, [*rows, ("one class", 0, 0.5, None)])


@pytest.fixture(scope="module")
def areas(rows) -> dict:
    def compute_pairwise_auc(shape: str) -> float:
        negative_scores, positive_scores = (
            [p for s, c, p, _ in rows if (s, c) == (shape, label)] for label in (0, 1)
        )
        return mean(
            (pos > neg) + (pos == neg) / 2
            for pos in positive_scores
            for neg in negative_scores
        )

    return {shape: compute_pairwise_auc(shape) for shape in SCORE_DISTRIBUTIONS}


def approx_aucs(aucs: dict, tolerance: float) -> dict:
    expected = {shape: pytest.approx(auc, abs=tolerance) for shape, auc in aucs.items()}
    return expected | {"one class": None}


def test_exact_roc_auc_matches_pairwise_auc(scored, areas):
    result_df = metrics.compute_roc_auc(scored, ["shape"]).select("shape", "roc_auc")
    assert dict(result_df.collect()) == approx_aucs(areas, 1e-13)


def test_approx_roc_auc_is_within_tolerance_even_for_clustered_scores(scored, areas):
    result_df = metrics.approx_roc_auc(scored, ["shape"]).select("shape", "roc_auc")
    assert dict(result_df.collect()) == approx_aucs(areas, 0.005)


def test_model_metrics_combine_classification_metrics_and_roc_auc(scored, areas):
    model_metrics = sorted(metrics.compute_model_metrics(scored, ["shape"]).collect())
    classification_metrics = sorted(
        metrics.compute_classification_metrics(scored, ["shape"]).collect()
    )
    assert [row[:-1] for row in model_metrics] == classification_metrics
    assert {row.shape: row.roc_auc for row in model_metrics} == approx_aucs(
        areas, 1e-13
    )


def test_sweep_flags_only_scores_strictly_above_threshold(spark):
    values = [
        math.nextafter(n / 100, toward)
        for n in range(101)
        for toward in (0, n / 100, 1)
    ]
    scores_df = create_small_df(
        spark, "fraud_probability double", [(value,) for value in values]
    )
    sweep_df = metrics.sweep_thresholds(
        scores_df.selectExpr("*", "1 AS class", "1.00 AS amount"), []
    )
    flagged_counts = dict(
        sweep_df.select("threshold_percent", "flagged_count").collect()
    )
    assert flagged_counts == {
        n: sum(value > n / 100 for value in values) for n in range(101)
    }
