"""Test the quality classifier against direct linear algebra and on held-out data."""

from random import Random

import numpy as np
import pyarrow as pa
import pytest

from cardlake.llm import queries
from cardlake.llm.quality import (
    FourierFeatures,
    drop_low_quality,
    fit_quality_model,
    score_quality,
)
from cardlake.llm.text_statistics import STATISTICS, compute_text_statistics
from cardlake.sources.datasets import create_small_df
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    assert_extra_columns_preserved,
    create_documents_df,
    numbered,
    generate_prose,
)


def create_labels_df(spark, rows):
    return create_small_df(spark, "doc_id long, quality int", rows)


def generate_mixed_quality_texts(seed: int, count: int) -> list[str]:
    """Generate synthetic prose, corrupting every third text."""
    rng = Random(seed)
    corruptions = (
        str.upper,
        lambda text: text.replace(" ", " ### "),
        lambda text: text[:20] * 30,
    )
    texts = [generate_prose(rng, rng.randint(20, 300)) for _ in range(count)]
    return [
        text if n % 3 else rng.choice(corruptions)(text) for n, text in enumerate(texts)
    ]


@pytest.fixture(scope="module")
def model(spark):
    labels = [(n, int(n % 3 > 0)) for n in range(300)]
    ignored_labels = [labels[0], (1, None), (None, 1), (999, 0)]
    docs = numbered(spark, generate_mixed_quality_texts(0, 300))
    return fit_quality_model(docs, create_labels_df(spark, labels + ignored_labels))


def test_computes_statistics_for_short_text():
    rows = compute_text_statistics(pa.array(["", "A b c.\nA b c.\n# #", " "]))
    actual = dict(zip(STATISTICS, rows[1]))
    expected = {
        "top_word": 1 / 8,
        "stutter": 1 / 8,
        "repeated_trigrams": 1 / 8,
        "short_words": 1,
    }
    expected |= {
        "repeated_lines": 1 / 3,
        "finished_lines": 2 / 3,
        "symbols": (2 / 18) ** 0.5,
    }
    assert {name: actual[name] for name in expected} == pytest.approx(expected)
    assert np.isfinite(rows).all()


def test_fourier_features_approximate_gaussian_kernel():
    points = np.random.default_rng(0).normal(size=(20, 4))
    features = FourierFeatures.draw(np.ones(4), 20_000, bandwidth=2, seed=0)(points)
    squared_distances = ((points[:, None] - points) ** 2).sum(axis=2)
    assert features @ features.T == pytest.approx(
        np.exp(-squared_distances / 8), abs=0.03
    )


def test_weights_satisfy_ridge_normal_equations(model):
    design_matrix = model.features(
        compute_text_statistics(pa.array(generate_mixed_quality_texts(0, 300)))
    )
    residuals = (np.arange(300) % 3 > 0) - model.prior - design_matrix @ model.weights
    assert design_matrix.T @ residuals == pytest.approx(0.1 * model.weights, abs=1e-9)
    assert list(model.probabilities) == sorted(model.probabilities)


def test_drops_only_low_quality_documents_from_unseen_data(spark, model):
    docs = numbered(spark, generate_mixed_quality_texts(1, 150))
    filtered_df = drop_low_quality(docs, model)
    assert sorted(filtered_df.collect()) == sorted(
        docs.filter("doc_id % 3 > 0").collect()
    )


def test_scores_are_calibrated_to_noisy_labels(spark):
    rng = Random(2)
    labels = [(n, int(rng.random() < (0.8 if n % 3 else 0.2))) for n in range(1500)]
    model = fit_quality_model(
        numbered(spark, generate_mixed_quality_texts(2, 1500)),
        create_labels_df(spark, labels),
    )
    scored_df = score_quality(
        numbered(spark, generate_mixed_quality_texts(3, 300)), model
    )
    mean_scores = dict(
        scored_df.groupBy(scored_df.doc_id % 3 > 0).avg("score").collect()
    )
    assert mean_scores == pytest.approx({True: 0.8, False: 0.2}, abs=0.06)


def test_handles_edge_case_rows(spark, model):
    rows = score_quality(create_documents_df(spark, EDGE_CASE_ROWS), model).collect()
    assert len(rows) == len(EDGE_CASE_ROWS)
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.3) for row in rows
    )
    assert len({row.score for row in rows if not row.text}) == 1
    assert_extra_columns_preserved(rows)


@pytest.mark.parametrize(
    ("labels", "score"), [([], 0.5), ([(4, 1), (1, 1)], 1), ([(5, 0)], 0)]
)
def test_insufficient_labels_produce_constant_score(spark, labels, score):
    docs = create_documents_df(spark, EDGE_CASE_ROWS)
    scored_df = score_quality(
        docs, fit_quality_model(docs, create_labels_df(spark, labels))
    )
    assert {row.score for row in scored_df.collect()} == {score}


def test_handles_empty_input(spark):
    docs = create_documents_df(spark, [])
    assert (
        score_quality(
            docs, fit_quality_model(docs, create_labels_df(spark, [(1, 1)]))
        ).collect()
        == []
    )


def test_query_predicts_held_out_labels(spark, sample_dir):
    labels_df = queries.read_table(spark, sample_dir, "labels")
    held_out_df = (
        queries.quality_scores(spark, sample_dir)
        .filter("held_out")
        .join(labels_df, "doc_id")
    )
    assert held_out_df.selectExpr("avg(int(predicted = quality))").first()[0] >= 0.97
