"""Test the CRF against brute-force enumeration, and language identification on held-out data."""

from itertools import pairwise, product
from random import Random

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from cardlake.llm import queries
from cardlake.llm.crf import SequenceBatch, Crf
from cardlake.llm.language import fit_language_model, identify_languages
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    assert_extra_columns_preserved,
    create_documents_df,
    numbered,
    generate_prose,
)

# Three synthetic languages, two of which share the syllable `de`.
SYLLABLES = {"aa": "ka lo mi tu de", "bb": "sch ei ung de pf", "cc": "жи ла но ст"}


@pytest.fixture(scope="module")
def model(spark):
    rng = Random(9)
    texts = [
        generate_prose(rng, 120, syllables)
        for _ in range(40)
        for syllables in SYLLABLES.values()
    ]
    lang = lit(list(SYLLABLES))[(col("doc_id") % 3).cast("int")]
    labelled_df = numbered(spark, [*texts, None, "123"]).withColumn("lang", lang)
    return fit_language_model(
        labelled_df.union(create_documents_df(spark, EDGE_CASE_ROWS))
    )


def test_forward_backward_matches_brute_force_enumeration():
    rng = np.random.default_rng(0)
    crf = Crf(rng.normal(size=(3, 4)), rng.normal(size=(3, 3)))
    items = rng.integers(0, 4, 10)
    offsets = np.array([0, 1, 1, 6, 10])
    marginals = np.zeros((10, 3))
    transitions = np.zeros((3, 3))
    for start, end in pairwise(offsets):
        paths = np.array(list(product(range(3), repeat=end - start)), int)
        scores = crf.weights[paths, items[start:end]].sum(axis=1)
        potentials = np.exp(
            scores + crf.transitions[paths[:, :-1], paths[:, 1:]].sum(axis=1)
        )
        for path, probability in zip(paths, potentials / potentials.sum()):
            marginals[np.arange(start, end), path] += probability
            np.add.at(transitions, (path[:-1], path[1:]), probability)
    actual = crf.forward_backward(
        SequenceBatch(items, offsets, np.arange(4), np.arange(4))
    )
    assert actual[0] == pytest.approx(marginals, abs=1e-5)
    assert actual[1] == pytest.approx(transitions, abs=1e-5)


def test_detects_language_switches_and_resolves_ambiguous_word_from_context(
    spark, model
):
    segments = ["Kalo de mitu loka tumi kami", "Жила ност", "schei de ungpf eisch"]
    (row,) = identify_languages(numbered(spark, [", ".join(segments)]), model).collect()
    actual = [(row.text[start:end], lang) for start, end, lang in row.segments]
    assert actual == list(zip(segments, ["aa", "cc", "bb"]))
    assert (row.lang_pred, row.score) == ("aa", pytest.approx(6 / 12, abs=0.02))


def test_weights_start_and_end_of_long_text_equally(spark, model):
    rng = Random(10)
    text = (
        generate_prose(rng, 10_000, SYLLABLES["aa"])
        + " "
        + generate_prose(rng, 30_000, SYLLABLES["bb"])
    )
    (row,) = identify_languages(numbered(spark, [text]), model).collect()
    assert (row.lang_pred, row.score) == ("bb", pytest.approx(0.75, abs=0.01))


def test_handles_edge_case_rows(spark, model):
    rows = identify_languages(
        create_documents_df(spark, EDGE_CASE_ROWS), model
    ).collect()
    assert len(rows) == len(EDGE_CASE_ROWS)
    for row in rows:
        if any(map(str.isalpha, row.text or "")):
            assert row.lang_pred in SYLLABLES and 0 < row.score <= 1
        else:
            assert (row.lang_pred, row.score, row.segments) == ("und", 0, [])
    assert_extra_columns_preserved(rows)


def test_handles_empty_inputs(spark, model):
    assert identify_languages(create_documents_df(spark, []), model).collect() == []
    assert identify_languages(numbered(spark, [None]), model).first().lang_pred == "und"
    untrained_model = fit_language_model(create_documents_df(spark, []))
    assert (
        identify_languages(numbered(spark, ["kalo"]), untrained_model).first().lang_pred
        == "und"
    )


def test_query_predicts_language_of_held_out_documents(spark, sample_dir):
    docs = queries.read_table(spark, sample_dir)
    held_out_df = (
        queries.document_languages(spark, sample_dir)
        .filter("held_out")
        .join(docs, "doc_id")
    )
    assert held_out_df.selectExpr("avg(int(lang_pred = lang))").first()[0] >= 0.98
