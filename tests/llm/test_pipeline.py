"""Test the pipeline on sample data with injected synthetic documents, edge cases and empty tables."""

import os
from random import Random

import pytest

import corpus_pipeline
from cardlake.llm.queries import load_default_tokenizer, read_table
from cardlake.llm.tokenization import decode_documents
from cardlake.sources.datasets import create_small_df
from cardlake.sources.scratch import materialize
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    assert_extra_columns_preserved,
    create_documents_df,
)

pytestmark = pytest.mark.skipif(
    "TOKENIZER_DIR" not in os.environ, reason="there is no tokenizer"
)

CLEAN, JUNK, COPY, REWRAPPED, FOOTER, LEAK = range(10**6, 10**6 + 6)


def outputs(spark, docs, data_dir: str) -> list:
    results = []
    for _, stage in corpus_pipeline.STAGES:
        results.append(docs := materialize(stage(spark, docs, data_dir)))
    return results


def test_each_stage_drops_expected_documents(spark, sample_dir):
    docs = read_table(spark, sample_dir)
    rng = Random(13)
    high_quality_df = docs.join(
        read_table(spark, sample_dir, "labels").filter("quality = 1"), "doc_id"
    )
    words = " ".join(
        row.text
        for row in high_quality_df.filter("lang = 'en'").sort("doc_id").take(20)
    ).split()

    def generate_text() -> str:
        return "\n".join(" ".join(rng.choices(words, k=50)) + "." for _ in range(5))

    clean_text = generate_text()
    unique_body = generate_text()
    injected_texts = {
        CLEAN: clean_text,
        JUNK: generate_text().upper().replace(" ", "!! "),
        COPY: clean_text,
        REWRAPPED: clean_text.replace(".\n", ".  \n") + "  ",
        FOOTER: unique_body + "\n" + clean_text.split("\n")[0][1:],
        LEAK: generate_text()
        + " "
        + read_table(spark, sample_dir, "benchmark").first().text,
    }
    rows = [
        (doc_id, text, "en", "planted", len(text))
        for doc_id, text in injected_texts.items()
    ]
    stage_dfs = outputs(
        spark, docs.union(create_small_df(spark, docs.schema.toDDL(), rows)), sample_dir
    )
    assert all(df.dtypes == docs.dtypes for df in stage_dfs[:-1])
    assert stage_dfs[1].filter("n_chars != length(text)").isEmpty()
    remaining_ids = [
        {row.doc_id for row in df.filter(f"doc_id >= {CLEAN}").collect()}
        for df in stage_dfs
    ]
    dropped_ids = [
        before - after
        for before, after in zip([set(injected_texts), *remaining_ids], remaining_ids)
    ]
    assert dropped_ids == [{JUNK}, {COPY}, {REWRAPPED}, {LEAK}, set()]
    decoded_df = decode_documents(
        stage_dfs[-1].filter(f"doc_id >= {CLEAN}"), load_default_tokenizer(spark)
    )
    assert dict(decoded_df.select("doc_id", "text").collect()) == {
        CLEAN: clean_text,
        FOOTER: unique_body,
    }


@pytest.fixture
def empty_corpus(spark, tmp_path) -> str:
    schemas = {
        "documents": "doc_id long, text string, n_chars long",
        "labels": "doc_id long, quality int",
        "benchmark": "item_id long, text string",
    }
    for name, schema in schemas.items():
        create_small_df(spark, schema).write.parquet(str(tmp_path / f"{name}.parquet"))
    return str(tmp_path)


def test_all_stages_handle_edge_case_rows(spark, empty_corpus):
    *_, cleaned_df, encoded_df = outputs(
        spark, create_documents_df(spark, EDGE_CASE_ROWS), empty_corpus
    )
    assert_extra_columns_preserved(cleaned_df.collect())
    # The four null or blank texts deduplicate to one row, as do the three that lowercase to `one`.
    assert encoded_df.filter("lossless").count() == len(EDGE_CASE_ROWS) - 3 - 2


def test_handles_empty_corpus(spark, empty_corpus):
    assert corpus_pipeline.run(spark, empty_corpus).collect() == []
