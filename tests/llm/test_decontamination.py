"""Test the FM-index and benchmark decontamination against brute-force search."""

import re
from collections import Counter
from random import Random

import numpy as np
import pytest

from cardlake.llm import queries, queries_sql
from cardlake.llm.corpus_index import CorpusIndex
from cardlake.llm.decontamination import (
    drop_contaminated,
    find_contamination,
    remove_contaminated_spans,
)
from cardlake.llm.fm_index import SENTINEL, FMIndex
from cardlake.sources.datasets import create_small_df
from tests.comparison import assert_matches_sql
from tests.llm.corpus import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    assert_extra_columns_preserved,
    create_documents_df,
    numbered,
    get_query_plan,
)


def create_benchmark_df(spark, items):
    return create_small_df(spark, "item_id long, text string", items)


def brute_force_contamination(
    text: str | None, items: list[tuple], window_words: int
) -> tuple:
    def tokenize_words(text: str | None) -> list[bytes]:
        return re.findall(rb"[a-z0-9\x80-\xff]+", (text or "").encode().lower())

    words = tokenize_words(text)
    hit_positions = set()
    matched_ids = set()
    for item_id, item_words in (
        (item_id, tokenize_words(item_text)) for item_id, item_text in items
    ):
        size = min(window_words, len(item_words))
        ngrams = {
            tuple(item_words[pos : pos + size])
            for pos in range(len(item_words) - size + 1)
            if size
        }
        for pos in range(len(words)):
            if tuple(words[pos : pos + size]) in ngrams:
                hit_positions.update(range(pos, pos + size))
                matched_ids.add(item_id)
    return len(words), len(hit_positions), tuple(sorted(map(str, matched_ids - {None})))


@pytest.mark.parametrize(
    ("symbols", "sample_rate"), [(1, 4), (3, 1), (4, 16), (300, 5)]
)
def test_fm_index_locates_all_occurrences(symbols, sample_rate):
    rng = np.random.default_rng(symbols)
    text = rng.integers(1, symbols + 1, 640)
    text[[0, 1, 100, 420, -1]] = SENTINEL
    index = FMIndex.from_record(**FMIndex.of(text, sample_rate).to_record())
    starts = rng.integers(0, 630, 60)
    lengths = rng.integers(1, 9, 60)
    for start, length, row, count in zip(
        starts, lengths, *index.search(text, starts, lengths)
    ):
        pattern = text[start : start + length].tolist()
        expected = [
            pos for pos in range(640) if text[pos : pos + length].tolist() == pattern
        ]
        assert sorted(index.locate(np.arange(row, row + count))) == expected * (
            SENTINEL not in pattern
        )


def random_rows_and_items() -> tuple[list, list]:
    rng = Random(1)

    def generate_text(n_words: int) -> str:
        return "".join(
            rng.choice("aAbcdéÉ7") + rng.choice(" ,_\n") for _ in range(n_words)
        )

    items = [(item_id, generate_text(rng.randrange(3, 12))) for item_id in range(5, 12)]
    items += [
        (1, None),
        (2, "..."),
        (3, "ONE"),
        (3, "ONE"),
        (None, "no id"),
        (4, LONG_TEXT[-60:]),
    ]
    return [
        *EDGE_CASE_ROWS,
        *((doc_id, generate_text(rng.randrange(90))) for doc_id in range(10, 70)),
    ], items


@pytest.mark.parametrize(
    "sizes", [{}, {"shard_bytes": 200, "block_bytes": 120}], ids=str
)
def test_hits_match_brute_force_across_shard_and_block_sizes(spark, sizes):
    rows, items = random_rows_and_items()
    docs = create_documents_df(spark, rows)
    benchmark = create_benchmark_df(spark, items)
    actual = find_contamination(docs, benchmark, window_words=4, **sizes).collect()
    assert Counter(
        (r.doc_id, r.n_words, r.n_hit, tuple(r.item_ids)) for r in actual
    ) == Counter(
        (doc_id, *brute_force_contamination(text, items, 4)) for doc_id, text in rows
    )
    assert_extra_columns_preserved(actual)


def test_persisted_index_matches_brute_force_in_new_session(spark, tmp_path):
    (rows, items), path = random_rows_and_items(), str(tmp_path / "indexes")
    for batch in ([], [(1, None)], rows[:40], rows[30:]):
        CorpusIndex(spark, path).add(create_documents_df(spark, batch), shard_bytes=200)
    new_session = spark.newSession()
    docs = create_documents_df(new_session, [*rows, (4, "one, never added")])
    benchmark = create_benchmark_df(new_session, items)
    hits_df = CorpusIndex(new_session, path).find_hits(
        docs, benchmark, window_words=4, block_bytes=150
    )
    actual = hits_df.collect()
    expected = (
        (doc_id, *brute_force_contamination(text, items, 4)) for doc_id, text in rows
    )
    assert Counter(
        (r.doc_id, r.n_words, r.n_hit, tuple(r.item_ids)) for r in actual
    ) == Counter(row for row in expected if row[2])
    assert_extra_columns_preserved(actual)


def test_overlapping_hits_are_removed_as_one_span(spark):
    docs = numbered(spark, ["\ufeffé \U0001f642 A b, C d. keep; a b c", "clean", None])
    annotated_df = find_contamination(
        docs, create_benchmark_df(spark, [(1, "a b c"), (2, "b c d")])
    )
    cleaned = (
        annotated_df.sort("doc_id")
        .select("spans.start", remove_contaminated_spans())
        .collect()
    )
    assert cleaned == [
        ([5, 21], "\ufeffé \U0001f642 . keep; "),
        ([], "clean"),
        ([], None),
    ]


def test_drops_documents_at_five_percent_overlap_without_shuffle(spark, capsys):
    docs = spark.range(18, 21).selectExpr(
        "id AS doc_id", "repeat('x ', id) || 'leak' AS text"
    )
    filtered_df = drop_contaminated(docs, create_benchmark_df(spark, [(1, "leak")]))
    assert filtered_df.collect() == docs.filter("doc_id = 20").collect()
    plan = get_query_plan(filtered_df, capsys)
    assert (plan.count("ArrowEvalPython"), plan.count("Exchange")) == (1, 0)


def test_handles_empty_inputs(spark):
    assert (
        find_contamination(
            create_documents_df(spark, []), create_benchmark_df(spark, [(1, "a")])
        ).collect()
        == []
    )
    for texts in (["a b"], [None]):
        (row,) = find_contamination(
            numbered(spark, texts), create_benchmark_df(spark, [])
        ).collect()
        assert (row.n_hit, row.item_ids, row.contaminated) == (0, [], False)


def test_query_matches_reference_sql(spark, sample_dir):
    result_df = queries.benchmark_contamination(spark, sample_dir).drop("removal_spans")
    assert_matches_sql(result_df, queries_sql.BENCHMARK_CONTAMINATION_SQL, sample_dir)
