"""Detect benchmark contamination in training documents.

Each task splits its documents into shards, builds an FM-index per shard and searches it for all
benchmark windows (word n-grams), without a shuffle. The benchmark is sent to the executors in
blocks of bounded size. Hits from any blocks after the first are joined back and merged.
To check a corpus against many benchmarks, use `corpus_index` to build and persist the indexes once.
"""

from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    coalesce,
    col,
    collect_set,
    concat,
    expr,
    flatten,
    lit,
    sort_array,
    struct,
)

from cardlake.llm.documents import (
    join_document_results,
    document_key,
    unused_column_name,
    flatten_struct,
)
from cardlake.llm.shard_search import (
    SEARCH_RESULT_SCHEMA,
    search_texts,
    iter_window_blocks,
)
from cardlake.llm.spans import merge_spans, replace_spans
from cardlake.llm.words import map_texts
from cardlake.operators.joins import prepare_lookup_table
from cardlake.sources.scratch import materialize

WINDOW_WORDS = 13
CONTAMINATION_RATIO_DENOMINATOR = 20
SHARD_BYTES = 2 * 1024 * 1024
BLOCK_BYTES = 8 * 1024 * 1024


def _materialize_hits(docs: DataFrame, search_expr: Column) -> DataFrame:
    """Materialize one block's hits in a separate job, so an executor holds one block at a time."""
    results = flatten_struct(
        docs.select(document_key().alias("document"), "text"), search_expr
    )
    return materialize(
        results.filter("size(spans) > 0").select("document", "spans", "item_ids")
    )


def _merge_hits(annotated_docs: DataFrame, hits: DataFrame) -> DataFrame:
    hits_col = unused_column_name(annotated_docs)
    columns = ("spans", "item_ids")
    agg_exprs = (flatten(collect_set(column)).alias(column) for column in columns)
    joined = join_document_results(
        annotated_docs,
        prepare_lookup_table(hits.groupBy("document").agg(*agg_exprs)),
        hits_col,
    )
    spans, item_ids = (concat(c, coalesce(col(hits_col)[c], array())) for c in columns)
    spans = merge_spans(
        spans, opening=("first_word", "start"), closing=("end_word", "end")
    )
    return joined.withColumns({"spans": spans, "item_ids": item_ids}).drop(hits_col)


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    *,
    window_words: int = WINDOW_WORDS,
    ratio_denominator: int = CONTAMINATION_RATIO_DENOMINATOR,
    shard_bytes: int = SHARD_BYTES,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Annotate each document with its n-gram overlap with `benchmark` items (`item_id`, `text`).

    A word is a run of ASCII letters, digits and non-ASCII characters; only A to Z are lowercased.
    A window is `window_words` consecutive words of an item, or the whole item if it is shorter. A
    document word matches if it falls within an occurrence of a window. Adds these columns:

    - `n_words` and `n_hit`: the total and matched word counts;
    - `spans`: the merged ranges of matched words, as word and code point offsets;
    - `item_ids`: the sorted distinct IDs of the matched items, as strings;
    - `contaminated`: true if `n_hit` is positive and at least `n_words / ratio_denominator`.

    Each row is evaluated independently and without truncation, so duplicate rows get the same
    result and `doc_id` may be any value. Null or empty text has no words. Items with a null ID
    still match but are omitted from `item_ids`. An empty benchmark matches nothing, and empty
    `docs` returns no rows. All other columns are preserved unless an output column overwrites them.
    """
    search_exprs = (
        map_texts(partial(search_texts, windows), SEARCH_RESULT_SCHEMA, shard_bytes)
        for windows in iter_window_blocks(benchmark, window_words, block_bytes)
    )
    annotated_docs = flatten_struct(docs, next(search_exprs))
    if remaining_hits := [
        _materialize_hits(docs, search_expr) for search_expr in search_exprs
    ]:
        annotated_docs = _merge_hits(
            annotated_docs, reduce(DataFrame.union, remaining_hits)
        )

    n_hit = expr(
        "aggregate(spans, 0L, (total, span) -> total + span.end_word - span.first_word)"
    )
    item_ids = sort_array(array_distinct(array_compact("item_ids")))
    return annotated_docs.withColumns(
        {"n_hit": n_hit, "item_ids": item_ids}
    ).withColumn(
        "contaminated", expr(f"n_hit > 0 AND {ratio_denominator} * n_hit >= n_words")
    )


def remove_contaminated_spans() -> Column:
    """Remove the spans found by `find_contamination` from `text`, preserving nulls."""
    return replace_spans(col("text"), col("spans"), lambda _: lit(""))


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, **options: int
) -> DataFrame:
    """Drop documents that `find_contamination` flags as contaminated; return the rest unchanged."""
    packed_docs = docs.select("text", struct("*").alias("row"))
    annotated_docs = find_contamination(packed_docs, benchmark, **options)
    return annotated_docs.filter(~col("contaminated")).select("row.*")
