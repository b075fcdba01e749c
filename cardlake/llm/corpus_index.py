"""Persist a corpus's FM-indexes as a table so new benchmarks can be checked without reindexing.

The table has one row per shard, is about as large as the corpus in Parquet, and is searched per
partition without a shuffle. Only documents that match a benchmark window are then reprocessed to
compute their spans.
"""

from collections.abc import Iterator
from functools import partial, reduce

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from cardlake.llm.decontamination import (
    BLOCK_BYTES,
    SHARD_BYTES,
    WINDOW_WORDS,
    find_contamination,
)
from cardlake.llm.documents import (
    join_document_results,
    document_key,
    unused_column_name,
)
from cardlake.llm.shard_search import (
    SHARD_SCHEMA,
    Shard,
    BenchmarkWindows,
    iter_window_blocks,
    tokenize_words,
)
from cardlake.llm.words import chunks, sanitize_text
from cardlake.operators.joins import prepare_lookup_table
from cardlake.session import ship_module_to_executors
from cardlake.sources.scratch import materialize

ship_module_to_executors(__name__)

# Each row is several megabytes. Use small row groups and check their size after every row to bound
# writer and reader memory.
_LARGE_ROW_PARQUET_OPTIONS = {
    "parquet.block.size": 32 * 1024 * 1024,
    "parquet.page.size.row.check.min": 1,
}

Batches = Iterator[pa.RecordBatch]


def _build_shard_indexes(
    schema: pa.Schema, shard_bytes: int, partition: Batches
) -> Batches:
    for batch in partition:
        for chunk in chunks(batch["text"], shard_bytes):
            shard = Shard.of(tokenize_words(batch["text"][chunk]))
            row = {
                "documents": batch["document"][chunk].to_pylist(),
                "shard": shard.to_record(),
            }
            yield pa.RecordBatch.from_pylist([row], schema)


def _search_shard_indexes(windows: BenchmarkWindows, partition: Batches) -> Batches:
    for batch in partition:
        for doc_keys, record in zip(batch["documents"], batch["shard"]):
            _, matches = Shard.from_record(record).search(windows)
            yield pa.record_batch(
                {"document": doc_keys.values.take(matches["text"].unique())}
            )


class CorpusIndex:
    """A table of shard indexes persisted at `path` and reusable across Spark sessions."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark, self._path = spark, path

    def add(self, docs: DataFrame, shard_bytes: int = SHARD_BYTES) -> None:
        """Index the full text of `docs` and append shards of up to `shard_bytes` plus one document.

        Null text is treated as empty and extra columns are ignored. Re-adding a document does not
        change search results. The first call creates the table, even if `docs` is empty.
        """
        texts = docs.select(
            document_key().alias("document"), sanitize_text().alias("text")
        )
        key_type = texts.schema["document"].dataType.simpleString()
        schema = StructType.fromDDL(
            f"documents array<{key_type}>, shard {SHARD_SCHEMA}"
        )
        shards = texts.mapInArrow(
            partial(_build_shard_indexes, to_arrow_schema(schema), shard_bytes), schema
        )
        shards.write.options(**_LARGE_ROW_PARQUET_OPTIONS).parquet(
            self._path, mode="append"
        )

    def find_hits(
        self,
        docs: DataFrame,
        benchmark: DataFrame,
        *,
        window_words: int = WINDOW_WORDS,
        block_bytes: int = BLOCK_BYTES,
        **options: int,
    ) -> DataFrame:
        """Return `find_contamination` results for the indexed `docs` that match the benchmark.

        A document counts as indexed only if it was added with the same ID and text.
        """
        shards = self._spark.read.parquet(self._path)
        key_schema = shards.selectExpr("explode(documents) AS document").schema
        block_hits = [
            materialize(
                shards.mapInArrow(partial(_search_shard_indexes, windows), key_schema)
            )
            for windows in iter_window_blocks(benchmark, window_words, block_bytes)
        ]
        matched_keys = prepare_lookup_table(
            reduce(DataFrame.union, block_hits).distinct()
        )
        matched_docs = join_document_results(
            docs, matched_keys, unused_column_name(docs), "left_semi"
        )
        return find_contamination(
            matched_docs,
            benchmark,
            window_words=window_words,
            block_bytes=block_bytes,
            **options,
        )
