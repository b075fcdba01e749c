"""Incremental exact deduplication using a persistent index of text digests.

The index is a Parquet table bucketed and sorted by SHA-256. Each batch is aggregated to one row per
digest and shuffled into the same buckets; a sort-merge anti join finds the new digests, which are
appended. Neither the index, which grows larger than any batch, nor the texts are ever shuffled.
"""

import string
import uuid
from collections.abc import Iterator
from contextlib import AbstractContextManager, contextmanager
from itertools import pairwise

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    expr,
    lit,
    monotonically_increasing_id,
    percentile_approx,
    sha2,
    struct,
    translate,
    unhex,
    when,
)

from cardlake.errors import JobRefused
from cardlake.llm.documents import document_key, deduplicate_documents
from cardlake.operators.joins import prepare_lookup_table
from cardlake.sources.files import Location
from cardlake.sources.scratch import materialize, staged

_INDEX_SCHEMA = "digest binary, keep_id bigint, batch string"


def text_digest() -> Column:
    """Return the SHA-256 of the full UTF-8 `text` with A-Z lowercased, treating null as empty."""
    text = coalesce("text", lit(""))
    return unhex(
        sha2(translate(text, string.ascii_uppercase, string.ascii_lowercase), 256)
    )


def _split_by_id_desc(df: DataFrame, instalments: int) -> list[DataFrame]:
    """Split `df` into chunks of similar size by descending id range, with null as the lowest id."""
    doc_id = col("document.doc_id")
    bounds = []
    if instalments > 1:
        quantiles = [i / instalments for i in range(1, instalments)]
        bounds = sorted(
            set(df.agg(percentile_approx(doc_id, quantiles)).first()[0] or ())
        )
    above = [
        lit(False),
        *((doc_id > bound).eqNullSafe(True) for bound in bounds[::-1]),
        lit(True),
    ]
    return [
        df.filter(above_lower & ~above_upper)
        for above_upper, above_lower in pairwise(above)
    ]


def find_new_digests(incoming_df: DataFrame, index_df: DataFrame) -> DataFrame:
    """Return the staged rows whose digest is not in the index, partitioned to match its buckets."""
    return incoming_df.join(index_df.hint("merge"), "digest", "anti")


def _metadata_file(spark: SparkSession, path: str) -> Location:
    """Return the file that stores the bucket count and marks a directory as an index."""
    return Location(spark, f"{path}/_buckets")


@contextmanager
def _bucketed_table(spark: SparkSession, path: str, buckets: int) -> Iterator[str]:
    """Temporarily register a bucketed table. It is external, so dropping it keeps the files."""
    table_name = f"digest_index_{uuid.uuid4().hex}"
    spark.sql(
        f"""CREATE TABLE {table_name} ({_INDEX_SCHEMA}) USING parquet
        CLUSTERED BY (digest) SORTED BY (digest) INTO {buckets} BUCKETS LOCATION :path""",
        {"path": Location(spark, path).url()},
    )
    try:
        yield table_name
    finally:
        spark.sql(f"DROP TABLE {table_name}")


class DigestIndex:
    """A persistent index at `path` with one (`digest`, `keep_id`, `batch`) row per distinct text.

    `buckets` applies only when the index is created and defaults to the shuffle partition count.
    Later sessions can reopen the index by path. Concurrent writers are not supported. A directory
    that contains anything other than an index is rejected.
    """

    def __init__(self, spark: SparkSession, path: str, buckets: int | None = None):
        self._spark, self._path = spark, path
        metadata = _metadata_file(spark, path)
        if not metadata.exists():
            if Location(spark, f"{path}/[!.]*").exists():
                raise JobRefused(
                    f"{path} holds other files, or an unfinished copy of an index"
                )
            metadata.create_text(
                str(buckets or spark.conf.get("spark.sql.shuffle.partitions"))
            )
        self.buckets = int(metadata.read_text())

    def table(self) -> AbstractContextManager[str]:
        """Provide a temporary table name, since Spark reads bucket specs only from the catalog."""
        return _bucketed_table(self._spark, self._path, self.buckets)

    def add(self, docs: DataFrame, batch: str, instalments: int = 1) -> DataFrame:
        """Index a batch of documents and return the deduplication result for each row.

        Texts are compared with A-Z lowercased, and null is treated as empty. An indexed text keeps
        its existing document. For a new text, the row with the largest id is kept: null is the
        lowest id, and only one copy of a duplicate row is kept. The result has `doc_id`, `keep_id`,
        `group_size` within the batch, `kept`, `digest` and the `document` key.
        Other columns are ignored, and empty input returns no rows.

        Adding a batch again under the same name is idempotent and returns the same result. Use
        `instalments` to process a large batch in chunks, in descending id order. The result is the
        same, but each shuffle is smaller and each chunk is committed separately.
        """
        digests_df = docs.select(
            document_key().alias("document"), text_digest().alias("digest")
        )
        # Materialize to make the row id stable. It is only a tiebreaker for duplicate rows.
        digests_df = materialize(
            digests_df.withColumn("row", monotonically_increasing_id())
        )
        with self.table() as table_name:
            for chunk_df in _split_by_id_desc(digests_df, instalments):
                deduped_df = chunk_df.groupBy("digest").agg(
                    F.max("document.doc_id").alias("keep_id")
                )
                with staged(deduped_df.withColumn("batch", lit(batch))) as incoming_df:
                    new_df = find_new_digests(
                        incoming_df, self._spark.table(table_name)
                    )
                    new_df.repartition(self.buckets, "digest").write.insertInto(
                        table_name
                    )

            groups_df = digests_df.groupBy("digest").agg(
                count("*").alias("group_size"),
                F.max(struct("document", "row")).alias("last"),
            )
            is_first_seen = (col("batch") == batch) & expr(
                "last.document.doc_id <=> keep_id"
            )
            with staged(groups_df) as staged_df:
                joined_df = staged_df.join(
                    self._spark.table(table_name).hint("merge"), "digest"
                )
                kept_row = when(is_first_seen, col("last.row")).alias("kept_row")
                results_df = prepare_lookup_table(
                    joined_df.select("digest", "keep_id", "group_size", kept_row)
                )
        return digests_df.join(results_df, "digest").selectExpr(
            "document.doc_id",
            "keep_id",
            "group_size",
            "row <=> kept_row AS kept",
            "digest",
            "document",
        )

    def keep_new(self, docs: DataFrame, batch: str, instalments: int = 1) -> DataFrame:
        """Index a batch as `add` does, but return the retained input rows unchanged."""
        by_document = self.add(docs, batch, instalments).groupBy("document")
        results_df = by_document.agg(
            count("*").alias("copies"), F.max("kept").alias("kept")
        )
        return deduplicate_documents(docs, results_df.filter("kept"))

    def compacted(self, path: str, buckets: int | None = None) -> "DigestIndex":
        """Write a compacted copy to the empty `path`, with one sorted file per bucket.

        Every batch adds a file to each bucket, and each bucket is read by one task, so compact an
        index after many batches or when it outgrows its bucket count. This index is not modified.
        The copy cannot be opened until it is fully written.
        """
        if Location(self._spark, f"{path}/*").exists():
            raise JobRefused(f"{path} is not empty")
        buckets = buckets or self.buckets
        # Read as plain Parquet: for a bucketed table, Spark would skip the shuffle that merges files.
        index_df = self._spark.read.schema(_INDEX_SCHEMA).parquet(self._path)
        with _bucketed_table(self._spark, path, buckets) as table_name:
            index_df.repartition(buckets, "digest").write.insertInto(table_name)
        _metadata_file(self._spark, path).create_text(str(buckets))
        return DigestIndex(self._spark, path)
