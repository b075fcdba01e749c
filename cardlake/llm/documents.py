"""Helpers for joining results to documents that may have duplicate ids and any column names."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, struct, xxhash64

from cardlake.operators.joins import prepare_lookup_table


def document_key() -> Column:
    """Return the key that identifies and orders documents: id (nulls first), then text hash.

    Rows with the same key are duplicates of one document.
    """
    return struct("doc_id", xxhash64("text").alias("text_hash"))


def unused_column_name(df: DataFrame) -> str:
    """Return a temporary column name that does not collide with any column of `df`."""
    name = "_work"
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def flatten_struct(df: DataFrame, struct_col: Column) -> DataFrame:
    """Add each field of `struct_col` as a top-level column."""
    temp_col = unused_column_name(df)
    df = df.withColumn(temp_col, struct_col)
    fields = df.schema[temp_col].dataType.names
    return df.withColumns({field: col(temp_col)[field] for field in fields}).drop(
        temp_col
    )


def join_document_results(
    docs: DataFrame, results_df: DataFrame, output_col: str, how: str = "left"
) -> DataFrame:
    """Join `results_df` on its `document` key, adding the matching row as a struct column."""
    nested_df = results_df.select(struct("*").alias(output_col))
    return docs.join(nested_df, document_key() == col(output_col).document, how)


def deduplicate_documents(docs: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Return one row per `document` key in `keys_df`, whose `copies` column holds the row count.

    Only the few documents that have duplicate rows are shuffled for deduplication.
    """
    keys_df = prepare_lookup_table(keys_df.select("document", "copies"))
    temp_col = unused_column_name(docs)
    unique_df = join_document_results(
        docs, keys_df.filter("copies = 1"), temp_col, "left_semi"
    )
    duplicates_df = keys_df.filter("copies > 1")
    if duplicates_df.isEmpty():
        return unique_df
    return unique_df.union(
        join_document_results(docs, duplicates_df, temp_col, "inner")
        .dropDuplicates([temp_col])
        .drop(temp_col)
    )
