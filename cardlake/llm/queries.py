"""Queries that run each operator on a data directory's full tables, given (spark, data_dir)."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat_ws,
    crc32,
    format_string,
    lit,
    sha2,
    size,
    transform,
)

from cardlake.llm.decontamination import find_contamination
from cardlake.llm.digest_index import DigestIndex
from cardlake.llm.language import fit_language_model, identify_languages
from cardlake.llm.line_dedup import remove_repeated_lines
from cardlake.llm.piece_model import SentencePieceModel, read_model
from cardlake.llm.pii import find_pii, fit_pii_model
from cardlake.llm.pii_candidates import RULE_RECOGNIZERS
from cardlake.llm.pii_examples import generate_synthetic_examples
from cardlake.llm.quality import QualityModel, fit_quality_model, score_quality
from cardlake.llm.sharding import assign_shards
from cardlake.llm.simhash import near_duplicate_groups
from cardlake.llm.tokenization import encode_documents
from cardlake.sources.datasets import table_path
from cardlake.sources.scratch import create_scratch_folder

TOKENIZER_FILE = "piece_bpe_32k.model"
NUM_SHARDS = 40


def read_table(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    """Read a Parquet table from `data_dir` with all of its columns."""
    return spark.read.parquet(table_path(data_dir, name))


def load_default_tokenizer(
    spark: SparkSession, folder: str | None = None
) -> SentencePieceModel:
    """Load the 32k SentencePiece model from `folder`, which defaults to `$TOKENIZER_DIR`."""
    return read_model(
        spark, f"{folder or os.environ['TOKENIZER_DIR']}/{TOKENIZER_FILE}"
    )


def _in_fold(fold: int, num_folds: int) -> Column:
    """Check whether the CRC32 of `doc_id` assigns a row to `fold`. Null ids are in no fold."""
    return (crc32(col("doc_id").cast("string")) % num_folds).eqNullSafe(fold)


def quality_model(spark: SparkSession, docs: DataFrame, data_dir: str) -> QualityModel:
    """Fit a quality classifier on `docs` and the `labels` table, holding out 20% of the labels."""
    return fit_quality_model(
        docs, read_table(spark, data_dir, "labels").filter(~_in_fold(0, 5))
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's benchmark overlap counts and the overlapping spans."""
    docs = read_table(spark, data_dir)
    benchmark_df = read_table(spark, data_dir, "benchmark")
    return find_contamination(docs, benchmark_df).selectExpr(
        "doc_id",
        "n_words",
        "n_hit",
        "bigint(size(item_ids)) AS n_items",
        "sha2(array_join(item_ids, ','), 256) AS items_sha256",
        "contaminated",
        "array_join(transform(spans, span -> span.start || ':' || span.end), ',') AS removal_spans",
    )


def sentencepiece_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token ids and whether they decode back to the original text."""
    encoded_df = encode_documents(
        read_table(spark, data_dir), load_default_tokenizer(spark)
    )
    return encoded_df.selectExpr(
        "doc_id", "size(token_ids) AS n_tokens", "token_ids", "lossless"
    )


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove each document's lines that are within edit distance 1 of an earlier line."""
    deduped_df = remove_repeated_lines(read_table(spark, data_dir))
    return deduped_df.selectExpr(
        "doc_id", "bigint(size(removed_lines)) AS n_removed", "text"
    )


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII spans. The counts and digest cover only rule-based spans."""

    def format_spans(spans: Column) -> Column:
        parts = transform(
            spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
        )
        return array_join(parts, ",")

    def count_spans(kind: str) -> Column:
        return size(F.filter("spans", lambda span: span.kind == kind)).cast("long")

    pii_df = find_pii(
        read_table(spark, data_dir), fit_pii_model(generate_synthetic_examples(spark))
    )
    return pii_df.select(
        "doc_id",
        *(count_spans(rule.kind).alias(f"n_{rule.kind}") for rule in RULE_RECOGNIZERS),
        sha2(format_spans(F.filter("spans", lambda span: span.by_rule)), 256).alias(
            "base_sha256"
        ),
        format_spans(col("spans")).alias("spans"),
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's main language. `held_out` documents are excluded from training."""
    docs = read_table(spark, data_dir)
    is_held_out = _in_fold(2, 4)
    predictions_df = identify_languages(
        docs, fit_language_model(docs.filter(~is_held_out))
    )
    return predictions_df.select(
        "doc_id",
        is_held_out.alias("held_out"),
        "lang_pred",
        "score",
        size("segments").alias("n_segments"),
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's probability of high quality, training without `held_out` labels."""
    docs = read_table(spark, data_dir)
    scored_df = score_quality(docs, quality_model(spark, docs, data_dir))
    return scored_df.select(
        "doc_id", _in_fold(0, 5).alias("held_out"), "score", "predicted"
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the lowest id in its near-duplicate group."""
    groups_df = near_duplicate_groups(read_table(spark, data_dir))
    return groups_df.withColumn("fingerprint", format_string("%016x", "fingerprint"))


def balanced_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document a slot in one of 40 byte-balanced shards, and add its text checksum."""
    checksum = crc32(coalesce("text", lit("")))
    sharded_df = assign_shards(read_table(spark, data_dir), NUM_SHARDS)
    return sharded_df.withColumn("text_crc32", checksum).selectExpr(
        "doc_id",
        "size",
        "text_crc32",
        "'bytes' law",
        "shard",
        "slot",
        "int(NULL) grown_shard",
    )


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill a new digest index and report which document is kept per exact-duplicate group."""
    index = DigestIndex(spark, create_scratch_folder(spark, "digests"))
    results_df = index.add(read_table(spark, data_dir), batch="backfill", instalments=2)
    return results_df.selectExpr(
        "doc_id", "keep_id", "group_size", "kept", "lower(hex(digest)) AS text_sha256"
    )
