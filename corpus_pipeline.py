"""From raw documents to token ids: filter, deduplicate, decontaminate and encode.

Each stage takes (spark, docs, sf_dir) and processes the full output of the previous stage. All but
the last preserve the input columns. `sf_dir` also contains the `labels` and `benchmark` tables.
Texts are never truncated, extra columns may have any name, and empty input produces empty output.
"""

from argparse import ArgumentParser

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, lit, size, struct, when

from cardlake.llm.decontamination import drop_contaminated
from cardlake.llm.line_dedup import remove_repeated_lines
from cardlake.llm.quality import drop_low_quality
from cardlake.llm.queries import load_default_tokenizer, quality_model, read_table
from cardlake.llm.simhash import drop_near_duplicates
from cardlake.llm.tokenization import encode_documents
from cardlake.session import get_session
from cardlake.sources.scratch import (
    create_scratch_folder,
    scratch_scope,
    write_and_reload,
)


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop low-quality documents using a classifier trained on the labelled documents.

    Null text is scored as empty text, and duplicate rows get the same score. If there are no
    labels, all documents are kept.
    """
    return drop_low_quality(docs, quality_model(spark, docs, sf_dir))


def deduplicate_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove duplicate lines, update `n_chars`, and drop documents left blank by the removal.

    Each line is kept in the document with the lowest id. Texts that were already null or blank
    are preserved, as are duplicate rows.
    """
    other_columns = struct("*").withField("text", lit("")).alias("row")
    deduplicated_df = remove_repeated_lines(
        docs.select("doc_id", "text", other_columns)
    )
    is_changed = size("removed_lines") > 0
    row = col("row").withField("text", col("text"))
    if "n_chars" in docs.columns:
        row = row.withField(
            "n_chars", when(is_changed, length("text")).otherwise(row.n_chars)
        )
    filtered_df = deduplicated_df.filter(~is_changed | col("text").rlike(r"\S"))
    return filtered_df.select(row.alias("row")).select("row.*")


def deduplicate_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop near-duplicate documents by SimHash, keeping the lowest id in each group.

    Null and blank texts form a single group. Duplicate rows are reduced to one.
    """
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in which at least 5% of the words overlap with the benchmark.

    Other documents, including null and empty texts, are unchanged. An empty benchmark drops nothing.
    """
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode each document as token ids and flag whether the round trip is lossless.

    Returns one row per input row. Null or empty text produces no tokens.
    """
    encoded_df = encode_documents(docs, load_default_tokenizer(spark))
    return encoded_df.selectExpr(
        "doc_id", "size(token_ids) AS n_tokens", "token_ids", "lossless"
    )


STAGES = [
    ("quality_classifier", filter_quality),
    ("line_dedup", deduplicate_lines),
    ("simhash_near_dedup", deduplicate_documents),
    ("benchmark_decontamination", decontaminate),
    ("sentencepiece", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run `STAGES` on the documents in `sf_dir`, writing each output to Parquet on shared storage."""
    docs = read_table(spark, sf_dir)
    for name, stage in STAGES:
        output_dir = create_scratch_folder(spark, name)
        with scratch_scope():
            docs = write_and_reload(stage(spark, docs, sf_dir), output_dir)
    return docs


def main() -> None:
    parser = ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "data_dir", help="folder of the documents, the labels and the benchmark"
    )
    parser.add_argument("output", help="new folder for the token ids")
    args = parser.parse_args()
    run(get_session("corpus pipeline"), args.data_dir).write.parquet(args.output)


if __name__ == "__main__":
    main()
