"""Read CSV files as numbered lines with the `csv_lines` schema.

Spark's CSV reader matches columns by position, so it misaligns files with different column orders,
and it does not expose source line numbers. The files are therefore read as text. Multiline records
are not supported: quoted fields may contain commas and quotes, but not line breaks.
"""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, monotonically_increasing_id

from cardlake.errors import MissingInput
from cardlake.sources.files import Location
from cardlake.sources.scratch import staged


def _with_file_metadata(text: DataFrame) -> DataFrame:
    return text.selectExpr(
        "_metadata.file_path AS file_name",
        "_metadata.file_block_start AS split_start",
        "value AS line_text",
    )


def _require_csv_files(spark: SparkSession, path: str) -> None:
    if not Location(spark, path).exists():
        raise MissingInput(f"there are no CSV files at {path}")


def read_text(spark: SparkSession, path: str) -> DataFrame:
    """Read lines from a file, folder or glob with the file metadata `numbered_lines` requires."""
    _require_csv_files(spark, path)
    return _with_file_metadata(spark.read.text(path))


def read_growing_prefixes(
    spark: SparkSession, path: str, initial_bytes: int
) -> Iterator[DataFrame]:
    """Yield increasingly large prefixes of the `read_text` output, in file name order.

    Each prefix ends on a split boundary, so it may exceed the requested byte limit. The last
    DataFrame contains the full input.
    """
    text = read_text(spark, path)
    byte_limit = initial_bytes
    files = (
        spark.read.format("binaryFile")
        .load(path)
        .select("_metadata.file_path", "length")
    )
    file_name_col = col("file_name")
    preceding_bytes = 0
    for file_name, file_size in files.sort("file_path").toLocalIterator():
        while byte_limit <= preceding_bytes + file_size:
            starts_within_limit = col("split_start") < byte_limit - preceding_bytes
            yield text.filter(file_name_col <= file_name).filter(
                (file_name_col < file_name) | starts_within_limit
            )
            byte_limit *= 8
        preceding_bytes += file_size
    yield text


def stream_text(
    spark: SparkSession, folder: str, files_per_batch: int = 0
) -> DataFrame:
    """Stream lines from files under `folder` recursively. Each micro-batch contains whole files."""
    _require_csv_files(spark, folder)
    reader = spark.readStream.option("recursiveFileLookup", True)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return _with_file_metadata(reader.text(folder))


@contextmanager
def numbered_lines(text: DataFrame) -> Iterator[DataFrame]:
    """Assign 1-based line numbers within each file, regardless of how Spark splits the files.

    `text` must still be in its original read order. Each task numbers the lines in its split, and
    the numbers are offset by the line counts of earlier splits, so no file has to be processed by
    a single task.
    """
    split_keys = ["file_name", "split_start"]
    with staged(text.withColumn("row_id", monotonically_increasing_id())) as lines:
        split_stats = lines.groupBy(*split_keys).agg(
            count("*").alias("line_count"), F.max("row_id").alias("last_row_id")
        )
        last_line_no = F.sum("line_count").over(
            Window.partitionBy("file_name").orderBy("split_start")
        )
        line_offset = (last_line_no - col("last_row_id")).alias("shift")
        with staged(split_stats.select(*split_keys, line_offset)) as offsets_df:
            yield lines.join(offsets_df, split_keys).selectExpr(
                "file_name", "row_id + shift AS line_no", "line_text"
            )
