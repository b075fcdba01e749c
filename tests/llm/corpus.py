"""Small synthetic corpora for the tests."""

from collections.abc import Iterable
from random import Random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from cardlake.sources.datasets import create_small_df

LONG_TEXT = " ".join(f"w{i % 9973}x{i % 7}" for i in range(40_000))

# Null and duplicate ids, duplicate rows, and texts that are null, blank, non-ASCII or very long.
EDGE_CASE_ROWS = [
    (1, None),
    (2, ""),
    (3, " \n\t\n"),
    (4, "One"),
    (4, "One"),
    (4, "another text under the same id"),
    (None, "no id"),
    (None, None),
    (5, "oNE"),
    (6, "\ufeffÄÖ ǅ 漢字 \U0001f642\x00 İß\r\nend\n"),
    (-7, "12 + 3 = 15 !!!"),
    (8, LONG_TEXT),
    (9, "a" * 50_000),
]

# Column names that could collide with the operators' temporary columns.
COLLIDING_COLUMNS = (
    "_work",
    "_WORK_",
    "row",
    "document",
    "key",
    "line",
    "count",
    "candidate",
    "a.b c",
)


def create_documents_df(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Create a DataFrame from (doc_id, text) rows, adding a null `lang` and `COLLIDING_COLUMNS`."""
    docs = create_small_df(spark, "doc_id long, text string", list(rows)).repartition(2)
    extra_columns = (lit(name).alias(name) for name in COLLIDING_COLUMNS)
    return docs.select("*", lit(None).cast("string").alias("lang"), *extra_columns)


def numbered(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    return create_documents_df(spark, enumerate(texts))


def assert_extra_columns_preserved(rows: list) -> None:
    assert all(row[name] == name for row in rows for name in COLLIDING_COLUMNS)


def generate_prose(
    rng: Random, n_words: int, syllables: str = "ka lo mi tu ren sa vi do"
) -> str:
    """Generate sentences of random words built from the space-separated `syllables`."""
    syllable_list = syllables.split()
    words = (
        "".join(rng.choices(syllable_list, k=rng.randint(1, 4))) for _ in range(n_words)
    )
    return (
        " ".join(word + "." * (rng.random() < 0.1) for word in words).capitalize() + "."
    )


def get_query_plan(df: DataFrame, capsys) -> str:
    df.explain()
    return capsys.readouterr().out
