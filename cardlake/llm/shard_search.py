"""Build an FM-index over a shard of documents and search it for a block of benchmark windows."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, octet_length

from cardlake.llm.fm_index import SENTINEL, INDEX_SCHEMA, FMIndex
from cardlake.llm.words import (
    WordBatch,
    exclude_bytes,
    build_list_array,
    lengths_to_offsets,
    expand_ranges,
    sanitize_text,
    records,
    split_words,
)
from cardlake.session import ship_module_to_executors

ship_module_to_executors(__name__)

SAMPLE_RATE = 16

SEARCH_RESULT_SCHEMA = (
    "n_words bigint, item_ids array<string>, "
    "spans array<struct<first_word: int, start: int, end_word: int, end: int>>"
)
SHARD_SCHEMA = f"struct<index: {INDEX_SCHEMA}, vocabulary: array<string>, word_counts: array<bigint>>"

_is_word_byte = exclude_bytes(
    bytes(byte for byte in range(128) if not chr(byte).isalnum())
)


def tokenize_words(texts: pa.Array) -> WordBatch:
    """Split texts into runs of ASCII alphanumeric or non-ASCII characters, lowercasing only A-Z."""
    return split_words(pc.ascii_lower(texts), _is_word_byte)


@dataclass(frozen=True)
class BenchmarkWindows:
    """Sliding windows over a block of benchmark items, stored as slices of a word id array."""

    vocabulary: pa.Array
    words: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray
    items: np.ndarray
    item_ids: pa.Array


def _build_windows(
    item_ids: list[str | None], texts: list[str], window_words: int
) -> BenchmarkWindows:
    words = tokenize_words(pa.array(texts, pa.string()))
    word_ids, vocabulary = words.numbered()
    lengths = np.minimum(words.counts, window_words)
    starts, item_indices = expand_ranges(
        words.first[:-1], np.where(lengths, words.counts - lengths + 1, 0)
    )
    ids = pa.array(item_ids, pa.string())
    return BenchmarkWindows(
        vocabulary, word_ids, starts, lengths[item_indices], item_indices, ids
    )


def iter_window_blocks(
    benchmark_df: DataFrame, window_words: int, block_bytes: int
) -> Iterator[BenchmarkWindows]:
    """Yield benchmark windows in blocks of up to `block_bytes` of items, or one oversized item.

    Always yields at least one block. Items are fetched to the driver in partitions of roughly
    `block_bytes`, regardless of the source file layout.
    """
    items_df = benchmark_df.select(
        col("item_id").cast("string"), sanitize_text().alias("text")
    )
    [total_bytes] = items_df.agg(
        F.sum(octet_length(concat_ws(" ", "item_id", "text")))
    ).first()
    ids, texts, buffered_bytes = [], [], 0
    for item_id, text in items_df.repartition(
        (total_bytes or 0) // block_bytes + 1
    ).toLocalIterator():
        item_bytes = len(f"{item_id} {text}".encode())
        if ids and buffered_bytes + item_bytes > block_bytes:
            yield _build_windows(ids, texts, window_words)
            ids, texts, buffered_bytes = [], [], 0
        ids.append(item_id)
        texts.append(text)
        buffered_bytes += item_bytes
    yield _build_windows(ids, texts, window_words)


@dataclass(frozen=True)
class Shard:
    """An FM-index over a batch of texts, with its vocabulary and per-text word counts."""

    index: FMIndex
    vocabulary: pa.Array
    word_counts: np.ndarray

    @classmethod
    def of(cls, words: WordBatch) -> "Shard":
        word_ids, vocabulary = words.numbered()
        index = FMIndex.of(
            np.insert(word_ids + 1, words.first[1:], SENTINEL), SAMPLE_RATE
        )
        return cls(index, vocabulary, words.counts)

    def to_record(self) -> dict:
        """Serialize the shard to a record matching `SHARD_SCHEMA`."""
        return vars(self) | {"index": self.index.to_record()}

    @classmethod
    def from_record(cls, record: pa.StructScalar) -> "Shard":
        index = FMIndex.from_record(**record["index"].as_py())
        return cls(
            index, record["vocabulary"].values, record["word_counts"].values.to_numpy()
        )

    def search(self, windows: BenchmarkWindows) -> tuple[pd.DataFrame, pd.DataFrame]:
        """Return all occurrences of the windows and the distinct matching (`text`, `item`) pairs.

        Each occurrence has its `text` index, starting `word` offset in the shard and `length`.
        """
        symbols = (
            pc.index_in(windows.vocabulary, self.vocabulary)
            .fill_null(SENTINEL - 1)
            .to_numpy()
            + 1
        )
        start_rows, match_counts = self.index.search(
            symbols[windows.words], windows.starts, windows.lengths
        )

        # Deduplicate identical windows so each distinct phrase is located only once.
        matches = pd.DataFrame(
            {
                "row": start_rows,
                "rows": match_counts,
                "length": windows.lengths,
                "item": windows.items,
            }
        )[match_counts > 0].drop_duplicates()
        phrases = matches.drop(columns="item").drop_duplicates()
        rows, phrase_indices = expand_ranges(
            phrases["row"].to_numpy(), phrases["rows"].to_numpy()
        )
        positions = self.index.locate(rows)
        text_indices = (
            np.searchsorted(
                lengths_to_offsets(self.word_counts + 1), positions, "right"
            )
            - 1
        )
        occurrences = phrases.iloc[phrase_indices].assign(text=text_indices)
        matched_items = (
            occurrences.drop_duplicates()
            .merge(matches)[["text", "item"]]
            .drop_duplicates()
        )
        return occurrences.assign(
            word=positions - text_indices
        ), matched_items.sort_values("text")


def search_texts(windows: BenchmarkWindows, texts: pa.Array) -> pa.Array:
    """Index and search the texts as one shard, returning a `SEARCH_RESULT_SCHEMA` record each."""
    words = tokenize_words(texts)
    occurrences, matched_items = Shard.of(words).search(windows)
    item_ids = windows.item_ids.take(matched_items["item"].to_numpy())
    return records(
        n_words=words.counts,
        item_ids=build_list_array(
            matched_items["text"].to_numpy(), item_ids, len(texts)
        ),
        spans=_merge_matched_spans(
            words, *occurrences[["word", "length"]].to_numpy().T
        ),
    )


def _merge_matched_spans(
    words: WordBatch, starts: np.ndarray, lengths: np.ndarray
) -> pa.Array:
    """Merge overlapping or adjacent occurrences into maximal spans within each text."""
    size = len(words.values) + 1
    coverage = np.cumsum(
        np.bincount(starts, None, size) - np.bincount(starts + lengths, None, size)
    )
    matched_words = np.flatnonzero(coverage)
    is_boundary = (
        np.diff(matched_words + words.owners[matched_words], prepend=-2, append=-2) != 1
    )
    first_words = matched_words[is_boundary[:-1]]
    last_words = matched_words[is_boundary[1:]]
    text_indices = words.owners[first_words]
    offsets = words.span(first_words, last_words)
    spans = records(
        first_word=(first_words - words.first[text_indices]).astype(np.int32),
        start=offsets["start"],
        end_word=(last_words + 1 - words.first[text_indices]).astype(np.int32),
        end=offsets["end"],
    )
    return build_list_array(text_indices, spans, len(words.counts))
