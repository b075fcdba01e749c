"""Executor-side text utilities: size-bounded chunking and vectorized tokenization."""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, coalesce, lit, make_valid_utf8

from cardlake.session import ship_module_to_executors

ship_module_to_executors(__name__)

CHUNK_BYTES = 2 * 1024 * 1024

BytePredicate = Callable[[np.ndarray], np.ndarray]


def sanitize_text() -> Column:
    """Return the `text` column with nulls replaced by "" and invalid UTF-8 by U+FFFD."""
    return make_valid_utf8(coalesce("text", lit("")))


def chunks(texts: pa.Array, chunk_bytes: int = CHUNK_BYTES) -> Iterator[slice]:
    """Return consecutive slices of `texts`, each covering at most `chunk_bytes` plus one text."""
    byte_offsets = lengths_to_offsets(pc.binary_length(texts).to_numpy())[:-1]
    chunk_starts = np.flatnonzero(
        np.diff(byte_offsets // chunk_bytes, prepend=-1)
    ).tolist()
    return map(slice, chunk_starts, [*chunk_starts[1:], len(texts)])


def map_texts(
    func: Callable[[pa.Array], pa.Array],
    result_type: str,
    chunk_bytes: int = CHUNK_BYTES,
) -> Column:
    """Apply `func` to the `text` column in chunks. `func` must return one value per text."""

    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            for chunk in chunks(texts, chunk_bytes):
                yield func(texts[chunk])

    # Mark the UDF nondeterministic so that a filter on its result does not evaluate it twice.
    return arrow_udf(apply, result_type).asNondeterministic()(sanitize_text())


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert lengths to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def expand_ranges(
    starts: np.ndarray, lengths: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Expand integer ranges into a flat array of values and the range index of each value."""
    range_indices = np.repeat(np.arange(len(starts)), lengths)
    return (
        np.arange(len(range_indices))
        + (starts - lengths_to_offsets(lengths)[:-1])[range_indices],
        range_indices,
    )


def build_list_array(
    parent_indices: np.ndarray, values: pa.Array, num_lists: int
) -> pa.Array:
    """Group `values` into `num_lists` lists by `parent_indices`, which must be sorted ascending."""
    offsets = np.searchsorted(parent_indices, np.arange(num_lists + 1))
    return pa.ListArray.from_arrays(offsets.astype(np.int32), values)


def records(**fields: np.ndarray | pa.Array) -> pa.Array:
    """Build a struct array from equal-length field arrays."""
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def concat_strings(strings: pa.Array, terminator: str) -> tuple[np.ndarray, np.ndarray]:
    """Append `terminator` to each string and return the concatenated bytes and string offsets."""
    terminated = pc.binary_join_element_wise(strings.cast(pa.string()), "", terminator)
    offsets = lengths_to_offsets(pc.binary_length(terminated).to_numpy())
    return np.frombuffer(terminated.buffers()[2], np.uint8, offsets[-1]), offsets


def exclude_bytes(separators: bytes) -> BytePredicate:
    """Return a predicate that matches bytes not in `separators`."""
    table = bytes(byte not in separators for byte in range(256))
    return lambda data: np.frombuffer(data.tobytes().translate(table), bool)


is_non_whitespace = exclude_bytes(b" \t\n\v\f\r")


def is_letter(data: np.ndarray) -> np.ndarray:
    """Return a mask of the UTF-8 bytes that belong to a Unicode letter."""
    mask = (data | 0x20) - ord("a") < 26
    non_ascii = np.flatnonzero(data >= 0x80)
    characters = np.frombuffer(
        data[non_ascii].tobytes().decode().encode("utf-32-le"), "<U1"
    )
    mask[non_ascii] = np.strings.isalpha(characters)[
        np.cumsum(data[non_ascii] >= 0xC0) - 1
    ]
    return mask


@dataclass(frozen=True)
class WordBatch:
    """The flattened words of a batch of texts. Text `t` spans indices `first[t]:first[t + 1]`."""

    values: pa.Array
    first: np.ndarray
    data: np.ndarray
    text_offsets: np.ndarray
    starts: np.ndarray
    ends: np.ndarray

    @cached_property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.first)

    @cached_property
    def owners(self) -> np.ndarray:
        """The index of the text that contains each word."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    def numbered(self) -> tuple[np.ndarray, pa.Array]:
        """Dictionary-encode the words and return the indices and the dictionary."""
        encoded = self.values.dictionary_encode()
        return encoded.indices.to_numpy(), encoded.dictionary

    def span(self, first: np.ndarray, last: np.ndarray) -> dict[str, np.ndarray]:
        """Convert inclusive word ranges to `start` and `end` code point offsets in their texts."""
        continuations = np.flatnonzero(self.data & 0xC0 == 0x80)
        text_starts = self.text_offsets[self.owners[first]]
        origin, start, end = (
            (offset - np.searchsorted(continuations, offset)).astype(np.int32)
            for offset in (text_starts, self.starts[first], self.ends[last])
        )
        return {"start": start - origin, "end": end - origin}


def split_words(texts: pa.Array, is_word_byte: BytePredicate) -> WordBatch:
    """Tokenize into maximal runs of bytes matching `is_word_byte`, which must reject line feeds."""
    data, offsets = concat_strings(texts, "\n")
    word_mask = is_word_byte(data)
    boundaries = np.flatnonzero(np.diff(word_mask, prepend=False))
    starts, ends = boundaries[0::2], boundaries[1::2]
    word_offsets = lengths_to_offsets(ends - starts).astype(np.int32)
    values = pa.StringArray.from_buffers(
        len(starts), pa.py_buffer(word_offsets), pa.py_buffer(data[word_mask])
    )
    return WordBatch(
        values, np.searchsorted(starts, offsets), data, offsets, starts, ends
    )
