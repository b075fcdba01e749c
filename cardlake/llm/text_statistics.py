"""Language-independent character, word and line statistics for texts."""

import string

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from cardlake.llm.words import WordBatch, exclude_bytes, is_non_whitespace, split_words
from cardlake.session import ship_module_to_executors

ship_module_to_executors(__name__)

STATISTICS = (
    "capitals",
    "digits",
    "punctuation",
    "symbols",
    "spaces",
    "log_words",
    "log_word_length",
    "short_words",
    "top_word",
    "vocabulary_growth",
    "stutter",
    "repeated_trigrams",
    "log_words_per_line",
    "finished_lines",
    "repeated_lines",
)

_PUNCTUATION = ".,;:?'\"()-"
_CHARACTER_CLASSES = {
    "capitals": string.ascii_uppercase,
    "digits": string.digits,
    "punctuation": _PUNCTUATION,
    "symbols": "".join(sorted(set(string.punctuation) - set(_PUNCTUATION))),
    "spaces": string.whitespace,
}
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_is_line_byte = exclude_bytes(b"\n")


def _mean_per_text(words: WordBatch, values: np.ndarray) -> np.ndarray:
    """Average the per-word `values` within each text."""
    return np.bincount(words.owners, values, len(words.counts)) / np.maximum(
        words.counts, 1
    )


def _repetition_counts(
    words: WordBatch, keys: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct count and maximum frequency of the 32-bit `keys` in each text."""
    unique_keys, counts = np.unique(words.owners << 32 | keys, return_counts=True)
    max_counts = np.zeros(len(words.counts), np.int64)
    np.maximum.at(max_counts, unique_keys >> 32, counts)
    return np.bincount(unique_keys >> 32, minlength=len(words.counts)), max_counts


def _character_statistics(lines: WordBatch) -> dict[str, np.ndarray]:
    sizes = np.diff(lines.text_offsets)
    stats = {}
    for name, chars in _CHARACTER_CLASSES.items():
        positions = np.flatnonzero(~exclude_bytes(chars.encode())(lines.data))
        # The square root spreads out small ratios, where differences are most informative.
        stats[name] = np.sqrt(
            np.diff(np.searchsorted(positions, lines.text_offsets)) / sizes
        )
    return stats


def _word_statistics(words: WordBatch) -> dict[str, np.ndarray]:
    word_ids = words.numbered()[0].astype(np.uint64) + 1
    positions = np.arange(len(word_ids)) - words.first[words.owners]
    lag1_ids, lag2_ids = (
        np.where(positions >= lag, np.roll(word_ids, lag), 0) for lag in (1, 2)
    )
    trigram_hashes = (
        (lag2_ids * _HASH_MULTIPLIER + lag1_ids) * _HASH_MULTIPLIER + word_ids
    ) * _HASH_MULTIPLIER >> 32
    distinct_words, top_word_counts = _repetition_counts(
        words, word_ids.astype(np.int64)
    )
    distinct_trigrams, _ = _repetition_counts(words, trigram_hashes.astype(np.int64))
    lengths = words.ends - words.starts
    num_words = np.maximum(words.counts, 1)
    return {
        "log_words": np.log1p(words.counts),
        "log_word_length": np.log1p(_mean_per_text(words, lengths)),
        "short_words": _mean_per_text(words, lengths <= 3),
        "top_word": np.maximum(top_word_counts - 1, 0) / num_words,
        "vocabulary_growth": np.log1p(distinct_words) / np.log1p(num_words),
        "stutter": _mean_per_text(words, word_ids == lag1_ids),
        "repeated_trigrams": (words.counts - distinct_trigrams) / num_words,
    }


def _line_statistics(
    lines: WordBatch, word_counts: np.ndarray
) -> dict[str, np.ndarray]:
    distinct_lines, _ = _repetition_counts(lines, lines.numbered()[0])
    has_terminal_punctuation = pc.match_substring_regex(
        lines.values, r"[.?!][\s\"')]*$"
    )
    num_lines = np.maximum(lines.counts, 1)
    return {
        "log_words_per_line": np.log1p(word_counts / num_lines),
        "finished_lines": _mean_per_text(
            lines, has_terminal_punctuation.to_numpy(zero_copy_only=False)
        ),
        "repeated_lines": (lines.counts - distinct_lines) / num_lines,
    }


def compute_text_statistics(texts: pa.Array) -> np.ndarray:
    """Return one row of `STATISTICS` per text. All values are finite and cover the full text."""
    words = split_words(pc.ascii_lower(texts), is_non_whitespace)
    lines = split_words(texts, _is_line_byte)
    stats = (
        _character_statistics(lines)
        | _word_statistics(words)
        | _line_statistics(lines, words.counts)
    )
    return np.column_stack([stats[name] for name in STATISTICS])
