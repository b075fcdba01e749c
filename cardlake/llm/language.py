"""Word-level language identification for texts that may switch between languages.

A conditional random field (CRF) labels words using their affixes, character n-grams and frequency
in each language's lexicon. The lexicons are built from all training documents. The CRF is trained
on a bounded sample of passages, concatenated across languages so that it learns code-switching
from document-level labels alone.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from random import Random

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    col,
    expr,
    floor,
    least,
    lit,
    log2,
    map_from_arrays,
    posexplode,
    regexp_extract_all,
    shiftrightunsigned,
    xxhash64,
)

from cardlake.llm.crf import SequenceBatch, Crf, train_crf
from cardlake.llm.documents import flatten_struct
from cardlake.llm.words import (
    WordBatch,
    chunks,
    is_letter,
    concat_strings,
    build_list_array,
    map_texts,
    expand_ranges,
    sanitize_text,
    records,
    split_words,
)
from cardlake.session import ship_module_to_executors
from cardlake.sources.scratch import materialize, scratch_scope

ship_module_to_executors(__name__)

UNDETERMINED = "und"
MAX_PASSAGES = 8_000
LEXICON_SIZE = 20_000

_HASH_BITS = 17
_NGRAM, _AFFIX = 3, 4
_BANDS = 16
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_PASSAGE_PATTERN = r"(?s).{1,160}\S{0,40}"
_PASSAGES_PER_TEXT = 4
_NUM_BATCHES = 24
_CHUNK_BYTES = 4 * 1024 * 1024
_RESULT_SCHEMA = "lang_pred string, score double, segments array<struct<start:int, end:int, lang:string>>"


def _words(texts: pa.Array) -> WordBatch:
    return split_words(texts, is_letter)


def _spelling_features(vocabulary: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield word ids with the hashed feature ids of their n-grams, prefixes and suffixes."""
    code_points = np.frombuffer(
        concat_strings(vocabulary, "")[0].tobytes().decode().encode("utf-32-le"), "<u4"
    )
    lengths = pc.utf8_length(vocabulary).to_numpy()
    offsets, word_ids = expand_ranges(np.zeros_like(lengths), lengths)
    remaining = lengths[word_ids] - offsets
    hashes = np.zeros(len(code_points), np.uint64)
    for size in range(1, _AFFIX + 1):
        hashes = (hashes + np.roll(code_points, 1 - size)) * _HASH_MULTIPLIER
        in_bounds = remaining >= size
        is_ngram = in_bounds & (size <= _NGRAM)
        is_prefix = in_bounds & (offsets == 0)
        is_suffix = remaining == size
        for feature_type, mask in enumerate((is_ngram, is_prefix, is_suffix)):
            feature_ids = (
                hashes[mask] + feature_type
            ) * _HASH_MULTIPLIER >> 64 - _HASH_BITS
            yield word_ids[mask].astype(np.int32), feature_ids.astype(np.int32)


def _build_sequences(words: WordBatch, lexicon: pd.DataFrame) -> SequenceBatch:
    """Build the CRF input sequences, computing features once per distinct word."""
    token_ids, vocabulary = words.numbered()
    lowercased = pc.utf8_lower(vocabulary).dictionary_encode()
    vocab_indices = pc.index_in(
        pa.array(lexicon["word"], pa.string()), lowercased.dictionary
    )
    in_vocab = vocab_indices.is_valid().to_numpy(zero_copy_only=False)
    lexicon_features = (
        vocab_indices.drop_null().to_numpy(),
        lexicon["feature"].to_numpy(np.int32)[in_vocab],
    )
    word_ids, feature_ids = map(
        np.concatenate,
        zip(lexicon_features, *_spelling_features(lowercased.dictionary)),
    )
    return SequenceBatch(
        lowercased.indices.to_numpy()[token_ids], words.first, word_ids, feature_ids
    )


@dataclass(frozen=True)
class LanguageModel:
    """The sorted languages, a lexicon of (`word`, `feature`) rows and the trained CRF."""

    languages: tuple[str, ...]
    lexicon: pd.DataFrame
    crf: Crf

    def label(self, texts: pa.Array) -> pa.Array:
        """Compute the output columns of `identify_languages` for a batch of texts."""
        words = _words(texts)
        marginals, _ = self.crf.forward_backward(_build_sequences(words, self.lexicon))
        totals = np.column_stack(
            [np.bincount(words.owners, p, len(texts)) for p in marginals.T]
        )
        names = pa.array([*self.languages, UNDETERMINED])
        labels = marginals.argmax(axis=1)
        is_boundary = (
            np.diff(words.owners * len(names) + labels, prepend=-1, append=-1) != 0
        )
        first = np.flatnonzero(is_boundary[:-1])
        last = np.flatnonzero(is_boundary[1:])
        segments = records(**words.span(first, last), lang=names.take(labels[first]))
        return records(
            lang_pred=names.take(
                np.where(words.counts, totals.argmax(axis=1), len(names) - 1)
            ),
            score=(totals.max(axis=1) / np.maximum(words.counts, 1)).round(5),
            segments=build_list_array(words.owners[first], segments, len(texts)),
        )


def _word_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for lang in batch["lang"].unique():
            texts = batch["text"].filter(pc.equal(batch["lang"], lang))
            for chunk in chunks(texts, _CHUNK_BYTES):
                words, counts = _words(texts[chunk]).values.value_counts().flatten()
                columns = [
                    pa.repeat(lang.as_py(), len(words)),
                    pc.utf8_lower(words),
                    counts,
                ]
                yield pa.record_batch(columns, ["lang", "word", "uses"])


def _sample_passages(
    labelled_df: DataFrame, char_counts: dict[str, int], limit: int
) -> list[tuple]:
    """Sample up to `limit` passages by hash from anywhere in the texts, balanced by language."""
    passages_df = labelled_df.select(
        "doc_id",
        "lang",
        posexplode(regexp_extract_all("text", lit(_PASSAGE_PATTERN), 0)),
    )
    char_count = map_from_arrays(
        lit(list(char_counts)), lit(list(char_counts.values()))
    )[col("lang")]
    uniform_hash = shiftrightunsigned(xxhash64("doc_id", "pos", "col"), 11) / 2**53
    # A passage has about 160 characters, so this approximates a random rank within its language.
    sampled_df = passages_df.withColumn("rank", uniform_hash * char_count / 160).where(
        f"rank < {limit / len(char_counts)}"
    )
    return (
        sampled_df.orderBy("rank", "lang", "col")
        .limit(limit)
        .select("lang", "col")
        .collect()
    )


def _build_training_batch(
    passages: list[tuple], languages: list[str], lexicon: pd.DataFrame
) -> tuple:
    """Build a training batch, concatenating every `_PASSAGES_PER_TEXT` passages into a sequence."""
    words = _words(pa.array([text for _, text in passages], pa.string()))
    labels = np.repeat([languages.index(lang) for lang, _ in passages], words.counts)
    offsets = np.append(words.first[:-1:_PASSAGES_PER_TEXT], words.first[-1])
    return _build_sequences(words, lexicon)._replace(first=offsets), labels


@scratch_scope()
def fit_language_model(
    docs: DataFrame, max_passages: int = MAX_PASSAGES, lexicon_size: int = LEXICON_SIZE
) -> LanguageModel:
    """Train a model on the documents that have a `lang` label and contain at least one letter.

    Each language's lexicon contains the words with at least three occurrences and a relative
    frequency of at least 1 / `lexicon_size`, which caps it at `lexicon_size` words. `max_passages`
    limits the CRF's training sample. With no usable training data, the model always predicts `und`.
    """
    labelled_df = docs.select("doc_id", "lang", sanitize_text().alias("text")).dropna(
        subset="lang"
    )
    counts_df = labelled_df.mapInArrow(
        _word_counts, "lang string, word string, uses long"
    )
    counts_df = materialize(
        counts_df.groupBy("lang", "word").agg(F.sum("uses").alias("uses"))
    )
    totals = counts_df.groupBy("lang").agg(
        F.sum("uses"), expr("sum(uses * (length(word) + 1))")
    )
    if not (totals := sorted(totals.collect())):
        empty_lexicon = pd.DataFrame(columns=["word", "feature"])
        return LanguageModel(
            (UNDETERMINED,), empty_lexicon, train_crf([], 1, 1 << _HASH_BITS)
        )

    languages, word_totals, char_counts = map(list, zip(*totals))
    lang_idx = (array_position(lit(languages), col("lang")) - 1).cast("int")
    inverse_freq = lit(word_totals)[lang_idx] / col("uses")
    freq_band = least(floor(log2(inverse_freq)), lit(_BANDS - 1))
    feature_id = (1 << _HASH_BITS) + lang_idx * _BANDS + freq_band
    frequent_df = counts_df.where((col("uses") >= 3) & (inverse_freq <= lexicon_size))
    entries = frequent_df.select("word", feature_id.alias("feature")).toArrow()
    lexicon = entries.sort_by(
        [("word", "ascending"), ("feature", "ascending")]
    ).to_pandas()

    passages = _sample_passages(
        labelled_df, dict(zip(languages, char_counts)), max_passages
    )
    Random(0).shuffle(passages)
    passage_groups = filter(
        None, (passages[start::_NUM_BATCHES] for start in range(_NUM_BATCHES))
    )
    batches = [
        _build_training_batch(group, languages, lexicon) for group in passage_groups
    ]
    crf = train_crf(
        batches, len(languages), (1 << _HASH_BITS) + len(languages) * _BANDS
    )
    return LanguageModel(tuple(languages), lexicon, crf)


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Predict the language of every word (run of letters) in `text` and add three columns.

    `segments` holds the single-language spans as code point offsets. `lang_pred` is the language
    with the highest expected fraction of words, with ties broken alphabetically, and `score` is
    that fraction. Null text or text without letters gets `und`, 0 and no segments. Results depend
    only on the text, so duplicate rows get the same result. Empty input returns no rows.
    All other columns are preserved unless an output column has the same name.
    """
    return flatten_struct(docs, map_texts(model.label, _RESULT_SCHEMA, _CHUNK_BYTES))
