"""Near-duplicate document detection using SimHash and multi-index hashing.

Fingerprints within a small Hamming distance are even closer in at least one segment. Each segment
is therefore indexed separately, every fingerprint probes a small Hamming ball in each index, and
candidates are verified on all 64 bits. Identical fingerprints are deduplicated first.

A hot bucket would produce a quadratic number of pairs. Its fingerprints are instead matched on
their Hamming midpoints, which has a fixed cost per fingerprint regardless of bucket size.
"""

from functools import partial
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    col,
    explode,
    expr,
    from_json,
    inline,
    isnull,
    lit,
    struct,
    when,
)

from cardlake.llm.documents import document_key, deduplicate_documents
from cardlake.llm.words import (
    concat_strings,
    map_texts,
    is_non_whitespace,
    expand_ranges,
    split_words,
)
from cardlake.operators.components import connected_components
from cardlake.operators.joins import prepare_lookup_table
from cardlake.session import ship_module_to_executors
from cardlake.sources.scratch import materialize

ship_module_to_executors(__name__)

SHINGLE_WORDS = 3
MAX_DISTANCE = 2
NUM_SEGMENTS = 2
HOT_BUCKET_THRESHOLD = 32

_FINGERPRINT_BITS = 64
_SEED = 42


def _compute_fingerprints(shingle_words: int, texts: pa.Array) -> pa.Array:
    words = split_words(pc.ascii_lower(texts), is_non_whitespace)
    shingle_lengths = np.minimum(words.counts, shingle_words)
    shingle_counts = np.where(shingle_lengths, words.counts - shingle_lengths + 1, 0)
    first_words, text_indices = expand_ranges(words.first[:-1], shingle_counts)
    data, offsets = concat_strings(words.values, " ")
    buffer = data.tobytes()
    digest = xxhash.xxh64_intdigest
    bounds = zip(
        offsets[first_words].tolist(),
        (offsets[first_words + shingle_lengths[text_indices]] - 1).tolist(),
    )
    hashes = np.array(
        [digest(buffer[start:end], _SEED) for start, end in bounds], np.uint64
    )

    non_empty = np.flatnonzero(shingle_counts)
    starts = np.searchsorted(text_indices, non_empty)
    fingerprints = np.zeros(len(texts), np.uint64)
    # Count two bit positions per pass, one in each 32-bit half of the hash.
    for bit in range(_FINGERPRINT_BITS // 2):
        packed_counts = np.add.reduceat(hashes >> bit & (1 << 32 | 1), starts)
        for position, count in (
            (bit, packed_counts & 0xFFFFFFFF),
            (bit + 32, packed_counts >> 32),
        ):
            fingerprints[non_empty] |= (2 * count > shingle_counts[non_empty]).astype(
                np.uint64
            ) << position
    return pa.array(fingerprints.view(np.int64))


def fingerprint(shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute the 64-bit SimHash of the full `text`.

    Words are split on ASCII whitespace, and only A-Z are lowercased. A bit is set if it is set in
    more than half of the shingles' XXH64 hashes, including duplicates, so ties give 0. A text with
    fewer than `shingle_words` words is one shingle. Null texts and texts without words hash to zero.
    """
    return map_texts(partial(_compute_fingerprints, shingle_words), "long")


def _bitmask(bits: range | tuple[int, ...]) -> int:
    """Return a signed 64-bit integer with only the given bits set."""
    return sum(
        -(1 << bit) if bit == _FINGERPRINT_BITS - 1 else 1 << bit for bit in bits
    )


def _hamming_ball_masks(bits: range, radius: int) -> Column:
    """Return all XOR masks that flip at most `radius` of the given `bits`."""
    masks = [
        _bitmask(subset)
        for size in range(radius + 1)
        for subset in combinations(bits, size)
    ]
    return from_json(lit(str(masks)), "array<bigint>")


def _build_segment_index(
    fingerprints_df: DataFrame, max_distance: int, num_segments: int
) -> DataFrame:
    """Index each fingerprint `b` by `segment` and `key`, with the XOR masks to probe in `flips`.

    By the pigeonhole principle, if the sum of (radius + 1) over all segments exceeds the distance,
    at least one segment matches within its radius.
    """
    radius, remainder = divmod(max_distance, num_segments)
    entries = []
    for segment in range(min(num_segments, max_distance + 1)):
        bits = range(
            _FINGERPRINT_BITS * segment // num_segments,
            _FINGERPRINT_BITS * (segment + 1) // num_segments,
        )
        entries.append(
            struct(
                lit(segment).alias("segment"),
                col("b").bitwiseAND(_bitmask(bits)).alias("key"),
                _hamming_ball_masks(bits, radius - (segment > remainder)).alias(
                    "flips"
                ),
            )
        )
    return fingerprints_df.toDF("b").select("b", inline(array(*entries)))


def _edges_via_midpoints(fingerprints_df: DataFrame, max_distance: int) -> DataFrame:
    """Return edges that give fingerprints `a` the same connectivity as all pairs within `max_distance`.

    Each such pair has a midpoint at half the distance from both. Every fingerprint around a midpoint
    is within `max_distance` of the smallest one inside the rounded-down radius, so it only needs
    an edge to that one.
    """
    probes_df = fingerprints_df.select(
        "a",
        explode(
            _hamming_ball_masks(range(_FINGERPRINT_BITS), -(-max_distance // 2))
        ).alias("flip"),
    )
    inner_fingerprint = when(bit_count("flip") <= max_distance // 2, col("a"))
    representative = F.min(inner_fingerprint).over(Window.partitionBy(expr("a ^ flip")))
    return probes_df.select("a", representative.alias("b")).filter("a != b")


def find_hamming_edges(
    fingerprints_df: DataFrame,
    max_distance: int = MAX_DISTANCE,
    num_segments: int = NUM_SEGMENTS,
    hot_bucket_threshold: int = HOT_BUCKET_THRESHOLD,
) -> DataFrame:
    """Find edges (`a`, `b`) in a materialized, single-column DataFrame of distinct fingerprints.

    No edge exceeds a Hamming distance of `max_distance`, and any two fingerprints within it are
    connected by a path. Segments should be about log2(number of fingerprints) bits wide. Buckets
    larger than `hot_bucket_threshold` are handled separately. Neither setting affects connectivity.
    """
    join_keys = ["segment", "key"]
    index_df = _build_segment_index(fingerprints_df, max_distance, num_segments)
    hot_buckets_df = prepare_lookup_table(
        index_df.groupBy(*join_keys)
        .count()
        .filter(f"count > {hot_bucket_threshold}")
        .select(*join_keys)
    )
    regular_entries_df = index_df.drop("flips").join(hot_buckets_df, join_keys, "anti")
    # Each hot bucket becomes one sentinel row with a null fingerprint, so probes can detect it.
    entries_df = materialize(
        regular_entries_df.unionByName(hot_buckets_df, allowMissingColumns=True)
    )

    # Pairs are symmetric, so probe in one direction only.
    probes_df = index_df.selectExpr(
        "b AS a", "segment", "key AS own", "explode(flips) AS flip"
    )
    probes_df = probes_df.selectExpr("a", "segment", "own ^ flip AS key").filter(
        "key <= own"
    )
    is_within_distance = bit_count(expr("a ^ b")).between(1, max_distance)
    joined_df = probes_df.join(entries_df, join_keys).filter(
        isnull("b") | is_within_distance
    )
    matches_df = materialize(joined_df.select("a", "b"))
    hot_fingerprints_df = matches_df.filter("b IS NULL").select("a").distinct()
    return matches_df.filter("b IS NOT NULL").union(
        _edges_via_midpoints(hot_fingerprints_df, max_distance)
    )


def _groups(docs: DataFrame, shingle_words: int, max_distance: int) -> DataFrame:
    """Return each row's `document` key and `fingerprint`, with its group's minimum key as `keeper`."""
    keyed_df = docs.select(document_key().alias("document"), "text")
    keyed_df = materialize(
        keyed_df.select("document", fingerprint(shingle_words).alias("fingerprint"))
    )
    fingerprints_df = materialize(
        keyed_df.groupBy("fingerprint").agg(F.min("document").alias("keeper"))
    )
    components_df = connected_components(
        find_hamming_edges(fingerprints_df.select("fingerprint"), max_distance)
    )
    members_df = fingerprints_df.join(
        components_df, expr("fingerprint = node"), "left"
    ).selectExpr("fingerprint", "keeper", "coalesce(leader, fingerprint) AS leader")
    min_keys_df = prepare_lookup_table(
        members_df.groupBy("leader").agg(F.min("keeper").alias("keeper"))
    )
    representatives_df = (
        members_df.drop("keeper").join(min_keys_df, "leader").drop("leader")
    )
    return keyed_df.join(prepare_lookup_table(representatives_df), "fingerprint")


def near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return `doc_id`, `fingerprint` and `component_id` for every row of `docs`.

    Documents are connected if their fingerprints differ in at most `max_distance` bits.
    `component_id` is the smallest id in the connected component, with nulls first. Null texts and
    texts without words have fingerprint zero and are matched like any other. Duplicate rows are
    preserved, other columns are ignored, and empty input returns no rows.
    """
    return _groups(docs, shingle_words, max_distance).selectExpr(
        "document.doc_id", "fingerprint", "keeper.doc_id AS component_id"
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep exactly one unmodified row, with the smallest id, per `near_duplicate_groups` group."""
    representatives_df = _groups(docs, shingle_words, max_distance).filter(
        "document = keeper"
    )
    return deduplicate_documents(
        docs, representatives_df.groupBy("document").agg(F.count("*").alias("copies"))
    )
