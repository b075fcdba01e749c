"""Tests for SimHash and multi-index hashing against brute-force reference implementations."""

from collections import Counter
from itertools import combinations
from random import Random

import pytest
import xxhash

from cardlake.llm import queries
from cardlake.llm.simhash import (
    drop_near_duplicates,
    find_hamming_edges,
    near_duplicate_groups,
)
from cardlake.sources.datasets import create_small_df
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    assert_extra_columns_preserved,
    create_documents_df,
    generate_prose,
)
from tests.test_components import reference_connected_components

ALL_BITS = 2**64 - 1


def reference_fingerprint(text: str | None) -> int:
    words = (text or "").encode().lower().split()
    shingles = [words[i : i + 3] for i in range(max(len(words) - 2, bool(words)))]
    hashes = [xxhash.xxh64_intdigest(b" ".join(shingle), 42) for shingle in shingles]
    return sum(
        (2 * sum(h >> bit & 1 for h in hashes) > len(hashes)) << bit
        for bit in range(64)
    )


def find_pairs_within_distance(fingerprints, max_distance: int) -> list[tuple]:
    pairs = combinations(fingerprints, 2)
    return [
        (a, b) for a, b in pairs if ((a ^ b) & ALL_BITS).bit_count() <= max_distance
    ]


def reference_duplicate_groups(rows: list[tuple]) -> Counter:
    fingerprints = [(doc_id, reference_fingerprint(text)) for doc_id, text in rows]
    distinct = {value for _, value in fingerprints}
    groups = reference_connected_components(
        [*find_pairs_within_distance(distinct, 2), *zip(distinct, distinct)]
    )
    group_min_ids = {}
    for group in groups:
        ids = [doc_id for doc_id, value in fingerprints if value in group]
        group_min_ids |= dict.fromkeys(group, None if None in ids else min(ids))
    return Counter(
        (doc_id, value, group_min_ids[value]) for doc_id, value in fingerprints
    )


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    """Return edge-case rows and a chain of texts, each differing from the previous by one word."""
    rng = Random(11)
    words = generate_prose(rng, 900).split()
    chain = []
    for doc_id in rng.sample(range(100, 200), 30):
        words[rng.randrange(900)] = str(doc_id)
        chain.append((doc_id, " ".join(words)))
    return [*EDGE_CASE_ROWS, (10, "two words"), (11, "a tie of votes"), *chain]


@pytest.mark.parametrize(
    ("distance", "segments", "crowd"),
    [(2, 2, 999), (2, 2, 2), (3, 4, 5), (1, 3, 0), (0, 2, 1)],
)
def test_hamming_edges_yield_same_components_as_brute_force(
    spark, distance, segments, crowd
):
    rng = Random(distance)
    fingerprints = [0, -1, *(rng.randrange(-(2**63), 2**63) for _ in range(8))]
    for _ in range(300):
        bit_masks = rng.sample(
            [-(2**63), *(1 << bit for bit in range(63))], rng.randint(1, 4)
        )
        fingerprints.append(rng.choice(fingerprints) ^ sum(bit_masks))
    df = create_small_df(
        spark, "fingerprint long", [(value,) for value in set(fingerprints)]
    )
    edges = find_hamming_edges(df, distance, segments, crowd).collect()
    pairs = find_pairs_within_distance(set(fingerprints), distance)
    assert set(map(frozenset, edges)) <= set(map(frozenset, pairs))
    assert reference_connected_components(edges) == reference_connected_components(
        pairs
    )


def test_duplicate_groups_match_reference(spark, rows):
    actual = near_duplicate_groups(create_documents_df(spark, rows)).collect()
    expected = reference_duplicate_groups(rows)
    assert (
        Counter((doc_id, value & ALL_BITS, min_id) for doc_id, value, min_id in actual)
        == expected
    )
    assert (
        len({min_id for _, _, min_id in expected})
        < len({value for _, value, _ in expected}) - 5
    )


def test_deduplication_keeps_one_row_per_group(spark, rows):
    rows = [row for row in rows if row[0] is not None]
    deduplicated_rows = drop_near_duplicates(create_documents_df(spark, rows)).collect()
    # Two different texts share doc_id 4, so it appears twice.
    min_ids = {min_id for _, _, min_id in reference_duplicate_groups(rows)}
    assert sorted(row.doc_id for row in deduplicated_rows) == sorted([4, *min_ids])
    assert_extra_columns_preserved(deduplicated_rows)


def test_handles_empty_input(spark):
    assert drop_near_duplicates(create_documents_df(spark, [])).collect() == []


def test_query_matches_reference(spark, sample_dir):
    rows = queries.read_table(spark, sample_dir).select("doc_id", "text").collect()
    expected = {
        (doc_id, f"{value:016x}", min_id)
        for doc_id, value, min_id in reference_duplicate_groups(rows)
    }
    assert sorted(queries.simhash_groups(spark, sample_dir).collect()) == sorted(
        expected
    )
