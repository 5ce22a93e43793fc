"""Test SimHash grouping against a brute-force pairwise comparison."""

import random
from collections import defaultdict
from itertools import combinations

import numpy as np
import pytest
from xxhash import xxh64

from ledgerlace.llm import jobs
from ledgerlace.llm.simhash import (
    drop_near_duplicates,
    index_fingerprints,
    key_masks,
    cluster_fingerprints,
    near_duplicate_groups,
)
from tests.llm.support import (
    make_documents_df,
    lower_ascii,
    make_edge_case_documents,
    generate_text,
    read_stored_rows,
    split_on_whitespace,
)
from tests.support import reference_connected_components, create_df, sort_rows, rows


def reference_fingerprint(text: str | None) -> int:
    words = split_on_whitespace(lower_ascii(text))
    shingles = (
        [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))]
        if words
        else []
    )
    hashes = np.array(
        [xxh64(shingle.encode(), seed=42).intdigest() for shingle in shingles],
        np.uint64,
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def reference_components(
    fingerprints: set[int], max_distance: int = 3
) -> dict[int, int]:
    pairs = [
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if (a ^ b).bit_count() <= max_distance
    ]
    return reference_connected_components(
        [(pair, node) for pair in pairs for node in pair]
    )


def reference_groups(docs: list[tuple]) -> list[tuple]:
    doc_fingerprints = [(doc_id, reference_fingerprint(text)) for doc_id, text in docs]
    components = reference_components({value for _, value in doc_fingerprints})
    min_doc_ids = {}
    for doc_id, value in sorted(
        pair for pair in doc_fingerprints if pair[0] is not None
    ):
        min_doc_ids.setdefault(components.get(value, value), doc_id)
    return sort_rows(
        (i, f"{value:016x}", min_doc_ids.get(components.get(value, value)))
        for i, value in doc_fingerprints
    )


def test_sample_documents_match_reference(spark, sample):
    expected = reference_groups(read_stored_rows(sample, "documents", "doc_id", "text"))
    assert len({row[2] for row in expected}) < len(expected)
    assert rows(jobs.group_near_duplicates(spark, sample)) == expected


def test_handles_edge_cases_and_large_near_duplicate_cluster(spark):
    near_duplicates = [
        (100 + n, f"{generate_text(9, 150)} {generate_text(n, 2)}") for n in range(150)
    ]
    docs = make_edge_case_documents() + near_duplicates
    expected = reference_groups(docs)
    assert len({row[2] for row in expected}) + 50 < len({row[1] for row in expected})
    assert (
        rows(near_duplicate_groups(make_documents_df(spark, docs), block_size=8))
        == expected
    )


@pytest.mark.parametrize("max_distance", range(8))
def test_at_least_one_key_is_unchanged_within_max_distance(max_distance):
    masks = key_masks(max_distance)
    for changed_bytes in combinations(range(8), max_distance):
        assert any(
            not mask & sum(1 << 8 * byte for byte in changed_bytes) for mask in masks
        )


@pytest.mark.parametrize("max_distance, block_size", [(3, 1_000), (3, 4), (5, 16)])
def test_clusters_match_reference_for_any_block_size(spark, max_distance, block_size):
    rng = random.Random(max_distance)
    fingerprints = [0, 2**64 - 1, 2**63]
    while len(fingerprints) < 400:
        flipped_bits = rng.sample(
            range(64), rng.randint(max_distance - 1, max_distance + 1)
        )
        fingerprints.append(
            rng.choice(fingerprints) ^ sum(1 << bit for bit in flipped_bits)
        )
    signed_df = create_df(
        spark,
        [(value - (value >> 63 << 64),) for value in set(fingerprints)],
        "fingerprint long",
    )
    cluster_rows = rows(cluster_fingerprints(signed_df, max_distance, block_size))
    actual = reference_connected_components(
        (component, value % 2**64) for value, component in cluster_rows
    )
    assert actual == reference_components(set(fingerprints), max_distance)


def test_skewed_buckets_are_split_without_losing_pairs(spark):
    rng = random.Random(0)
    variable_bits = [*range(23), 63]
    fingerprints = {
        sum(1 << bit for bit in variable_bits if rng.random() < 0.2) for _ in range(600)
    }
    signed_df = create_df(
        spark,
        [(value - (value >> 63 << 64),) for value in fingerprints],
        "fingerprint long",
    )
    buckets = defaultdict(list)
    for mask, bits, value, length in rows(
        index_fingerprints(signed_df, max_distance=3, max_length=100)
    ):
        buckets[mask, bits, length].append(value % 2**64)
    assert all(
        2 <= len(members) == length <= 100
        for (_, _, length), members in buckets.items()
    )
    candidate_pairs = {
        pair
        for members in buckets.values()
        for pair in combinations(sorted(members), 2)
    }
    expected_pairs = {
        (a, b)
        for a, b in combinations(sorted(fingerprints), 2)
        if (a ^ b).bit_count() <= 3
    }
    assert expected_pairs and expected_pairs <= candidate_pairs


def test_keeps_exactly_one_row_per_group(spark):
    long_text = generate_text(1, 2_000)
    other_text = generate_text(2, 50)
    docs = [
        (5, long_text),
        *[(3, f"{long_text} more")] * 2,
        (None, long_text),
        (3, other_text),
        (8, None),
        (9, " "),
    ]
    deduped_df = drop_near_duplicates(
        make_documents_df(
            spark, [*docs, (None, "alone"), (None, "ALONE"), (None, "alone")]
        )
    )
    assert [(i, lower_ascii(text)) for i, text in rows(deduped_df)] == sort_rows(
        [(None, "alone"), (3, f"{long_text} more"), (3, other_text), (8, "")]
    )
