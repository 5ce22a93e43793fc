"""Near-duplicate detection with SimHash (Charikar, 2002), using a byte-position index and count filter.

Fingerprints within Hamming distance d match in at least 8 - d of their 8 bytes. The index buckets
fingerprints by their (position, byte) values. Candidate pairs from the same bucket are filtered on
that minimum number of matching bytes, then verified by their exact Hamming distance.

A bucket keyed by a single byte would hold 1/256 of the corpus, so each bucket is instead keyed by
four byte positions, chosen so that any 8 - d positions contain at least one key. No match is missed,
and a bucket holds about one in four billion fingerprints. Large clusters of near duplicates still
create skewed buckets, which are split on additional bits until the work per fingerprint is bounded.
"""

from collections.abc import Iterator
from functools import partial
from itertools import combinations, islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from ledgerlace.graph.arrays import label_components
from ledgerlace.graph.components import cluster_members
from ledgerlace.llm.batches import map_texts
from ledgerlace.llm.rows import row_key
from ledgerlace.plans.checkpoints import checkpoint, materialize
from ledgerlace.plans.skew import (
    first_per_group,
    skew_join,
    union_all,
    with_group_totals,
)

HASH_SEED = 42
FINGERPRINT_BYTES = 8
KEY_BYTES = 4
# Larger buckets are divided into blocks of about this size. A task holds two blocks at a time.
BLOCK_SIZE = 1000
# All pairs of blocks in a bucket are compared, so a bucket with more blocks than this is split instead.
MAX_BLOCKS = 8
SHINGLES_PER_VOTE = 50_000

_BUCKET_COLUMNS = ("mask", "bits")
_LOWEST_BIT_OF_EACH_BYTE = np.uint64(0x0101010101010101)


def near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 3,
    block_size: int = BLOCK_SIZE,
) -> DataFrame:
    """Return ``(doc_id, fingerprint, component_id)`` for every row of ``docs``.

    The fingerprint is formatted as 16 hex digits. Each bit is set if it is set in more than half of
    the XXH64 hashes of the text's shingles; ties give 0. Words are split on ASCII whitespace, with
    A-Z lowercased. A text with fewer than ``shingle_words`` words is a single shingle. Null text or
    text without words has fingerprint zero.

    Fingerprints are connected if their Hamming distance is at most ``max_distance``. ``component_id``
    is the smallest id in the connected component, and is null only if all of its ids are null.
    """
    return _assign_duplicate_groups(
        docs, shingle_words, max_distance, block_size
    ).select(
        "row_key.doc_id",
        F.format_string("%016x", "fingerprint").alias("fingerprint"),
        F.col("leader.doc_id").alias("component_id"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 3,
    block_size: int = BLOCK_SIZE,
) -> DataFrame:
    """Deduplicate to exactly one row per :func:`near_duplicate_groups` group, keeping the smallest id.

    Ties on the id are broken by a hash of the row's values, so the result is deterministic.
    """
    groups = _assign_duplicate_groups(docs, shingle_words, max_distance, block_size)
    canonical_keys = groups.filter("row_key = leader").select("row_key").distinct()
    keyed_docs = docs.select(F.struct("*").alias("row"), row_key())
    deduplicated = first_per_group(
        keyed_docs, ["row_key"], F.xxhash64(F.col("row").cast("string"))
    )
    return deduplicated.join(canonical_keys, "row_key", "left_semi").select("row.*")


def fingerprint(text: bytes, shingle_words: int = 3) -> int:
    """Compute the SimHash of a text as a signed 64-bit integer."""
    words = text.lower().split()
    shifted_words = (
        islice(words, start, None) for start in range(min(shingle_words, len(words)))
    )
    hashes = map(
        xxh64_intdigest, map(b" ".join, zip(*shifted_words)), repeat(HASH_SEED)
    )
    bit_votes = np.zeros(64, np.int64)
    while len(hash_batch := np.fromiter(islice(hashes, SHINGLES_PER_VOTE), np.uint64)):
        set_bit_counts = (
            np.unpackbits(hash_batch.view(np.uint8))
            .reshape(-1, 64)
            .sum(axis=0, dtype=np.uint16)
        )
        bit_votes += 2 * set_bit_counts.astype(np.int64) - len(hash_batch)
    return int(np.packbits(bit_votes > 0).view(np.int64)[0])


def cluster_fingerprints(
    fingerprints: DataFrame, max_distance: int, block_size: int = BLOCK_SIZE
) -> DataFrame:
    """Cluster distinct ``fingerprints`` into ``(fingerprint, component)`` rows, omitting singletons."""
    blocks = index_fingerprints(
        fingerprints, max_distance, MAX_BLOCKS * block_size
    ).selectExpr(
        *_BUCKET_COLUMNS,
        "fingerprint",
        f"pmod(xxhash64(fingerprint), ceil(length / {block_size})) AS block",
        f"explode(sequence(0, ceil(length / {block_size}) - 1)) AS partner",
    )
    tile_key = (
        *_BUCKET_COLUMNS,
        F.least("block", "partner"),
        F.greatest("block", "partner"),
    )
    tiles = (
        blocks.groupBy(*tile_key)
        .agg(F.collect_list("fingerprint").alias("members"))
        .select("members")
    )
    edges = tiles.mapInArrow(
        partial(_link_tiles, max_distance=max_distance), "root long, member long"
    )
    memberships = edges.distinct().selectExpr(
        "string(root) AS link", "string(member) AS id"
    )
    return cluster_members(memberships).selectExpr(
        "bigint(id) AS fingerprint", "component"
    )


def index_fingerprints(
    fingerprints: DataFrame, max_distance: int, max_length: int
) -> DataFrame:
    """Build an index ``(mask, bits, fingerprint, length)`` that buckets fingerprints by their masked bits.

    Any two fingerprints within ``max_distance`` share a bucket. Bucket sizes range from 2 to the larger
    of ``max_length`` and 2^max_distance, since a smaller bucket may have too few bits to split on.
    """
    max_length = max(max_length, 2**max_distance)
    masks = F.array(*(F.lit(mask).cast("long") for mask in key_masks(max_distance)))
    entries = fingerprints.select("fingerprint", F.explode(masks).alias("mask"))
    aggregates = F.count("*").alias("length"), F.expr(
        "bit_or(fingerprint) ^ bit_and(fingerprint) AS varying"
    )
    is_oversized = F.col("length") > max_length
    final_postings = []
    while True:
        postings = entries.withColumn("bits", F.expr("fingerprint & mask"))
        bucket_stats = (
            postings.groupBy(*_BUCKET_COLUMNS).agg(*aggregates).filter("length > 1")
        )
        buckets = checkpoint(bucket_stats, F.count_if(is_oversized).alias("n_long"))
        final_postings.append(
            skew_join(
                postings,
                buckets.rows.filter(~is_oversized).drop("varying"),
                _BUCKET_COLUMNS,
            )
        )
        if not buckets.measured["n_long"]:
            return union_all(final_postings)
        split_masks = buckets.rows.filter(is_oversized).select(
            *_BUCKET_COLUMNS, _extend_masks(max_distance + 1).alias("wider")
        )
        rebucketed = skew_join(postings, split_masks, _BUCKET_COLUMNS).selectExpr(
            "fingerprint", "explode(wider) AS mask"
        )
        entries = materialize(rebucketed.distinct())


def key_masks(max_distance: int) -> list[int]:
    """Return byte masks such that changing any ``max_distance`` bytes leaves at least one key unchanged."""
    if not 0 <= max_distance < FINGERPRINT_BYTES:
        raise ValueError(f"max_distance must be from 0 to {FINGERPRINT_BYTES - 1}.")
    positions = range(FINGERPRINT_BYTES)
    min_matching_bytes = FINGERPRINT_BYTES - max_distance
    candidate_keys = [
        set(key) for key in combinations(positions, min(KEY_BYTES, min_matching_bytes))
    ]
    uncovered = [set(subset) for subset in combinations(positions, min_matching_bytes)]
    masks = []
    while uncovered:
        best_key = max(
            candidate_keys, key=lambda key: sum(key <= subset for subset in uncovered)
        )
        uncovered = [subset for subset in uncovered if not best_key <= subset]
        masks.append(
            int.from_bytes(
                bytes(255 * (p in best_key) for p in positions), "big", signed=True
            )
        )
    return masks


def _extend_masks(n_groups: int) -> Column:
    """Split a bucket's ``varying`` bits into ``n_groups`` and return ``mask`` extended by each group.

    Changing fewer than ``n_groups`` bits leaves at least one group unchanged.
    """
    all_bits = "transform(sequence(0, 63), place -> shiftleft(1L, place))"
    varying_bits = f"filter({all_bits}, bit -> (varying & bit) <> 0)"
    group_bits = f"filter({varying_bits}, (bit, number) -> number % {n_groups} = share)"
    extended_mask = f"aggregate({group_bits}, mask, (so_far, bit) -> so_far | bit)"
    return F.expr(f"transform(sequence(0, {n_groups - 1}), share -> {extended_mask})")


def _assign_duplicate_groups(
    docs: DataFrame, shingle_words: int, max_distance: int, block_size: int
) -> DataFrame:
    """Return ``(row_key, fingerprint, leader)`` per row, where ``leader`` is the group's smallest key."""
    fingerprint_column = map_texts(
        "text", partial(fingerprint, shingle_words=shingle_words), pa.int64()
    )
    doc_fingerprints = materialize(
        docs.select(row_key(), fingerprint_column.alias("fingerprint"))
    )
    distinct_fingerprints = materialize(
        doc_fingerprints.groupBy("fingerprint").agg(F.min("row_key").alias("first"))
    )
    components = cluster_fingerprints(
        distinct_fingerprints.select("fingerprint"), max_distance, block_size
    )
    clustered = materialize(distinct_fingerprints.join(components, "fingerprint"))
    component_keys = with_group_totals(
        clustered, "component", F.min("first").alias("leader")
    )
    canonical_keys = distinct_fingerprints.join(
        component_keys.select("fingerprint", "leader"), "fingerprint", "left"
    )
    canonical_keys = canonical_keys.selectExpr(
        "fingerprint", "coalesce(leader, first) AS leader"
    )
    return skew_join(doc_fingerprints, canonical_keys, "fingerprint")


def _link_tiles(
    batches: Iterator[pa.RecordBatch], max_distance: int
) -> Iterator[pa.RecordBatch]:
    """Find each tile's connected components, emitting ``(root, member)`` per matched member, not per pair."""
    for batch in batches:
        members = batch["members"].flatten().to_numpy()
        tile_sizes = batch["members"].value_lengths().to_numpy()
        tile_ends = np.repeat(np.cumsum(tile_sizes), tile_sizes)
        roots = np.arange(len(members))
        for left, right in _find_near_pairs(
            members.view(np.uint64), tile_ends, max_distance
        ):
            needs_merge = roots[left] != roots[right]
            if needs_merge.any():
                roots = label_components(
                    len(roots), roots[left[needs_merge]], roots[right[needs_merge]]
                )[roots]
        has_match = np.bincount(roots)[roots] > 1
        yield pa.record_batch(
            [members[roots[has_match]], members[has_match]], ["root", "member"]
        )


def _find_near_pairs(
    members: np.ndarray, tile_ends: np.ndarray, max_distance: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield index pairs of same-tile members within ``max_distance``, at index offsets 1, 2, 3 and so on."""
    left, offset = np.arange(len(members)), 1
    while len(left := left[left + offset < tile_ends[left]]):
        diff_bits = members[left] ^ members[left + offset]
        candidates = np.flatnonzero(
            _count_matching_bytes(diff_bits) >= FINGERPRINT_BYTES - max_distance
        )
        matches = left[
            candidates[np.bitwise_count(diff_bits[candidates]) <= max_distance]
        ]
        yield matches, matches + offset
        offset += 1


def _count_matching_bytes(diff_bits: np.ndarray) -> np.ndarray:
    """Count the zero bytes in each 64-bit XOR of two fingerprints."""
    for shift in (4, 2, 1):
        diff_bits = diff_bits | diff_bits >> shift
    return FINGERPRINT_BYTES - np.bitwise_count(diff_bits & _LOWEST_BIT_OF_EACH_BYTE)
