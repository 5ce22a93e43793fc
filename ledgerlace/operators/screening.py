"""A distributed Bloom filter, stored as a table so that it scales with the number of addresses.

Each address sets a few bits within one 64-bit word. The filter is built with an aggregation and
queried with a join, so it never has to fit on a single machine.
"""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# About 16 bits per address, giving a false positive rate of roughly 0.5% with this many hashes.
ADDRESSES_PER_WORD = 4
NUM_HASHES = 5
WORDS_PER_PAGE = 64
PAGES_PER_FILE = 250_000


def build_bloom_filter(addresses: DataFrame) -> DataFrame:
    """Build a Bloom filter table ``(page, words, n_pages)`` from the non-null ``id`` values."""
    ids = addresses.select("id").dropna()
    n_distinct = ids.agg(F.approx_count_distinct("id", 0.02)).first()[0]
    n_pages = max(1, math.ceil(n_distinct / (ADDRESSES_PER_WORD * WORDS_PER_PAGE)))
    dense_words_expr = f"transform(sequence(0, {WORDS_PER_PAGE - 1}), word -> coalesce(words[word], 0))"
    return (
        _with_bloom_positions(ids, "id", n_pages)
        .groupBy("page", "word")
        .agg(F.bit_or("bits").alias("bits"))
        .groupBy("page")
        .agg(F.expr("map_from_entries(collect_list(struct(word, bits))) AS words"))
        .selectExpr("page", f"{dense_words_expr} AS words", f"{n_pages}L AS n_pages")
        .repartition(math.ceil(n_pages / PAGES_PER_FILE), "page")
    )


def screen_requests(requests: DataFrame, bloom_filter: DataFrame) -> DataFrame:
    """Return ``(input_addr, maybe_known)``, with occasional false positives but no false negatives."""
    first_page = bloom_filter.select("n_pages").first()
    requested_addresses = requests.select("input_addr").dropna().distinct()
    return (
        _with_bloom_positions(
            requested_addresses,
            "input_addr",
            first_page["n_pages"] if first_page else 1,
        )
        .join(bloom_filter, "page", "left")
        .selectExpr(
            "input_addr", "((words[word] & bits) = bits) IS TRUE AS maybe_known"
        )
    )


def _with_bloom_positions(df: DataFrame, column: str, n_pages: int) -> DataFrame:
    """Hash each value of ``column`` to a ``page``, a ``word`` index and a ``bits`` mask."""
    bitmask_expr = " | ".join(
        f"shiftleft(1L, int(pattern >> {6 * i} & 63))" for i in range(NUM_HASHES)
    )
    return df.selectExpr(column, f"xxhash64(1, {column}) AS pattern").selectExpr(
        column,
        f"pmod(xxhash64(2, {column}), {n_pages}) AS page",
        f"int(pmod(pattern >> {6 * NUM_HASHES}, {WORDS_PER_PAGE})) AS word",
        f"{bitmask_expr} AS bits",
    )
