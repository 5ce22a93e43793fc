"""Compute exact cardinalities of many unions of shared sets, without expanding large sets per holder.

Expanding a set of a items shared by m holders produces m * a rows. That is cheap if either number is
small, so these *narrow* sets are expanded for each holder. Holders with the same *wide* sets form a
pool, whose union is computed once: the largest set contributes only its size, and the other sets are
anti-joined against it. Each holder's expanded items are then semi-joined to its pool to subtract overlap.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlace.plans.checkpoints import materialize
from ledgerlace.plans.skew import fan_out_join, skew_join, union_all

# A set is narrow if it has at most this many holders, or at most this many items.
MAX_NARROW = 16

_POOL_KEY_EXPR = (
    "struct(bit_xor(xxhash64(1, set_id)), bit_xor(xxhash64(2, set_id))) AS pool"
)


def count_other_items(
    holdings: DataFrame,
    contents: DataFrame,
    own: DataFrame,
    max_narrow: int = MAX_NARROW,
) -> DataFrame:
    """Return ``(id, n_items)``, counting distinct items in each holder's sets, excluding its own items.

    ``holdings (id, set_id)``, ``contents (set_id, item)`` and ``own (id, item)`` must have distinct rows
    without nulls. Holders with neither set items nor own items are omitted. Pools are keyed by a 128-bit
    fingerprint, and ``max_narrow`` affects only the query plan.
    """
    sizes = contents.groupBy("set_id").agg(F.count("*").alias("size"))
    set_stats = (
        holdings.groupBy("set_id")
        .agg(F.count("*").alias("n_holders"))
        .join(sizes, "set_id")
    )
    holdings_with_stats = materialize(skew_join(holdings, set_stats, "set_id"))
    is_wide = F.least("n_holders", "size") > max_narrow

    narrow_items = fan_out_join(
        holdings_with_stats.filter(~is_wide), contents, "set_id"
    )
    listed_items = materialize(
        narrow_items.select("id", "item").unionByName(own).distinct()
    )
    partial_counts = [
        _with_constant_count(listed_items, 1),
        _with_constant_count(own, -1),
        *_count_unlisted_items(
            holdings_with_stats.filter(is_wide), contents, listed_items
        ),
    ]
    return union_all(partial_counts).groupBy("id").agg(F.sum("n").alias("n_items"))


def _count_unlisted_items(
    wide_holdings: DataFrame, contents: DataFrame, listed_items: DataFrame
) -> list[DataFrame]:
    """Return partial counts ``(id, n)`` that sum to each holder's wide-set items not in ``listed_items``."""
    pool_assignments = wide_holdings.groupBy("id").agg(
        F.expr(_POOL_KEY_EXPR), F.expr("max(struct(size, set_id AS main)) AS largest")
    )
    pools = materialize(pool_assignments.select("id", "pool", "largest.*"))
    main_items = contents.selectExpr("set_id AS main", "item")

    other_sets = skew_join(wide_holdings.select("id", "set_id"), pools, "id").filter(
        "set_id <> main"
    )
    other_items = fan_out_join(
        other_sets.select("pool", "main", "set_id").distinct(), contents, "set_id"
    )
    unmatched_items = skew_join(other_items, main_items, ["main", "item"], "left_anti")
    extra_items = materialize(unmatched_items.select("pool", "item").distinct())

    probe_items = skew_join(listed_items, pools, "id")
    return [
        pools.selectExpr("id", "size AS n"),
        skew_join(
            pools, extra_items.groupBy("pool").agg(F.count("*").alias("n")), "pool"
        ).select("id", "n"),
        _with_constant_count(
            skew_join(probe_items, main_items, ["main", "item"], "left_semi"), -1
        ),
        _with_constant_count(
            skew_join(probe_items, extra_items, ["pool", "item"], "left_semi"), -1
        ),
    ]


def _with_constant_count(df: DataFrame, n: int) -> DataFrame:
    return df.select("id", F.lit(n).cast("long").alias("n"))
