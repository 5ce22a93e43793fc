"""Skew-resistant joins, row numbering and running totals."""

from collections.abc import Callable, Iterable, Sequence
from functools import reduce
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlace.plans.checkpoints import materialize

ROWS_PER_SHARD = 256

# Estimated size of a shuffled row, and how many times larger that can be than its size in Parquet.
SHUFFLED_ROW_BYTES = 256
SHUFFLE_EXPANSION = 16
# Minimum number of sampled rows for a key to count as hot.
HOT_SAMPLE_ROWS = 20
# Any key beyond the hottest thousand has less than a thousandth of the rows.
MAX_HOT_KEYS = 1_000


def skew_join(
    left: DataFrame, right: DataFrame, on: str | Sequence[str], how: str = "inner"
) -> DataFrame:
    """Equi-join two DataFrames so that adaptive query execution (AQE) can always split hot keys.

    Spark splits a skewed partition only if both sides come straight from a shuffle and nothing
    downstream relies on the join's partitioning. A join to an aggregate of the same key, or one that
    is followed by such an aggregate, fails that test and sends the hot key to a single task.
    Adding the sign of the key's hash as a join key forces dedicated shuffles for the join. Using
    the full hash would add eight incompressible bytes to each row.
    """
    join_keys = [on] if isinstance(on, str) else list(on)
    hash_sign_sql = f"xxhash64({', '.join(join_keys)}) < 0 AS _spread"
    joined = left.selectExpr("*", hash_sign_sql).join(
        right.selectExpr("*", hash_sign_sql), [*join_keys, "_spread"], how
    )
    return joined.drop("_spread")


def hot_key_hashes(keys_df: DataFrame) -> list[int]:
    """Return the ``xxhash64`` of each key in ``keys_df`` that is frequent enough to skew a partition.

    Skew is estimated from a sample, using AQE's skewed partition threshold. A table too small to
    reach that threshold is not read. The result is approximate; use it only to choose a plan.
    """
    spark = keys_df.sparkSession
    threshold_conf = spark.conf.get(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes"
    )
    threshold = spark._jvm.org.apache.spark.network.util.JavaUtils.byteStringAsBytes(
        threshold_conf
    )
    stored_bytes = keys_df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    if stored_bytes * SHUFFLE_EXPANSION < threshold:
        return []
    sampled = keys_df.sample(
        min(1.0, HOT_SAMPLE_ROWS * SHUFFLED_ROW_BYTES / max(threshold, 1)), seed=0
    )
    counts = (
        sampled.groupBy(F.xxhash64(*keys_df.columns))
        .count()
        .filter(f"count >= {HOT_SAMPLE_ROWS}")
    )
    return [
        key_hash for key_hash, _ in counts.orderBy(F.desc("count")).take(MAX_HOT_KEYS)
    ]


def fan_out_join(left: DataFrame, right: DataFrame, on: str) -> DataFrame:
    """Perform a salted inner equi-join for keys that can have many rows on both sides.

    AQE detects skew from input size, so it misses keys that produce a huge output. This join
    hashes each key's right rows into shards and replicates each left row once per shard.
    """
    return prepare_fan_out_join(right, on, save=lambda df: df)(left)


def prepare_fan_out_join(
    right: DataFrame, on: str, save: Callable[[DataFrame], DataFrame] = materialize
) -> Callable[[DataFrame], DataFrame]:
    """Return :func:`fan_out_join` as a function of the left side, sharding ``right`` once for all calls."""
    shard_counts = right.groupBy(on).agg(
        F.ceil(F.count("*") / ROWS_PER_SHARD).alias("_shards")
    )
    multi_shard_keys = save(shard_counts.filter("_shards > 1"))

    def with_shard(df: DataFrame, shard: Column) -> DataFrame:
        with_counts = skew_join(df, multi_shard_keys, on, "left").fillna(1, "_shards")
        return with_counts.withColumn("_shard", shard).drop("_shards")

    sharded_right = save(
        with_shard(right, F.pmod(F.xxhash64(*right.columns), F.col("_shards")))
    )
    all_shards = F.expr("explode(sequence(0L, _shards - 1))")
    return lambda left: skew_join(
        with_shard(left, all_shards), sharded_right, [on, "_shard"]
    ).drop("_shard")


def with_group_totals(
    df: DataFrame, keys: str | Sequence[str], *aggregates: Column
) -> DataFrame:
    """Add group aggregates to each row. Unlike a window, this never moves a whole group to one task.

    Rows with a null key are dropped.
    """
    return skew_join(df, df.groupBy(keys).agg(*aggregates), keys)


def with_running_total(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    amount: Column,
    output_col: str,
) -> DataFrame:
    """Add the cumulative sum of ``amount`` per group, sorted by ``order_by`` and including the current row.

    ``keys`` must not be null, and may be empty for one total over all rows. The rows are evenly
    range-partitioned regardless of group size. Each partition is summed independently, then its
    first group is offset by that group's total in the preceding partitions.
    """
    partitioned = df.repartitionByRange(*keys, *order_by).withColumn(
        "_range", F.spark_partition_id()
    )
    partition_cols = ["_range", *keys]
    window = Window.partitionBy(*partition_cols).orderBy(*order_by)
    running = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    unbounded = window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    partitioned = materialize(
        partitioned.withColumns(
            {
                "_within": F.sum(amount).over(running),
                "_subtotal": F.sum(amount).over(unbounded),
            }
        )
    )

    # Only a partition's first and last groups can span partitions, so each sends at most two rows here.
    subtotal = F.struct(*keys, "_subtotal")
    boundaries = partitioned.groupBy("_range").agg(
        F.array_distinct(F.array(F.min(subtotal), F.max(subtotal))).alias("_ends")
    )
    preceding = (
        Window.partitionBy(*keys)
        .orderBy("_range")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offsets = (
        boundaries.coalesce(1)
        .select("_range", F.inline("_ends"))
        .select(*partition_cols, F.sum("_subtotal").over(preceding).alias("_carried"))
        .filter("_carried IS NOT NULL")
    )
    with_offsets = partitioned.join(F.broadcast(offsets), partition_cols, "left")
    return with_offsets.select(
        *df.columns, F.expr("_within + coalesce(_carried, 0)").alias(output_col)
    )


def assign_global_row_numbers(
    df: DataFrame,
    order_by: Sequence[Column | str],
    output_col: str,
    drop: Sequence[str] = (),
) -> tuple[DataFrame, int]:
    """Return ``df`` with 1-based global row numbers, sorted by ``order_by``, and its row count.

    Sorting range-partitions the rows. Partitions are numbered independently and only their sizes are
    collected. The columns in ``drop`` are used only for sorting, and are neither written nor returned.
    """
    position_cols = {
        "_range": F.spark_partition_id(),
        "_place": F.monotonically_increasing_id() % 2**33,
    }
    indexed = materialize(df.orderBy(*order_by).withColumns(position_cols).drop(*drop))
    sizes = dict(indexed.groupBy("_range").count().collect())
    offsets = list(
        accumulate(
            (sizes.get(n, 0) for n in range(max(sizes, default=0) + 1)), initial=0
        )
    )
    row_number_sql = (
        f"array({', '.join(f'{n}L' for n in offsets)})[_range] + _place + 1"
    )
    return (
        indexed.withColumn(output_col, F.expr(row_number_sql)).drop(*position_cols),
        offsets[-1],
    )


def with_row_number(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    output_col: str,
) -> DataFrame:
    """Add 1-based row numbers per group, sorted by ``order_by``; see :func:`with_running_total`."""
    return with_running_total(df, keys, order_by, F.lit(1), output_col)


def with_lag(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    column: str,
    output_col: str,
    drop: Sequence[str] = (),
) -> DataFrame:
    """Add the previous row's ``column`` by ``order_by``, or null for a group's first row, like ``lag``.

    ``drop`` is as in :func:`assign_global_row_numbers`.
    """
    numbered, _ = assign_global_row_numbers(df, [*keys, *order_by], "_number", drop)
    shifted = numbered.selectExpr(
        *keys, "_number + 1 AS _number", f"{column} AS {output_col}"
    )
    return numbered.join(shifted, [*keys, "_number"], "left").select(
        *df.drop(*drop).columns, output_col
    )


def first_per_group(
    df: DataFrame, keys: Sequence[str], *order_by: Column | str
) -> DataFrame:
    """Return the first row of each group, sorted by ``order_by``.

    Spark applies a top-1 filter before the shuffle too, so each task shuffles at most one row per group.
    """
    rank = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("_rank", rank).filter("_rank = 1").drop("_rank")


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union the DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)
