"""Bucket rows by a hash of their key, so that looking up a few keys reads only a few row groups."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BUCKET = "_bucket"
N_BUCKETS = 1 << 20
# Lookups spanning more buckets than this read most row groups anyway, so the IN filter is skipped.
MAX_LISTED_BUCKETS = 20_000


def bucket_by_key(df: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    """Add a ``_bucket`` column, then rebalance and sort by it so each bucket's rows are written together."""
    return (
        df.withColumn(BUCKET, _bucket_id(key_cols))
        .hint("rebalance", BUCKET)
        .sortWithinPartitions(BUCKET)
    )


def build_bucket_filter(keys_df: DataFrame) -> Column:
    """Build a predicate on the buckets of ``keys_df`` that can be pushed down to Parquet scans.

    ``keys_df`` must contain only the bucketing key columns, in the same order and with the same types.
    """
    buckets = (
        keys_df.select(_bucket_id(keys_df.columns))
        .distinct()
        .limit(MAX_LISTED_BUCKETS + 1)
        .collect()
    )
    if len(buckets) > MAX_LISTED_BUCKETS:
        return F.lit(True)
    return F.expr(
        f"{BUCKET} IN ({', '.join(str(bucket) for (bucket,) in buckets)})"
        if buckets
        else "false"
    )


def _bucket_id(key_cols: Sequence[str]) -> Column:
    return F.pmod(F.xxhash64(*key_cols), F.lit(N_BUCKETS))
