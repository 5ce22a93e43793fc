"""Approximate aggregations using mergeable sketches, for queries that do not need exact results."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlace.functions.dates import utc_day

# 2^14 registers give HyperLogLog a standard error below 1%.
HLL_LOG_REGISTERS = 14
# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10_000


def active_addresses(outputs: DataFrame) -> DataFrame:
    """Estimate daily and rolling 30-day distinct receiving addresses as ``(day, n_day, n_30_days)``.

    One sketch is built per day, and the 30-day counts come from merging those sketches.
    """
    # Hash the address first, because the sketch ignores empty strings.
    address_hash = "if(address IS NULL, NULL, xxhash64(address))"
    daily_sketches = outputs.groupBy(utc_day(F.col("time")).alias("day")).agg(
        F.expr(f"hll_sketch_agg({address_hash}, {HLL_LOG_REGISTERS}) AS sketch")
    )
    return (
        daily_sketches.selectExpr("day", "sketch", "explode(sequence(0, 29)) AS age")
        .groupBy(F.expr("date_add(day, age) AS day"))
        .agg(
            F.expr("max(if(age = 0, hll_sketch_estimate(sketch), NULL)) AS n_day"),
            F.expr("hll_sketch_estimate(hll_union_agg(sketch)) AS n_30_days"),
        )
        .filter("n_day IS NOT NULL")
    )


def value_quantiles(outputs: DataFrame) -> DataFrame:
    """Estimate the p50, p90 and p99 amounts per script type over deduplicated outputs."""
    return (
        outputs.selectExpr(
            "txid", "n", "value_sat", "coalesce(script_type, 'unknown') AS script_type"
        )
        .distinct()
        .groupBy("script_type")
        .agg(
            F.count("*").alias("n_outputs"),
            F.percentile_approx("value_sat", [0.5, 0.9, 0.99], QUANTILE_ACCURACY).alias(
                "at"
            ),
        )
        .selectExpr(
            "script_type",
            "n_outputs",
            "at[0] AS p50_sat",
            "at[1] AS p90_sat",
            "at[2] AS p99_sat",
        )
    )


def find_heavy_hitters(outputs: DataFrame, min_share: float = 0.0005) -> DataFrame:
    """Return ``(address, n_rows)`` for addresses in at least ``min_share`` of rows with an address.

    The first pass counts rows in a fixed number of hash buckets. A heavy hitter's bucket must also
    meet the threshold, so the second pass shuffles and counts only the addresses in those buckets.
    """
    n_buckets = math.ceil(64 / min_share)
    addresses = outputs.select("address").dropna()
    addresses = addresses.withColumn(
        "bucket", F.pmod(F.xxhash64("address"), F.lit(n_buckets))
    )
    meets_threshold = F.col("count") >= min_share * addresses.count() * (1 - 1e-12)
    # Safe to broadcast: at most 1 / min_share buckets can meet the threshold.
    candidate_buckets = F.broadcast(
        addresses.groupBy("bucket").count().filter(meets_threshold)
    )
    counts = (
        addresses.join(candidate_buckets, "bucket", "left_semi")
        .groupBy("address")
        .count()
    )
    return counts.filter(meets_threshold).withColumnRenamed("count", "n_rows")
