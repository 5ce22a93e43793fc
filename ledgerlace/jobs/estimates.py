"""Jobs that run approximate queries on ``tx_outputs`` with far less shuffling than a naive query."""

from pyspark.sql import DataFrame, SparkSession

from ledgerlace.operators import payouts, sketches
from ledgerlace.sources.stores import Location, read_table


def approx_active_addresses(spark: SparkSession, source: Location) -> DataFrame:
    """Estimate the daily and trailing 30-day distinct counts of receiving addresses."""
    return sketches.active_addresses(read_table(spark, source, "tx_outputs"))


def approx_value_quantiles(spark: SparkSession, source: Location) -> DataFrame:
    """Estimate payment value quantiles for each script type, as a baseline for alerts."""
    return sketches.value_quantiles(read_table(spark, source, "tx_outputs"))


def approx_busy_addresses(
    spark: SparkSession, source: Location, min_share: float = 0.0005
) -> DataFrame:
    """Find the heavy-hitter addresses that receive at least ``min_share`` of all outputs."""
    return sketches.find_heavy_hitters(
        read_table(spark, source, "tx_outputs"), min_share
    )


def approx_recurring_payouts(
    spark: SparkSession,
    source: Location,
    min_recipients: int = 5,
    min_similarity: float = 0.5,
) -> DataFrame:
    """Find batch payouts with similar recipient sets, which suggest one payer even without shared inputs."""
    outputs = read_table(spark, source, "tx_outputs")
    return payouts.recurring_payouts(outputs, min_recipients, min_similarity)
