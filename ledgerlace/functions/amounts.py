"""Monetary expressions. Amounts are integer satoshis except in block documents and the flat table."""

from pyspark.sql import Column
from pyspark.sql import functions as F

SATOSHIS_PER_COIN = 100_000_000

# Wide enough for any amount that fits in 64 bits, narrow enough to be multiplied without rounding.
COIN_DECIMAL_TYPE = "decimal(27,8)"


def to_satoshis(coins: Column) -> Column:
    """Convert coins (numeric or string) to satoshis, rounding half up. Invalid values become null.

    Casts to decimal first, because ``0.29 * 1e8`` is 28999999.999999996 as a double.
    """
    return (coins.try_cast(COIN_DECIMAL_TYPE) * SATOSHIS_PER_COIN).try_cast("long")


def coins_text(coins: Column) -> Column:
    """Format a coin amount with exactly eight decimal places and no exponent."""
    return F.call_function(
        "format_number", coins.try_cast(COIN_DECIMAL_TYPE), F.lit("0.00000000")
    )


def count_trailing_zeros(satoshis: Column) -> Column:
    """Count an amount's trailing zeros. User-chosen amounts tend to be round, unlike change outputs."""
    return F.length(F.regexp_extract(satoshis.cast("string"), "[1-9](0*)$", 1))
