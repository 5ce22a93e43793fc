"""Encode long identifiers as compact integer codes to reduce shuffle and storage size."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlace.plans.checkpoints import checkpoint, materialize
from ledgerlace.plans.skew import skew_join, union_all

# Maximum number of codes to broadcast in order to filter a codebook as it is scanned.
MAX_BROADCAST_CODES = 1_000_000


class Codebook:
    """Maps each distinct name in the given single-column DataFrames to a unique 64-bit code.

    Codes are hashes, so computing them needs no join. Colliding names are detected up front and
    rehashed until no collisions remain, so equal codes always mean equal names. Codes do not
    preserve sort order.
    """

    def __init__(self, *name_dfs: DataFrame):
        self._names = materialize(
            union_all(df.toDF("_name") for df in name_dfs).dropna().distinct()
        )
        self._clashes: list[list[int]] = []
        while (
            collisions := self._names.groupBy(self.code("_name"))
            .count()
            .filter("count > 1")
            .collect()
        ):
            self._clashes.append([code for code, _ in collisions])

    def code(self, column: str) -> Column:
        """Return the codes for ``column``, whose names must all be in this codebook. Nulls are preserved."""
        code = _hash(column, 0)
        for seed, collisions in enumerate(self._clashes, 1):
            code = F.when(code.isin(collisions), _hash(column, seed)).otherwise(code)
        return F.when(F.col(column).isNotNull(), code)

    def entries(self) -> DataFrame:
        """Return the ``(code, name)`` lookup table."""
        return self._names.select(self.code("_name"), "_name").toDF("code", "name")

    def encode(self, df: DataFrame, column: str) -> DataFrame:
        """Replace the names in ``column`` with codes, dropping rows whose name is not in this codebook."""
        names = self._entries_for(df.select(self.code(column))).select("name")
        matched = skew_join(df, names.toDF(column), column, "left_semi")
        return matched.withColumn(column, self.code(column)).select(*df.columns)

    def decode(self, df: DataFrame, column: str) -> DataFrame:
        """Replace the codes in ``column`` with their names."""
        return decode_column(df, column, self.entries())

    def decode_selection(self, df: DataFrame, column: str) -> DataFrame:
        """Like :meth:`decode`, for a materialized ``df`` likely to use only a small part of the codebook."""
        return decode_column(df, column, self._entries_for(df.select(column)))

    def _entries_for(self, codes: DataFrame) -> DataFrame:
        """Filter the entries to ``codes`` before any shuffle, or return all if too many to broadcast."""
        distinct_codes = checkpoint(codes.toDF("code").distinct())
        if distinct_codes.count > MAX_BROADCAST_CODES:
            distinct_codes.release()
            return self.entries()
        return self.entries().join(
            F.broadcast(distinct_codes.rows), "code", "left_semi"
        )


def decode_column(df: DataFrame, column: str, lookup: DataFrame) -> DataFrame:
    """Replace the codes in ``column`` with their names from ``lookup (code, name)``."""
    joined = skew_join(df, lookup.toDF(column, "_name"), column, "left")
    return joined.withColumn(column, F.col("_name")).select(*df.columns)


def _hash(column: str, seed: int) -> Column:
    return F.xxhash64(F.lit(seed), column)
