"""Traverse chains and trees of any depth in a logarithmic number of joins using pointer doubling."""

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlace.plans.checkpoints import checkpoint, materialize
from ledgerlace.plans.skew import union_all

# Three joins against one shuffled table cover the same depth as two doublings and save a checkpoint.
JUMPS_PER_PASS = 3


def find_roots(links: DataFrame) -> DataFrame:
    """Return ``(id, root, depth)`` for ``links (id, parent)``, where a root has a null parent.

    Every parent must also appear as an id. Ids that lead into a cycle have no root and are excluded.
    """
    n_open = F.count_if("open").alias("n_open")
    initial = links.selectExpr(
        "id",
        "coalesce(parent, id) AS root",
        "if(parent IS NULL, 0L, 1L) AS depth",
        "parent IS NOT NULL AS open",
    )
    # Each pass writes only unresolved ids; the others stay in the checkpoint where they were resolved.
    state = checkpoint(initial, n_open)
    resolved: list[DataFrame] = []
    while 0 < state.measured["n_open"] < state.count:
        ancestors = union_all([*resolved, state.rows]).toDF(
            "root", "next_root", "next_depth", "next_open"
        )
        unresolved = state.rows.filter("open")
        for _ in range(JUMPS_PER_PASS):
            unresolved = unresolved.join(ancestors, "root").selectExpr(
                "id",
                "next_root AS root",
                "depth + next_depth AS depth",
                "next_open AS open",
            )
        resolved.append(state.rows.filter("NOT open"))
        state = checkpoint(unresolved, n_open)
    return union_all([*resolved, state.rows.filter("NOT open")]).drop("open")


class Forest:
    """Aggregates over the subtrees and root paths of acyclic ``links (id, parent)``."""

    def __init__(self, links: DataFrame):
        # The k-th table pairs each id with its ancestor 2^k levels up, if it has one.
        self._ancestors: list[DataFrame] = []
        level = checkpoint(links.selectExpr("id AS below", "parent AS above").dropna())
        while level.count:
            self._ancestors.append(level.rows)
            lower = level.rows.toDF("below", "middle")
            upper = level.rows.toDF("middle", "above")
            level = checkpoint(lower.join(upper, "middle").select("below", "above"))

    def over_subtrees(
        self, values: DataFrame, **aggregates: Callable[[str], Column]
    ) -> DataFrame:
        """Aggregate the given columns of ``values (id, ...)`` over each id and all its descendants."""
        return self._spread(values, aggregates, "below", "above")

    def over_root_paths(
        self, values: DataFrame, **aggregates: Callable[[str], Column]
    ) -> DataFrame:
        """Aggregate the given columns of ``values (id, ...)`` over each id and all its ancestors."""
        return self._spread(values, aggregates, "above", "below")

    def _spread(
        self,
        values: DataFrame,
        aggregates: Mapping[str, Callable[[str], Column]],
        src_col: str,
        dst_col: str,
    ) -> DataFrame:
        agg_exprs = [
            aggregate(name).alias(name) for name, aggregate in aggregates.items()
        ]
        values = values.select("id", *aggregates)
        for pairs in self._ancestors:
            messages = pairs.join(values.withColumnRenamed("id", src_col), src_col)
            messages = messages.select(F.col(dst_col).alias("id"), *aggregates)
            values = materialize(values.union(messages).groupBy("id").agg(*agg_exprs))
        return values
