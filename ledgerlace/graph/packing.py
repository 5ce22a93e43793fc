"""Size tasks and split components into those that fit in one task and those that must stay distributed."""

import math
from typing import NamedTuple

from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from ledgerlace.plans.checkpoints import Checkpoint, checkpoint
from ledgerlace.plans.skew import with_group_totals

# Approximate maximum number of graph rows that one task holds in memory.
ROWS_PER_TASK = 500_000
# Increase parallelism to use idle cores only while each task gets at least this many rows.
MIN_ROWS_PER_TASK = 100_000
# A task processes this many bins, one at a time, so only a large component fills its memory budget.
BINS_PER_TASK = 10


def get_task_count(table: Checkpoint, rows_per_task: int) -> int:
    """Return the number of tasks to split a table into."""
    cores = table.rows.sparkSession.sparkContext.defaultParallelism
    usable_cores = min(cores, table.count // MIN_ROWS_PER_TASK)
    return max(1, usable_cores, math.ceil(table.count / rows_per_task))


class PackedEdges(NamedTuple):
    """``small`` groups whole components into bins that fit a task; ``large`` is the rest, if any."""

    small: GroupedData
    large: DataFrame | None


def pack_components(edges: DataFrame, rows_per_task: int) -> PackedEdges:
    """Split ``edges``, which have a ``component`` column, by the size of their component."""
    flagged = with_group_totals(
        edges, "component", (F.count("*") <= rows_per_task).alias("fits")
    )
    checkpointed = checkpoint(flagged, F.count_if("fits").alias("n_fitting"))
    n_bins = max(
        math.ceil(checkpointed.measured["n_fitting"] * BINS_PER_TASK / rows_per_task),
        edges.sparkSession.sparkContext.defaultParallelism,
    )
    small = checkpointed.rows.filter("fits").withColumn(
        "bin", F.pmod(F.xxhash64("component"), F.lit(n_bins))
    )
    has_large = checkpointed.count > checkpointed.measured["n_fitting"]
    large = checkpointed.rows.filter("NOT fits").drop("fits") if has_large else None
    return PackedEdges(small.groupBy("bin"), large)
