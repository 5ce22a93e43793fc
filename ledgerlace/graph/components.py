"""Connected components by iterative graph contraction.

The input is a table of memberships ``(link, id)``: ids that share a link are connected. Each pass

1. range-partitions the memberships evenly, so a hub or a huge link is split across partitions;
2. processes each partition in slices of a fixed byte size, contracting each component within a
   slice to its smallest id, the root;
3. links the roots assigned to the same id in different slices.

Those links form a smaller graph, which is the input to the next pass, and the labels are propagated
back at the end. Every pass groups the links by a randomly chosen endpoint, which shrinks even a long
path by a constant factor, so the number of passes grows with the logarithm of the graph size rather
than with its diameter. Hashes only determine row placement: ids are compared in full, so hash
collisions cannot merge them.
"""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlace.errors import NotConvergedError
from ledgerlace.graph.arrays import label_components
from ledgerlace.graph.packing import ROWS_PER_TASK, get_task_count
from ledgerlace.plans.checkpoints import Checkpoint, checkpoint, materialize

MAX_PASSES = 100
# Approximate limit on the membership data a task buffers, regardless of partition size or id length.
SLICE_BYTES = 8 * 1024**2


def connected_components(
    vertices: DataFrame,
    edges: DataFrame,
    checkpoint_dir: str | None = None,
    rows_per_task: int = ROWS_PER_TASK,
    max_passes: int = MAX_PASSES,
) -> DataFrame:
    """Return ``(id, component)`` for ``vertices (id)`` and the endpoints of ``edges (src, dst)``.

    Edges are treated as undirected, and each component is labelled with its smallest id.
    """
    memberships = _edge_memberships(
        edges.dropna(subset=["src", "dst"]), seed=0
    ).unionByName(vertices.select("id"), allowMissingColumns=True)
    return cluster_members(memberships, checkpoint_dir, rows_per_task, max_passes)


def cluster_members(
    memberships: DataFrame,
    checkpoint_dir: str | None = None,
    rows_per_task: int = ROWS_PER_TASK,
    max_passes: int = MAX_PASSES,
) -> DataFrame:
    """Return ``(id, component)`` for every non-null id in ``memberships (link, id)``.

    Duplicate rows are allowed. A null link creates no connection. Checkpoints are written to
    ``checkpoint_dir``, which defaults to the session's checkpoint directory. Raises
    ``NotConvergedError`` if more than ``max_passes`` passes are needed.
    """
    checkpointed = checkpoint(
        memberships.select("link", "id").dropna(subset="id"), root=checkpoint_dir
    )
    return cluster_checkpointed_members(
        checkpointed, checkpoint_dir, rows_per_task, max_passes
    )


def cluster_checkpointed_members(
    memberships: Checkpoint,
    checkpoint_dir: str | None = None,
    rows_per_task: int = ROWS_PER_TASK,
    max_passes: int = MAX_PASSES,
) -> DataFrame:
    """Like :func:`cluster_members`, for a checkpoint with no null ids. The checkpoint is not released."""
    levels: list[DataFrame] = []
    remaining = memberships
    while (
        n_tasks := get_task_count(remaining, rows_per_task)
    ) > 1 or not _fits_one_slice(remaining):
        if len(levels) == max_passes:
            raise NotConvergedError(
                f"Components are still open after {max_passes} passes."
            )
        level = materialize(
            _with_smallest_root(_contract(remaining, n_tasks)), checkpoint_dir
        )
        if levels:
            remaining.release()
        levels.append(level)
        root_edges = level.filter("root <> smallest").selectExpr(
            "root AS src", "smallest AS dst"
        )
        contracted_graph = _edge_memberships(root_edges, seed=len(levels)).distinct()
        remaining = checkpoint(contracted_graph, root=checkpoint_dir)

    # The remaining graph fits in one slice, so each id has a single root and that root is final.
    labels = (
        _contract(remaining, n_tasks, in_slices=False)
        .selectExpr("id", "root AS component")
        .dropna()
    )
    for level in reversed(levels):
        labels = (
            level.filter("id IS NOT NULL AND root = smallest")
            .join(labels.withColumnRenamed("id", "root"), "root", "left")
            .selectExpr("id", "coalesce(component, root) AS component")
        )
    return labels


def _fits_one_slice(memberships: Checkpoint) -> bool:
    total_bytes = memberships.rows.selectExpr(
        "sum(octet_length(concat_ws('', string(link), string(id))))"
    )
    return not memberships.count or total_bytes.first()[0] <= SLICE_BYTES


def _with_smallest_root(contracted: DataFrame) -> DataFrame:
    """Return ``(id, root, smallest)`` for each distinct root of an id, or of a split link (null id)."""
    # Each slice emits an id only once, so even a hub has at most one row per slice.
    window = Window.partitionBy("id", "split_link").orderBy("root")
    is_duplicate = F.lag("root").over(window).eqNullSafe(F.col("root"))
    ranked = contracted.withColumns(
        {"smallest": F.first("root").over(window), "repeat": is_duplicate}
    )
    return ranked.filter("NOT repeat").select("id", "root", "smallest")


def _edge_memberships(edges: DataFrame, seed: int) -> DataFrame:
    """Convert each edge to two membership rows, using one of its endpoints as the link."""
    link_expr = f"if(xxhash64({seed}, src) < xxhash64({seed}, dst), src, dst)"
    return edges.selectExpr(f"{link_expr} AS link", "explode(array(src, dst)) AS id")


def _contract(
    memberships: Checkpoint, n_tasks: int, in_slices: bool = True
) -> DataFrame:
    hashed = memberships.rows.selectExpr(
        "link", "id", "xxhash64(link) AS place", "_metadata.row_index AS tie_break"
    )
    partitioned = hashed.repartitionByRange(n_tasks, "place", "tie_break").drop(
        "tie_break"
    )
    schema = "id {id}, split_link {link}, root {id}".format_map(dict(hashed.dtypes))
    if not in_slices:
        return partitioned.mapInArrow(_contract_slice, schema)
    return partitioned.sortWithinPartitions("place").mapInArrow(_contract_range, schema)


def _contract_range(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Contract a range partition sorted by ``place``, one slice at a time."""
    buffer, buffered_bytes = [], 0
    for batch in batches:
        buffer.append(batch)
        buffered_bytes += batch.nbytes
        if buffered_bytes >= SLICE_BYTES:
            yield from _contract_slice(buffer)
            buffer, buffered_bytes = [], 0
    yield from _contract_slice(buffer)


def _contract_slice(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield the root of every id in a slice, and of its boundary links, which may span other slices."""
    non_empty_batches = [batch for batch in batches if batch.num_rows]
    if not non_empty_batches:
        return
    rows = pa.concat_batches(non_empty_batches)
    ids = rows["id"].dictionary_encode()
    links = rows["link"].dictionary_encode()

    # Ids are indexed in byte order, followed by links, so the smallest index is the root.
    sort_order = pc.sort_indices(ids.dictionary).to_numpy()
    sorted_ids = ids.dictionary.take(sort_order)
    has_link = links.is_valid().to_numpy(zero_copy_only=False)
    id_indices = np.argsort(sort_order)[ids.indices.to_numpy()[has_link]]
    link_indices = links.indices.drop_null().to_numpy() + len(sorted_ids)
    roots = label_components(
        len(sorted_ids) + len(links.dictionary), id_indices, link_indices
    )

    link_hashes = rows["place"].to_numpy()
    boundary_links = np.unique(
        link_indices[
            np.isin(link_hashes[has_link], (link_hashes.min(), link_hashes.max()))
        ]
    )
    yield pa.record_batch(
        [
            sorted_ids,
            pa.nulls(len(sorted_ids), links.dictionary.type),
            sorted_ids.take(roots[: len(sorted_ids)]),
        ],
        ["id", "split_link", "root"],
    )
    yield pa.record_batch(
        [
            pa.nulls(len(boundary_links), sorted_ids.type),
            links.dictionary.take(boundary_links - len(sorted_ids)),
            sorted_ids.take(roots[boundary_links]),
        ],
        ["id", "split_link", "root"],
    )
