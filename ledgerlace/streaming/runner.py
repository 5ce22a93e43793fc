"""Starting, triggering and stopping streaming queries.

Queries do not use Spark's state store. Each job keeps its state in tables in its target store, where
hot keys are split as in any batch job and a small batch reads only the buckets it touches.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame

from ledgerlace.plans.checkpoints import checkpoint_scope, materialize
from ledgerlace.sources.stores import FolderStore


class BatchPostponed(Exception):
    """Raised to stop a run before a batch is processed. The next run resumes from that batch."""


@dataclass(frozen=True)
class Runner:
    """Runs streaming queries that write to ``target``, which also stores their checkpoints.

    By default a run processes all available data and stops. With ``max_batches`` it stops after
    that many batches, and with ``poll_seconds`` it keeps polling until interrupted. In every case,
    the next run resumes from the checkpoint.
    """

    target: FolderStore
    poll_seconds: int | None = None
    max_batches: int | None = None

    def for_each_batch(
        self,
        name: str,
        stream: DataFrame,
        process_batch: Callable[[DataFrame, int], None],
    ) -> None:
        """Call ``process_batch(batch, batch_id)`` for each micro-batch. A failed batch is replayed on the next run."""
        received_batch_ids: list[int] = []

        def is_over_limit() -> bool:
            return (
                self.max_batches is not None
                and len(received_batch_ids) > self.max_batches
            )

        def handle_batch(batch: DataFrame, batch_id: int) -> None:
            received_batch_ids.append(batch_id)
            if is_over_limit():
                raise BatchPostponed(f"Batch {batch_id} is left for the next run.")
            # Use the caller's session: unlike the stream's, it has adaptive query execution for joins.
            with checkpoint_scope():
                process_batch(materialize(batch, read_in=self.target.spark), batch_id)

        writer = stream.writeStream.foreachBatch(handle_batch).trigger(
            **self._trigger()
        )
        query = writer.option(
            "checkpointLocation", self.target.path(f"progress/{name}")
        ).start()
        try:
            while not query.awaitTermination(1):
                pass
        except StreamingQueryException:
            if not is_over_limit():
                raise
        finally:
            query.stop()

    def _trigger(self) -> dict:
        if self.poll_seconds is None:
            return {"availableNow": True}
        return {"processingTime": f"{self.poll_seconds} seconds"}
