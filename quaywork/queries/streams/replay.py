"""Replay tables into streaming source directories to simulate rows arriving over time."""

import math
import time
from collections.abc import Callable

from quaywork.queries.workspace import Workspace
from quaywork.streaming.feed import StreamRun

_NUM_BATCHES = 3
_BYTES_PER_FILE = 4 * 1024 * 1024
_MAX_FILES_PER_CORE = 4


class Replay:
    """Stages input tables unchanged for replay, as files range-partitioned by ``order_by``."""

    def __init__(
        self, workspace: Workspace, *names: str, order_by=("arrived_at", "line_id")
    ):
        self._checkpoint = workspace.path("checkpoint")
        self._files_per_batch = _files_per_batch(workspace, names)
        self._routes = []
        for name in names:
            staging_dir, feed_dir = (
                workspace.folder / f"held_{name}",
                (workspace.folder / name).make_folder(),
            )
            df = workspace.input(name).repartitionByRange(
                _NUM_BATCHES * self._files_per_batch, *order_by
            )
            df.write.parquet(staging_dir.uri)
            self._routes.append((staging_dir, feed_dir))
        self.feeds = [feed_dir.uri for _, feed_dir in self._routes]

    def play(self, job: Callable[[StreamRun], None]) -> None:
        """Run ``job`` on the first batch of files, then resume from its checkpoint on the rest."""
        for file_limit in (self._files_per_batch, None):
            for staging_dir, feed_dir in self._routes:
                arrival_ms = time.time_ns() // 1_000_000
                for offset_ms, name in enumerate(staging_dir.names()[:file_limit]):
                    (staging_dir / name).move_to(feed_dir / name)
                    # The file stream source processes files in modification time order.
                    (feed_dir / name).set_modified(arrival_ms + offset_ms)
            job(StreamRun(self._checkpoint, self._files_per_batch))


def _files_per_batch(workspace: Workspace, names: tuple[str, ...]) -> int:
    """Choose a file count per batch that keeps the cluster busy without creating small files."""
    max_input_bytes = max(workspace.input_location(name).size() for name in names)
    max_files = workspace.spark.sparkContext.defaultParallelism * _MAX_FILES_PER_CORE
    return max(
        1, min(max_files, math.ceil(max_input_bytes / _NUM_BATCHES / _BYTES_PER_FILE))
    )
