"""Durable records of completed steps, used to resume interrupted jobs."""

import json
import uuid
from typing import Any
from urllib.parse import quote, unquote

from pyspark.sql import SparkSession

from quaywork.storage.location import Location

_PREFIX = "record-"
_SUFFIX = ".json"


class Journal:
    """A directory of small, immutable JSON records, each written atomically."""

    def __init__(self, spark: SparkSession, folder: str):
        self._folder = Location(spark, folder)

    def _file(self, key: str) -> Location:
        return self._folder / f"{_PREFIX}{quote(key, safe='')}{_SUFFIX}"

    def __contains__(self, key: str) -> bool:
        return self._file(key).exists()

    def __getitem__(self, key: str) -> Any:
        return json.loads(self._file(key).read_text())

    def keys(self) -> list[str]:
        names = (name for name in self._folder.names() if name.startswith(_PREFIX))
        return [
            unquote(name.removeprefix(_PREFIX).removesuffix(_SUFFIX)) for name in names
        ]

    def record(self, key: str, value: Any) -> None:
        temp_file = self._folder / f"_draft-{uuid.uuid4().hex}"
        temp_file.write_text(json.dumps(value))
        temp_file.move_to(self._file(key))


class Ledger:
    """A mutable mapping persisted as an append-only log of numbered update batches."""

    def __init__(self, spark: SparkSession, folder: str):
        self._journal = Journal(spark, folder)
        batch_keys = self._journal.keys()
        self._batch_count = len(batch_keys)
        self.entries: dict[str, Any] = {}
        for batch_key in batch_keys:
            self.entries.update(self._journal[batch_key])

    def update(self, entries: dict[str, Any]) -> None:
        if entries:
            self._journal.record(f"{self._batch_count:08d}", entries)
            self._batch_count += 1
            self.entries.update(entries)
