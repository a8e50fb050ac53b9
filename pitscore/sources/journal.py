"""Metadata persisted across runs: table versions, completed trials and selected settings."""

import json
import logging
from collections.abc import Iterable, Iterator
from threading import RLock
from typing import Any

from pyspark.sql import SparkSession

from pitscore.sources import files

log = logging.getLogger(__name__)

Record = dict[str, Any]


class Journal:
    """An append-only log of sequentially numbered JSON records, written by one job at a time.

    Each record is a separate single-line file, so ``spark.read.json`` can also read the directory.
    """

    def __init__(self, spark: SparkSession, directory: str):
        self.spark = spark
        self.folder = directory
        self._lock = RLock()
        self._known: list[int] | None = None

    def add(self, record: Record) -> None:
        """Append a record. Raises ``OSError`` if it cannot be written."""
        with self._lock:
            path = self._path(max(self._numbers(), default=0) + 1)
            files.write_text(self.spark, path, json.dumps(record))

    def records(self) -> list[Record]:
        """Return all complete records, oldest first."""
        return list(self._read(self._numbers()))

    def latest(self) -> Record | None:
        """Return the latest complete record, or None if there is none."""
        return next(self._read(reversed(self._numbers())), None)

    def _path(self, seq_num: int) -> str:
        return f"{self.folder}/{seq_num:010d}.json"

    def _numbers(self) -> list[int]:
        """Return all sequence numbers. Lists the directory once, then only probes for new ones."""
        with self._lock:
            if self._known is None:
                file_names = files.list_dir(self.spark, self.folder)
                self._known = [
                    int(n.removesuffix(".json"))
                    for n in file_names
                    if n.endswith(".json")
                ]
            next_seq_num = max(self._known, default=0) + 1
            while files.exists(self.spark, self._path(next_seq_num)):
                self._known.append(next_seq_num)
                next_seq_num += 1
            return list(self._known)

    def _read(self, seq_nums: Iterable[int]) -> Iterator[Record]:
        for path in map(self._path, seq_nums):
            try:
                yield json.loads(files.read_text(self.spark, path))
            except json.JSONDecodeError:
                log.warning("Ignoring the half-written record %s", path)
