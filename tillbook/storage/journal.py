"""Persist job state across runs."""

from dataclasses import dataclass
from typing import Any

from pyspark.sql import SparkSession

from tillbook.storage import files


@dataclass(frozen=True)
class Journal:
    """An append-only log of small JSON entries, stored in a folder as one numbered file each."""

    spark: SparkSession
    folder: str

    def __len__(self) -> int:
        return len(self._names())

    def add(self, entry: Any) -> int:
        """Append an entry and return its 1-based sequence number."""
        number = len(self) + 1
        files.write_json(
            self.spark, files.join(self.folder, f"{number:06d}.json"), entry
        )
        return number

    def latest(self) -> Any:
        """Return the latest entry, or None if the journal is empty."""
        names = self._names()
        return (
            files.read_json(self.spark, files.join(self.folder, names[-1]))
            if names
            else None
        )

    def _names(self) -> list[str]:
        return [
            name
            for name in files.children(self.spark, self.folder)
            if name.endswith(".json")
        ]
