"""An append-only log of completed runs."""

from __future__ import annotations

import json
from dataclasses import dataclass
from typing import Any

from pyspark.sql import SparkSession

from blockflow.sources import filesystem


@dataclass(frozen=True)
class Journal:
    """A folder of numbered, immutable JSON entries, each written atomically."""

    spark: SparkSession
    folder: str

    def last_number(self) -> int:
        """Return the latest entry's sequence number, or -1 if the journal is empty."""
        return max(self._numbers(), default=-1)

    def entry(self, number: int) -> Any:
        """Read the entry with the given sequence number."""
        return json.loads(filesystem.read_first_line(self.spark, self._path(number)))

    def last(self, default: Any = None) -> Any:
        """Return the latest entry, or ``default`` if the journal is empty."""
        number = self.last_number()
        return self.entry(number) if number >= 0 else default

    def entries(self) -> list[Any]:
        """Read all entries, oldest first."""
        return [self.entry(number) for number in self._numbers()]

    def append(self, content: Any, number: int | None = None) -> None:
        """Append an entry, by default with the next sequence number. Fails if another writer has used that number."""
        number = self.last_number() + 1 if number is None else number
        filesystem.write_line_atomically(
            self.spark, self._path(number), json.dumps(content)
        )

    def _numbers(self) -> list[int]:
        return [
            int(entry.name.removesuffix(".json"))
            for entry in filesystem.list_folder(self.spark, self.folder)
        ]

    def _path(self, number: int) -> str:
        return filesystem.join(self.folder, f"{number:08d}.json")
