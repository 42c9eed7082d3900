"""Persistent job state that tracks which deliveries have been processed."""

import json
from collections.abc import Collection, Mapping
from datetime import date

from pyspark.sql import SparkSession

from stayflow.storage import Storage, join


class Ledger:
    """Tracks processed feed dates, each with a fingerprint (such as a row count) to detect a changed delivery.

    Every update writes a numbered JSON snapshot of the full state, so the directory is also the job's audit trail.
    Concurrent writers are not supported.
    """

    def __init__(self, spark: SparkSession, state_dir: str):
        self._storage = Storage(spark)
        self._folder = state_dir

    def finished(self) -> dict[date, int]:
        snapshots = self._pages()
        fingerprints = (
            json.loads(self._storage.read_note(join(self._folder, snapshots[-1])))
            if snapshots
            else {}
        )
        return {
            date.fromisoformat(day): fingerprint
            for day, fingerprint in fingerprints.items()
        }

    def outdated(self, fingerprints: Mapping[date, int]) -> list[date]:
        """Return the given days that are unprocessed or whose fingerprint has changed, oldest first."""
        processed = self.finished()
        return sorted(
            day
            for day, fingerprint in fingerprints.items()
            if processed.get(day) != fingerprint
        )

    def finish(self, fingerprints: Mapping[date, int]) -> None:
        self._write({**self.finished(), **fingerprints})

    def reopen(self, days: Collection[date]) -> None:
        """Mark ``days`` as unprocessed. Call this before rewriting them so that an interrupted run retries them."""
        processed = self.finished()
        remaining_days = processed.keys() - days
        if len(remaining_days) < len(processed):
            self._write({day: processed[day] for day in remaining_days})

    def _pages(self) -> list[str]:
        return [
            name for name in self._storage.names(self._folder) if name.endswith(".json")
        ]

    def _write(self, fingerprints: Mapping[date, int]) -> None:
        version = (
            max((int(name.removesuffix(".json")) for name in self._pages()), default=0)
            + 1
        )
        payload = json.dumps(
            {
                day.isoformat(): fingerprint
                for day, fingerprint in sorted(fingerprints.items())
            },
            indent=0,
        )
        self._storage.write_note(self._folder, f"{version:010d}.json", payload)
