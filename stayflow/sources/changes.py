"""Change detection: find the days of a stored history that have changed since a job's last run."""

from collections.abc import Iterable, Mapping
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, xxhash64

from stayflow.functions.dates import date_in

# Maps each ISO date to [file metadata checksum, row content checksum].
Fingerprints = Mapping[str, list[str]]


@dataclass(frozen=True)
class ChangeSet:
    """Changes since the last run. ``added`` days are new; ``corrected`` days have changed or been deleted."""

    seen: Fingerprints
    found: Fingerprints

    @property
    def added(self) -> list[date]:
        return _parse_sorted_dates(self.found.keys() - self.seen.keys())

    @property
    def corrected(self) -> list[date]:
        return _parse_sorted_dates(
            day
            for day, (_, checksum) in self.seen.items()
            if checksum != self.found.get(day, [None])[-1]
        )

    def marks_without(self, days: Iterable[date]) -> Fingerprints:
        """Return the fingerprints to save once everything except ``days`` has been processed."""
        pending_days = {day.isoformat() for day in days}
        return {
            day: checksums
            for day, checksums in self.found.items()
            if day not in pending_days
        }


def detect_changes(history_df: DataFrame, previous: Fingerprints) -> ChangeSet:
    """Compare a file-based history with the fingerprints from an earlier ``ChangeSet.found``.

    Days whose file paths, sizes and modification times are unchanged are skipped. The rest are compared by content,
    which detects same-size corrections and ignores rewrites of identical data.
    """
    metadata_columns = [
        f"_metadata.{field}"
        for field in ("file_path", "file_size", "file_modification_time")
    ]
    file_hashes_df = history_df.select(
        "feed_date", xxhash64(*metadata_columns).alias("file")
    ).distinct()
    file_checksums = _checksums_by_day(file_hashes_df, col("file"))
    modified_days = _parse_sorted_dates(
        day
        for day, checksum in file_checksums.items()
        if checksum != previous.get(day, [None])[0]
    )
    # xxhash64 skips nulls, so include a null flag for each column.
    row_hash = xxhash64(*history_df.columns, *map(isnull, history_df.columns))
    row_checksums = (
        _checksums_by_day(history_df.filter(date_in(modified_days)), row_hash)
        if modified_days
        else {}
    )
    return ChangeSet(
        previous,
        {
            day: [
                checksum,
                row_checksums[day] if day in row_checksums else previous[day][1],
            ]
            for day, checksum in file_checksums.items()
        },
    )


def _checksums_by_day(df: DataFrame, hash_column: Column) -> dict[str, str]:
    checksums_df = df.groupBy("feed_date").agg(F.sum(hash_column.cast("decimal(19,0)")))
    return {day.isoformat(): str(checksum) for day, checksum in checksums_df.collect()}


def _parse_sorted_dates(iso_dates: Iterable[str]) -> list[date]:
    return sorted(map(date.fromisoformat, iso_dates))
