"""Discover daily files by file name."""

import logging
import re
from collections.abc import Collection, Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import regexp_extract, when

from stayflow.feeds import FEEDS, Feed
from stayflow.functions.cells import DATE_PATTERN
from stayflow.storage import FileEntry, Storage, join

PART_PREFIX = "part-"
SUCCESS_MARKER = "_SUCCESS"

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class DailyFile:
    """One day's delivery of a feed.

    This is either a single file or a folder of ``part-*`` files to be concatenated in name order. Part files let
    the producer, and the archive, write a very large delivery in parallel. Each part ends on a line boundary.
    A folder is complete only once it contains a ``_SUCCESS`` marker, which the producer writes last.
    """

    name: str
    path: str
    feed_date: date
    parts: tuple[FileEntry, ...]

    @property
    def paths(self) -> list[str]:
        """The paths of the non-empty parts, in order."""
        return [part.path for part in self.parts if part.size]

    @property
    def size(self) -> int:
        return sum(part.size for part in self.parts)


def daily_file_name(feed: Feed, feed_date: date) -> str:
    return f"{feed.name}-{feed_date.isoformat()}.csv"


def _file_name_pattern(feeds: Sequence[Feed], suffix: str = "") -> str:
    feed_names = "|".join(re.escape(feed.name) for feed in feeds)
    return rf"({feed_names})-((?!0000)[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}})\.csv{re.escape(suffix)}"


def extract_feed_date(file_name: Column | str, feeds: Sequence[Feed] = FEEDS) -> Column:
    """Extract the date from a daily file name, or null if the name does not match or the date is invalid."""
    return regexp_extract(file_name, rf"\A{_file_name_pattern(feeds)}\z", 2).try_cast(
        "date"
    )


def extract_feed_name(file_name: Column | str, feeds: Sequence[Feed] = FEEDS) -> Column:
    """Extract the feed name from a daily file name, or null for any other name."""
    feed_name = regexp_extract(file_name, _file_name_pattern(feeds), 1)
    return when(extract_feed_date(file_name, feeds).isNotNull(), feed_name)


def parse_feed_date(file_name: str, feed: Feed, suffix: str = "") -> date | None:
    match = re.fullmatch(_file_name_pattern([feed], suffix), file_name)
    try:
        return date.fromisoformat(match[2]) if match else None
    except ValueError:
        return None


def find_daily_files(
    spark: SparkSession,
    feed: Feed,
    source: str,
    days: Collection[date] | None = None,
    suffix: str = "",
) -> list[DailyFile]:
    """List the feed's daily files at ``source`` (a folder or a single file), oldest first.

    ``days`` filters by feed date. In a folder, files that do not match the feed's naming pattern are ignored. A
    single file with no date in its name is accepted if ``days`` contains exactly one date, which it is assigned.
    """
    storage = Storage(spark)
    if not storage.exists(source):
        raise FileNotFoundError(source)
    source_entry = storage.entry(source)
    if feed_date := parse_feed_date(source_entry.name, feed, suffix):
        dates_by_path = {source_entry.path: feed_date}
    elif source_entry.is_folder:
        dates_by_path = {
            join(source_entry.path, name): parse_feed_date(name, feed, suffix)
            for name in storage.names(source)
        }
    elif len(days or ()) == 1 and not re.search(DATE_PATTERN, source_entry.name):
        dates_by_path = {source_entry.path: min(days)}
    else:
        raise ValueError(
            f"{source} must be named {feed.name}-YYYY-MM-DD.csv{suffix}, or be undated and given one day"
        )
    selected = {
        path: day
        for path, day in dates_by_path.items()
        if day and (days is None or day in days)
    }
    return [
        file
        for path, day in selected.items()
        if (file := _resolve_daily_file(storage, path, day))
    ]


def _resolve_daily_file(
    storage: Storage, path: str, feed_date: date
) -> DailyFile | None:
    """Return the daily file at ``path``, or None if it is an incomplete folder.

    A complete folder must contain part files and no other visible files. Otherwise it could load as an empty day
    and be removed from the landing folder without being read.
    """
    entry = storage.entry(path)
    if entry.is_folder:
        names = storage.names(path)
        if SUCCESS_MARKER not in names:
            logger.warning(
                "%s has no %s file yet and is left for later", path, SUCCESS_MARKER
            )
            return None
        visible_names = [name for name in names if not name.startswith(("_", "."))]
        if not visible_names or not all(
            name.startswith(PART_PREFIX) for name in visible_names
        ):
            raise ValueError(f"{path} must hold {PART_PREFIX}* files and no others")
    return DailyFile(entry.name, entry.path, feed_date, list_part_files(storage, entry))


def list_part_files(storage: Storage, entry: FileEntry) -> tuple[FileEntry, ...]:
    if not entry.is_folder:
        return (entry,)
    return tuple(
        part
        for part in storage.children(entry.path)
        if part.name.startswith(PART_PREFIX)
    )


def get_max_partition_bytes(spark: SparkSession) -> int:
    """The most that one task should read of a file: the session's ``spark.sql.files.maxPartitionBytes``."""
    return spark._jsparkSession.sessionState().conf().filesMaxPartitionBytes()
