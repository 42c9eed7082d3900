"""Split CSV files into records, using the same rules for any file size, compressed or not.

A record ends at an unquoted line feed, optionally preceded by a carriage return. Inside quotes, both characters are
literal text. A quote opens a quoted field only at the start of the field.

Spark reads a multiline CSV file in a single task, because a task that starts mid-file cannot tell whether it is inside
quotes. This module summarizes every split for both starting states, resolves the actual states on the driver, and then
has each task assemble its own lines into records. Only records that cross a split boundary are shuffled.
"""

from collections.abc import Iterator, Mapping, Sequence
from functools import partial
from itertools import groupby

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_join, col, collect_list, sort_array, struct
from pyspark.sql.pandas.types import to_arrow_schema

from stayflow.functions.cells import strip_trailing_cr
from stayflow.operators.combine import union_by_name
from stayflow.schemas import BIGINT, BOOLEAN, RAW_RECORD_SCHEMA, STRING, columns
from stayflow.sources.landing import list_part_files
from stayflow.sources.lines import FileSplit, read_lines
from stayflow.storage import Storage
from stayflow.tasks import ship_package

# A quote that is still open after this many bytes is treated as unclosed.
MAX_QUOTED_BYTES = 16 << 20

QUOTE, COMMA, LINE_FEED, CARRIAGE_RETURN = b'",\n\r'
SPLIT_SUMMARY_SCHEMA = columns(
    piece=BIGINT,
    starts_quoted=BOOLEAN,
    ends_quoted=BOOLEAN,
    is_broken=BOOLEAN,
    line_no=BIGINT,
    head_bytes=BIGINT,
    tail_bytes=BIGINT,
)
FRAGMENT_SCHEMA = columns(
    file_name=STRING,
    record_no=BIGINT,
    line_no=BIGINT,
    record_text=STRING,
    is_whole=BOOLEAN,
)

BatchIterator = Iterator[pa.RecordBatch]


class UnclosedQuoteError(ValueError):
    """Raised when an unclosed quote makes it impossible to determine a file's record boundaries."""

    def __init__(self, file_names: Sequence[str]):
        super().__init__(
            f"a quoted cell is never properly closed in {', '.join(file_names)}"
        )
        self.file_names = file_names


def read_records(spark: SparkSession, files: Mapping[str, Sequence[str]]) -> DataFrame:
    """Read ``files`` as ``record_no`` (the record's first line number), ``file_name`` and raw ``record_text``.

    Raises ``UnclosedQuoteError`` if a multiline field has no closing quote directly before a comma or line ending.
    Files with one record per line are processed entirely in the JVM.
    """
    lines_df, splits = read_lines(spark, files)
    is_multiline_file = col("file_name").isin(
        sorted({split.file_name for split in splits if split.has_open_quote})
    )
    record_dfs = [_lines_as_records(lines_df.where(~is_multiline_file))]
    if any(split.has_open_quote for split in splits):
        single_line_dfs = (
            [] if all(split.has_open_quote for split in splits) else record_dfs
        )
        record_dfs = [
            _assemble_multiline_records(lines_df.where(is_multiline_file), splits),
            *single_line_dfs,
        ]
    return union_by_name(record_dfs).withColumn(
        "record_text", strip_trailing_cr(col("record_text"))
    )


def read_folder_records(spark: SparkSession, folder: str) -> DataFrame:
    """Read the records of every file in a landing folder, regardless of file name.

    This is meant for inspection rather than loading, so a file with an unclosed quote falls back to one record per line.
    """
    storage = Storage(spark)
    if not storage.exists(folder):
        raise FileNotFoundError(folder)
    files = {
        entry.name: [part.path for part in list_part_files(storage, entry)]
        for entry in storage.children(folder)
    }
    try:
        return read_records(spark, files)
    except UnclosedQuoteError as error:
        lines_df, _ = read_lines(
            spark, {name: files.pop(name) for name in error.file_names}
        )
        return read_records(spark, files).union(_lines_as_records(lines_df))


def _lines_as_records(lines_df: DataFrame) -> DataFrame:
    return lines_df.select("line_no", "file_name", "line_text").toDF(
        *RAW_RECORD_SCHEMA.names
    )


def _assemble_multiline_records(
    lines_df: DataFrame, splits: Sequence[FileSplit]
) -> DataFrame:
    ship_package(lines_df.sparkSession)
    continued = _find_continued_records(lines_df, splits)
    fragments_df = lines_df.mapInArrow(
        partial(_extract_fragments, continued), FRAGMENT_SCHEMA
    )
    complete_df = fragments_df.where("is_whole").select(*RAW_RECORD_SCHEMA.names)
    if not continued:
        return complete_df
    sorted_fragments = sort_array(collect_list(struct("line_no", "record_text")))
    cross_split_groups = fragments_df.where("NOT is_whole").groupBy(
        "record_no", "file_name"
    )
    return complete_df.union(
        cross_split_groups.agg(array_join(sorted_fragments["record_text"], "\n"))
    )


def _find_continued_records(
    lines_df: DataFrame, splits: Sequence[FileSplit]
) -> dict[int, int]:
    """Map the key of each split that starts inside quotes to the number of the record it continues."""
    summaries = {
        (row.piece, row.starts_quoted): row
        for row in lines_df.mapInArrow(
            _summarize_splits, SPLIT_SUMMARY_SCHEMA
        ).collect()
    }
    continued, malformed_files = {}, []
    for file_name, file_splits in groupby(
        (s for s in splits if (s.key, False) in summaries),
        lambda split: split.file_name,
    ):
        file_summary = _QuoteSummary(starts_quoted=False)
        for split in file_splits:
            if file_summary.ends_quoted:
                continued[split.key] = file_summary.line_no
            file_summary.extend(summaries[split.key, file_summary.ends_quoted])
        if file_summary.ends_quoted or file_summary.is_broken:
            malformed_files.append(file_name)
    if malformed_files:
        raise UnclosedQuoteError(malformed_files)
    return continued


class _QuoteSummary:
    """The quote state of a range of lines, given whether the range starts inside quotes.

    ``line_no`` is the first line of the last record that starts in the range, if any. ``head_bytes`` and
    ``tail_bytes`` are the sizes of the leading and trailing runs of lines that end inside quotes.
    """

    def __init__(self, starts_quoted: bool, lines: pa.RecordBatch | None = None):
        self.starts_quoted = self.ends_quoted = starts_quoted
        self.line_no = None
        self.is_broken = False
        self.head_bytes = None
        self.tail_bytes = 0
        if lines is not None:
            is_open, has_invalid_close = _scan_quote_state(
                lines["line_text"], starts_quoted
            )
            open_bytes = np.cumsum(
                (pc.binary_length(lines["line_text"]).to_numpy() + 1) * is_open,
                dtype=np.int64,
            )
            *closed_run_sizes, self.tail_bytes = np.diff(
                open_bytes[~is_open], prepend=0, append=open_bytes[-1]
            ).tolist()
            start_line_nos = lines["line_no"].to_numpy()[
                ~np.append(starts_quoted, is_open[:-1])
            ]
            self.ends_quoted = bool(is_open[-1])
            self.line_no = int(start_line_nos[-1]) if len(start_line_nos) else None
            self.head_bytes = closed_run_sizes[0] if closed_run_sizes else None
            self.is_broken = (
                has_invalid_close or max(closed_run_sizes, default=0) > MAX_QUOTED_BYTES
            )

    def extend(self, other) -> None:
        """Merge in the summary of the next range. If its ``head_bytes`` is None, all its lines end inside quotes."""
        self.ends_quoted, self.line_no = (
            other.ends_quoted,
            other.line_no or self.line_no,
        )
        self.is_broken |= other.is_broken
        if other.head_bytes is None:
            self.tail_bytes += other.tail_bytes
        else:
            merged_run_size, self.tail_bytes = (
                self.tail_bytes + other.head_bytes,
                other.tail_bytes,
            )
            self.head_bytes = (
                merged_run_size if self.head_bytes is None else self.head_bytes
            )
            self.is_broken |= merged_run_size > MAX_QUOTED_BYTES


def _scan_quote_state(lines: pa.Array, starts_quoted: bool) -> tuple[np.ndarray, bool]:
    """Return whether each line ends inside quotes, and whether any multiline field has text after its closing quote.

    An even-length run of quotes leaves the state unchanged. An odd-length run closes an open field; if none is open,
    it opens one only at the start of a field.
    """
    line_list = pa.ListArray.from_arrays([0, len(lines)], lines.cast(pa.large_binary()))
    content = pc.binary_join(line_list, pa.scalar(b"\n", pa.large_binary()))[0].as_py()
    buffer = np.frombuffer(
        (b'\n"\n' if starts_quoted else b"\n \n") + content + b"\n\n", np.uint8
    )
    quotes = np.flatnonzero(buffer == QUOTE)
    line_ends = np.flatnonzero(buffer == LINE_FEED)
    run_starts = quotes[buffer[quotes - 1] != QUOTE]
    run_ends = quotes[buffer[quotes + 1] != QUOTE]
    is_odd = (run_ends - run_starts) % 2 == 0
    run_starts = run_starts[is_odd]
    run_ends = run_ends[is_odd]

    run_numbers = np.arange(1, len(run_starts) + 1)
    last_mid_field_run = np.maximum.accumulate(
        run_numbers * ~np.isin(buffer[run_starts - 1], (COMMA, LINE_FEED))
    )
    is_open_after = np.append(False, (run_numbers - last_mid_field_run) % 2 == 1)
    runs_before = np.searchsorted(run_starts, line_ends[1:-1])
    is_open = is_open_after[runs_before]
    closing_quotes = run_ends[runs_before[is_open & (runs_before < len(run_ends))]]
    next_bytes = buffer[
        closing_quotes + 1 + (buffer[closing_quotes + 1] == CARRIAGE_RETURN)
    ]
    return is_open[1:], not np.isin(next_bytes, (COMMA, LINE_FEED)).all()


def _group_by_split(batches: BatchIterator) -> Iterator[tuple[int, BatchIterator]]:
    """Group a task's batches by split. Lines arrive in order, but batch and split boundaries need not align."""

    def slice_by_split(batch: pa.RecordBatch) -> BatchIterator:
        keys = batch["piece"].to_numpy()
        offsets = [0, *np.flatnonzero(keys[1:] != keys[:-1]) + 1, len(batch)]
        return (batch[start:stop] for start, stop in zip(offsets, offsets[1:]))

    return groupby(
        (lines for batch in batches for lines in slice_by_split(batch)),
        lambda lines: lines["piece"][0].as_py(),
    )


def _summarize_splits(batches: BatchIterator) -> BatchIterator:
    for split_key, split_batches in _group_by_split(batches):
        summaries = [_QuoteSummary(starts_quoted) for starts_quoted in (False, True)]
        for lines in split_batches:
            batch_summaries = {
                quoted: _QuoteSummary(quoted, lines)
                for quoted in {summary.ends_quoted for summary in summaries}
            }
            for summary in summaries:
                summary.extend(batch_summaries[summary.ends_quoted])
        yield pa.RecordBatch.from_pylist(
            [{"piece": split_key, **vars(summary)} for summary in summaries],
            to_arrow_schema(SPLIT_SUMMARY_SCHEMA),
        )


def _extract_fragments(
    continued: Mapping[int, int], batches: BatchIterator
) -> BatchIterator:
    """Yield each split's record fragments. The first may continue an earlier record, and the last may be incomplete."""
    for split_key, split_batches in _group_by_split(batches):
        record_no, pending = continued.get(split_key), []
        for batch in split_batches:
            lines = pa.concat_batches([*pending, batch])
            record_ends = (
                np.flatnonzero(
                    ~_scan_quote_state(lines["line_text"], record_no is not None)[0]
                )
                + 1
            )
            pending = [lines]
            if len(record_ends):
                yield _build_fragment_batch(
                    lines, record_ends, record_no, is_finished=True
                )
                record_no = None
                pending = [lines[record_ends[-1] :]]
        if len(pending[0]):
            yield _build_fragment_batch(
                pending[0], [len(pending[0])], record_no, is_finished=False
            )


def _build_fragment_batch(
    lines: pa.RecordBatch,
    record_ends: Sequence[int],
    continued_record_no: int | None,
    is_finished: bool,
) -> pa.RecordBatch:
    offsets = np.append(0, record_ends)
    start_line_nos = lines["line_no"].to_numpy()[offsets[:-1]]
    record_nos = np.append(continued_record_no or start_line_nos[0], start_line_nos[1:])
    return pa.record_batch(
        {
            "file_name": lines["file_name"][: len(record_ends)],
            "record_no": record_nos,
            "line_no": start_line_nos,
            "record_text": pc.binary_join(
                pa.ListArray.from_arrays(offsets, lines["line_text"]), "\n"
            ),
            "is_whole": (record_nos == start_line_nos) & is_finished,
        }
    )
