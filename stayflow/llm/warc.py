"""Write web archives (WARC, ISO 28500) and read them in parallel, splitting each file into byte ranges.

A task that starts mid-file cannot distinguish a real record from one embedded in a payload, so it only reports
candidates: every offset that looks like a record start, along with where that record would end. The real records
are those reachable from offset 0, found by pointer jumping first within each task's range and then across ranges.
Payloads are read only after that step and are never shuffled.
"""

import re
import zlib
from collections.abc import Iterator
from datetime import datetime, timezone
from functools import partial
from typing import BinaryIO
from uuid import uuid4

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    explode,
    length,
    lit,
    md5,
    octet_length,
    regexp_replace,
    replace,
    sequence,
    sha1,
    struct,
    when,
)
from pyspark.sql.pandas.types import from_arrow_schema

from stayflow.llm.arrays import find_sorted_matches
from stayflow.llm.frames import (
    Batches,
    apply_join_hint,
    checkpoint,
    deduplicate_by_key,
    map_batches,
)
from stayflow.operators.combine import lookup_join, union_by_name
from stayflow.scratch import create_scratch_dir
from stayflow.storage import Storage, join
from stayflow.tasks import TaskStorage

WARC_MAGIC = re.compile(rb"WARC/1\.\d\r\n")
GZIP_MAGIC = re.compile(rb"\x1f\x8b\x08")
MAX_MAGIC_BYTES = 10
HEADER_TERMINATOR = b"\r\n\r\n"
CONTENT_LENGTH_PATTERN = re.compile(
    rb"\r\ncontent-length:[ \t]*(\d{1,18})[ \t]*\r\n", re.IGNORECASE
)
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
MAX_HEADER_BYTES = 1 << 24
READ_BUFFER_BYTES = 1 << 12
BATCH_BYTES = 8 << 20
GZIP_WBITS = 31

RECORD_SCHEMA = pa.schema(
    {
        "file": pa.string(),
        "offset": pa.int64(),
        "headers": pa.map_(pa.string(), pa.string()),
        "http_header": pa.binary(),
        "payload": pa.binary(),
    }
)


def write_warc(
    pages: DataFrame,
    output_dir: str,
    captured_at: datetime | None = None,
    min_revisit_bytes: int = 1000,
    gzip_level: int | None = 1,
) -> None:
    """Write one record per page (``page_id``, ``url``, ``html``) to a directory with no existing WARC files.

    Identical payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the largest id is the
    response record and the others are revisit records. The id is stored in the ``Page-ID`` header. A null html
    becomes an empty payload, a null url becomes ``about:blank``, and line breaks in a url are percent-encoded.
    Rows with a null id are dropped, and rows sharing an id are deduplicated, keeping the maximum html value.
    Each task writes one file, with one gzip member per record unless ``gzip_level`` is None. Files are published
    only after all tasks succeed.
    """
    spark = pages.sparkSession
    storage = Storage(spark)
    output_dir = storage.qualify(output_dir)
    if any(".warc" in name for name in storage.names(output_dir)):
        raise FileExistsError(f"{output_dir} already holds archives")
    warc_date = f"{(captured_at or datetime.now(timezone.utc)).astimezone(timezone.utc):%Y-%m-%dT%H:%M:%SZ}"
    url = replace(replace("url", lit("\r"), lit("%0D")), lit("\n"), lit("%0A"))
    pages = deduplicate_by_key(
        pages.select("page_id", "url", "html"), "page_id", "html"
    ).select(
        "page_id",
        coalesce(url, lit("about:blank")).alias("url"),
        coalesce("html", lit("")).cast("binary").alias("payload"),
    )
    large_pages = pages.where(length("payload") >= min_revisit_bytes).withColumn(
        "digest", sha1("payload")
    )
    originals = large_pages.groupBy("digest").agg(
        F.max(struct("page_id", "url")).alias("original")
    )
    revisits = (
        lookup_join(large_pages, originals, "digest")
        .where("page_id != original.page_id")
        .select("page_id", "original")
    )
    revisits = apply_join_hint(checkpoint(revisits), 96 + octet_length("original.url"))
    records = pages.join(revisits, "page_id", "left").select(
        _serialize_record(output_dir, warc_date).alias("record")
    )

    staging = create_scratch_dir(spark, "_staging", output_dir)
    staged_files = map_batches(
        records,
        partial(_write_file, TaskStorage.of(spark), staging, gzip_level),
        "file string",
    )
    suffix = ".warc" if gzip_level is None else ".warc.gz"
    storage.publish(
        output_dir,
        {
            f"part-{index:06d}{suffix}": row.file
            for index, row in enumerate(staged_files.collect())
        },
    )


def read_warc(
    spark: SparkSession, input_dir: str, range_bytes: int = 4 << 20
) -> DataFrame:
    """Read all records from a directory's ``.warc`` and ``.warc.gz`` (one gzip member per record) files.

    Returns ``file``, ``offset``, ``headers`` (names lowercased; a repeated name keeps its last value),
    ``http_header`` (empty unless the block is an HTTP message) and ``payload``. Records embedded in payloads are
    never returned, regardless of ``range_bytes``. A truncated or malformed record raises an error. An empty file or
    directory produces no rows.
    """
    storage = TaskStorage.of(spark)
    files = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", "*.{warc,warc.gz}")
        .load(input_dir)
    )
    max_file_bytes, total_bytes = (
        size or 0 for size in files.agg(F.max("length"), F.sum("length")).first()
    )
    num_partitions = max(spark.sparkContext.defaultParallelism, total_bytes >> 26)
    range_starts = explode(sequence(lit(0), col("length") - 1, lit(range_bytes))).alias(
        "start"
    )
    splits = (
        files.where("length > 0")
        .select(col("path").alias("file"), range_starts)
        .repartition(num_partitions)
    )
    candidates = checkpoint(
        map_batches(
            splits,
            partial(_find_candidate_offsets, storage, range_bytes),
            "file string, offset long, successor long",
        )
    )
    start_offsets = _resolve_start_offsets(
        candidates, files, steps=-(-max_file_bytes // range_bytes)
    )
    read_partition = partial(_read_records, storage, range_bytes)
    return map_batches(
        start_offsets.repartition(num_partitions),
        read_partition,
        from_arrow_schema(RECORD_SCHEMA),
    )


def _serialize_record(output_dir: str, warc_date: str) -> Column:
    """Serialize ``page_id``, ``url`` and ``payload`` as a WARC record; a revisit record if ``original`` is set."""

    def build_record_id(page_id_col: str) -> Column:
        digest = md5(concat_ws(" ", lit(output_dir), lit(warc_date), page_id_col))
        return regexp_replace(
            digest, "(.{8})(.{4}).(.{3}).(.{3})(.{12})", "<urn:uuid:$1-$2-3$3-8$4-$5>"
        )

    def build_header(first_line: str, fields: dict[str, Column]) -> Column:
        lines = [
            concat(lit(f"{name}: "), value.cast("string"))
            for name, value in fields.items()
        ]
        return concat_ws("\r\n", lit(first_line), *lines, lit("\r\n")).cast("binary")

    is_revisit = col("original").isNotNull()
    body = when(is_revisit, lit(b"")).otherwise(col("payload"))
    http_header = build_header(
        "HTTP/1.1 200 OK",
        {
            "Content-Type": lit("text/html; charset=utf-8"),
            "Content-Length": length("payload"),
        },
    )
    fields = {
        "WARC-Type": when(is_revisit, "revisit").otherwise("response"),
        "WARC-Record-ID": build_record_id("page_id"),
        "WARC-Date": lit(warc_date),
        "WARC-Target-URI": col("url"),
        "WARC-Payload-Digest": concat(lit("sha1:"), sha1("payload")),
        "WARC-Profile": when(is_revisit, REVISIT_PROFILE),
        "WARC-Refers-To": when(is_revisit, build_record_id("original.page_id")),
        "WARC-Refers-To-Target-URI": col("original.url"),
        "WARC-Refers-To-Date": when(is_revisit, warc_date),
        "Page-ID": col("page_id"),
        "Content-Type": lit("application/http; msgtype=response"),
        "Content-Length": length(http_header) + length(body),
    }
    return concat(
        build_header("WARC/1.1", fields), http_header, body, lit(HEADER_TERMINATOR)
    )


def _write_file(
    storage: TaskStorage, staging: str, gzip_level: int | None, batches: Batches
) -> Batches:
    """Write a partition to a unique staging file, so retried or speculative tasks cannot overwrite each other."""
    path = join(staging, uuid4().hex)
    bytes_written = 0
    with storage.create(path) as output_file:
        for batch in batches:
            records = batch["record"].to_pylist()
            if gzip_level is not None:
                records = [
                    zlib.compress(record, gzip_level, GZIP_WBITS) for record in records
                ]
            bytes_written += output_file.write(b"".join(records))
    if bytes_written:
        yield pa.record_batch({"file": [path]})


def _find_candidate_offsets(
    storage: TaskStorage, range_bytes: int, batches: Batches
) -> Batches:
    """Yield each candidate record offset in a range, with its first successor that is not a candidate in that range."""
    for split in (split for batch in batches for split in batch.to_pylist()):
        is_gzipped = split["file"].endswith(".gz")
        magic, find_end = (
            (GZIP_MAGIC, _find_gzip_member_end)
            if is_gzipped
            else (WARC_MAGIC, _find_record_end)
        )
        with storage.open(split["file"]) as source:
            source.seek(split["start"])
            content = source.read(range_bytes + MAX_MAGIC_BYTES)
            magic_offsets = [
                split["start"] + match.start()
                for match in magic.finditer(content)
                if match.start() < range_bytes
            ]
            end_by_offset = {
                offset: end
                for offset in magic_offsets
                if (end := find_end(source, offset))
            }
        offsets = np.array(list(end_by_offset), np.int64)
        successors = np.array(list(end_by_offset.values()), np.int64)
        while len((jumps := find_sorted_matches(offsets, successors))[0]):
            successors[jumps[0]] = successors[jumps[1]]
        file_paths = pa.repeat(split["file"], len(offsets))
        yield pa.record_batch(
            {"file": file_paths, "offset": offsets, "successor": successors}
        )


def _resolve_start_offsets(
    candidates: DataFrame, files: DataFrame, steps: int
) -> DataFrame:
    """Return ``file`` and ``offset`` of each range's first real record. ``steps`` bounds the ranges per file."""
    join_keys = ["file", "offset"]
    successor_cols = ["file", col("successor").alias("offset")]
    reachable = files.where("length > 0").select(
        col("path").alias("file"), lit(0).cast("long").alias("offset")
    )
    pointers = candidates.join(
        union_by_name([reachable, candidates.select(successor_cols)]).distinct(),
        join_keys,
    )
    for _ in range(max(steps - 1, 0).bit_length()):
        pointers = checkpoint(pointers)
        reachable = checkpoint(
            union_by_name(
                [reachable, pointers.join(reachable, join_keys).select(successor_cols)]
            )
        )
        next_hops = pointers.select(
            "file", col("offset").alias("successor"), col("successor").alias("onward")
        )
        pointers = pointers.join(next_hops, ["file", "successor"]).select(
            *join_keys, col("onward").alias("successor")
        )
    return reachable


def _find_record_end(source: BinaryIO, offset: int) -> int | None:
    """Return the declared end of the uncompressed record at ``offset``, or None if there is no valid header."""
    read_size = READ_BUFFER_BYTES
    while True:
        source.seek(offset)
        header, terminator, _ = source.read(read_size).partition(HEADER_TERMINATOR)
        if terminator or len(header) < read_size or read_size >= MAX_HEADER_BYTES:
            break
        read_size *= 8
    length_match = (
        terminator
        and WARC_MAGIC.match(header)
        and CONTENT_LENGTH_PATTERN.search(header + terminator)
    )
    return (
        offset + len(header) + int(length_match[1]) + 2 * len(HEADER_TERMINATOR)
        if length_match
        else None
    )


def _find_gzip_member_end(
    source: BinaryIO, offset: int, parts: list[bytes] | None = None
) -> int | None:
    """Return the end of the gzip member at ``offset``, or None if it is invalid or truncated.

    Decompressed chunks are appended to ``parts`` if it is given.
    """
    source.seek(offset)
    decompressor = zlib.decompressobj(GZIP_WBITS)
    try:
        while not decompressor.eof and (block := source.read(READ_BUFFER_BYTES)):
            content, offset = decompressor.decompress(block), offset + len(block)
            if parts is not None:
                parts.append(content)
    except zlib.error:
        return None
    return offset - len(decompressor.unused_data) if decompressor.eof else None


def _read_records(storage: TaskStorage, range_bytes: int, batches: Batches) -> Batches:
    """Read records sequentially from each verified start offset to the end of its range."""
    rows, buffered_bytes = [], 0
    for split in (split for batch in batches for split in batch.to_pylist()):
        range_end = (split["offset"] // range_bytes + 1) * range_bytes
        with storage.open(split["file"]) as source:
            for row in _iter_records_in_range(
                source, split["file"], split["offset"], range_end
            ):
                rows.append(row)
                buffered_bytes += len(row["payload"]) + READ_BUFFER_BYTES
                if buffered_bytes > BATCH_BYTES:
                    yield pa.RecordBatch.from_pylist(rows, RECORD_SCHEMA)
                    rows, buffered_bytes = [], 0
    yield pa.RecordBatch.from_pylist(rows, RECORD_SCHEMA)


def _iter_records_in_range(
    source: BinaryIO, path: str, offset: int, range_end: int
) -> Iterator[dict]:
    file_size = source.seek(0, 2)
    while offset < min(range_end, file_size):
        parts = []
        if path.endswith(".gz"):
            end = _find_gzip_member_end(source, offset, parts)
        elif (end := _find_record_end(source, offset)) and end <= file_size:
            source.seek(offset)
            parts.append(source.read(end - offset))
        fields = end and _parse_record(b"".join(parts))
        if not fields:
            raise ValueError(
                f"{path} has no whole WARC record of its own at byte {offset}"
            )
        yield {"file": path, "offset": offset, **fields}
        offset = end


def _parse_record(record: bytes) -> dict | None:
    header, _, block = record.partition(HEADER_TERMINATOR)
    unfolded_header = (
        header.decode(errors="replace").replace("\r\n ", " ").replace("\r\n\t", " ")
    )
    lines = (line.partition(":") for line in unfolded_header.split("\r\n")[1:])
    headers = {name.lower(): value.strip(" \t") for name, _, value in lines}
    content_length = headers.get("content-length", "")
    if not (
        WARC_MAGIC.match(header)
        and content_length.isdecimal()
        and block[int(content_length) :] == HEADER_TERMINATOR
    ):
        return None
    http_header = b""
    payload = block[: int(content_length)]
    if headers.get("content-type", "").startswith("application/http"):
        http_header, _, payload = payload.partition(HEADER_TERMINATOR)
    return {"headers": headers, "http_header": http_header, "payload": payload}
