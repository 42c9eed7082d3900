"""File operations on whatever storage Spark is configured for: local disk, HDFS or an object store."""

from collections.abc import Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import closing
from dataclasses import dataclass
from datetime import datetime, timezone
from functools import cached_property
from uuid import uuid4

from pyspark.sql import SparkSession

REPLACED_FOLDER = "_replaced"

# Object stores implement a move as a slow copy, so run several concurrently.
MAX_CONCURRENT_MOVES = 8


def join(folder: str, *segments: str) -> str:
    """Join path or URI segments without duplicating slashes."""
    return "/".join([folder.rstrip("/"), *(segment.strip("/") for segment in segments)])


def base_name(path: str) -> str:
    return path.rstrip("/").rpartition("/")[2]


def new_run_id() -> str:
    """Generate a unique run ID that sorts chronologically."""
    return f"{datetime.now(timezone.utc):%Y%m%dT%H%M%S%f}-{uuid4().hex[:8]}"


@dataclass(frozen=True)
class FileEntry:
    """Metadata for a file or folder. ``modified`` is in milliseconds since the Unix epoch."""

    path: str
    size: int
    modified: int
    is_folder: bool

    @property
    def name(self) -> str:
        return base_name(self.path)

    @property
    def parent(self) -> str:
        return self.path.rpartition("/")[0]


class Storage:
    """A thin wrapper around the Hadoop ``FileSystem`` API. None of its operations delete data."""

    def __init__(self, spark: SparkSession):
        self._jvm = spark._jvm
        self._hadoop = self._jvm.org.apache.hadoop
        self._path = self._hadoop.fs.Path
        self._configuration = spark._jsparkSession.sessionState().newHadoopConf()

    def resolve(self, path: str):
        """Return the Hadoop ``FileSystem`` and ``Path`` objects for ``path``."""
        hadoop_path = self._path(path)
        return hadoop_path.getFileSystem(self._configuration), hadoop_path

    def qualify(self, path: str) -> str:
        """Return the fully qualified path, including its scheme, so it resolves identically on every node."""
        file_system, hadoop_path = self.resolve(path)
        return file_system.makeQualified(hadoop_path).toString()

    def uri(self, path: str) -> str:
        """Return ``path`` as a percent-encoded URI."""
        return self._path(path).toUri().toString()

    def setting(self, key: str) -> str | None:
        return self._configuration.get(key)

    def exists(self, path: str) -> bool:
        file_system, hadoop_path = self.resolve(path)
        return file_system.exists(hadoop_path)

    def entry(self, path: str) -> FileEntry:
        file_system, hadoop_path = self.resolve(path)
        return _to_file_entry(file_system.getFileStatus(hadoop_path))

    def children(self, folder: str) -> list[FileEntry]:
        """List the direct children of ``folder``, sorted by name. Return an empty list if it does not exist."""
        file_system, hadoop_path = self.resolve(folder)
        return (
            _to_sorted_file_entries(file_system.listStatus(hadoop_path))
            if file_system.exists(hadoop_path)
            else []
        )

    def names(self, folder: str) -> list[str]:
        """List only the names of ``children``, fetched from the JVM as one string to avoid a Py4J call per entry."""
        file_system, hadoop_path = self.resolve(folder)
        if not file_system.exists(hadoop_path):
            return []
        paths = self._hadoop.fs.FileUtil.stat2Paths(file_system.listStatus(hadoop_path))
        listing = self._jvm.scala.Predef.genericWrapArray(paths).mkString("\0")
        return sorted(base_name(path) for path in listing.split("\0") if path)

    def glob(self, pattern: str) -> list[FileEntry]:
        file_system, hadoop_path = self.resolve(pattern)
        return _to_sorted_file_entries(file_system.globStatus(hadoop_path) or [])

    def head(self, path: str, length: int) -> bytes:
        """Read the first ``length`` bytes of a file, decompressing it if its extension matches a codec."""
        file_system, hadoop_path = self.resolve(path)
        codec = self._codecs.getCodec(hadoop_path)
        raw_stream = file_system.open(hadoop_path)
        with closing(
            codec.createInputStream(raw_stream) if codec else raw_stream
        ) as stream:
            return bytes(stream.readNBytes(length))

    @cached_property
    def _codecs(self):
        return self._hadoop.io.compress.CompressionCodecFactory(self._configuration)

    def read_note(self, path: str) -> str:
        """Read a small metadata file as text."""
        file_system, hadoop_path = self.resolve(path)
        with closing(file_system.open(hadoop_path)) as stream:
            return bytes(stream.readAllBytes()).decode()

    def write_note(self, folder: str, name: str, text: str) -> None:
        """Atomically create a small metadata file. Fail if it already exists."""
        temp_path = join(folder, f"_draft-{new_run_id()}")
        path = join(folder, name)
        self.write_bytes(temp_path, text.encode())
        if self.exists(path):
            raise FileExistsError(path)
        self._move(self.resolve(temp_path)[0], temp_path, path)

    def write_bytes(self, path: str, content: bytes) -> None:
        """Create a small file. Fail if it already exists."""
        file_system, hadoop_path = self.resolve(path)
        with closing(file_system.create(hadoop_path, False)) as stream:
            stream.write(bytearray(content))

    def make_folder(self, folder: str) -> None:
        file_system, hadoop_path = self.resolve(folder)
        if not file_system.mkdirs(hadoop_path):
            raise OSError(f"could not create {folder}")

    def make_marker(self, path: str) -> None:
        """Create an empty marker file. Fail if it already exists."""
        file_system, hadoop_path = self.resolve(path)
        file_system.create(hadoop_path, False).close()

    def publish(self, folder: str, sources: Mapping[str, str | None]) -> None:
        """Move each source path into ``folder``, named after its key. A ``None`` source leaves no entry at that name.

        Existing entries are backed up to ``folder/_replaced``, which Spark's readers ignore. An entry is restored
        if moving its replacement fails.
        """
        file_system, _ = self.resolve(folder)
        existing_names = sources.keys() & self.names(folder)
        backup_dir = join(folder, REPLACED_FOLDER, new_run_id())
        self.make_folder(backup_dir if existing_names else folder)

        def replace_entry(name: str) -> None:
            if name in existing_names:
                self._move(file_system, join(folder, name), join(backup_dir, name))
            try:
                if sources[name]:
                    self._move(file_system, sources[name], join(folder, name))
            except Exception:
                if name in existing_names and not self.exists(join(folder, name)):
                    self._move(file_system, join(backup_dir, name), join(folder, name))
                raise

        with ThreadPoolExecutor(MAX_CONCURRENT_MOVES) as pool:
            list(pool.map(replace_entry, sources))

    def _move(self, file_system, source: str, target: str) -> None:
        if not file_system.rename(self._path(source), self._path(target)):
            raise OSError(f"could not move {source} to {target}")


def _to_file_entry(status) -> FileEntry:
    return FileEntry(
        status.getPath().toString(),
        status.getLen(),
        status.getModificationTime(),
        status.isDirectory(),
    )


def _to_sorted_file_entries(statuses) -> list[FileEntry]:
    return sorted(map(_to_file_entry, statuses), key=lambda entry: entry.path)
