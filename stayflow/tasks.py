"""Support for Python tasks on executors: shipping this package and accessing the session's storage."""

import io
import zipfile
from dataclasses import dataclass, field
from importlib.resources import files
from importlib.resources.abc import Traversable
from threading import Lock
from urllib.parse import quote
from weakref import WeakSet

from pyarrow import fs
from pyspark.sql import SparkSession

from stayflow.scratch import create_scratch_dir
from stayflow.storage import Storage, join

# Maps Hadoop S3A config keys to the equivalent PyArrow options.
S3_OPTIONS = {
    "fs.s3a.access.key": "access_key",
    "fs.s3a.secret.key": "secret_key",
    "fs.s3a.session.token": "session_token",
    "fs.s3a.endpoint": "endpoint_override",
    "fs.s3a.endpoint.region": "region",
    "fs.s3a.assumed.role.arn": "role_arn",
}

_SHIPPED_CONTEXTS = WeakSet()
_SHIP_LOCK = Lock()


def ship_package(spark: SparkSession) -> None:
    """Ship this package to the executors once per application, so it does not have to be installed on them."""
    sc = spark.sparkContext
    with _SHIP_LOCK:
        if sc in _SHIPPED_CONTEXTS:
            return
        buffer = io.BytesIO()
        with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as zip_file:
            _add_modules(zip_file, files(__package__), __package__)
        storage = Storage(spark)
        path = storage.qualify(
            join(create_scratch_dir(spark, "stayflow-code"), "stayflow-tasks.zip")
        )
        storage.write_bytes(path, buffer.getvalue())
        sc.addPyFile(storage.uri(path))
        _SHIPPED_CONTEXTS.add(sc)


def _add_modules(zip_file: zipfile.ZipFile, folder: Traversable, prefix: str) -> None:
    for entry in folder.iterdir():
        if entry.is_dir():
            _add_modules(zip_file, entry, f"{prefix}/{entry.name}")
        elif entry.name.endswith(".py"):
            zip_file.writestr(f"{prefix}/{entry.name}", entry.read_bytes())


@dataclass(frozen=True)
class TaskStorage:
    """Opens fully qualified Hadoop paths from Python, using the session's endpoint and credentials."""

    s3_options: dict[str, str] = field(repr=False)

    @classmethod
    def of(cls, spark: SparkSession) -> "TaskStorage":
        storage = Storage(spark)
        return cls(
            {
                option: value
                for key, option in S3_OPTIONS.items()
                if (value := storage.setting(key))
            }
        )

    def resolve(self, path: str) -> tuple[fs.FileSystem, str]:
        """Return the PyArrow file system for ``path`` and the path within that file system."""
        scheme, _, location = path.partition(":")
        if scheme == "s3a":
            return fs.S3FileSystem(**self.s3_options), location.lstrip("/")
        return fs.FileSystem.from_uri(f"{scheme}:{quote(location, safe='/:@')}")

    def open(self, path: str, buffer_bytes: int = 1 << 20) -> io.BufferedReader:
        """Open a file for buffered random access, without decompressing it."""
        file_system, fs_path = self.resolve(path)
        return io.BufferedReader(file_system.open_input_file(fs_path), buffer_bytes)

    def create(self, path: str):
        """Open an output stream that applies no compression, regardless of the file extension."""
        file_system, fs_path = self.resolve(path)
        return file_system.open_output_stream(fs_path, compression=None)
