"""File utilities for any Hadoop-compatible file system."""

import io
import re
import tempfile
import uuid
from contextlib import closing
from functools import cache

from pyspark.sql import SparkSession

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_NAME = r"[^\W_][\w.-]*"


class StoredFile(io.RawIOBase):
    """A seekable, read-only file that fetches only the requested byte ranges."""

    def __init__(self, spark: SparkSession, file: str):
        self._stream, self._at = None, 0
        fs, path = get_fs_and_path(spark, file)
        self.size = fs.getFileStatus(path).getLen()
        self._stream = fs.open(path)

    def readable(self) -> bool:
        return True

    def seekable(self) -> bool:
        return True

    def seek(self, offset: int, whence: int = io.SEEK_SET) -> int:
        self._at = (
            offset
            + {io.SEEK_SET: 0, io.SEEK_CUR: self._at, io.SEEK_END: self.size}[whence]
        )
        return self._at

    def readinto(self, buffer: bytearray) -> int:
        self._stream.seek(self._at)
        content = self._stream.readNBytes(len(buffer))
        buffer[: len(content)] = content
        self._at += len(content)
        return len(content)

    def close(self) -> None:
        if self._stream is not None and not self.closed:
            self._stream.close()
        super().close()


def scratch_folder(spark: SparkSession, purpose: str) -> str:
    """Return a unique path under the session's checkpoint folder, accessible to all executors."""
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if not checkpoint_dir:
        if spark.sparkContext.master.partition("[")[0] != "local":
            raise RuntimeError(
                f"set {CHECKPOINT_SETTING} to a folder that all executors share"
            )
        checkpoint_dir = _local_checkpoint_folder().name
    return f"{checkpoint_dir.rstrip('/')}/shelfwright/{purpose}-{uuid.uuid4().hex}"


@cache
def _local_checkpoint_folder() -> tempfile.TemporaryDirectory:
    """Return the fallback checkpoint folder for local mode, which is deleted when the process exits."""
    return tempfile.TemporaryDirectory(
        prefix="shelfwright-", ignore_cleanup_errors=True
    )


def list_markers(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted marker file names in a folder, or an empty list if it does not exist."""
    fs, path = get_fs_and_path(spark, folder)
    if not fs.exists(path):
        return []
    # Concatenate the paths in the JVM, since fetching thousands of entries one by one would take seconds.
    paths = getattr(spark._jvm, "org.apache.hadoop.fs.FileUtil").stat2Paths(
        fs.listStatus(path)
    )
    listing = getattr(spark._jvm, "org.apache.commons.lang3.ArrayUtils").toString(paths)
    prefix = re.escape(f"/{path.getName()}/")
    return sorted(re.findall(rf"{prefix}({_NAME})[,}}]", listing))


def validate_name(name: str) -> str:
    """Reject file names that allow path traversal, act as glob patterns or are hidden from Spark."""
    if not re.fullmatch(_NAME, name):
        raise ValueError(f"{name!r} cannot be used as a file name")
    return name


def create_marker(spark: SparkSession, file: str) -> None:
    """Create an empty marker file. This is atomic on both file systems and object stores."""
    fs, path = get_fs_and_path(spark, file)
    fs.create(path, False).close()


def create_file(spark: SparkSession, file: str, content: str | bytes) -> None:
    """Create a small file atomically, failing if it already exists."""
    fs, path = get_fs_and_path(spark, file)
    temp_path = path.suffix(f".{uuid.uuid4().hex}.open")
    with closing(fs.create(temp_path, False)) as stream:
        stream.write(content.encode() if isinstance(content, str) else content)
    if fs.exists(path) or not fs.rename(temp_path, path):
        raise FileExistsError(f"another job has written {file}")


def read_file(spark: SparkSession, file: str) -> str:
    """Read a small file as text."""
    fs, path = get_fs_and_path(spark, file)
    with closing(fs.open(path)) as stream:
        return stream.readAllBytes().decode()


def exists(spark: SparkSession, location: str) -> bool:
    """Return whether a file or folder exists at `location`."""
    fs, path = get_fs_and_path(spark, location)
    return fs.exists(path)


def get_folder_size(spark: SparkSession, folder: str) -> int:
    """Return the total size in bytes of all files in a folder."""
    fs, path = get_fs_and_path(spark, folder)
    return fs.getContentSummary(path).getLength()


def qualify_path(spark: SparkSession, location: str) -> str:
    """Return the fully qualified path, including its scheme, so every reader resolves it the same way."""
    fs, path = get_fs_and_path(spark, location)
    return fs.makeQualified(path).toString()


def get_fs_and_path(spark: SparkSession, location: str):
    """Return the Hadoop FileSystem and Path for a location."""
    path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path
