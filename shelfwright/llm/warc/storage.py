"""Executor-side file I/O for WARC archives."""

import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem


class ByteRange:
    """A file wrapper that supports byte slicing. Buffers one range in memory and reads the rest on demand."""

    def __init__(self, file: pa.NativeFile, start: int, stop: int):
        self._file = file
        self._size = file.size()
        self._start = start
        self.held = self._read(start, stop)

    def __len__(self) -> int:
        return self._size

    def __getitem__(self, byte_slice: slice) -> bytes:
        if self._start <= byte_slice.start and min(
            byte_slice.stop, self._size
        ) <= self._start + len(self.held):
            return self.held[
                byte_slice.start - self._start : byte_slice.stop - self._start
            ]
        return self._read(byte_slice.start, byte_slice.stop)

    def _read(self, start: int, stop: int) -> bytes:
        return (
            self._file.read_at(min(stop, self._size) - start, start)
            if start < self._size
            else b""
        )


@contextmanager
def open_range(location: str, start: int, stop: int) -> Iterator[ByteRange]:
    """Open a file and buffer the given byte range."""
    fs, path = _resolve_filesystem(location)
    with fs.open_input_file(path) as file:
        yield ByteRange(file, start, stop)


@contextmanager
def create_whole(location: str) -> Iterator[pa.NativeFile]:
    """Write to a hidden temporary file and rename it to `location` once the write succeeds."""
    fs, path = _resolve_filesystem(location)
    parent_dir = path.rpartition("/")[0]
    fs.create_dir(parent_dir)
    temp_path = f"{parent_dir}/.{uuid.uuid4().hex}.open"
    with fs.open_output_stream(
        temp_path, compression=None, buffer_size=1 << 20
    ) as file:
        yield file
    fs.move(temp_path, path)


def _resolve_filesystem(location: str) -> tuple[FileSystem, str]:
    """Resolve a Hadoop-style URI to an Arrow filesystem and path."""
    scheme, authority, path = re.fullmatch(
        r"(?:(\w+):)?(?://([^/]*))?(.*)", location, re.DOTALL
    ).groups("")
    scheme = {"": "file", "s3a": "s3", "s3n": "s3"}.get(scheme, scheme)
    return FileSystem.from_uri(f"{scheme}://{authority}{quote(path)}")
