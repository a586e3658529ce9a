"""Direct writes from a task, for files that cannot wait for the job to commit or need an exact name.

Uses PyArrow, with its own credentials, to access local and mounted disks, HDFS, S3, GCS and Azure.
"""

import re
import uuid
from urllib.parse import quote

import pyarrow as pa
from pyarrow import csv
from pyarrow.fs import FileSelector, FileSystem

# On these stores, writes are already atomic and a rename would copy the file.
_OBJECT_STORES = ("s3", "gcs")


class TaskFolder:
    """A folder identified by a fully qualified Hadoop path, created on initialization if missing."""

    def __init__(self, location: str):
        scheme, host, path = re.fullmatch(
            r"(\w+):(?://([^/]*))?(.*)", location, re.DOTALL
        ).groups("")
        scheme = "s3" if scheme in ("s3a", "s3n") else scheme
        self.system, self._path = FileSystem.from_uri(f"{scheme}://{host}{quote(path)}")
        self.system.create_dir(self._path)

    def files(self) -> list[str]:
        """List the fully written files as paths within `system`."""
        entries = self.system.get_file_info(FileSelector(self._path))
        return [entry.path for entry in entries if not entry.base_name.startswith(".")]

    def put(self, name: str, content: pa.Buffer) -> None:
        """Write a file atomically."""
        final_path = f"{self._path}/{name}"
        write_path = (
            final_path
            if self.system.type_name in _OBJECT_STORES
            else f"{self._path}/.{uuid.uuid4().hex}.open"
        )
        with self.system.open_output_stream(write_path, compression=None) as stream:
            stream.write(content)
        if write_path != final_path:
            self.system.move(write_path, final_path)


def write_csv_report(root: str, relative_path: str, table: pa.Table) -> None:
    """Write a CSV with a header, sorted by the first column. Nulls are blank cells and strings are quoted."""
    buffer = pa.BufferOutputStream()
    csv.write_csv(table.sort_by(table.column_names[0]), buffer)
    folder, _, name = f"{root}/{relative_path}".rpartition("/")
    TaskFolder(folder).put(name, buffer.getvalue())
