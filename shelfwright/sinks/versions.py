"""Atomically published output versions and resumable runs.

Overwriting a folder deletes the old result before the new one exists. Instead, each result is written
to its own folder and becomes visible once its commit marker is created::

    <output>/00000001-nightly-5f3a9c1e/...          a complete result
    <output>/00000002-nightly-b07d2e44/...          a partial write, never read
    <output>/_published/00000001-nightly-5f3a9c1e   the commit marker

Nothing is deleted here; cleaning up superseded versions is left to whoever runs the jobs. Each folder
supports only one writer at a time.
"""

import json
import re
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import asdict, is_dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from shelfwright.sinks.buckets import Buckets, open_table
from shelfwright.sinks.filesystem import (
    validate_name,
    create_file,
    create_marker,
    exists,
    list_markers,
    read_file,
)
from shelfwright.sinks.formats import write_table

_VERSION_NAME = re.compile(r"(\d+)-(.+)-[0-9a-f]+")


class Version(NamedTuple):
    """The sequence number, tag and path of a published version."""

    number: int
    tag: str
    path: str


class VersionedFolder:
    """A folder of complete, immutable output versions, where the latest is the current one."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")

    def versions(self) -> list[Version]:
        """List the published versions, oldest first."""
        matches = map(
            _VERSION_NAME.fullmatch, list_markers(self.spark, f"{self.path}/_published")
        )
        return [
            Version(int(match[1]), match[2], f"{self.path}/{match[0]}")
            for match in matches
            if match
        ]

    def current(self) -> str:
        """Return the path of the latest version."""
        versions = self.versions()
        if not versions:
            raise FileNotFoundError(f"nothing has been published in {self.path}")
        return versions[-1].path

    def find(self, tag: str) -> str | None:
        """Return the path of the latest version with this tag, or None."""
        return {version.tag: version.path for version in self.versions()}.get(tag)

    def next_number(self) -> int:
        """Return the next version number."""
        return max((version.number for version in self.versions()), default=0) + 1

    @contextmanager
    def publish(self, tag: str = "run") -> Iterator[str]:
        """Yield a new path to write to, and publish it if the block exits without an error."""
        name = f"{self.next_number():08d}-{validate_name(tag)}-{uuid.uuid4().hex[:8]}"
        yield f"{self.path}/{name}"
        create_marker(self.spark, f"{self.path}/_published/{name}")


def publish_table(df: DataFrame, output: str, name: str) -> DataFrame:
    """Publish a single table as a new version and read it back."""
    with VersionedFolder(df.sparkSession, output).publish() as version_path:
        return write_table(df, f"{version_path}/{name}")


class RunMismatchError(ValueError):
    """Raised when a run is resumed with different parameters, which its checkpoints would not reflect."""


class Run:
    """A resumable job run. Restarting with the same ID skips completed work.

    `parameters` are the plain values and dataclasses that determine its result. They must match on restart.
    """

    def __init__(
        self,
        spark: SparkSession,
        output: str,
        run_id: str | None = None,
        **parameters: object,
    ):
        self.spark = spark
        self.id = validate_name(run_id or uuid.uuid4().hex[:12])
        self._output = VersionedFolder(spark, output)
        self._stages = VersionedFolder(spark, self.folder("stages"))
        path = self.folder("parameters.json")
        params_json = json.dumps(parameters, sort_keys=True, default=_to_serializable)
        if not exists(spark, path):
            create_file(spark, path, params_json)
        elif (saved_json := read_file(spark, path)) != params_json:
            raise RunMismatchError(
                f"run {self.id} was started with {saved_json}, not with {params_json}"
            )

    def folder(self, name: str) -> str:
        """Return the path of `name` inside this run's working folder."""
        return f"{self._output.path}/_runs/{self.id}/{name}"

    def stage(
        self, name: str, build: Callable[[], DataFrame], buckets: Buckets | None = None
    ) -> DataFrame:
        """Return a stage's checkpointed result, building and saving it first if it does not exist.

        Stages saved with the same `buckets` can be joined on the bucket key without a shuffle.
        """
        checkpoint_path = self._stages.find(name)
        if checkpoint_path:
            return open_table(self.spark, checkpoint_path)
        with self._stages.publish(name) as path:
            return (
                buckets.write(buckets.deal(build()), path)
                if buckets
                else write_table(build(), path)
            )

    def finish(self, write: Callable[[str], object]) -> str:
        """Publish the run's output version using `write`, unless already published, and return its path."""
        published_path = self._output.find(self.id)
        if published_path:
            return published_path
        with self._output.publish(self.id) as path:
            write(path)
        return path


def _to_serializable(value) -> dict | list:
    return asdict(value) if is_dataclass(value) else list(value)
