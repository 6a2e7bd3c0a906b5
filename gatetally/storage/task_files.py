"""Executor-side file I/O for formats that Spark has no writer for.

Paths must be fully qualified (see :func:`gatetally.storage.files.qualify_path`) so that they are not resolved
against the executor's local file system.
"""

import posixpath
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from functools import cache

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame

from gatetally.session import get_target_parallelism

# Maps Hadoop URI schemes to their Arrow equivalents.
_ARROW_SCHEMES = {"s3a": "s3", "s3n": "s3"}
_RENAME_CAPABLE_FILE_SYSTEMS = ("local", "hdfs")


def repartition_files(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Repartition a DataFrame with one row per file evenly across all cores.

    Processing a file costs far more than its row size suggests, so size-based partitioning would create too few tasks.
    """
    return df.repartition(get_target_parallelism(df.sparkSession), *keys)


class TaskFileIO:
    """Reads and writes files, caching one connection per file system."""

    def __init__(self):
        self._connect = cache(fs.FileSystem.from_uri)

    def open(self, path: str) -> pa.NativeFile:
        """Open a file for random-access reads."""
        filesystem, fs_path = self._locate(path)
        return filesystem.open_input_file(fs_path)

    def read(self, path: str) -> bytes:
        with self.open(path) as input_file:
            return input_file.read()

    @contextmanager
    def create(self, path: str) -> Iterator[pa.NativeFile]:
        """Create or replace a file atomically. Readers never see partial data, even if the task fails or runs twice."""
        filesystem, fs_path = self._locate(path)
        # Object store uploads are atomic; other file systems need a temporary file and a rename.
        write_path = fs_path
        if filesystem.type_name in _RENAME_CAPABLE_FILE_SYSTEMS:
            filesystem.create_dir(posixpath.dirname(fs_path))
            write_path = posixpath.join(
                posixpath.dirname(fs_path), f".draft-{uuid.uuid4().hex}"
            )
        with filesystem.open_output_stream(
            write_path, compression=None
        ) as output_stream:
            yield output_stream
        if write_path != fs_path:
            filesystem.move(write_path, fs_path)

    def write(self, path: str, content: bytes) -> None:
        with self.create(path) as output_stream:
            output_stream.write(content)

    def children(self, path: str) -> list[tuple[str, fs.FileInfo]]:
        """Return the path and ``FileInfo`` of each direct child, or of ``path`` itself if it is not a directory."""
        filesystem, fs_path = self._locate(path)
        info = filesystem.get_file_info(fs_path)
        if info.type != fs.FileType.Directory:
            return [(path, info)]
        return [
            (f"{path}/{child.base_name}", child)
            for child in filesystem.get_file_info(fs.FileSelector(fs_path))
        ]

    def _locate(self, path: str) -> tuple[fs.FileSystem, str]:
        scheme, _, rest = path.partition(":")
        authority, _, relative_path = rest.removeprefix("//").partition("/")
        filesystem, root = self._connect(
            f"{_ARROW_SCHEMES.get(scheme, scheme)}://{authority}/"
        )
        return filesystem, posixpath.join(root or "/", relative_path)
