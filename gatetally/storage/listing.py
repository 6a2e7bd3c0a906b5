"""Recursive file listing that runs on executors, so the file list is never collected to the Python driver."""

from collections.abc import Iterator
from fnmatch import fnmatchcase
from functools import reduce
from itertools import takewhile

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count_if, isnotnull, lit, size, split

from gatetally.storage import files
from gatetally.storage.scratch import materialize_with_metrics
from gatetally.storage.task_files import TaskFileIO, repartition_files

_SCHEMA = "path string, is_folder boolean, length bigint, modificationTime timestamp"
_ARROW_SCHEMA = pa.schema(
    {
        "path": pa.string(),
        "is_folder": pa.bool_(),
        "length": pa.int64(),
        "modificationTime": pa.timestamp("us", "UTC"),
    }
)


def list_files(spark: SparkSession, path: str) -> DataFrame:
    """List the ``path``, ``length`` and ``modificationTime`` of files at or under ``path``, one level per pass.

    ``path`` may be a glob pattern. Like Spark, this skips hidden names that start with a dot or an underscore.
    """
    glob_parts = files.qualify_path(spark, path).split("/")

    def should_include(child_path: str) -> bool:
        *_, name = parts = child_path.split("/")
        is_hidden = name.startswith(".") or (name.startswith("_") and "=" not in name)
        return not is_hidden and all(map(fnmatchcase, parts, glob_parts))

    def list_children(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file_io = TaskFileIO()
        for batch in batches:
            for directory in batch["path"].to_pylist():
                entries = [
                    (
                        child_path,
                        info.type == fs.FileType.Directory,
                        info.size,
                        info.mtime,
                    )
                    for child_path, info in file_io.children(directory)
                    if should_include(child_path)
                ]
                if entries:
                    yield pa.record_batch(list(zip(*entries)), schema=_ARROW_SCHEMA)

    root = "/".join(takewhile(set("*?[").isdisjoint, glob_parts))
    directories_df = spark.range(1, numPartitions=1).select(lit(root).alias("path"))
    file_dfs = []
    while True:
        entries_df = directories_df.mapInArrow(list_children, _SCHEMA)
        entries_df, metrics = materialize_with_metrics(
            entries_df, "listing", folders=count_if("is_folder")
        )
        file_dfs.append(
            entries_df.filter(
                isnotnull("length") & (size(split("path", "/")) >= len(glob_parts))
            )
        )
        if metrics["folders"] == 0:
            return reduce(DataFrame.union, file_dfs).drop("is_folder")
        directories_df = repartition_files(
            entries_df.filter("is_folder").select("path"), ["path"]
        )
