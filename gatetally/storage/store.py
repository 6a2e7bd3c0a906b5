"""Parquet tables with atomic multi-table commits, one commit per batch.

A batch writes only its changes, to new directories, and then creates a commit marker. Readers ignore uncommitted
directories, so a job that fails mid-batch leaves every table unchanged and can safely be restarted.
Files are never overwritten or deleted. A store supports only one writer at a time.

    <root>/<table>/<commit>.base     full snapshot of the table
    <root>/<table>/<commit>.changes  subsequent inserts, updates and deletes
    <root>/<table>/<commit>.bundle1  consecutive changes, compacted; a bundle2 compacts bundle1 directories, and so on
    <root>/_commits/<commit>.<batch label>
"""

import math
import uuid
from collections import Counter
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from urllib.parse import quote, unquote

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from gatetally.storage import files

# This many directories at one level are compacted into one at the next, keeping write amplification logarithmic.
COMPACTION_THRESHOLD = 32


@dataclass(frozen=True)
class Table:
    """A table definition. With a ``key``, newer rows replace all older rows for that key; otherwise writes append."""

    name: str
    schema: str
    key: tuple[str, ...] = ()


class Store:
    """The tables under one root directory, as of the last committed batch."""

    def __init__(
        self, spark: SparkSession, root: str, compact_after: int = COMPACTION_THRESHOLD
    ):
        self.spark = spark
        self.root = root
        self.compact_after = compact_after
        markers = (
            name.split(".", 1)
            for name in files.list_child_names(spark, f"{root}/_commits")
        )
        self._labels = {commit: unquote(label) for commit, label in markers}
        # Cache listings and update them on commit, so a long-running stream does not slow down as commits accumulate.
        self._live: dict[str, list[str]] = {}

    @property
    def applied(self) -> list[str]:
        """The labels of the committed batches, oldest first."""
        return list(self._labels.values())

    @contextmanager
    def commit(self, label: str) -> Iterator["Commit"]:
        """Open a transaction for one batch. Its writes are committed atomically if the block exits without error."""
        commit = Commit(self, f"{len(self._labels):010d}-{uuid.uuid4().hex}")
        yield commit
        files.create_marker(
            self.spark, f"{self.root}/_commits/{commit.name}.{quote(label, safe='')}"
        )
        for table, path in commit.written:
            self._live[table.name] = _get_active_folders(
                [*self.live_folders(table), path]
            )
        self._labels[commit.name] = label

    def live_folders(self, table: Table) -> list[str]:
        """Return the directories in the table's current snapshot. All its other directories are safe to expire."""
        if table.name not in self._live:
            table_dir = f"{self.root}/{table.name}"
            committed = [
                name
                for name in files.list_child_names(self.spark, table_dir)
                if name.split(".")[0] in self._labels
            ]
            self._live[table.name] = _get_active_folders(
                [f"{table_dir}/{name}" for name in committed]
            )
        return self._live[table.name]

    def read(self, table: Table) -> DataFrame:
        """Read the table's current snapshot. Later commits do not affect the returned DataFrame."""
        return (
            self.versions(table, self.live_folders(table))
            .filter("_deleted IS NULL")
            .drop("_version", "_deleted")
        )

    def versions(self, table: Table, paths: list[str]) -> DataFrame:
        """Read rows and tombstones from ``paths``. For keyed tables, keep only the latest version of each key."""
        df = self.spark.read.schema(
            f"{table.schema}, _version string, _deleted boolean"
        ).parquet(*paths)
        if not paths:
            # Mark the relation as empty so the optimizer can eliminate unnecessary joins for the first batch.
            df = df.filter(lit(False))
        if table.key and len(paths) > 1:
            latest_version = F.max("_version").over(Window.partitionBy(*table.key))
            df = (
                df.withColumn("_newest", latest_version)
                .filter("_version = _newest")
                .drop("_newest")
            )
        return df


class Commit:
    """The writes for one batch, at most one per table. Each write returns its rows, read back from storage."""

    def __init__(self, store: Store, name: str):
        self._store = store
        self.name = name
        self.written: list[tuple[Table, str]] = []

    def add(
        self, table: Table, df: DataFrame, delete: DataFrame | None = None
    ) -> DataFrame:
        """Append ``df``, or upsert it if the table has a key. Also delete existing rows for the keys in ``delete``."""
        self._bundle(table)
        changes_df = _cast_to_schema(df, table)
        if delete is not None:
            tombstones_df = delete.select(*table.key, lit(True).alias("_deleted"))
            changes_df = changes_df.unionByName(tombstones_df, allowMissingColumns=True)
        return self._write(table, changes_df, "changes")

    def replace(self, table: Table, df: DataFrame) -> DataFrame:
        """Replace the entire contents of the table with ``df``."""
        return self._write(table, _cast_to_schema(df, table), "base")

    def _bundle(self, table: Table) -> None:
        """Compact change directories once they reach the threshold, cascading to any level that then reaches it."""
        active_paths = self._store.live_folders(table)
        threshold = self._store.compact_after
        level_counts, level = Counter(map(_get_compaction_level, active_paths)), 0
        while level_counts[level] and level_counts[level] + (level > 0) >= threshold:
            level += 1
        if level:
            paths_to_compact = [
                path for path in active_paths if _get_compaction_level(path) < level
            ]
            self._save(
                table, self._store.versions(table, paths_to_compact), f"bundle{level}"
            )

    def _write(self, table: Table, df: DataFrame, suffix: str) -> DataFrame:
        path = self._save(table, df.withColumn("_version", lit(self.name)), suffix)
        written_df = self._store.spark.read.schema(
            f"{table.schema}, _deleted boolean"
        ).parquet(path)
        return written_df.filter("_deleted IS NULL").drop("_deleted")

    def _save(self, table: Table, df: DataFrame, suffix: str) -> str:
        # Directory names sort chronologically. Within a commit, a compacted bundle sorts before the new changes.
        path = f"{self._store.root}/{table.name}/{self.name}.{suffix}"
        df.write.parquet(path)
        self.written.append((table, path))
        return path


def _get_compaction_level(path: str) -> float:
    suffix = path.rpartition(".")[2]
    return (
        math.inf
        if suffix == "base"
        else 0 if suffix == "changes" else int(suffix.removeprefix("bundle"))
    )


def _get_active_folders(paths: list[str]) -> list[str]:
    """Filter out superseded paths. A base supersedes all earlier paths; a bundle, earlier paths at lower levels."""
    active: list[str] = []
    for path in paths:
        active = (
            [path]
            if path.endswith(".base")
            else [
                *(
                    prev
                    for prev in active
                    if _get_compaction_level(prev) >= _get_compaction_level(path)
                ),
                path,
            ]
        )
    return active


def _cast_to_schema(df: DataFrame, table: Table) -> DataFrame:
    column_types = {
        field.name: field.dataType.simpleString()
        for field in StructType.fromDDL(table.schema)
    }
    return df.selectExpr(
        *[
            f"CAST({name} AS {data_type}) AS {name}"
            for name, data_type in column_types.items()
        ]
    )
