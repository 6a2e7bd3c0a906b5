"""Intermediate tables, stored in the cluster's shared checkpoint directory so they survive executor loss."""

import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar, copy_context
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession

from gatetally.storage import files

CHECKPOINT_DIR_CONF = "spark.checkpoint.dir"
_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_CONCURRENT_WRITERS_CONF = "spark.sql.maxConcurrentOutputFileWriters"
# Each open writer has its own buffers. Above this limit, a task falls back to Spark's default sort-based write.
_MAX_CONCURRENT_WRITERS = 8

_scoped_scratch_paths: ContextVar[list[str]] = ContextVar("written_in_scope")


def shared_folder(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir`` or, if that is unset, one inside the session's warehouse.

    Raises:
        RuntimeError: on a cluster that names no folder and whose warehouse is on one machine's own disk.
    """
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_DIR_CONF, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    warehouse_dir = files.qualify_path(spark, spark.conf.get("spark.sql.warehouse.dir"))
    if (
        warehouse_dir.startswith("file:")
        and spark.sparkContext.master.partition("[")[0] != "local"
    ):
        raise RuntimeError(
            f"Set {CHECKPOINT_DIR_CONF} to a folder that every executor can reach"
        )
    return f"{warehouse_dir}/checkpoints"


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path under the shared checkpoint directory."""
    return f"{shared_folder(spark)}/gatetally/{label}-{uuid.uuid4().hex}"


@contextmanager
def staging_folder(spark: SparkSession, table: str) -> Iterator[str]:
    """Yield a staging path that readers ignore, under ``table`` to share its file system. It is deleted on exit."""
    staging_dir = f"{table}/_staging-{uuid.uuid4().hex}"
    try:
        yield staging_dir
    finally:
        _delete_scratch_dir(spark, staging_dir)


def _delete_scratch_dir(spark: SparkSession, scratch_dir: str) -> None:
    filesystem, hadoop_path = files.get_filesystem_and_path(spark, scratch_dir)
    filesystem.delete(hadoop_path, True)


def resolve_output_dir(spark: SparkSession, output_dir: str | None, label: str) -> str:
    """Return ``output_dir`` if provided, otherwise a new scratch path."""
    return output_dir.rstrip("/") if output_dir else new_scratch_path(spark, label)


def materialize(rows: DataFrame, label: str) -> DataFrame:
    """Write ``rows`` to a scratch Parquet table and read it back.

    This truncates the lineage, avoids recomputation downstream, and gives the optimizer accurate size statistics.
    """
    spark = rows.sparkSession
    path = new_scratch_path(spark, label)
    with _enable_shuffle_cleanup(spark):
        rows.write.parquet(path)
    _scoped_scratch_paths.get([]).append(path)
    return spark.read.schema(rows.schema).parquet(path)


def materialize_partitioned(rows: DataFrame, label: str, by: str) -> DataFrame:
    """Like :func:`materialize`, but partition on the low-cardinality column ``by`` to allow partition pruning."""
    spark = rows.sparkSession
    path = new_scratch_path(spark, label)
    with _enable_shuffle_cleanup(spark), _enable_concurrent_writers(spark):
        # Dictionary encoding costs time and per-writer memory, and barely compresses IDs and amounts.
        rows.write.option("parquet.enable.dictionary", False).partitionBy(by).parquet(
            path
        )
    _scoped_scratch_paths.get([]).append(path)
    return spark.read.schema(rows.schema).parquet(path)


@contextmanager
def _enable_concurrent_writers(spark: SparkSession) -> Iterator[None]:
    """Temporarily enable concurrent output writers, so tasks need not buffer and sort all rows by partition."""
    original_value = spark.conf.get(_CONCURRENT_WRITERS_CONF)
    spark.conf.set(
        _CONCURRENT_WRITERS_CONF, int(original_value) or _MAX_CONCURRENT_WRITERS
    )
    try:
        yield
    finally:
        spark.conf.set(_CONCURRENT_WRITERS_CONF, original_value)


@contextmanager
def _enable_shuffle_cleanup(spark: SparkSession) -> Iterator[None]:
    """Temporarily make Spark delete shuffle files when a query ends instead of waiting for garbage collection."""
    was_disabled = spark.conf.get(_SHUFFLE_CLEANUP_CONF) == "false"
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        yield
    finally:
        if was_disabled:
            spark.conf.set(_SHUFFLE_CLEANUP_CONF, "false")


def materialize_with_metrics(
    rows: DataFrame, label: str, **aggregates: Column
) -> tuple[DataFrame, dict]:
    """Return the result of :func:`materialize` and a dict of ``aggregates`` computed over it."""
    written_df = materialize(rows, label)
    return (
        written_df,
        written_df.agg(*[expr.alias(name) for name, expr in aggregates.items()])
        .first()
        .asDict(),
    )


@contextmanager
def scratch_scope(
    spark: SparkSession,
) -> Iterator[Callable[[DataFrame, str], DataFrame]]:
    """On exit, delete only the tables that :func:`materialize` created within this scope.

    Intended for work that persists its results elsewhere, such as a micro-batch. Tables created outside a scope are
    retained, because a lazy DataFrame may still depend on them. Yields a variant of :func:`materialize` whose tables
    outlive the scope.
    """
    materialize_in_outer_scope = partial(copy_context().run, materialize)
    scratch_paths: list[str] = []
    token = _scoped_scratch_paths.set(scratch_paths)
    try:
        yield materialize_in_outer_scope
    finally:
        _scoped_scratch_paths.reset(token)
        for path in scratch_paths:
            _delete_scratch_dir(spark, path)
