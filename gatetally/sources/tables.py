"""Read the source Parquet tables, each stored as a file or directory at ``<data_dir>/<table>.parquet``."""

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from gatetally.sources.feeds import MissingColumnsError
from gatetally.storage import files

_INGESTION_FIELDS = {"source_file": "string", "received_at": "timestamp_ntz"}
_MAPPING_FIELDS = {
    "code": "string",
    "head": "string",
    "asm": "string",
    "parent_code": "string",
}

# Amounts and order timestamps are stored as raw strings from the exports.
SCHEMAS = {
    "gateway_orders": {
        "row_no": "bigint",
        "request_no": "string",
        "code": "string",
        "retailer": "string",
        "status": "string",
        "pg_type": "string",
        "amount": "string",
        "added_at": "string",
        **_INGESTION_FIELDS,
    },
    "payments": {
        "row_no": "bigint",
        "order_id": "string",
        "status": "string",
        "amount": "string",
        "pg_type": "string",
        **_INGESTION_FIELDS,
    },
    "account_hierarchy": _MAPPING_FIELDS,
    "hierarchy_updates": {
        "row_no": "bigint",
        **_MAPPING_FIELDS,
        "removed": "boolean",
        "received_at": "timestamp_ntz",
    },
    "export_workbooks": {
        "file_id": "bigint",
        "batch_id": "bigint",
        "feed": "string",
        **_INGESTION_FIELDS,
        "file_bytes": "binary",
    },
    "export_sheets": {
        "sheet_id": "bigint",
        "feed": "string",
        **_INGESTION_FIELDS,
        "headers": "array<string>",
    },
    "sheet_rows": {"sheet_id": "bigint", "row_no": "bigint", "cells": "array<string>"},
}

# Cap the micro-batch size when processing a backlog, and never skip a file because of an old modification time.
STREAM_OPTIONS = {"maxBytesPerTrigger": 256 * 2**30, "maxFileAge": "36500d"}


def get_schema_ddl(table: str) -> str:
    """Return the table's schema as a DDL string."""
    return ", ".join(f"{name} {dtype}" for name, dtype in SCHEMAS[table].items())


def apply_schema(df: DataFrame, table: str, source: str) -> DataFrame:
    """Select the columns in the schema of ``table`` and cast them to their declared types.

    Raises:
        MissingColumnsError: if any are missing. Spark would read them as nulls and the report would show no activity.
    """
    actual_cols = set(df.columns)
    missing = [name for name in SCHEMAS[table] if name not in actual_cols]
    if missing:
        raise MissingColumnsError(source, missing)
    return df.selectExpr(
        *[
            f"CAST({name} AS {dtype}) AS {name}"
            for name, dtype in SCHEMAS[table].items()
        ]
    )


class Tables:
    """The source tables in a data directory. Each is loaded and validated on first access."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir.rstrip("/")

    def path(self, table: str) -> str:
        return f"{self.data_dir}/{table}.parquet"

    def has(self, table: str) -> bool:
        return files.exists(self.spark, self.path(table))

    def read(self, table: str) -> DataFrame:
        return apply_schema(
            self.spark.read.parquet(self.path(table)), table, self.path(table)
        )

    def stream(self, table: str, **options) -> DataFrame:
        """Stream the table's existing and new files, passing ``options`` to the file source."""
        path = self.path(table)
        if files.is_file(self.spark, path):
            # The file source requires a directory or a glob, so wrap a single file name in a glob.
            path = f"{self.data_dir}/{{{table}.parquet}}"
        return (
            self.spark.readStream.schema(get_schema_ddl(table))
            .options(**(STREAM_OPTIONS | options))
            .parquet(path)
        )

    @cached_property
    def orders(self) -> DataFrame:
        return self.read("gateway_orders")

    @cached_property
    def payments(self) -> DataFrame:
        return self.read("payments")

    @cached_property
    def hierarchy(self) -> DataFrame:
        return self.read("account_hierarchy")

    @cached_property
    def updates(self) -> DataFrame:
        return self.read("hierarchy_updates")

    @cached_property
    def workbooks(self) -> DataFrame:
        return self.read("export_workbooks")

    @cached_property
    def sheets(self) -> DataFrame:
        return self.read("export_sheets")

    @cached_property
    def sheet_rows(self) -> DataFrame:
        return self.read("sheet_rows")

    @property
    def transactions(self) -> tuple[DataFrame, DataFrame]:
        """Orders and payments, in the argument order the operators expect."""
        return self.orders, self.payments

    @property
    def report_inputs(self) -> tuple[DataFrame, DataFrame, DataFrame]:
        """Orders, payments and hierarchy, in the argument order the operators expect."""
        return self.orders, self.payments, self.hierarchy
