"""Builders for small input tables. Rows only need to specify the columns relevant to the test."""

import uuid
from datetime import datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from gatetally.sources.tables import SCHEMAS

NOON = datetime(2024, 3, 5, 12)

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "string": pa.string(),
    "boolean": pa.bool_(),
    "binary": pa.binary(),
    "timestamp_ntz": pa.timestamp("us"),
    "array<string>": pa.list_(pa.string()),
}


def order(request_no, code="C1", retailer="Shop", amount="10", **others) -> dict:
    defaults = {"status": "captured", "pg_type": "PG-2", "added_at": str(NOON)}
    return {
        "request_no": request_no,
        "code": code,
        "retailer": retailer,
        "amount": amount,
        **defaults,
        **others,
    }


def payment(order_id, amount="10", **others) -> dict:
    return {
        "order_id": order_id,
        "amount": amount,
        "status": "Accepted",
        "pg_type": "PG-5",
        **others,
    }


def account(code, head="North", asm="N1", parent_code=None, **others) -> dict:
    return {
        "code": code,
        "head": head,
        "asm": asm,
        "parent_code": parent_code,
        **others,
    }


def make_arrow_table(table: str, rows) -> pa.Table:
    """Build an Arrow table from partial rows.

    Ids and row numbers default to the 1-based list position, and all rows default to one file received at noon.
    """
    schema = pa.schema(
        {name: _ARROW_TYPES[dtype] for name, dtype in SCHEMAS[table].items()}
    )
    metadata = {"source_file": "export.xlsx", "received_at": NOON}
    records = [
        {"row_no": i, "file_id": i, "sheet_id": i, **metadata, **row}
        for i, row in enumerate(rows, 1)
    ]
    return pa.Table.from_pylist(records, schema)


def make_df(spark, table: str, rows):
    return spark.createDataFrame(
        make_arrow_table(table, rows), ", ".join(map(" ".join, SCHEMAS[table].items()))
    )


def write_tables(folder: Path, **tables) -> str:
    """Write one Parquet file per table to ``folder``. Omitted tables are written empty."""
    folder.mkdir(exist_ok=True)
    for table in SCHEMAS:
        pq.write_table(
            make_arrow_table(table, tables.get(table, [])), folder / f"{table}.parquet"
        )
    return str(folder)


def append_tables(folder: Path, **tables) -> str:
    """Append a Parquet file to each given table. The tables must be stored as directories under ``folder``."""
    for table, rows in tables.items():
        (folder / f"{table}.parquet").mkdir(parents=True, exist_ok=True)
        # Write to a staging path and rename, so that a running stream never reads a partial file.
        staging_path = folder / uuid.uuid4().hex
        pq.write_table(make_arrow_table(table, rows), staging_path)
        staging_path.rename(
            folder / f"{table}.parquet" / f"{staging_path.name}.parquet"
        )
    return str(folder)


def read_tables(folder: Path) -> dict[str, list[dict]]:
    return {
        table: pq.read_table(folder / f"{table}.parquet").to_pylist()
        for table in SCHEMAS
    }
