from collections import Counter
from pathlib import Path

import duckdb
import pyarrow as pa


def _normalize_value(value):
    if isinstance(value, float):
        return float(f"{value:.10g}")
    return tuple(map(_normalize_value, value)) if isinstance(value, list) else value


def collect_tuples(data) -> list[tuple]:
    """Collect a DataFrame or Arrow table as tuples, rounding doubles to ten significant digits."""
    table = data if isinstance(data, pa.Table) else data.toArrow()
    return [
        tuple(map(_normalize_value, row))
        for row in zip(*[column.to_pylist() for column in table.columns])
    ]


def assert_rows_equal(actual, expected) -> None:
    """Assert that both inputs have the same rows, including duplicate counts, ignoring order."""
    actual = Counter(collect_tuples(actual))
    expected = Counter(
        expected if isinstance(expected, list) else collect_tuples(expected)
    )
    assert (
        actual == expected
    ), f"unexpected: {list(actual - expected)[:5]}, missing: {list(expected - actual)[:5]}"


def run_sql(data_dir, sql: str) -> pa.Table:
    """Run a DuckDB query against the Parquet tables in ``data_dir``."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(path.stem)
        return connection.sql(sql).to_arrow_table()


def assert_matches_sql(df, data_dir, sql: str) -> None:
    expected = run_sql(data_dir, sql)
    assert df.columns == expected.column_names
    assert_rows_equal(df, expected)
