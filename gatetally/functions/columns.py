"""Shared helpers for column expressions."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, when

ColumnOrName = Column | str


def as_column(value: ColumnOrName) -> Column:
    return col(value) if isinstance(value, str) else value


def sum_count(count: ColumnOrName, where: Column | None = None) -> Column:
    """Sum pre-aggregated counts, optionally filtered by ``where``. Returns 0 for empty input."""
    filtered_count = count if where is None else when(where, as_column(count))
    return coalesce(F.sum(filtered_count), lit(0))
