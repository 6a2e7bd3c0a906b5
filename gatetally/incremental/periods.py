"""Calendar period helpers for processing historical data in batches."""

from collections.abc import Callable
from datetime import date, timedelta
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from gatetally.functions.times import day_literal


def get_arrival_periods(
    truncate_fn: Callable[[str], Column], *tables: DataFrame
) -> list[date]:
    """Collect the sorted start dates of the periods in which rows arrived. Bounded to one row per calendar period."""
    starts = reduce(
        DataFrame.union, [table.select(truncate_fn("received_at")) for table in tables]
    )
    return sorted(start for (start,) in starts.distinct().collect())


def arrived_between(start_date: date, end_date: date) -> Column:
    """Build an inclusive arrival date filter. Unlike a filter on the date cast, it is pushed down to Parquet scans."""
    start, end = (
        day_literal(day).cast("timestamp_ntz")
        for day in (start_date, end_date + timedelta(days=1))
    )
    return (col("received_at") >= start) & (col("received_at") < end)
