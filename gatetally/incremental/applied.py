"""Track which rows of a growing table a job has applied, so a rerun processes exactly the remaining rows."""

from datetime import date, timedelta
from itertools import groupby

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_xor, col, count, lit, xxhash64

from gatetally.functions.times import day_literal, day_of, month_of
from gatetally.incremental.periods import arrived_between
from gatetally.storage.scratch import materialize_partitioned
from gatetally.storage.store import Commit, Store, Table


class AppliedRows:
    """Tracks a feed's applied rows by ``row_no``, with a row count and checksum per arrival day.

    No day or export is ever assumed to be final. Only days whose count or checksum changed are compared row by row.
    """

    def __init__(self, store: Store, feed: str):
        self._store = store
        self._rows = Table(
            f"applied_{feed}", "row_no bigint, received_at timestamp_ntz"
        )
        self._tallies = Table(
            f"applied_{feed}_per_day", "day date, row_count bigint, checksum bigint"
        )

    def months(self) -> set[date]:
        """Return the first day of every month in which an applied row arrived."""
        return set(map(_month_start, self._stored_tallies()))

    def pending(self, df: DataFrame) -> dict[date, DataFrame]:
        """Return the unapplied rows, keyed by the first day of their arrival month in ascending order.

        Filtering on arrival time still scans the whole source, so the rows are written once to a scratch table
        partitioned by month. Each step of a batch then reads only that batch's partition.
        """
        stored_stats = self._stored_tallies()
        source_stats = {day: stats for day, *stats in _per_day(df).collect()}
        changed_days = sorted(
            day for day, stats in source_stats.items() if stored_stats.get(day) != stats
        )
        months, new_days, recheck_days = [], [], []
        for month, (*days,) in groupby(changed_days, _month_start):
            months.append(month)
            date_range = [
                days[0] + timedelta(days=offset)
                for offset in range((days[-1] - days[0]).days + 1)
            ]
            (recheck_days if stored_stats.keys() & date_range else new_days).extend(
                date_range
            )
        if not months:
            return {}
        if len(months) == 1 and source_stats.keys() <= set(new_days):
            # The whole source is a single new batch, so materializing it would save nothing.
            return {months[0]: _filter_by_arrival_days(df, new_days).drop("month")}

        applied = _filter_by_arrival_days(self._store.read(self._rows), recheck_days)
        late_rows = _filter_by_arrival_days(df, recheck_days).join(
            applied, ["row_no", "month"], "left_anti"
        )
        unapplied = materialize_partitioned(
            _filter_by_arrival_days(df, new_days).unionByName(late_rows),
            "pending",
            by="month",
        )
        batches = {
            month: unapplied.filter(col("month") == day_literal(month)).drop("month")
            for month in months
        }
        new_months = set(map(_month_start, new_days))
        return {
            month: batch
            for month, batch in batches.items()
            if month in new_months or not batch.isEmpty()
        }

    def record(self, commit: Commit, df: DataFrame) -> None:
        """Mark the rows as applied in the same commit that applies them."""
        commit.add(self._tallies, _per_day(commit.add(self._rows, df)))

    def _stored_tallies(self) -> dict[date, list[int]]:
        daily_stats = (
            self._store.read(self._tallies)
            .groupBy("day")
            .agg(F.sum("row_count"), bit_xor("checksum"))
        )
        return {day: stats for day, *stats in daily_stats.collect()}


def _filter_by_arrival_days(df: DataFrame, days: list[date]) -> DataFrame:
    """Filter to rows that arrived on ``days`` and add a ``month`` column."""
    predicate = lit(False)
    if days:
        predicate = arrived_between(min(days), max(days)) & day_of("received_at").isin(
            *map(day_literal, days)
        )
    return df.filter(predicate).withColumn("month", month_of("received_at"))


def _per_day(df: DataFrame) -> DataFrame:
    return df.groupBy(day_of("received_at").alias("day")).agg(
        count("*").alias("row_count"), bit_xor(xxhash64("row_no")).alias("checksum")
    )


def _month_start(day: date) -> date:
    return day.replace(day=1)
