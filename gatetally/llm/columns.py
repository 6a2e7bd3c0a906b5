"""Column expressions shared by the corpus operators."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    collect_list,
    flatten,
    get,
    lit,
    sequence,
    sort_array,
    struct,
    transform,
    xxhash64,
    zip_with,
)

from gatetally.functions.columns import ColumnOrName, as_column


def utf8(text: ColumnOrName) -> Column:
    """Encode text as UTF-8 bytes, treating null as an empty string."""
    return coalesce(as_column(text).cast("string"), lit("")).cast("binary")


def document_key() -> Column:
    """Build a composite key of ``doc_id`` and a ``text`` hash to identify documents even with null or duplicate IDs."""
    return struct(
        col("doc_id").cast("long").alias("doc_id"),
        xxhash64(utf8("text")).alias("text_hash"),
    )


def fingerprint(value: ColumnOrName) -> Column:
    """Compute a 128-bit hash, wide enough to make collisions negligible across all lines of a corpus."""
    return struct(xxhash64(value).alias("high"), xxhash64(lit(1), value).alias("low"))


def compute_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once per row even if ``func`` reads it for every array element."""
    return transform(array(value), func)[0]


def covered_positions(start: ColumnOrName, length: ColumnOrName) -> Column:
    """Aggregate a group's spans into a sorted array of the distinct positions they cover."""
    positions = sequence(start, as_column(start) + as_column(length) - 1)
    return sort_array(array_distinct(flatten(collect_list(positions))))


def positions_to_spans(positions: ColumnOrName) -> Column:
    """Merge sorted, distinct positions into maximal contiguous spans, each with a ``start`` and a ``length``."""
    starts = F.filter(
        positions, lambda position, i: ~get(positions, i - 1).eqNullSafe(position - 1)
    )
    ends = F.filter(
        positions, lambda position, i: ~get(positions, i + 1).eqNullSafe(position + 1)
    )
    return zip_with(
        starts,
        ends,
        lambda start, end: struct(
            start.alias("start"), (end - start + 1).alias("length")
        ),
    )
