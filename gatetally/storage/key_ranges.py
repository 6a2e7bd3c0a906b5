"""Key range filters that limit scans of stored tables to the ranges covered by an incoming batch."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import approx_count_distinct, col, isnull, lit, substring

from gatetally.storage.store import Store

# More ranges are more selective but make the predicate larger. Using fewer only widens them; no key is ever dropped.
TARGET_RANGES = 48
_PREFIX_LENGTHS = (*range(1, 13), 16, 24, 32)


def build_key_range_filter(store: Store, batch_df: DataFrame, key_col: str) -> Column:
    """Build a predicate that keeps every stored row whose string ``key_col`` occurs in the batch, including null.

    Keys are grouped into ranges by prefix, using the longest prefix that stays within the target range count.
    Parquet predicate pushdown skips data outside these ranges, so when keys increase over time, old files are read
    only for late-arriving records.
    """
    if not store.applied:
        return lit(True)
    prefixes = {
        length: substring(key_col, 1, length) for length in (0, *_PREFIX_LENGTHS)
    }
    distinct_counts = batch_df.agg(
        *map(approx_count_distinct, prefixes.values())
    ).first()
    prefix_length = max(
        length
        for length, count in zip(prefixes, distinct_counts)
        if count <= TARGET_RANGES
    )
    range_filter = lit(False)
    for _, min_key, max_key in (
        batch_df.groupBy(prefixes[prefix_length])
        .agg(F.min(key_col), F.max(key_col))
        .collect()
    ):
        range_filter |= (
            isnull(key_col)
            if min_key is None
            else col(key_col).between(min_key, max_key)
        )
    return range_filter
