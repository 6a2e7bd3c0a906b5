"""Null-safe equi-joins that stay parallel when the join keys are skewed."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    concat_ws,
    desc,
    expr,
    octet_length,
    xxhash64,
)

from gatetally.session import get_target_parallelism

# Skewed keys are detected from a sample. Sampling only affects partitioning, never the result.
SAMPLE_ONE_IN = 256
ROWS_PER_PIECE = 16_384
MAX_PIECES = 4096
# Caps the broadcast list of skewed keys. Any key beyond the cap holds under 1/4096 of the rows.
MAX_CROWDED_KEYS = 4096
# About 100 MB as a hash table of narrow rows.
MAX_BROADCAST_ROWS = 1_000_000
# Limit for rows with variable-length strings, estimated as their byte length plus a fixed per-row overhead.
MAX_BROADCAST_BYTES = 32 * 2**20
_ROW_OVERHEAD_BYTES = 64


def null_safe_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on ``keys`` using null-safe equality, keeping only the left side's key columns.

    Adaptive query execution (AQE) splits skewed keys on the left, or on either side of an inner join. This works
    even when a side was just grouped by the same keys, because null-safe keys trigger a separate shuffle.
    """
    aliases = {key: f"_right_{key}" for key in keys}
    join_condition = expr(
        " AND ".join(f"`{key}` <=> `{alias}`" for key, alias in aliases.items())
    )
    return left.join(right.withColumnsRenamed(aliases), join_condition, how).drop(
        *aliases.values()
    )


def broadcast_if_small(df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """Count a materialized table of narrow, fixed-width rows and add a broadcast hint if it is within ``max_rows``."""
    return broadcast(df) if df.count() <= max_rows else df


def lookup_join(df: DataFrame, lookup: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Run a null-safe left join from a possibly skewed ``df`` to a ``lookup`` table with few rows per key.

    The lookup table is broadcast if its estimated size is small; otherwise the join is salted. This balances the load
    regardless of session settings. The salt is a hash of all columns, so rows sharing a skewed key should be distinct.
    """
    row_bytes = octet_length(concat_ws("", *lookup.columns)) + _ROW_OVERHEAD_BYTES
    if (lookup.agg(F.sum(row_bytes)).first()[0] or 0) <= MAX_BROADCAST_BYTES:
        return null_safe_join(df, broadcast(lookup), keys, "left")
    df = df.withColumn("_row", xxhash64("*"))
    lookup = lookup.withColumn("_entry", xxhash64("*"))
    return salted_left_join(df, lookup, keys, "_found", "_entry", "_row").drop(
        "_row", "_entry", "_found"
    )


def salted_left_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    match_col: str,
    right_id: str,
    left_id: str | None = None,
) -> DataFrame:
    """Run a null-safe left join that salts skewed keys, since AQE cannot split the right side.

    Rows with a skewed key are assigned to salt buckets by a hash of their id column, and each pair of left and right
    buckets is joined independently. ``left_id`` can be omitted if the left side is already aggregated per key.
    Adds the boolean column ``match_col``, which indicates whether a row has a match.
    """
    sample = _sample_by_hash(right, keys, right_id, "right")
    if left_id:
        sample = sample.union(_sample_by_hash(left, keys, left_id, "left"))
    skewed_keys = broadcast(_find_skewed_keys(sample, keys))
    left_buckets = "coalesce(_left_pieces, 1)"
    right_buckets = "coalesce(_right_pieces, 1)"

    # Each bucket pair gets the salt: left bucket * number of right buckets + right bucket.
    left_start = (
        f"pmod(xxhash64({left_id}), {left_buckets}) * {right_buckets}"
        if left_id
        else "0"
    )
    left_salts = f"explode(sequence({left_start}, {left_start} + {right_buckets} - 1))"
    right_start = f"pmod(xxhash64({right_id}), {right_buckets})"
    right_salts = (
        f"explode(sequence({right_start}, {left_buckets} * {right_buckets} - 1, {right_buckets}))"
        if left_id
        else right_start
    )

    bucket_count_cols = "_left_pieces, _right_pieces"
    left = null_safe_join(left, skewed_keys, keys, "left").selectExpr(
        "*", f"{left_salts} AS _meeting"
    )
    right = null_safe_join(right, skewed_keys, keys, "left").selectExpr(
        f"* EXCEPT ({bucket_count_cols})",
        f"{right_salts} AS _meeting",
        "true AS _matched",
    )
    return (
        null_safe_join(left, right, [*keys, "_meeting"], "left")
        # A key that is skewed on the right always has matches, so an empty bucket must not produce an unmatched row.
        .filter(f"_matched OR {right_buckets} = 1").selectExpr(
            f"* EXCEPT ({bucket_count_cols}, _meeting, _matched)",
            f"_matched IS NOT NULL AS {match_col}",
        )
    )


def _sample_by_hash(
    df: DataFrame, keys: Sequence[str], row_id: str, side: str
) -> DataFrame:
    """Sample join keys deterministically by hash, so that a retried task selects the same rows."""
    sample = df.filter(
        f"pmod(xxhash64({row_id}, {', '.join(keys)}), {SAMPLE_ONE_IN}) = 0"
    )
    return sample.selectExpr(*keys, f"'{side}' AS side")


def _find_skewed_keys(sample: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the keys with too many rows for one task, along with the number of salt buckets for each side."""
    samples_per_bucket = ROWS_PER_PIECE // SAMPLE_ONE_IN
    bucket_counts = [
        expr(
            f"least(count_if(side = '{side}') div {samples_per_bucket} + 1, {MAX_PIECES}) AS _{side}_pieces"
        )
        for side in ("left", "right")
    ]
    skewed_keys = (
        sample.groupBy(*keys)
        .agg(*bucket_counts, expr("count(*) AS sampled"))
        .filter(f"sampled >= {samples_per_bucket}")
    )
    return (
        skewed_keys.orderBy(desc("sampled"), *keys)
        .limit(MAX_CROWDED_KEYS)
        .drop("sampled")
    )


def repeat_rows(df: DataFrame, count_col: str) -> DataFrame:
    """Repeat each row ``count_col`` times, or once if the count is null, and drop the count column."""
    return df.selectExpr(
        "*", f"explode(array_repeat(true, int(coalesce({count_col}, 1)))) AS _copy"
    ).drop("_copy", count_col)


def repeat_rows_distributed(df: DataFrame, count_col: str) -> DataFrame:
    """Apply :func:`repeat_rows` to arbitrarily large counts by first splitting them into chunks and repartitioning."""
    chunks = df.selectExpr(
        "*", f"explode(sequence(0, {count_col} - 1, {ROWS_PER_PIECE})) AS _first"
    )
    repartitioned = chunks.repartition(
        get_target_parallelism(df.sparkSession), *chunks.columns
    )
    sized_chunks = repartitioned.withColumn(
        count_col, expr(f"least({count_col} - _first, {ROWS_PER_PIECE})")
    )
    return repeat_rows(sized_chunks.drop("_first"), count_col)
