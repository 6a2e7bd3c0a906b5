"""Build a generalized suffix array with longest common prefix (LCP) lengths using only DataFrame operations.

Suffixes are ranked by prefix doubling (Manber and Myers): given ranks for the first ``width`` symbols, the pair of
ranks at ``position`` and ``position + width`` orders them by the first ``2 * width``. Each sequence ends in a unique
sentinel that sorts before all symbols, so suffixes never cross sequence boundaries and the final ranks have no ties.
"""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    bool_or,
    coalesce,
    col,
    count,
    element_at,
    expr,
    get,
    inline,
    last,
    lead,
    monotonically_increasing_id,
    size,
    struct,
    transform,
    when,
)

from gatetally.operators.joins import null_safe_join
from gatetally.operators.ordered import max_before, with_running_aggregates
from gatetally.storage.scratch import materialize, materialize_with_metrics

# The first pass sorts on this many symbols directly.
INITIAL_PREFIX_LENGTH = 4


def build_suffix_array(sequences: DataFrame) -> DataFrame:
    """Sort all suffixes of the ``symbols`` arrays, each identified by a unique, non-negative ``sequence`` id.

    The number of passes is logarithmic in the length of the longest repeat. Frequent symbols do not cause skew: for
    any one key, a task receives at most the rows of one sequence or one sorted range.

    Returns:
        One row per suffix: ``sequence``, zero-based ``position``, ``rank`` (increasing in suffix order, with gaps)
        and ``lcp``, the length of the prefix shared with the preceding suffix.
    """
    suffixes = sequences.select(
        "sequence", inline(transform("symbols", _initial_suffix_struct))
    )
    ranked, has_ties = _rank_suffixes(
        suffixes.withColumn("ranks", array().cast("array<long>")), "head", "end_mark"
    )
    width = INITIAL_PREFIX_LENGTH
    while has_ties:
        rank = element_at("ranks", -1)
        lead_rank = coalesce(
            lead(rank, width).over(_sequence_window()), _end_sentinel()
        )
        ranked, has_ties = _rank_suffixes(
            ranked.withColumns({"here": rank, "ahead": lead_rank}), "here", "ahead"
        )
        width *= 2
    return _with_lcp_lengths(ranked.withColumn("rank", element_at("ranks", -1)))


def _sequence_window() -> WindowSpec:
    return Window.partitionBy("sequence").orderBy("position")


def _end_sentinel() -> Column:
    return -1 - col("sequence")


def _initial_suffix_struct(symbol: Column, position: Column) -> Column:
    suffix_length = size("symbols") - position
    return struct(
        position.alias("position"),
        suffix_length.alias("remaining"),
        symbol.alias("symbol"),
        get("symbols", position - 1).alias("previous"),
        F.slice("symbols", position + 1, INITIAL_PREFIX_LENGTH).alias("head"),
        when(suffix_length < INITIAL_PREFIX_LENGTH, _end_sentinel())
        .otherwise(0)
        .alias("end_mark"),
    )


def _rank_suffixes(suffixes: DataFrame, *key_cols: str) -> tuple[DataFrame, bool]:
    """Append each suffix's rank by ``key_cols`` to ``ranks``, returning the result and whether any ties remain.

    Only distinct keys are sorted, so a hot key contributes a single row. Their order, and therefore their ranks, are
    deterministic across task retries.
    """
    distinct_keys = (
        suffixes.groupBy(*key_cols)
        .agg((count("*") > 1).alias("tied"))
        .orderBy(*key_cols)
    )
    ranked = null_safe_join(
        suffixes,
        distinct_keys.withColumn("rank", monotonically_increasing_id()),
        key_cols,
    )
    ranked = ranked.withColumn("ranks", array_append("ranks", col("rank"))).drop(
        "rank", *key_cols
    )
    materialized, metrics = materialize_with_metrics(
        ranked, "suffix-ranks", tied=bool_or("tied")
    )
    return materialized.drop("tied"), bool(metrics["tied"])


def _pair_adjacent_suffixes(ranked: DataFrame) -> DataFrame:
    """Return each suffix with the location of its predecessor in rank order and bounds on their LCP length.

    The number of passes in which both had the same rank bounds the LCP length between two powers of two.
    """
    neighbour = struct(
        "rank", "sequence", "position", "remaining", "symbol", "previous", "ranks"
    )
    pairs = with_running_aggregates(ranked, [], ["rank"], other=max_before(neighbour))
    pairs = pairs.withColumn(
        "passes", expr("size(filter(ranks, (rank, pass) -> rank = other.ranks[pass]))")
    )
    mismatch_width = f"shiftleft({INITIAL_PREFIX_LENGTH}, passes)"
    return pairs.selectExpr(
        "sequence",
        "position",
        "rank",
        "other.sequence AS other_sequence",
        "other.position AS other_position",
        "coalesce(previous = other.previous, false) AS derived",
        f"if(passes > 0, shiftright({mismatch_width}, 1), 1) AS at_least",
        f"if(symbol = other.symbol, least({mismatch_width} - 1, remaining, other.remaining), 0) AS at_most",
    )


def _with_lcp_lengths(ranked: DataFrame) -> DataFrame:
    """Compute the LCP length of each suffix and its predecessor in rank order.

    If both are preceded by the same symbol, their LCP is one less than that of the suffixes starting at that symbol.
    Only the remaining (irreducible) pairs are compared, for a total of O(n log n) symbol comparisons (Kärkkäinen,
    Manzini and Puglisi, 2009).
    """
    pairs = materialize(_pair_adjacent_suffixes(ranked), "suffix-neighbours")
    unresolved_pairs = pairs.filter("NOT derived AND at_least < at_most")
    offsets = unresolved_pairs.selectExpr(
        "*", "explode(sequence(at_least, at_most - 1)) AS step"
    )
    offsets = offsets.selectExpr(
        "*", "position + step AS ours", "other_position + step AS theirs"
    )
    symbols = ranked.select("sequence", "position", "symbol")
    symbol_pairs = offsets.join(
        symbols.toDF("other_sequence", "theirs", "their_symbol"),
        ["other_sequence", "theirs"],
    )
    symbol_pairs = symbol_pairs.join(
        symbols.toDF("sequence", "ours", "our_symbol"), ["sequence", "ours"]
    )
    mismatches = symbol_pairs.filter("our_symbol != their_symbol").groupBy(
        "sequence", "position"
    )
    resolved_pairs = pairs.join(
        mismatches.agg(F.min("step").alias("step")), ["sequence", "position"], "left"
    )

    prefix_end = when(~col("derived"), col("position") + coalesce("step", "at_most"))
    lcp = last(prefix_end, ignorenulls=True).over(_sequence_window()) - col("position")
    return resolved_pairs.select("sequence", "position", "rank", lcp.alias("lcp"))
