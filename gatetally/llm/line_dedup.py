"""Deduplicate repeated runs of lines using a suffix array over line ids, without Python UDFs.

A unique line cannot be part of a repeat, so only distinct spans of repeated lines are indexed. All occurrences of a
run of ``depth`` lines are adjacent in the suffix array, forming an interval whose longest common prefix (LCP) is at
least ``depth``. The first occurrence in each interval is kept; the others overlap to form the maximal repeats.
Boilerplate needs no index: every line of a frequent run is itself frequent, so line counts are enough to detect it.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    coalesce,
    col,
    collect_set,
    count,
    dense_rank,
    greatest,
    isnull,
    lead,
    length,
    lit,
    monotonically_increasing_id,
    posexplode,
    sequence,
    size,
    sort_array,
    split,
    struct,
    substring_index,
    transform,
    when,
)

from gatetally.llm.columns import (
    positions_to_spans,
    compute_once,
    covered_positions,
    document_key,
    fingerprint,
)
from gatetally.llm.suffix_array import build_suffix_array
from gatetally.operators.joins import MAX_BROADCAST_ROWS, null_safe_join
from gatetally.operators.ordered import max_before, with_running_aggregates
from gatetally.storage.scratch import materialize, scratch_scope

# Any passage of fifty words is at least this long.
MIN_RUN_CHARS = 100
# A short line may repeat a few times by chance. Lines that occur at least this often are treated as boilerplate.
BOILERPLATE_COPIES = 10
# Matches a newline followed by a non-blank line, so blank lines stay attached to the preceding line.
_LINE_START = r"\n(?=[^\S\n]*+\S)"


def remove_repeated_runs(
    docs: DataFrame, min_chars: int = MIN_RUN_CHARS, min_copies: int | None = None
) -> DataFrame:
    """Remove every run of lines that is at least ``min_chars`` long and also starts earlier in the corpus.

    Occurrences are ordered by ``doc_id``, then by line number, so the first occurrence of a line is always kept. Lines
    are compared exactly, and each line's length includes one newline. Blank lines are not compared; they are kept or
    removed with the preceding line. Leading blank lines are always kept and count as one line.
    Null texts stay null, and a text with all its lines removed becomes empty. Null ids sort first, duplicate ids are
    ordered by text hash, and rows with the same id and text are treated as one document and get the same result.
    If ``min_copies`` is set, lines that occur at least that many times are also deduplicated, regardless of length.

    Returns:
        All input rows and columns, with ``text`` deduplicated. ``n_removed_lines`` and ``removed_runs`` (0-based line
        spans, not counting blank lines) are added, replacing any existing columns with those names.
    """
    if min_chars < 1:
        raise ValueError("min_chars must be positive")
    with scratch_scope(docs.sparkSession) as materialize_result:
        lines = materialize(_assign_line_ids(docs), "line-ids")
        repeat_counts = materialize(
            lines.groupBy("symbol").count().filter("count > 1"), "line-counts"
        )
        spans = materialize(
            _find_repeated_spans(lines, repeat_counts, min_chars), "line-stretches"
        )
        distinct_spans = spans.groupBy("symbols", "chars").agg(
            F.min(struct("key", "line")).alias("first")
        )
        distinct_spans = distinct_spans.select(
            monotonically_increasing_id().alias("sequence"),
            "first.*",
            "symbols",
            "chars",
        )
        distinct_spans = materialize(distinct_spans, "distinct-stretches")

        duplicate_spans = spans.select("key", "line", size("symbols").alias("depth"))
        duplicate_spans = duplicate_spans.join(
            distinct_spans, ["key", "line"], "left_anti"
        )
        runs = _find_minimal_runs(distinct_spans, min_chars).join(
            build_suffix_array(distinct_spans), ["sequence", "position"]
        )
        duplicates = duplicate_spans.unionByName(_find_duplicate_runs(runs))
        if min_copies is not None:
            duplicates = duplicates.unionByName(
                _find_boilerplate_duplicates(lines, repeat_counts, min_copies)
            )
        removed_lines = covered_positions("line", "depth").alias("removed")
        removals = materialize_result(
            duplicates.groupBy("key").agg(removed_lines), "removed-lines"
        )
    # Line number arrays compress too well for their on-disk size to be a useful estimate, so count the elements.
    can_broadcast = (
        removals.agg(F.sum(size("removed"))).first()[0] or 0
    ) <= MAX_BROADCAST_ROWS
    return _remove_lines(docs, removals.hint("broadcast" if can_broadcast else "merge"))


def _assign_line_ids(docs: DataFrame) -> DataFrame:
    """Return one row per non-blank line with its document ``key``, ``line`` number, line id and length."""
    lines = docs.select(document_key().alias("key"), "text")
    lines = lines.select(
        "key", posexplode(split("text", _LINE_START)).alias("line", "content")
    )
    lines = lines.withColumn("content", substring_index("content", "\n", 1))
    return lines.filter((col("line") > 0) | col("content").rlike(r"\S")).select(
        "key",
        "line",
        fingerprint("content").alias("symbol"),
        (length("content") + 1).alias("chars"),
    )


def _find_boilerplate_duplicates(
    lines: DataFrame, repeat_counts: DataFrame, min_copies: int
) -> DataFrame:
    """Return all but the first occurrence of each line seen at least ``min_copies`` times, as single-line runs."""
    frequent_lines = null_safe_join(
        lines, repeat_counts.filter(col("count") >= min_copies), ["symbol"], "left_semi"
    )
    # Identical rows count as one document, so recount by distinct position.
    occurrences = frequent_lines.select(
        "symbol", struct("key", "line").alias("place")
    ).distinct()
    first_occurrences = occurrences.groupBy("symbol").agg(
        F.min("place").alias("earliest"), count("*").alias("copies")
    )
    duplicates = null_safe_join(
        occurrences, first_occurrences.filter(col("copies") >= min_copies), ["symbol"]
    ).filter("place != earliest")
    return duplicates.select("place.*", lit(1).alias("depth"))


def _find_repeated_spans(
    lines: DataFrame, repeat_counts: DataFrame, min_chars: int
) -> DataFrame:
    """Return maximal spans of repeated lines reaching ``min_chars``: ``key``, start ``line``, line ids and lengths."""
    repeated_lines = null_safe_join(lines, repeat_counts, ["symbol"], "left_semi")

    # Gaps and islands: line number minus rank among the repeated lines is constant across consecutive lines.
    span_id = col("line") - dense_rank().over(Window.partitionBy("key").orderBy("line"))
    span_lines = sort_array(collect_set(struct("line", "symbol", "chars")))
    spans = (
        repeated_lines.withColumn("stretch", span_id)
        .groupBy("key", "stretch")
        .agg(span_lines.alias("members"))
    )
    return spans.filter(
        f"aggregate(members.chars, 0L, (total, chars) -> total + chars) >= {min_chars}"
    ).selectExpr(
        "key",
        "members[0].line AS line",
        "members.symbol AS symbols",
        "members.chars AS chars",
    )


def _find_minimal_runs(spans: DataFrame, min_chars: int) -> DataFrame:
    """Return runs that reach ``min_chars`` but would fall short without their first line or without their last.

    These cover every longer run, and there are at most two per line. Each has a start and a ``depth`` in lines.
    """
    lines = spans.select(
        "sequence", "key", "line", posexplode("chars").alias("position", "size")
    )
    position_window = Window.partitionBy("sequence").orderBy("position")
    lines = lines.withColumn(
        "offset", F.sum("size").over(position_window) - col("size")
    )
    lookahead_window = (
        Window.partitionBy("sequence").orderBy("offset").rangeBetween(0, min_chars - 1)
    )
    lines = lines.withColumns(
        {
            "reach": count("*").over(lookahead_window),
            "enough": F.sum("size").over(lookahead_window) >= min_chars,
        }
    )
    # A run needs its first line as long as the remaining lines total less than min_chars.
    max_depth = lead(col("reach") + (~col("enough")).cast("int")).over(position_window)
    run_starts = lines.withColumn("deepest", greatest("reach", max_depth)).filter(
        "enough"
    )
    return run_starts.selectExpr(
        "sequence",
        "position",
        "key",
        "line + position AS line",
        "explode(sequence(int(reach), int(deepest))) AS depth",
    )


def _find_duplicate_runs(runs: DataFrame) -> DataFrame:
    """Return all but the earliest run in each LCP interval. Intervals are identified by their starting rank."""
    interval_start = when(col("lcp") < col("depth"), col("rank")).alias("opens")
    runs = runs.select(
        struct("key", "line").alias("place"), "depth", "rank", interval_start
    )
    runs = with_running_aggregates(
        runs, ["depth"], ["rank"], opened=max_before("opens")
    )
    runs = materialize(
        runs.select("place", "depth", coalesce("opens", "opened").alias("interval")),
        "run-intervals",
    )
    first_occurrences = runs.groupBy("depth", "interval").agg(
        F.min("place").alias("earliest")
    )
    return (
        null_safe_join(runs, first_occurrences, ["depth", "interval"])
        .filter("place != earliest")
        .select("place.*", "depth")
    )


def _remove_lines(docs: DataFrame, removals: DataFrame) -> DataFrame:
    joined = docs.select(struct("*").alias("doc"), document_key().alias("key")).join(
        removals, "key", "left"
    )

    def rebuild_text(lines: Column) -> Column:
        retained_indices = array_except(sequence(lit(0), size(lines) - 1), "removed")
        return array_join(transform(retained_indices, lambda index: lines[index]), "\n")

    deduplicated_text = compute_once(split("doc.text", _LINE_START), rebuild_text)
    removed_lines = coalesce("removed", array())
    doc = (
        col("doc")
        .withField(
            "text",
            when(isnull("removed"), col("doc.text")).otherwise(deduplicated_text),
        )
        .withField("n_removed_lines", size(removed_lines).cast("long"))
        .withField("removed_runs", positions_to_spans(removed_lines))
    )
    return joined.select(doc.alias("doc")).select("doc.*")
