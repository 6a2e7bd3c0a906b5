"""One-to-one matching of left and right items by nearest time, without enumerating all candidate pairs.

The result equals greedy matching in ascending order of time gap. The closest unmatched pair always lies within one
instant or across two adjacent ones, so only those are considered. Each key's instants are partitioned into slices,
and a task matches one slice. It cannot see past the slice boundaries, so it marks as undecided every instant whose
result could depend on another slice. Undecided items are retried in another pass with shifted boundaries.
"""

import heapq
import math
from collections import deque
from collections.abc import Iterator
from dataclasses import dataclass, field
from itertools import count, groupby, pairwise
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    coalesce,
    col,
    count_if,
    desc,
    expr,
    isnotnull,
    when,
)

from gatetally.operators.joins import null_safe_join
from gatetally.operators.ordered import (
    count_before,
    max_before,
    min_before,
    with_running_aggregates,
)
from gatetally.storage.scratch import materialize, materialize_with_metrics

INSTANTS_PER_SLICE = 1024

_PAIRING_RESULT_SCHEMA = pa.schema({"left_id": pa.int64(), "right_id": pa.int64()})


def pair_closest(
    items: DataFrame,
    max_gap: float = math.inf,
    instants_per_slice: int = INSTANTS_PER_SLICE,
) -> DataFrame:
    """Match ``is_left`` items to right items with the same ``key`` whose ``time`` differs by at most ``max_gap``.

    Pairs are accepted by smallest gap, then smallest left ``id``, then smallest right ``id``, provided both items are
    unmatched. Ids must be unique on each side, and times must be integers. Returns ``left_id`` and ``right_id``.
    """
    if instants_per_slice < 6:
        raise ValueError("A slice needs at least six instants")
    items = materialize(items, "items")
    pairs = None
    undecided_counts = []
    for iteration in count():
        slices = _assign_slices(
            items, instants_per_slice, shift=iteration % 2 * (instants_per_slice // 2)
        )
        results = slices.groupBy("group", "slice").applyInArrow(
            lambda table: _pair_slice(table, max_gap), "left_id long, right_id long"
        )
        is_pair = isnotnull("left_id") & isnotnull("right_id")
        results, metrics = materialize_with_metrics(
            results, "pairs", undecided=count_if(~is_pair)
        )
        pairs = (
            results.filter(is_pair)
            if pairs is None
            else pairs.union(results.filter(is_pair))
        )
        undecided_counts.append(metrics["undecided"])
        # The best remaining pair lies inside a slice under one of the two shifts, so two passes without progress
        # prove that no pair remains.
        if (
            undecided_counts[-1] == 0
            or undecided_counts[-3:] == undecided_counts[-1:] * 3
        ):
            return pairs
        undecided_ids = results.filter(~is_pair).select(
            isnotnull("left_id"), coalesce("left_id", "right_id")
        )
        items = materialize(
            items.join(undecided_ids.toDF("is_left", "id"), ["is_left", "id"]), "items"
        )


def _assign_slices(items: DataFrame, instants_per_slice: int, shift: int) -> DataFrame:
    """Assign each item a ``group`` and ``slice``, keeping only keys that have items on both sides.

    ``at_edge`` flags slice boundaries. ``gap_before`` and ``gap_after`` are the time gaps to the nearest earlier and
    later items on the opposite side.
    """
    min_left_id = F.min(when(col("is_left"), col("id")))
    key_groups = items.groupBy("key").agg(
        min_left_id.alias("group"), bool_and("is_left").alias("all_left")
    )
    items = null_safe_join(
        items, key_groups.filter("group IS NOT NULL AND NOT all_left"), ["key"]
    )
    instants = items.groupBy("group", "time").agg(
        expr("max(if(is_left, time, NULL)) AS left"),
        expr("max(if(is_left, NULL, time)) AS right"),
    )
    following_aggs = {
        "left_after": min_before("left"),
        "right_after": min_before("right"),
    }
    preceding_aggs = {
        "left_before": max_before("left"),
        "right_before": max_before("right"),
        "rank": count_before(),
    }
    instants = with_running_aggregates(
        instants, ["group"], [desc("time")], **following_aggs
    )
    instants = with_running_aggregates(instants, ["group"], ["time"], **preceding_aggs)
    return null_safe_join(items, instants, ["group", "time"]).selectExpr(
        "group",
        f"(rank + {shift}) div {instants_per_slice} AS slice",
        f"rank > 0 AND (rank + {shift}) % {instants_per_slice} IN (0, {instants_per_slice - 1}) AS at_edge",
        "time",
        "is_left",
        "id",
        "time - if(is_left, right_before, left_before) AS gap_before",
        "if(is_left, right_after, left_after) - time AS gap_after",
    )


@dataclass(eq=False)
class _Instant:
    """Doubly linked list node holding one instant's unmatched ids in ascending order; unlinked once exhausted."""

    time: int
    lefts: deque = field(default_factory=deque)
    rights: deque = field(default_factory=deque)
    undecided: bool = False
    gap_before: float = math.inf
    gap_after: float = math.inf
    before: "_Instant | None" = None
    after: "_Instant | None" = None


def _pair_slice(table: pa.Table, max_gap: float) -> pa.Table:
    """Return one slice's matched pairs, plus its undecided items with a null id for the opposite side."""
    results, instants = [], []
    sorted_rows = table.sort_by(
        [("time", "ascending"), ("id", "ascending")]
    ).to_pylist()
    for time, rows in groupby(sorted_rows, itemgetter("time")):
        instant, row_by_side = _Instant(time), {}
        for row in rows:
            (instant.lefts if row["is_left"] else instant.rights).append(row["id"])
            row_by_side[row["is_left"]] = row
        while instant.lefts and instant.rights:
            results.append((instant.lefts.popleft(), instant.rights.popleft()))
        side_row = row_by_side[bool(instant.lefts)]
        instant.undecided = side_row["at_edge"]
        instant.gap_before, instant.gap_after = (
            side_row["gap_before"] or math.inf,
            side_row["gap_after"] or math.inf,
        )
        if instant.lefts or instant.rights or instant.undecided:
            instants.append(instant)
    results += _pair_neighbours(instants, max_gap)
    for instant in instants:
        if instant.undecided:
            results += [(left_id, None) for left_id in instant.lefts] + [
                (None, right_id) for right_id in instant.rights
            ]
    return pa.Table.from_pylist(
        [dict(zip(_PAIRING_RESULT_SCHEMA.names, result)) for result in results],
        _PAIRING_RESULT_SCHEMA,
    )


def _pair_neighbours(
    instants: list[_Instant], max_gap: float
) -> Iterator[tuple[int, int]]:
    """Yield greedy matches between adjacent instants, each of which holds ids from one side only.

    An undecided instant propagates its flag to its neighbour instead of matching with it.
    """
    for earlier, later in pairwise(instants):
        earlier.after, later.before = later, earlier
    candidate_heap = []
    instant_by_time = {instant.time: instant for instant in instants}

    def push_candidates(*nodes: _Instant | None) -> None:
        for node in nodes:
            if (
                node
                and node.after
                and (priority := _pair_priority(node))
                and priority[0] <= max_gap
            ):
                heapq.heappush(candidate_heap, (priority, node.time))

    push_candidates(*instants)
    while candidate_heap:
        priority, time = heapq.heappop(candidate_heap)
        earlier = instant_by_time[time]
        later = instant_by_time[time].after
        if later is None or priority != _pair_priority(earlier):
            continue
        if earlier.undecided != later.undecided:
            earlier.undecided = later.undecided = True
            push_candidates(earlier.before, later)
        else:
            yield (earlier.lefts or later.lefts).popleft(), (
                earlier.rights or later.rights
            ).popleft()
            previous = earlier.before
            for instant in (earlier, later):
                if not (instant.lefts or instant.rights):
                    _unlink(instant)
            push_candidates(previous, earlier, later)


def _pair_priority(earlier: _Instant) -> tuple | None:
    """Return the heap priority of an instant and its successor: the gap and ids of their best candidate pair.

    If they cannot pair and only one is undecided, the decided one can only match beyond it in that direction, so the
    priority is a lower bound on that gap.
    """
    later = earlier.after
    left_ids = earlier.lefts or later.lefts
    right_ids = earlier.rights or later.rights
    if earlier.undecided and later.undecided:
        return None
    if left_ids and right_ids:
        return later.time - earlier.time, left_ids[0], right_ids[0]
    gap = (
        later.gap_before
        if earlier.undecided
        else earlier.gap_after if later.undecided else math.inf
    )
    return (gap,) if gap < math.inf else None


def _unlink(instant: _Instant) -> None:
    if instant.before:
        instant.before.after = instant.after
    if instant.after:
        instant.after.before = instant.before
    instant.after = None
