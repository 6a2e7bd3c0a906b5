"""Per-task processing of one tile of the product of the incidence matrix and its transpose."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from gatetally.llm.arrays import (
    lengths_to_offsets,
    parent_indices,
    concat_ranges,
    unpack,
)

# A dense product does about this many multiplications in the time that one sparse increment takes.
_DENSE_SPEED_UP = 256
_DENSE_COLUMNS_PER_STEP = 2048

SparseRows = tuple[np.ndarray, np.ndarray]


def link_tile(tile: pa.Table, min_percent: int) -> pa.Table:
    """Link the tile's left and right rows whose Jaccard similarity is at least ``min_percent`` percent.

    Diagonal tiles contain only left rows, which are compared with each other. Pairs are never emitted. Instead, each
    linked row is returned with its link count, weighted by ``copies``, and the minimum id in its connected component
    within the tile, which preserves connectivity.
    """
    is_diagonal = tile["low_block"][0] == tile["high_block"][0]
    left = tile.filter(tile["is_left"])
    right = left if is_diagonal else tile.filter(pc.invert(tile["is_left"]))
    overlaps = overlap_counts(
        unpack(left["shared"], np.int64), unpack(right["shared"], np.int64)
    )
    union_sizes = (
        left["n_shingles"].to_numpy()[:, None]
        + right["n_shingles"].to_numpy()
        - overlaps
    )
    adjacency = 100 * overlaps >= min_percent * union_sizes

    doc_ids = left["doc_id"].to_numpy()
    right_ids = right["doc_id"].to_numpy()
    is_self_pair = doc_ids[:, None] == right_ids
    roots, right_roots = _min_component_ids(
        adjacency | is_self_pair, doc_ids, right_ids
    )
    n_links = (adjacency & ~is_self_pair) @ right["copies"].to_numpy()
    if not is_diagonal:
        doc_ids = np.append(doc_ids, right_ids)
        roots = np.append(roots, right_roots)
        n_links = np.append(n_links, left["copies"].to_numpy() @ adjacency)
    return pa.table({"doc_id": doc_ids, "root": roots, "n_links": n_links}).filter(
        n_links > 0
    )


def overlap_counts(left: SparseRows, right: SparseRows) -> np.ndarray:
    """Compute ``left @ right.T`` for sparse binary matrices, each given as flattened column keys and row lengths.

    Columns that are frequent on both sides are multiplied as dense panels. The rest are accumulated row by row using
    the right side's posting lists (Gustavson's algorithm).
    """
    (left_keys, left_lengths), (right_keys, right_lengths) = left, right
    keys, columns = np.unique(
        np.concatenate((left_keys, right_keys)), return_inverse=True
    )
    left_columns, right_columns = np.split(columns, [len(left_keys)])
    left_rows = parent_indices(left_lengths)
    right_rows = parent_indices(right_lengths)
    overlaps = np.zeros((len(left_lengths), len(right_lengths)), np.int64)

    posting_sizes = np.bincount(right_columns, minlength=len(keys))
    is_dense = (
        np.bincount(left_columns, minlength=len(keys)) * posting_sizes * _DENSE_SPEED_UP
        >= overlaps.size
    )
    dense_idx = np.where(is_dense, np.cumsum(is_dense) - 1, -1)
    left_idx = dense_idx[left_columns]
    right_idx = dense_idx[right_columns]
    n_dense = np.count_nonzero(is_dense)
    for start in range(0, n_dense, _DENSE_COLUMNS_PER_STEP):
        width = min(_DENSE_COLUMNS_PER_STEP, n_dense - start)
        left_panel = _build_dense_panel(
            left_rows, left_idx - start, len(left_lengths), width
        )
        right_panel = _build_dense_panel(
            right_rows, right_idx - start, len(right_lengths), width
        )
        overlaps += (left_panel @ right_panel.T).astype(np.int64)

    postings = right_rows[np.argsort(right_columns)]
    posting_starts = lengths_to_offsets(posting_sizes)
    for row, row_columns in enumerate(
        np.split(left_columns, lengths_to_offsets(left_lengths)[1:-1])
    ):
        sparse_columns = row_columns[~is_dense[row_columns]]
        matching_rows = postings[
            concat_ranges(posting_starts[sparse_columns], posting_sizes[sparse_columns])
        ]
        overlaps[row] += np.bincount(matching_rows, minlength=len(right_lengths))
    return overlaps


def _build_dense_panel(
    rows: np.ndarray, columns: np.ndarray, height: int, width: int
) -> np.ndarray:
    in_bounds = (columns >= 0) & (columns < width)
    panel = np.zeros((height, width), np.float32)
    panel[rows[in_bounds], columns[in_bounds]] = 1
    return panel


def _min_component_ids(
    adjacency: np.ndarray, left_ids: np.ndarray, right_ids: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Label each node of a bipartite graph with its connected component's minimum id, using breadth-first search."""
    left_roots = left_ids.copy()
    right_roots = right_ids.copy()
    unvisited = adjacency.any(axis=1)
    while unvisited.any():
        left_seen = np.zeros(len(left_ids), bool)
        right_seen = np.zeros(len(right_ids), bool)
        left_frontier = np.arange(len(left_ids)) == unvisited.argmax()
        while left_frontier.any():
            left_seen |= left_frontier
            right_frontier = adjacency[left_frontier].any(axis=0) & ~right_seen
            right_seen |= right_frontier
            left_frontier = adjacency[:, right_frontier].any(axis=1) & ~left_seen
        left_roots[left_seen] = right_roots[right_seen] = min(
            left_ids[left_seen].min(), right_ids[right_seen].min()
        )
        unvisited &= ~left_seen
    return left_roots, right_roots
