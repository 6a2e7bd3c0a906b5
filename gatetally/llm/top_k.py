"""Exact top-k search by integer inner product, with block-max pruning.

Based on Mallia, Suel and Tonellotto, "Faster Learned Sparse Retrieval with Block-Max Pruning" (2024). Each dimension
is treated as a term. A block is a range of documents with a forward index and the maximum and minimum weight of each
term; minima are needed because weights may be negative. A query uses these to compute an upper bound per block, then
scores blocks in descending order of bound until a bound falls below its k-th best score.

Pruning is effective for sparse or clustered vectors, but skips few blocks for dense random ones.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    explode,
    expr,
    floor,
    forall,
    isnotnull,
    lit,
    pmod,
    row_number,
    transform,
    xxhash64,
)

from gatetally.llm.arrays import to_list_array, parent_indices, concat_ranges
from gatetally.session import get_target_parallelism
from gatetally.storage.scratch import materialize

BLOCK_SIZE = 16
SHARD_SIZE = 8192
QUERIES_PER_GROUP = 4096
_SHARDS_PER_TASK = 16
# NumPy dtypes, fastest first, each with the magnitude below which integer sums are exact.
_EXACT_INTEGER_LIMITS = ((np.float32, 2**24), (np.float64, 2**53), (np.int64, 2**63))
_LONG_MIN, _LONG_MAX = -(2**63), 2**63 - 1


@dataclass(frozen=True)
class BlockIndex:
    """A materialized table with one row per block, split into ``n_shards`` shards that each fit in one task."""

    blocks: DataFrame
    n_shards: int


def quantize(embeddings: DataFrame, scale: int = 256) -> DataFrame:
    """Return each ``vec_id`` with its ``embedding`` quantized to an integer ``vector`` using ``floor(scale * x)``.

    Rows with a null id, a null embedding, or a null or non-finite component are dropped. Rows are deduplicated by id,
    keeping the greatest vector. Components are clamped to the int64 range. Other columns are ignored.
    """
    components = col("embedding").cast("array<double>")
    all_finite = forall(components, lambda x: isnotnull(x) & (F.abs(x) < float("inf")))
    vector = transform(components, lambda x: floor(scale * x))
    valid_df = embeddings.filter(isnotnull("vec_id") & all_finite)
    return valid_df.groupBy(col("vec_id").cast("long").alias("vec_id")).agg(
        F.max(vector).alias("vector")
    )


def build_index(
    vectors: DataFrame, block_size: int = BLOCK_SIZE, shard_size: int = SHARD_SIZE
) -> BlockIndex:
    """Index the output of :func:`quantize`, hash-partitioning by id so duplicate vectors do not skew the shards."""
    n_shards = vectors.count() // shard_size + 1
    n_tasks = max(
        n_shards // _SHARDS_PER_TASK, get_target_parallelism(vectors.sparkSession)
    )
    shards = vectors.select(
        _hash_partition_id(n_shards).alias("shard"), "vec_id", "vector"
    ).repartition(n_tasks, "shard")
    blocks = shards.groupBy("shard").applyInArrow(
        lambda shard: index_shard(shard, block_size),
        "shard long, vec_ids array<long>, forward array<array<long>>, maxima array<long>, minima array<long>",
    )
    return BlockIndex(materialize(blocks, "block-index"), n_shards)


def search(
    index: BlockIndex,
    queries: DataFrame,
    k: int,
    queries_per_group: int = QUERIES_PER_GROUP,
) -> DataFrame:
    """Return the top ``k`` indexed vectors (or all, if fewer) by inner product for each query from :func:`quantize`.

    Self-matches are excluded and ties are broken by ascending id. Vectors of unequal length are zero-padded, and
    scores are clamped to the int64 range. Either input may be empty. Each query group is cogrouped with each shard
    into a tile of bounded size, which returns up to ``k`` rows per query.

    Returns:
        ``query_id``, one-based ``rank``, ``vec_id`` and ``score``.
    """
    if k < 1:
        raise ValueError("k must be positive")
    n_groups = queries.count() // queries_per_group + 1
    n_tasks = max(
        index.n_shards * n_groups // _SHARDS_PER_TASK,
        get_target_parallelism(queries.sparkSession),
    )
    blocks = index.blocks.withColumn("query_group", _explode_partition_ids(n_groups))
    queries = queries.select(
        "vec_id", "vector", _hash_partition_id(n_groups).alias("query_group")
    )
    blocks, queries = (
        df.repartition(n_tasks, "shard", "query_group").groupBy("shard", "query_group")
        for df in (
            blocks,
            queries.withColumn("shard", _explode_partition_ids(index.n_shards)),
        )
    )
    candidates = blocks.cogroup(queries).applyInArrow(
        lambda shard, group: _search_shard(shard, group, k),
        "query_id long, vec_id long, score long",
    )
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )
    return candidates.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        col("rank") <= k
    )


def index_shard(shard: pa.Table, block_size: int) -> pa.Table:
    """Group one shard's vectors into blocks and return one index row per block."""
    vec_ids = shard["vec_id"].to_numpy()
    vectors = _to_padded_matrix(shard["vector"].combine_chunks())
    blocks = list(_partition_by_similarity(vectors, np.argsort(vec_ids), block_size))
    order = np.concatenate(blocks)
    sizes = [len(block) for block in blocks]
    return pa.table(
        {
            "shard": shard["shard"][: len(blocks)],
            "vec_ids": to_list_array(vec_ids[order], sizes),
            "forward": to_list_array(pa.array(list(vectors[order])), sizes),
            "maxima": [vectors[block].max(axis=0) for block in blocks],
            "minima": [vectors[block].min(axis=0) for block in blocks],
        }
    )


class ShardSearcher:
    """Searches the blocks of one shard. The L1 norm of each query must not exceed ``query_weight``."""

    def __init__(self, blocks: pa.Table, query_weight: int):
        columns = {
            name: blocks[name].combine_chunks()
            for name in ("vec_ids", "forward", "maxima", "minima")
        }
        maxima = _to_padded_matrix(columns["maxima"])
        minima = _to_padded_matrix(columns["minima"])
        max_abs_score = max(query_weight, 1) * max(
            int(maxima.max()), -int(minima.min()), 1
        )
        self._type = next(
            (dtype for dtype, limit in _EXACT_INTEGER_LIMITS if max_abs_score < limit),
            object,
        )
        self._maxima, self._minima = maxima.astype(self._type), minima.astype(
            self._type
        )
        self._vec_ids = _to_padded_matrix(columns["vec_ids"])
        self._filled = (
            np.arange(self._vec_ids.shape[1])
            < columns["vec_ids"].value_lengths().to_numpy()[:, None]
        )
        self._forward = np.zeros((*self._vec_ids.shape, maxima.shape[1]), self._type)
        self._forward[self._filled] = _to_padded_matrix(columns["forward"].flatten())
        self.blocks_scored = 0

    def top(
        self, query_id: int, query: np.ndarray, k: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the top ``k`` ids and scores. Blocks are scored in growing batches to amortize NumPy call overhead."""
        query = query.astype(self._type)
        upper_bounds = self._as_long(
            self._maxima @ np.maximum(query, 0) + self._minima @ np.minimum(query, 0)
        )
        pending = np.argsort(upper_bounds)[::-1]
        batch_size = 1
        vec_ids = np.zeros(0, np.int64)
        scores = np.zeros(0, np.int64)
        kth_score = _LONG_MIN
        # Keep blocks whose bound equals the k-th score, since they may contain a tie with a smaller id.
        while len(pending := pending[upper_bounds[pending] >= kth_score]):
            blocks = pending[:batch_size]
            pending = pending[batch_size:]
            batch_size = 4 * batch_size
            self.blocks_scored += len(blocks)
            new_ids = self._vec_ids[blocks].ravel()
            new_scores = self._as_long(
                self._forward[blocks].reshape(-1, len(query)) @ query
            )
            is_candidate = (
                self._filled[blocks].ravel()
                & (new_scores >= kth_score)
                & (new_ids != query_id)
            )
            vec_ids = np.append(vec_ids, new_ids[is_candidate])
            scores = np.append(scores, new_scores[is_candidate])
            top_indices = np.lexsort((vec_ids, ~scores))[:k]
            vec_ids = vec_ids[top_indices]
            scores = scores[top_indices]
            kth_score = scores[-1] if len(scores) == k else kth_score
        return vec_ids, scores

    def _as_long(self, scores: np.ndarray) -> np.ndarray:
        return (
            scores.clip(_LONG_MIN, _LONG_MAX) if self._type is object else scores
        ).astype(np.int64)


def _search_shard(blocks: pa.Table, queries: pa.Table, k: int) -> pa.Table:
    results = [np.zeros((3, 0), np.int64)]
    if len(blocks) and len(queries):
        n_terms = len(blocks["maxima"][0])
        vectors = _to_padded_matrix(queries["vector"].combine_chunks(), n_terms)[
            :, :n_terms
        ]
        searcher = ShardSearcher(
            blocks, np.abs(vectors.astype(object)).sum(axis=1).max()
        )
        for query_id, vector in zip(queries["vec_id"].to_pylist(), vectors):
            vec_ids, scores = searcher.top(query_id, vector, k)
            results.append(np.stack((np.full(len(vec_ids), query_id), vec_ids, scores)))
    return pa.table(list(np.hstack(results)), ["query_id", "vec_id", "score"])


def _hash_partition_id(n_partitions: int) -> Column:
    return pmod(xxhash64("vec_id"), lit(n_partitions))


def _explode_partition_ids(n_partitions: int) -> Column:
    return explode(expr(f"sequence(0L, {n_partitions - 1}L)"))


def _to_padded_matrix(rows: pa.ListArray, min_width: int = 1) -> np.ndarray:
    """Convert a list array to a zero-padded matrix with at least ``min_width`` columns."""
    lengths = rows.value_lengths().to_numpy()
    matrix = np.zeros((len(rows), lengths.max(initial=min_width)), np.int64)
    matrix[parent_indices(lengths), concat_ranges(0, lengths)] = (
        rows.flatten().to_numpy()
    )
    return matrix


def _partition_by_similarity(
    vectors: np.ndarray, indices: np.ndarray, block_size: int
) -> Iterator[np.ndarray]:
    """Yield blocks of row indices by recursively bisecting on the highest-variance term, to tighten block bounds."""
    if len(indices) <= block_size:
        yield indices
        return
    indices = indices[
        np.argsort(
            vectors[indices, vectors[indices].var(axis=0).argmax()], kind="stable"
        )
    ]
    split_point = max(len(indices) // (2 * block_size), 1) * block_size
    yield from _partition_by_similarity(vectors, indices[:split_point], block_size)
    yield from _partition_by_similarity(vectors, indices[split_point:], block_size)
