"""Exact Jaccard similarity self-join on word shingles, implemented as a blocked sparse matrix product.

Multiplying the document-by-shingle incidence matrix A by its transpose gives all pairwise overlap counts. The rows of
A are partitioned into blocks of bounded size that co-locate similar documents. Each tile (the product of two blocks)
is computed only for rows that pass the set-size filters, and returns links aggregated per row instead of pairs.
"""

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    desc,
    explode,
    expr,
    flatten,
    greatest,
    isnotnull,
    isnull,
    least,
    lit,
    pmod,
    posexplode,
    row_number,
    sort_array,
    struct,
    xxhash64,
)

from gatetally.llm.incidence import BLOCK_BYTES, build_incidence_rows
from gatetally.llm.tiles import link_tile
from gatetally.operators.graphs import connected_components
from gatetally.operators.joins import null_safe_join
from gatetally.session import get_target_parallelism
from gatetally.storage.scratch import materialize, scratch_scope

ROWS_PER_BLOCK = 1024
_MIN_ROWS_PER_BLOCK = 64
# A document with more shingles than this counts as multiple rows when sizing blocks.
_SHINGLES_PER_ROW = 512


def link_documents(
    docs: DataFrame,
    shingle_words: int = 5,
    min_percent: int = 75,
    rows_per_block: int = ROWS_PER_BLOCK,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Link documents whose shingle sets have a Jaccard similarity of at least ``min_percent``.

    Text is split on ASCII whitespace, with A-Z lowercased, and shingles are compared by 64-bit hash. A text with fewer
    than ``shingle_words`` words forms a single shingle. A null or wordless text has no shingles and no links. Rows with
    a null ``doc_id`` are dropped, and duplicate ids are merged, keeping the lexicographically greatest text. Columns
    other than ``doc_id`` and ``text`` are ignored, and empty input produces empty output. ``rows_per_block`` and
    ``block_bytes`` only control partitioning and do not affect the result.

    Returns:
        One row per document: ``doc_id``, ``n_shingles``, ``component_id`` (the minimum id in its connected component)
        and ``n_links`` (the number of other documents it is linked to, including exact duplicates).
    """
    if shingle_words < 1 or not 0 < min_percent <= 100:
        raise ValueError(
            "shingle_words must be positive and min_percent between 1 and 100"
        )
    with scratch_scope(docs.sparkSession) as materialize_result:
        incidence = materialize(
            build_incidence_rows(docs, shingle_words, min_percent, block_bytes),
            "incidence",
        )
        candidates = incidence.filter(isnotnull("pattern"))
        patterns = materialize(
            _assign_patterns_to_blocks(candidates, min_percent, rows_per_block),
            "patterns",
        )
        matrix = patterns.select("doc_id", "block", "copies").join(candidates, "doc_id")
        tile_links = materialize(_multiply_tiles(matrix, min_percent), "tile-links")
        singletons = incidence.filter(isnull("pattern")).selectExpr(
            "doc_id", "n_shingles", "doc_id AS component_id", "0L"
        )
        return materialize_result(
            _assign_components(candidates, patterns, tile_links).union(singletons),
            "linked-documents",
        )


def drop_near_duplicates(docs: DataFrame, **link_options: int) -> DataFrame:
    """Keep the document with the smallest id in each :func:`link_documents` component, preserving all columns.

    Rows that share an id are deduplicated to one. Rows with a null id and documents without words are all kept.
    """
    duplicates = link_documents(docs, **link_options).filter("doc_id != component_id")
    # Rows with a null id are keyed by text hash only to avoid partition skew.
    keyed = docs.select(
        struct("*").alias("doc"), coalesce("doc_id", xxhash64("text")).alias("key")
    )
    retained = keyed.join(
        duplicates, (col("key") == col("doc_id")) & isnotnull("doc.doc_id"), "left_anti"
    )
    ranked = retained.withColumn(
        "number", row_number().over(Window.partitionBy("key").orderBy(desc("doc.text")))
    )
    return ranked.filter("number = 1 OR doc.doc_id IS NULL").select("doc.*")


def _assign_patterns_to_blocks(
    candidates: DataFrame, min_percent: int, rows_per_block: int
) -> DataFrame:
    """Return one matrix row per pattern, assigned to a block by anchor. Skewed anchors are split across blocks."""
    linked_within = expr(
        f"100 * n_shared >= {min_percent} * (2 * n_shingles - n_shared)"
    ).alias("linked_within")
    patterns = candidates.groupBy("pattern", "anchor", "n_shingles", linked_within).agg(
        F.min("doc_id").alias("doc_id"), count("*").alias("copies")
    )
    weighted_rows = (
        F.sum(greatest(col("n_shingles"), lit(_SHINGLES_PER_ROW))) / _SHINGLES_PER_ROW
    )
    anchors = patterns.groupBy("anchor").agg(weighted_rows.alias("room"))
    # Larger blocks reduce row replication, but there must still be enough tiles to reach the target parallelism.
    pairs_per_task = (
        anchors.agg(F.sum(col("room") ** 2 / 2)).first()[0] or 0
    ) / get_target_parallelism(candidates.sparkSession)
    block_rows = min(
        max(math.isqrt(int(pairs_per_task / 2)), _MIN_ROWS_PER_BLOCK), rows_per_block
    )
    block = xxhash64(
        "anchor", pmod(xxhash64("doc_id"), ceil(col("room") / block_rows))
    ).alias("block")
    return null_safe_join(patterns, anchors, ["anchor"]).select(
        "pattern", "doc_id", "copies", "linked_within", block
    )


def _find_candidate_blocks(matrix: DataFrame, min_percent: int) -> DataFrame:
    """Return the blocks that may contain a match for each row. The join pairs blocks rather than individual rows."""
    # Positional filter: the first common shingle's position bounds the overlap, and thus the other document's size.
    max_match_size = expr(
        f"({100 + min_percent} * (n_shared - position)) div {min_percent} - n_shingles"
    )
    prefix_entries = matrix.select(
        "*", posexplode("prefix").alias("position", "shingle")
    )
    postings = prefix_entries.groupBy("shingle", "block").agg(
        sort_array(collect_list("doc_id")).alias("doc_ids"),
        F.min("n_shingles").alias("smallest"),
        F.max(max_match_size).alias("largest_partner"),
    )
    postings = materialize(postings, "prefix-postings")
    other_postings = postings.select(
        "shingle", struct("block", "smallest", "largest_partner").alias("other")
    )
    block_pairs = postings.join(other_postings, "shingle").filter(
        "smallest <= other.largest_partner AND other.smallest <= largest_partner"
        " AND (block != other.block OR size(doc_ids) > 1)"
    )
    candidates = block_pairs.groupBy(
        "block", col("other.block").alias("other_block")
    ).agg(array_distinct(flatten(collect_set("doc_ids"))).alias("doc_ids"))
    return candidates.select("other_block", explode("doc_ids").alias("doc_id"))


def _multiply_tiles(matrix: DataFrame, min_percent: int) -> DataFrame:
    """Replicate each row to its candidate tiles and compute each tile's product."""
    tile_rows = matrix.join(
        _find_candidate_blocks(matrix, min_percent), "doc_id"
    ).select(
        least("block", "other_block").alias("low_block"),
        greatest("block", "other_block").alias("high_block"),
        (col("block") <= col("other_block")).alias("is_left"),
        "doc_id",
        "n_shingles",
        "copies",
        "shared",
    )
    tiles = tile_rows.repartition(
        get_target_parallelism(matrix.sparkSession), "low_block", "high_block"
    )
    return tiles.groupBy("low_block", "high_block").applyInArrow(
        lambda tile: link_tile(tile, min_percent),
        "doc_id long, root long, n_links long",
    )


def _assign_components(
    candidates: DataFrame, patterns: DataFrame, tile_links: DataFrame
) -> DataFrame:
    """Merge per-tile components into global ones and join each pattern's result back to its documents."""
    components = connected_components(
        tile_links.filter("doc_id > root").selectExpr("doc_id AS high", "root AS low")
    )
    doc_links = tile_links.union(components.selectExpr("node", "component", "0L"))
    doc_links = doc_links.groupBy("doc_id").agg(
        F.min("root").alias("root"), F.sum("n_links").alias("n_links")
    )
    pattern_links = patterns.join(doc_links, "doc_id", "left").selectExpr(
        "pattern",
        "coalesce(root, doc_id) AS root",
        "coalesce(n_links, 0) + if(linked_within, copies - 1, 0) AS n_links",
    )
    return null_safe_join(candidates, pattern_links, ["pattern"]).selectExpr(
        "doc_id",
        "n_shingles",
        "if(n_links > 0, root, doc_id) AS component_id",
        "n_links",
    )
