"""Detect near-duplicate outlet names that likely refer to one merchant and inflate the report's outlet counts."""

from fractions import Fraction

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_intersect,
    array_repeat,
    arrow_udf,
    col,
    collect_list,
    concat,
    count,
    explode,
    expr,
    greatest,
    isnotnull,
    least,
    length,
    lit,
    lower,
    min_by,
    monotonically_increasing_id,
    pandas_udf,
    regexp_extract_all,
    regexp_replace,
    size,
    sort_array,
    struct,
    transform,
    trim,
    xxhash64,
)

from gatetally.operators.joins import null_safe_join
from gatetally.storage.scratch import materialize

MIN_SIMILARITY = Fraction(4, 5)

# MinHash LSH. Names with similarity s share a band with probability 1 - (1 - s^10)^48: 99.6% at 0.8, 0.03% at 0.3.
BANDS, HASHES_PER_BAND = 48, 10
MINHASH_SEED = 20240101

# Larger buckets are split by prefix filtering, which preserves every similar pair.
MAX_UNSPLIT_BUCKET_SIZE = 4
SPLIT_ROUNDS = 3


def _normalize_names(names: pd.Series) -> pd.Series:
    return names.str.normalize("NFKC").str.lower()


def find_name_variants(orders: DataFrame) -> DataFrame:
    """Find outlet names that differ only in case, whitespace or Unicode form, along with their most frequent spelling.

    Spark has no built-in Unicode normalization, so that step runs in a pandas UDF, once per distinct name.
    """
    names = (
        orders.where(isnotnull("retailer"))
        .groupBy("retailer")
        .agg(count("*").alias("order_count"))
    )
    normal_form = trim(
        regexp_replace(
            pandas_udf(_normalize_names, "string")("retailer"), r"[ \t\r\n]+", " "
        )
    )
    names = materialize(names.withColumn("normal_form", normal_form), "outlet-names")
    preferred_spelling = min_by("retailer", struct(-col("order_count"), "retailer"))
    variant_groups = (
        names.groupBy("normal_form")
        .agg(preferred_spelling.alias("preferred"), count("*").alias("spellings"))
        .where((col("normal_form") != "") & (col("spellings") > 1))
    )
    variants = null_safe_join(names, variant_groups, ["normal_form"])
    return variants.select(
        "retailer", "normal_form", "preferred", "order_count", "spellings"
    )


def find_similar_names(
    orders: DataFrame, max_unsplit_size: int = MAX_UNSPLIT_BUCKET_SIZE
) -> DataFrame:
    """Find pairs of outlet names whose lowercase trigram sets have a Jaccard similarity of at least 0.8.

    MinHash LSH generates candidate pairs that are then verified exactly, so there are no false positives. Names with
    identical trigram sets are always found; the false negative rate at the threshold is about 1 in 230.
    """
    names = build_name_features(orders)
    pairs = generate_candidate_pairs(names, max_unsplit_size)
    for side in "ab":
        features = names.select(
            col("name_id").alias(f"{side}_id"),
            struct("retailer", "trigrams").alias(side),
        )
        pairs = pairs.join(features, f"{side}_id")
    overlap = size(array_intersect("a.trigrams", "b.trigrams"))
    total_size = size("a.trigrams") + size("b.trigrams")
    return pairs.where(_is_similar(overlap, total_size)).select(
        least("a.retailer", "b.retailer").alias("retailer_a"),
        greatest("a.retailer", "b.retailer").alias("retailer_b"),
        (overlap / (total_size - overlap)).alias("similarity"),
    )


def build_name_features(orders: DataFrame) -> DataFrame:
    """Compute a ``name_id``, ``trigrams`` and MinHash ``bands`` for each distinct outlet name that has trigrams."""
    trigrams = array_distinct(
        regexp_extract_all(lower("retailer"), lit("(?s)(?=(...))."), 1)
    )
    bands = arrow_udf(_compute_minhash_bands, "array<bigint>")(
        transform("trigrams", lambda x: xxhash64(x))
    )
    names = (
        orders.select("retailer")
        .where(length(lower("retailer")) >= 3)
        .distinct()
        .withColumns({"name_id": monotonically_increasing_id(), "trigrams": trigrams})
    )
    return materialize(names.withColumn("bands", bands), "outlet-names")


def generate_candidate_pairs(
    names: DataFrame, max_unsplit_size: int = MAX_UNSPLIT_BUCKET_SIZE
) -> DataFrame:
    """Generate distinct candidate pairs ``(a_id, b_id)`` from the output of :func:`build_name_features`.

    A shared brand name can put all of a chain's outlets in one LSH bucket. In such oversized buckets, each name's
    trigrams are sorted by ascending frequency in the bucket, which is then split on the first trigram two names share,
    followed by the second and third. Sets with 0.8 similarity skip at most 20% of their trigrams to reach these (prefix
    filtering, Chaudhuri et al., 2006), so no similar pair is lost and bucket-wide trigrams generate no extra pairs.
    """
    members = names.select(
        explode("bands").alias("block"), "name_id", size("trigrams").alias("size")
    )
    block_sizes = members.groupBy("block").count().where(col("count") > 1)
    members = materialize(
        null_safe_join(members, block_sizes, ["block"]), "name-buckets"
    )
    is_small_bucket = col("count") <= max_unsplit_size
    blocks = members.where(is_small_bucket).selectExpr(
        "block", "name_id", "size", "size AS most_shared"
    )

    oversized = _select_rarest_trigrams(
        members.where(~is_small_bucket).join(names, "name_id")
    )
    for _ in range(SPLIT_ROUNDS):
        sub_blocks = materialize(_split_blocks(oversized), "name-blocks")
        # Splitting a block of near-identical names only replicates it, so split only if that is cheaper than pairing.
        should_split = expr(
            f"count(*) > {max_unsplit_size} AND 2 * sum(spare + 1) < count(*) * count(*)"
        )
        block_sizes = sub_blocks.groupBy("block").agg(
            count("*").alias("count"), should_split.alias("divide")
        )
        sub_blocks = null_safe_join(
            sub_blocks, block_sizes.where("count > 1"), ["block"]
        )
        blocks, oversized = blocks.union(
            sub_blocks.where("NOT divide").select(*blocks.columns)
        ), sub_blocks.where("divide")
    blocks = materialize(blocks.union(oversized.select(*blocks.columns)), "name-blocks")
    a, b = (
        blocks.toDF("block", f"{side}_id", f"{side}_size", f"{side}_most")
        for side in "ab"
    )
    can_match = _is_similar(least("a_most", "b_most"), col("a_size") + col("b_size"))
    return (
        a.join(b, "block")
        .where((col("a_id") < col("b_id")) & can_match)
        .select("a_id", "b_id")
        .distinct()
    )


def _is_similar(overlap: Column, total_size: Column) -> Column:
    return (
        overlap * MIN_SIMILARITY.denominator
        >= (total_size - overlap) * MIN_SIMILARITY.numerator
    )


def _select_rarest_trigrams(members: DataFrame) -> DataFrame:
    """Compute the rarest-first trigram prefix (``rest``) and number of allowed skips (``spare``) per block and name."""
    exploded = members.select("block", "name_id", explode("trigrams").alias("trigram"))
    frequencies = exploded.groupBy("block", "trigram").agg(count("*").alias("uses"))
    rarest_first = sort_array(collect_list(struct("uses", "trigram")))["trigram"]
    trigram_lists = (
        null_safe_join(exploded, frequencies, ["block", "trigram"])
        .groupBy("block", "name_id")
        .agg(rarest_first.alias("rest"))
    )
    max_distance = 1 - MIN_SIMILARITY
    max_skips = expr(
        f"int(size(rest) * {max_distance.numerator} div {max_distance.denominator})"
    )
    trigram_lists = trigram_lists.withColumns(
        {"size": size("rest"), "most_shared": size("rest"), "spare": max_skips}
    )
    # Pad with empty strings so that names that run out of trigrams stay in the same block.
    padded = concat("rest", array_repeat(lit(""), SPLIT_ROUNDS))
    return trigram_lists.withColumn(
        "rest", F.slice(padded, 1, col("spare") + SPLIT_ROUNDS)
    )


def _split_blocks(members: DataFrame) -> DataFrame:
    """Assign each name to one sub-block per trigram that could be the next one it shares with a similar name."""
    return members.selectExpr(
        "*", "posexplode(slice(rest, 1, spare + 1)) AS (skipped, trigram)"
    ).selectExpr(
        "xxhash64(block, trigram) AS block",
        "name_id",
        "size",
        "most_shared - skipped AS most_shared",
        "slice(rest, skipped + 2, size(rest)) AS rest",
        "spare - skipped AS spare",
    )


def _compute_minhash_bands(trigram_hashes: pa.Array) -> pa.Array:
    """Compute one LSH bucket key per band for each non-empty list of 64-bit hashes."""
    hashes = trigram_hashes.flatten().to_numpy().view(np.uint64)
    starts = trigram_hashes.offsets.to_numpy()[:-1] - trigram_hashes.offsets[0].as_py()
    rng = np.random.default_rng(MINHASH_SEED)
    keys = np.empty((len(trigram_hashes), BANDS), np.uint64)
    for band in range(BANDS):
        key = np.full(len(trigram_hashes), band, np.uint64)
        # Multiplying by an odd number, modulo 2^64, permutes the hashes.
        for multiplier in rng.integers(
            2**64, size=HASHES_PER_BAND, dtype=np.uint64
        ) | np.uint64(1):
            key = key * multiplier + np.minimum.reduceat(hashes * multiplier, starts)
        keys[:, band] = key
    offsets = np.arange(len(trigram_hashes) + 1, dtype=np.int32) * BANDS
    return pa.ListArray.from_arrays(offsets, keys.view(np.int64).ravel())
