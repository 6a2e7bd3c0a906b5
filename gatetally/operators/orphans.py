"""Fuzzy-match orphan payments with mistyped or reformatted ids to candidate orders."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    explode,
    greatest,
    isnotnull,
    left,
    levenshtein,
    lit,
    ltrim,
    regexp_replace,
    right,
    sequence,
    upper,
    when,
    xxhash64,
)

from gatetally.config import DEFAULT_CONFIG, ReportConfig
from gatetally.operators.activity import sum_payments
from gatetally.operators.joins import null_safe_join
from gatetally.storage.scratch import materialize

# Ids are masked two characters at a time. Very long ids use wider masks to keep the cost linear in their length.
MASK_WIDTH = 2
MAX_MASKS = 64


def normalize_id(id_col: str) -> Column:
    """Uppercase an id and strip punctuation, spaces and leading zeros, which copy-paste and spreadsheets can alter."""
    return ltrim(upper(regexp_replace(id_col, "[^A-Za-z0-9]+", "")), lit("0"))


def find_orphan_candidates(
    payments: DataFrame, orders: DataFrame, config: ReportConfig = DEFAULT_CONFIG
) -> DataFrame:
    """For each unmatched payment order id, find all request numbers within edit distance 1 after normalization.

    A single edit changes one short segment of a request number and leaves the surrounding text intact. Candidates can
    therefore be equi-joined on the text outside a masked segment, without pairing ids that only share a prefix.

    All joins are hinted as sort-merge joins. Spark estimates sizes from the compressed files and ignores that each id
    explodes into dozens of mask keys, so it would otherwise broadcast far more than fits in memory.
    """
    requests = orders.select("request_no").filter(isnotnull("request_no"))
    payment_totals = sum_payments(payments, config, "order_id").toDF(
        "order_id", "payment_count", "amount"
    )
    orphans = payment_totals.join(
        requests.distinct().hint("merge"),
        col("order_id") == col("request_no"),
        "left_anti",
    )
    orphans = materialize(
        orphans.withColumn("typed", normalize_id("order_id")), "orphan-ids"
    ).filter(col("typed") != "")

    orphan_ids = orphans.withColumn(
        "length", explode(sequence(F.length("typed") - 1, F.length("typed") + 1))
    )
    candidates = requests.withColumn("meant", normalize_id("request_no")).withColumn(
        "length", F.length("meant")
    )
    candidates = _filter_by_matching_half(candidates, orphan_ids)
    pairs = _with_mask_keys(orphan_ids, "typed").join(
        _with_mask_keys(candidates, "meant").hint("merge"), "mask"
    )
    matches = pairs.withColumn("distance", levenshtein("typed", "meant", 1)).filter(
        col("distance") >= 0
    )
    return matches.select(
        "order_id", "request_no", "distance", "payment_count", "amount"
    ).distinct()


def _filter_by_matching_half(candidates: DataFrame, orphan_ids: DataFrame) -> DataFrame:
    """Keep the distinct candidates that share a half with an orphan id, since a single edit leaves one half intact."""

    def explode_half_hashes(id_col: str) -> Column:
        length = col("length")
        midpoint = ceil(col("length") / 2).cast("int")
        halves = (left(id_col, midpoint), right(id_col, length - midpoint))
        return explode(
            array(
                *[xxhash64(length, lit(side), half) for side, half in enumerate(halves)]
            )
        )

    orphan_hashes = orphan_ids.select(
        explode_half_hashes("typed").alias("half")
    ).distinct()
    matched = null_safe_join(
        candidates.withColumn("half", explode_half_hashes("meant")),
        orphan_hashes.hint("merge"),
        ["half"],
        "left_semi",
    )
    return matched.drop("half").distinct()


def _with_mask_keys(ids: DataFrame, id_col: str) -> DataFrame:
    """Emit one row per mask position within ``length``, keyed by the unmasked prefix and suffix of ``id_col``."""
    length = col("length")
    width = greatest(ceil(length / MAX_MASKS).cast("int"), lit(MASK_WIDTH))
    starts = when(length > 0, sequence(lit(0), length - 1, width))
    prefix = left(id_col, "start")
    suffix = right(id_col, length - col("start") - width)
    masked = ids.withColumn("start", explode(starts)).withColumn(
        "mask", xxhash64(length, "start", prefix, suffix)
    )
    return masked.drop("length", "start")
