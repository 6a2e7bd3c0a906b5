"""Cluster outlets by transaction frequency, average ticket size and gateway mix."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    exp,
    isnotnull,
    lit,
    log,
    stddev_pop,
    when,
)

from gatetally.config import DEFAULT_CONFIG, ReportConfig
from gatetally.functions.money import safe_ratio
from gatetally.operators.activity import total_entries, all_money, channel_activity
from gatetally.storage.scratch import materialize, materialize_with_metrics

# Grid cell width in standard deviations. K-means is fitted on the cells, weighted by outlet count.
CELL_SIZE = 0.1
SEEDS = (1, 2, 3)


def _feature_columns() -> list[Column]:
    return [log("entries"), log("mean_amount"), col("pg5_share")]


def segment_outlets(
    orders: DataFrame,
    payments: DataFrame,
    config: ReportConfig = DEFAULT_CONFIG,
    num_segments: int = 4,
) -> DataFrame:
    """Profile each outlet's positive-amount entries and assign a ``segment`` from the lowest-cost k-means run."""
    activity = channel_activity(
        orders, payments, config, by=["retailer"], own={"positive": col("amount") > 0}
    )
    profiles = activity.filter(col("positive") & isnotnull("retailer")).select(
        "retailer",
        total_entries().alias("entries"),
        safe_ratio(all_money(), total_entries()).alias("mean_amount"),
        safe_ratio("pg5_entries", total_entries()).alias("pg5_share"),
    )
    # Detect constant features by their range, since floating-point error can give them a tiny nonzero stddev.
    profiles, metrics = materialize_with_metrics(
        profiles,
        "outlet-profiles",
        means=array(*map(avg, _feature_columns())),
        deviations=array(
            *[
                when(F.max(feature) > F.min(feature), stddev_pop(feature))
                for feature in _feature_columns()
            ]
        ),
    )
    if not any(metrics["deviations"]):
        return profiles.withColumn("segment", lit(0))
    standardized = [
        (feature - mean) / stddev if stddev else lit(0.0)
        for feature, mean, stddev in zip(
            _feature_columns(), metrics["means"], metrics["deviations"]
        )
    ]

    cell = array(
        *[F.round(feature / CELL_SIZE) * CELL_SIZE for feature in standardized]
    ).alias("cell")
    cells = materialize(profiles.groupBy(cell).count(), "outlet-cells").withColumn(
        "features", array_to_vector("cell")
    )
    # The block solver fails when there are fewer distinct points than clusters.
    k_means = KMeans(
        k=num_segments,
        tol=0.01,
        solver="row",
        weightCol="count",
        predictionCol="segment",
    )
    best_model = min(
        (k_means.setSeed(seed).fit(cells) for seed in SEEDS),
        key=lambda model: model.summary.trainingCost,
    )
    return best_model.transform(
        profiles.withColumn("features", array_to_vector(array(*standardized)))
    ).drop("features")


def segment_centres(segmented: DataFrame) -> DataFrame:
    """Return each segment's size and centroid in original units. ``entries`` and ``mean_amount`` are geometric means."""
    log_entries, log_amount, pg5_share = map(avg, _feature_columns())
    return segmented.groupBy("segment").agg(
        count("*").alias("outlets"),
        exp(log_entries).alias("entries"),
        exp(log_amount).alias("mean_amount"),
        pg5_share.alias("pg5_share"),
    )
