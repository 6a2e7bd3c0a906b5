"""Skewed keys are distributed across tasks without changing the results."""

import itertools
import math
import random

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_distinct,
    desc,
    explode,
    expr,
    lit,
    sequence,
    spark_partition_id,
    struct,
    when,
)

from gatetally.cli import jobs
from gatetally.operators import joins
from gatetally.operators.attribution import attribute_orders
from gatetally.operators.graphs import find_terminal_nodes
from gatetally.operators.joins import null_safe_join, salted_left_join
from gatetally.operators.managers import compute_ticket_quantiles
from gatetally.operators.ordered import (
    SLICE_COLUMN,
    count_before,
    exact_quantiles,
    max_before,
    min_before,
    sum_before,
    with_running_aggregates,
)
from gatetally.operators.report import build_undated_report
from gatetally.operators.screening import amount_outliers
from gatetally.plans import outlets
from tests.support.compare import assert_matches_sql, assert_rows_equal, collect_tuples
from tests.support.session import get_final_plan, settings
from tests.support.stated import REFERENCE_SQL
from tests.support.tables import account, make_df

NO_BROADCAST_CONF = {"spark.sql.autoBroadcastJoinThreshold": "-1"}
NO_AQE_CONF = {**NO_BROADCAST_CONF, "spark.sql.adaptive.enabled": "false"}


@pytest.mark.usefixtures("many_partitions")
def test_salted_join_distributes_skewed_keys_on_either_side(spark):
    def make_skewed_df(id_column, rows_per_key):
        counts_df = spark.createDataFrame(
            list(rows_per_key.items()), "key string, size int"
        )
        return counts_df.select(
            "key", explode(sequence(lit(1), "size")).alias(id_column)
        )

    left_df = make_skewed_df(
        "left_id",
        {"placeholder": 100_000, "standing": 100_000, None: 2, "plain": 1, "absent": 1},
    )
    right_df = make_skewed_df(
        "right_id", {"standing": 2, None: 100_000, "plain": 1, "unpaid": 100_000}
    )
    with settings(spark, NO_BROADCAST_CONF):
        joined_df = salted_left_join(
            left_df, right_df, ["key"], "found", "right_id", "left_id"
        )
        aggregates = (
            F.count("*"),
            count_distinct(struct("left_id", "right_id")),
            count_distinct("task") > 2,
        )
        assert_rows_equal(
            joined_df.withColumn("task", spark_partition_id())
            .groupBy("key", "found")
            .agg(*aggregates),
            [
                ("placeholder", False, 100_000, 100_000, True),
                ("standing", True, 200_000, 200_000, True),
                (None, True, 200_000, 200_000, True),
                ("plain", True, 1, 1, False),
                ("absent", False, 1, 1, False),
            ],
        )


def test_salted_join_matches_plain_join_when_both_sides_are_salted(spark, monkeypatch):
    monkeypatch.setattr(joins, "SAMPLE_ONE_IN", 1)
    monkeypatch.setattr(joins, "ROWS_PER_PIECE", 3)
    rng = random.Random(8)
    left_rows = [(rng.choice([None, None, *"aaabcx"]), i) for i in range(60)]
    right_rows = [(rng.choice([None, *"abbbbcy"]), i) for i in range(40)]
    input_dfs = spark.createDataFrame(
        left_rows, "key string, l int"
    ), spark.createDataFrame(right_rows, "key string, r int")
    expected = [
        (key, i, j, j is not None)
        for key, i in left_rows
        for j in [j for k, j in right_rows if k == key] or [None]
    ]
    assert_rows_equal(
        salted_left_join(*input_dfs, ["key"], "found", "r", "l"), expected
    )


def test_aqe_splits_skewed_join_with_aggregate(spark):
    df = spark.range(60_000, numPartitions=8).withColumn(
        "key", when(col("id") % 3 > 0, col("id"))
    )
    low_threshold_conf = {
        **NO_BROADCAST_CONF,
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8k",
    }
    with settings(spark, low_threshold_conf):
        joined_df = null_safe_join(df, df.groupBy("key").count(), ["key"], "left")
        assert "skew=true" in get_final_plan(joined_df.agg(F.sum("count"), F.sum("id")))


def make_skewed_join_inputs(spark, num_rows: int):
    common_columns = {
        "amount": lit("1"),
        "request_no": lit("R"),
        "order_id": lit("R"),
        "code": lit("C1"),
    }
    base_df = (
        spark.range(num_rows)
        .toDF("row_no")
        .withColumns({**common_columns, "retailer": (col("row_no") % 7).cast("string")})
    )
    orders_df = base_df.withColumns(
        {"status": lit("captured"), "pg_type": lit("PG-2")}
    ).drop("order_id")
    return orders_df, base_df.withColumns(
        {"status": lit("accepted"), "pg_type": lit("PG-5")}
    ).drop("code")


def test_sums_and_quantiles_avoid_join_explosion_when_both_sides_are_skewed(spark):
    num_rows = 100_000
    input_dfs = *make_skewed_join_inputs(spark, num_rows), make_df(
        spark, "account_hierarchy", [account("C1")] * 1000
    )
    detail_df = (
        build_undated_report(*input_dfs)
        .filter("row_kind = 'detail'")
        .select("pg2_amount", "pg5_amount", "total_outlets")
    )
    assert_rows_equal(detail_df, [(num_rows * 1000, num_rows * num_rows * 1000, 7)])
    quantiles_df = compute_ticket_quantiles(*input_dfs).select(
        "channel", "entries", "p99"
    )
    assert_rows_equal(
        quantiles_df,
        [("PG-2", num_rows * 1000, 1), ("PG-5", num_rows * num_rows * 1000, 1)],
    )


@pytest.mark.parametrize("broadcast_bytes", [0, joins.MAX_BROADCAST_BYTES])
def test_attribution_distributes_skewed_account_across_tasks(
    spark, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", broadcast_bytes)
    orders_df, _ = make_skewed_join_inputs(spark, 200_000)
    with settings(spark, NO_AQE_CONF):
        attributed_df = attribute_orders(
            orders_df.repartition(8),
            make_df(spark, "account_hierarchy", [account("C1")]),
        )
        rows_per_task = [
            count
            for _, count in attributed_df.groupBy(spark_partition_id())
            .agg(F.count("head"))
            .collect()
        ]
    assert sum(rows_per_task) == 200_000 and max(rows_per_task) < 100_000


@pytest.mark.parametrize(
    "name", ["attributed_ledger", "flag_unmatched_payments", "as_of_attribution"]
)
def test_jobs_match_sql_when_mapping_is_too_large_to_broadcast(
    spark, messy_dir, monkeypatch, name
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", 0)
    assert_matches_sql(jobs()[name](spark, messy_dir), messy_dir, REFERENCE_SQL[name])


def test_outlier_fan_out_is_distributed_across_tasks(spark):
    orders_df, payments_df = make_skewed_join_inputs(spark, 200_000)
    payments_df = payments_df.withColumn(
        "amount", expr("if(row_no = 0, '900', amount)")
    )
    with settings(spark, NO_AQE_CONF):
        outliers_df = amount_outliers(orders_df, payments_df)
        rows_per_task = [
            count
            for _, count in outliers_df.groupBy(spark_partition_id()).count().collect()
        ]
    assert sum(rows_per_task) == 200_000 and max(rows_per_task) < 100_000


def test_skewed_graph_traversal_is_distributed_across_tasks(spark):
    edges_df = spark.range(200_000).selectExpr(
        "id AS node", "if(id = 0, NULL, least(id - 1, 1)) AS next"
    )
    with settings(spark, NO_AQE_CONF):
        terminals_df = find_terminal_nodes(edges_df, lit("top")).filter("hops = 2")
    rows_per_file = [
        pq.read_metadata(path.removeprefix("file://")).num_rows
        for path in terminals_df.inputFiles()
    ]
    assert terminals_df.count() == 199_998 and max(rows_per_file) < 100_000


def test_top_outlets_are_limited_before_the_shuffle(spark, messy_dir):
    plan = get_final_plan(outlets.top_outlets_per_manager(spark, messy_dir))
    assert any(
        "WindowGroupLimit" in line and "Partial" in line for line in plan.splitlines()
    )


@pytest.mark.usefixtures("many_partitions")
@pytest.mark.parametrize("group", [["key"], []])
def test_running_aggregates_span_range_partitions(spark, group):
    rng = random.Random(5)
    keys = ["big"] * 8 + [None] * 3 + list("abc")
    rows = [
        (rng.choice(keys), position, rng.choice([None, *range(-5, 9)]))
        for position in range(400)
    ]
    aggregates = {
        "n": count_before(),
        "sum": sum_before("v"),
        "min": min_before("v"),
        "max": max_before("v"),
    }
    result_df = with_running_aggregates(
        spark.createDataFrame(rows, "key string, at int, v int"),
        group,
        [desc("at")],
        **aggregates,
    )

    expected = []
    for key, position, value in rows:
        preceding_values = [
            row[2] for row in rows if row[1] > position and (not group or row[0] == key)
        ]
        non_null_values = [v for v in preceding_values if v is not None]
        min_max = min(non_null_values, default=None), max(non_null_values, default=None)
        expected.append(
            (
                key,
                position,
                value,
                len(preceding_values),
                sum(non_null_values),
                *min_max,
            )
        )
    assert_rows_equal(result_df.drop(SLICE_COLUMN), expected)
    assert (
        max(
            count
            for _, count in collect_tuples(result_df.groupBy(SLICE_COLUMN).count())
        )
        <= len(rows) / 4
    )


@pytest.mark.usefixtures("many_partitions")
def test_exact_quantiles_of_weighted_values(spark):
    rng = random.Random(6)
    rows = [
        (key, value, rng.randint(1, 9))
        for key, size in {"a": 90, "b": 1, "c": 7}.items()
        for value in range(size)
    ]
    result_df = exact_quantiles(
        spark.createDataFrame(rows, "key string, v int, n long"),
        ["key"],
        "v",
        "n",
        low=25,
        top=99,
    )
    expected = []
    for key, group in itertools.groupby(rows, lambda row: row[0]):
        values = [value for _, value, weight in group for _ in range(weight)]
        expected.append(
            (
                key,
                len(values),
                *[values[math.ceil(len(values) * p / 100) - 1] for p in (25, 99)],
            )
        )
    assert_rows_equal(result_df, expected)


@pytest.mark.usefixtures("many_partitions")
@pytest.mark.parametrize(
    "name",
    [
        "duplicate_payments",
        "payment_audit_sample",
        "outlet_concentration",
        "hierarchy_history",
        "as_of_attribution",
        "stream_failure_alerts",
    ],
)
def test_ordered_jobs_match_sql_when_groups_span_range_partitions(
    spark, messy_dir, name
):
    assert_matches_sql(jobs()[name](spark, messy_dir), messy_dir, REFERENCE_SQL[name])
