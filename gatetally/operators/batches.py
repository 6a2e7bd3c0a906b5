"""Run many independent reports in one query plan. A *batch* is the set of workbooks a branch sent for one run."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    explode,
    expr,
    struct,
    when,
)

from gatetally.config import DEFAULT_CONFIG, ReportConfig
from gatetally.functions import coerce_timestamp
from gatetally.functions.times import day_of
from gatetally.operators.report import first_date, build_undated_report
from gatetally.sources.feeds import (
    FEEDS,
    HIERARCHY,
    ORDERS,
    PAYMENTS,
    find_missing_fields,
)
from gatetally.sources.workbooks import (
    extract_feed_rows,
    is_readable,
    parse_workbooks,
    extract_headers,
)

OK = "ok"


def get_batch_inputs(workbooks: DataFrame) -> DataFrame:
    """Return one row per batch, with the arrival time and id of each feed's latest workbook as ``inputs``."""
    version = struct("received_at", "file_id")
    latest_versions = [F.max(when(col("feed") == feed, version)) for feed in FEEDS]
    return workbooks.groupBy("batch_id").agg(
        array_compact(array(*latest_versions)).alias("inputs")
    )


def open_batches(
    workbooks: DataFrame, batches: DataFrame, headers_only: bool = False
) -> DataFrame:
    """Parse the workbooks that ``batches`` lists as inputs. Superseded workbooks are never decoded."""
    input_file_ids = batches.select(explode("inputs.file_id").alias("file_id"))
    return parse_workbooks(
        workbooks,
        ["file_id", "batch_id", "feed", "received_at"],
        input_file_ids,
        headers_only,
    )


def with_batch_status(batches: DataFrame, parsed_workbooks: DataFrame) -> DataFrame:
    """Validate each batch and add an ``outcome`` column holding its first failure, or "ok".

    Each feed in turn must be present, be readable and have its exact-match headers. Case-insensitive headers
    are checked last. ``failed_feed`` and ``missing_columns`` describe the check that failed.
    """
    feed_results = extract_headers(parsed_workbooks).select(
        "batch_id",
        "feed",
        struct(
            is_readable().alias("readable"), find_missing_fields().alias("missing")
        ).alias("found"),
    )
    batch_results = feed_results.groupBy("batch_id").agg(
        *[
            expr(f"max(found) FILTER (WHERE feed = '{feed}') AS {feed}")
            for feed in FEEDS
        ]
    )
    checks = []
    for feed in FEEDS:
        checks.append(_outcome_when(f"{feed} IS NULL", "file_missing", feed))
        checks.append(_outcome_when(f"NOT {feed}.readable", "unreadable", feed))
        checks.append(_check_required_headers(feed, "exact"))
    checks += [_check_required_headers(feed, "any_case") for feed in FEEDS]
    status = coalesce(*checks, _outcome_when("true", OK))
    batches_with_status = batches.join(batch_results, "batch_id", "left").withColumn(
        "verdict", status
    )
    return batches_with_status.select(*batches.columns, "verdict.*")


def _outcome_when(
    condition: str, outcome: str, feed: str = "", missing_sql: str = "array()"
) -> Column:
    status_fields = f"'{outcome}' AS outcome, nullif('{feed}', '') AS failed_feed, {missing_sql} AS missing_columns"
    return expr(f"CASE WHEN {condition} THEN struct({status_fields}) END")


def _check_required_headers(feed: str, match_rule: str) -> Column:
    missing_sql = f"filter({feed}.missing, field -> field.match_rule = '{match_rule}').missing_column"
    return _outcome_when(
        f"size({missing_sql}) > 0", "missing_columns", feed, missing_sql
    )


def resolve_batch_report_dates(
    parsed_workbooks: DataFrame, config: ReportConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Derive each batch's ``report_date`` from its first order row with a valid time, else the orders' arrival."""
    orders = extract_feed_rows(parsed_workbooks, ORDERS, ["batch_id", "row_no"])
    orders = orders.withColumn(
        "added_at", coerce_timestamp("added_at", config.time_formats)
    )
    arrival_times = (
        extract_headers(parsed_workbooks)
        .filter(col("feed") == ORDERS)
        .select("batch_id", "received_at")
    )
    return (
        orders.unionByName(arrival_times, allowMissingColumns=True)
        .groupBy("batch_id")
        .agg(
            coalesce(first_date("added_at"), day_of(F.max("received_at"))).alias(
                "report_date"
            )
        )
    )


def batch_reports(
    parsed_workbooks: DataFrame,
    status: DataFrame,
    config: ReportConfig = DEFAULT_CONFIG,
) -> DataFrame:
    """Build a dated report for each batch whose ``status`` row is "ok", using that batch's three sheets."""
    valid_batches = status.filter(col("outcome") == OK).select(
        "batch_id", "report_date"
    )
    valid_workbooks = parsed_workbooks.join(valid_batches, "batch_id", "left_semi")
    sheets = [
        extract_feed_rows(valid_workbooks, feed, ["batch_id", "row_no"], config)
        for feed in (ORDERS, PAYMENTS, HIERARCHY)
    ]
    return build_undated_report(*sheets, config, scope=["batch_id"]).join(
        valid_batches, "batch_id"
    )
