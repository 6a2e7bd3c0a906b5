"""A persistent ledger that ingests batches of orders and payments in any order.

A ledger line holds the entry counts and amounts for one request, account, outlet and manager, plus its effective
month. The ledger is append-only. An unmatched payment is posted with a null account, and that line is reversed when
its order arrives. Each batch therefore writes only its own changes, and late-arriving rows still correct every
month's totals, even after later months have been merged.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode, expr, greatest, isnotnull, lit

from gatetally.config import DEFAULT_CONFIG, ReportConfig
from gatetally.functions.times import day_literal, month_of
from gatetally.incremental.applied import AppliedRows
from gatetally.operators import activity
from gatetally.operators.attribution import MANAGER
from gatetally.operators.joins import null_safe_join
from gatetally.operators.summaries import zero_fill
from gatetally.sources.feeds import ORDERS, PAYMENTS
from gatetally.storage.key_ranges import build_key_range_filter
from gatetally.storage.scratch import materialize, scratch_scope
from gatetally.storage.store import Commit, Store, Table

MEASURES_SCHEMA = "pg2_entries bigint, pg2_amount decimal(38,4), pg5_entries bigint, pg5_amount decimal(38,4)"
_LINE_SCHEMA = f"request_no string, code string, retailer string, head string, asm string, month date, {MEASURES_SCHEMA}"
_ACCOUNT_COLUMNS = ("request_no", "code", "retailer")

REQUESTS = Table(
    "requests",
    "request_no string, code string, retailer string, order_month date, copies bigint",
)
PAID = Table(
    "paid",
    "request_no string, month date, pg5_entries bigint, pg5_amount decimal(38,4)",
)
LINES = Table("lines", _LINE_SCHEMA)
# Lines for payments that, when posted, had no known order in the same or an earlier month.
EARLY_LINES = Table("early_lines", _LINE_SCHEMA)
CHANGES = Table("changes", f"month date, head string, asm string, {MEASURES_SCHEMA}")


class Ledger:
    """A ledger backed by one store. ``hierarchy`` attributes accounts to managers at posting time."""

    def __init__(
        self, store: Store, hierarchy: DataFrame, config: ReportConfig = DEFAULT_CONFIG
    ):
        self.store = store
        self._hierarchy = hierarchy
        self._config = config
        self._orders = AppliedRows(store, ORDERS)
        self._payments = AppliedRows(store, PAYMENTS)

    def lines(self) -> DataFrame:
        """Return the current ledger lines, net of reversals."""
        return activity.sum_activity(
            self.store.read(LINES), *_ACCOUNT_COLUMNS, *MANAGER
        ).filter(activity.total_entries() > 0)

    def totals(self) -> DataFrame:
        """Return cumulative entries and amounts per head and manager as of each arrival month (``through_month``)."""
        months = array(
            *map(day_literal, self._orders.months() | self._payments.months())
        ).cast("array<date>")
        exploded_changes = self.store.read(CHANGES).withColumn(
            "through_month", explode(months)
        )
        totals = activity.sum_activity(
            exploded_changes.filter("month <= through_month"), "through_month", *MANAGER
        )
        entries = activity.total_entries().alias("entries")
        return totals.select(
            "through_month", *MANAGER, entries, "pg2_amount", "pg5_amount"
        ).filter("entries > 0")

    def merge(self, orders: DataFrame, payments: DataFrame) -> None:
        """Post the rows not yet merged, in one batch per arrival month."""
        # Pending rows are materialized, so drop the columns the ledger doesn't need.
        orders = orders.drop("added_at", "source_file")
        payments = payments.drop("source_file")
        with scratch_scope(self.store.spark):
            new_orders = self._orders.pending(orders)
            new_payments = self._payments.pending(payments)
            for month in sorted(new_orders | new_payments):
                batch = new_orders.get(month, orders.limit(0)), new_payments.get(
                    month, payments.limit(0)
                )
                with scratch_scope(self.store.spark), self.store.commit(
                    f"rows of {month:%Y-%m}"
                ) as commit:
                    commit.add(
                        CHANGES,
                        activity.sum_activity(
                            self.post(commit, *batch), "month", *MANAGER
                        ),
                    )
                    for tracker, df in zip((self._orders, self._payments), batch):
                        tracker.record(commit, df)

    def post(self, commit: Commit, orders: DataFrame, payments: DataFrame) -> DataFrame:
        """Write a batch's ledger lines as part of ``commit`` and return them."""
        config = self._config
        month = month_of("received_at").alias("month")
        joinable = (
            orders if config.match_null_keys else orders.filter(isnotnull("request_no"))
        )
        requests = (
            joinable.groupBy(*_ACCOUNT_COLUMNS, month)
            .count()
            .toDF(*_ACCOUNT_COLUMNS, "order_month", "copies")
        )
        new_requests = commit.add(REQUESTS, requests)
        payment_totals = activity.sum_payments(
            payments, config, col("order_id").alias("request_no"), month
        )
        new_paid = commit.add(PAID, payment_totals)

        key_filter = build_key_range_filter(
            self.store,
            new_requests.unionByName(new_paid, allowMissingColumns=True),
            "request_no",
        )
        old_requests = self.store.read(REQUESTS).filter(key_filter)
        old_paid = self.store.read(PAID).filter(key_filter)
        old_early = self.store.read(EARLY_LINES).filter(key_filter)
        matches = materialize(
            _match_requests(old_requests, new_requests, old_paid, new_paid, old_early),
            "matches",
        )
        pairs = matches.filter(isnotnull("pg5_entries")).withColumn(
            "month", greatest("month", "order_month")
        )
        entries = activity.sum_orders(
            orders, config, *_ACCOUNT_COLUMNS, month
        ).unionByName(
            activity.scale_measures(pairs, "copies", activity.PAYMENT_MEASURES),
            allowMissingColumns=True,
        )

        first_orders = _first_order_months(matches)
        early_lines = null_safe_join(
            new_paid, first_orders, ["request_no"], "left"
        ).filter("first_now IS NULL OR month < first_now")
        null_str = lit(None).cast("string")
        early_lines = early_lines.withColumns(
            {
                "code": null_str,
                "retailer": null_str,
                "pg2_entries": lit(0),
                "pg2_amount": lit(0),
            }
        )
        new_early = commit.add(EARLY_LINES, self._credit(early_lines))

        # A new early payment precedes all of its orders, so this retains every order matching an old or new early line.
        early_matches = matches.filter("pg5_entries IS NULL OR month < order_month")
        unmatched_lines = new_early.unionByName(
            _build_reversals(old_early, new_early, _first_order_months(early_matches))
        )
        account_lines = self._credit(zero_fill(entries, activity.MEASURES))
        return commit.add(
            LINES,
            unmatched_lines.unionByName(account_lines.select(*unmatched_lines.columns)),
        )

    def _credit(self, entries: DataFrame) -> DataFrame:
        return activity.credit_managers(entries, self._hierarchy, self._config)


def _union_old_and_new(old: DataFrame, new: DataFrame, flag_col: str) -> DataFrame:
    return old.withColumn(flag_col, lit(False)).unionByName(
        new.withColumn(flag_col, lit(True))
    )


def _match_requests(
    old_requests: DataFrame,
    new_requests: DataFrame,
    old_paid: DataFrame,
    new_paid: DataFrame,
    old_early: DataFrame,
) -> DataFrame:
    """Join payments and existing early lines to their orders in a single pass over the requests.

    Each row pairs a payment with an order, at least one of which is new. Rows with null ``pg5_entries`` have no
    payment and instead list all orders matching the existing early lines.
    """
    lookup_rows = new_paid.unionByName(
        old_early.select("request_no").distinct(), allowMissingColumns=True
    )
    payments = _union_old_and_new(old_paid, lookup_rows, "needs_all_orders")
    requests = _union_old_and_new(old_requests, new_requests, "is_new_order")
    return (
        null_safe_join(payments, requests, ["request_no"])
        .filter("needs_all_orders OR is_new_order")
        .drop("needs_all_orders")
    )


def _first_order_months(matches: DataFrame) -> DataFrame:
    """Return each matched request's earliest order month before this batch (null if none) and after it."""
    first_before = expr(
        "min(order_month) FILTER (WHERE NOT is_new_order) AS first_before"
    )
    return matches.groupBy("request_no").agg(
        first_before, F.min("order_month").alias("first_now")
    )


def _build_reversals(
    old_early: DataFrame, new_early: DataFrame, first_orders: DataFrame
) -> DataFrame:
    """Reverse early lines as of their first order's month. If that month has changed, undo the previous reversal."""
    early_lines = _union_old_and_new(old_early, new_early, "is_new")
    changed = null_safe_join(early_lines, first_orders, ["request_no"]).filter(
        "is_new OR NOT first_before <=> first_now"
    )
    signed = changed.selectExpr(
        "*",
        "stack(2, -1, first_now, 1, if(is_new, NULL, first_before)) AS (sign, ordered)",
    )
    adjustments = signed.filter(isnotnull("ordered")).withColumn(
        "month", greatest("month", "ordered")
    )
    return activity.scale_measures(adjustments, "sign").select(*new_early.columns)
