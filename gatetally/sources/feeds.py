"""Field definitions for each feed, and the rules for matching them to export headers.

Headers are never trimmed, and the leftmost match is used if there are several. The rules are applied in two ways:
to the column names of a single DataFrame, and as expressions over a table with one header array per export.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    coalesce,
    forall,
    inline,
    lit,
    lower,
    struct,
    transform,
    when,
)


@dataclass(frozen=True)
class Field:
    """A feed column, with its canonical ``name`` and its source ``header`` in the exports."""

    name: str
    header: str
    any_case: bool = False
    required: bool = True

    @property
    def match_rule(self) -> str:
        return "any_case" if self.any_case else "exact"

    def matches(self, header: str) -> bool:
        return (
            header.lower() == self.header.lower()
            if self.any_case
            else header == self.header
        )

    @property
    def position(self) -> str:
        """SQL expression for the field's 1-based position in the ``headers`` array, or null if it is absent."""
        if self.any_case:
            return f"int(nullif(array_position(transform(headers, h -> lower(h)), '{self.header.lower()}'), 0))"
        return f"int(nullif(array_position(headers, '{self.header}'), 0))"


HIERARCHY = "hierarchy"
ORDERS = "orders"
PAYMENTS = "payments"

# Field-to-header mappings for the three feeds.
FEEDS = {
    HIERARCHY: (
        Field("code", "code"),
        Field("head", "head"),
        Field("asm", "asmname"),
        Field("parent_code", "parentcode"),
    ),
    ORDERS: (
        Field("request_no", "RequestNo"),
        Field("code", "code"),
        Field("retailer", "Retailer"),
        Field("status", "status", any_case=True),
        Field("pg_type", "PGType", any_case=True),
        Field("amount", "amount", any_case=True),
        Field("added_at", "AddedDate", any_case=True, required=False),
    ),
    PAYMENTS: (
        Field("order_id", "Order Id"),
        Field("status", "Status"),
        Field("amount", "Total Amount"),
        Field("pg_type", "PGType", required=False),
    ),
}

# Tokens that identify a renamed amount column in a payment export, most specific set first.
AMOUNT_TOKEN_SETS = (("total", "amount"), ("amount",))


class MissingColumnsError(ValueError):
    """Raised when an input is missing required columns."""

    def __init__(self, source: str, missing: Sequence[str]):
        super().__init__(f"{source} lacks the required columns {', '.join(missing)}")
        self.source = source
        self.missing = list(missing)


def get_feed_field(feed: str, name: str) -> Field:
    return next(field for field in FEEDS[feed] if field.name == name)


def conform_columns(
    df: DataFrame,
    fields: Sequence[Field],
    source: str = "the export",
    keep: Sequence[str] = (),
) -> DataFrame:
    """Select the ``keep`` columns unchanged and ``fields`` cast to string, omitting absent optional fields.

    Raises:
        MissingColumnsError: if any required headers are missing. The error lists all of them.
    """
    headers = df.columns
    field_positions = {
        field: [i for i, header in enumerate(headers) if field.matches(header)]
        for field in fields
    }
    missing = [
        field.header
        for field, positions in field_positions.items()
        if field.required and not positions
    ]
    if missing:
        raise MissingColumnsError(source, missing)

    def cast_to_string(position: int) -> str:
        expr = f"CAST(c{position} AS string)"
        # Strip fractional seconds, which downstream timestamp parsing does not support.
        return (
            f"substring_index({expr}, '.', 1)"
            if df.dtypes[position][1].startswith("timestamp")
            else expr
        )

    # Select by position, because Spark cannot distinguish column names that differ only in case.
    return df.toDF(*[f"c{position}" for position in range(len(headers))]).selectExpr(
        *[f"c{headers.index(name)} AS `{name}`" for name in keep],
        *[
            f"{cast_to_string(positions[0])} AS `{field.name}`"
            for field, positions in field_positions.items()
            if positions
        ],
    )


def find_missing_fields() -> Column:
    """Return an array of ``(missing_column, match_rule)`` for the required ``feed`` fields absent from ``headers``."""
    checks = [
        f"""CASE WHEN feed = '{feed}' AND {field.position} IS NULL
            THEN struct('{field.header}' AS missing_column, '{field.match_rule}' AS match_rule) END"""
        for feed, fields in FEEDS.items()
        for field in fields
        if field.required
    ]
    return F.expr(f"array_compact(array({', '.join(checks)}))")


def validate_columns(exports: DataFrame) -> DataFrame:
    """Return one row per export and missing required header. ``exports`` must have ``feed`` and ``headers``."""
    return exports.select("*", inline(find_missing_fields())).drop("headers")


def find_amount_column(
    token_sets: Sequence[Sequence[str]] = AMOUNT_TOKEN_SETS,
) -> Column:
    """Return ``(match_rule, col_no)`` for the amount column in a payment export's ``headers``, or null if not found.

    An exact match takes precedence, so a column such as "Total Refund Amount" is never chosen over the standard one.
    """

    def find_first_match(tokens: Sequence[str]) -> Column:
        token_array = lit(list(tokens))
        matches = transform(
            "headers",
            lambda header: forall(
                token_array, lambda token: lower(header).contains(token)
            ),
        )
        return array_position(matches, True).cast("int")

    rules = {"exact": F.expr(get_feed_field(PAYMENTS, "amount").position)}
    rules.update({"_".join(tokens): find_first_match(tokens) for tokens in token_sets})
    return coalesce(
        *[
            when(
                position > 0,
                struct(lit(rule).alias("match_rule"), position.alias("col_no")),
            )
            for rule, position in rules.items()
        ]
    )
