"""Monetary amounts as exact decimals with a scale of 4."""

import operator
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, expr, when

from gatetally.functions.columns import ColumnOrName, as_column

AMOUNT_TYPE = "decimal(20,4)"
TOTAL_TYPE = "decimal(38,4)"

# Spark's cast also accepts tabs, line breaks and non-ASCII digits, so validate the format first.
_DIGITS = r"[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)"
_PLAIN_AMOUNT = rf"^ *{_DIGITS} *\z"
_SCIENTIFIC_AMOUNT = rf"^ *{_DIGITS}[eE][+-]?[0-9]+ *\z"


def _zero(decimal_type: str) -> Column:
    return expr(f"CAST(0 AS {decimal_type})")


def parse_amount(value: ColumnOrName) -> Column:
    """Parse ``value`` as a decimal amount, returning null if it is invalid.

    Accepts ASCII digits with an optional sign, decimal point, exponent and surrounding spaces. The magnitude must be
    below 10^16 after rounding to four places. Rejects thousands separators, currency symbols, NaN and infinities.
    """
    text = as_column(value).cast("string")
    parsed = text.try_cast(AMOUNT_TYPE)
    # Even try_cast throws on a huge exponent, and it rejects zeros like 0e99. Check the magnitude as a double first.
    magnitude = F.abs(text.try_cast("double"))
    scientific = when(magnitude < 1e-6, _zero(AMOUNT_TYPE)).when(
        magnitude < 1e17, parsed
    )
    return when(text.rlike(_PLAIN_AMOUNT), parsed).when(
        text.rlike(_SCIENTIFIC_AMOUNT), scientific
    )


def coerce_amount(value: ColumnOrName) -> Column:
    """Parse ``value`` as a decimal amount, defaulting to zero if it is null or invalid."""
    return coalesce(parse_amount(value), _zero(AMOUNT_TYPE))


def total_amount(*amounts: ColumnOrName) -> Column:
    """Return the row-wise sum of the channel amounts."""
    return reduce(operator.add, map(as_column, amounts)).cast(TOTAL_TYPE)


def sum_money(amount: ColumnOrName, where: Column | None = None) -> Column:
    """Sum ``amount`` across rows, optionally filtered by ``where``. Returns 0 for empty input."""
    filtered_amount = amount if where is None else when(where, as_column(amount))
    return coalesce(F.sum(filtered_amount), _zero(TOTAL_TYPE))


def sum_measures(measures: Iterable[str]) -> list[Column]:
    """Sum each measure, keeping its name. Names ending in "amount" give decimals, others bigint; 0 for empty input."""
    types = {
        name: TOTAL_TYPE if name.endswith("amount") else "bigint" for name in measures
    }
    return [
        expr(f"CAST(coalesce(sum({name}), 0) AS {data_type}) AS {name}")
        for name, data_type in types.items()
    ]


def safe_ratio(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Divide as doubles, since decimal division keeps only six places. Null unless the denominator is positive."""
    denominator = as_column(denominator)
    return when(
        denominator > 0,
        as_column(numerator).cast("double") / denominator.cast("double"),
    )
