"""Column expressions for raw export strings: amounts, timestamps, statuses and titles."""

from gatetally.functions.money import coerce_amount, parse_amount, total_amount
from gatetally.functions.text import has_status, normalize_status, report_title
from gatetally.functions.times import coerce_timestamp

__all__ = [
    "coerce_amount",
    "coerce_timestamp",
    "has_status",
    "normalize_status",
    "parse_amount",
    "report_title",
    "total_amount",
]
