"""String expressions for statuses, titles and other text."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat_ws,
    date_format,
    lit,
    lower,
    trim,
    upper,
)

from gatetally.functions.columns import ColumnOrName, as_column

# The wording and date format of the report's title line.
REPORT_TITLE = "ASM WISE PG BUSINESS WITH MERCHANT COUNT"
TITLE_DATE_FORMAT = "dd MMM yyyy"


def normalize_status(status: ColumnOrName) -> Column:
    """Lowercase the status without trimming it. Null becomes an empty string."""
    return lower(coalesce(as_column(status).cast("string"), lit("")))


def has_status(wanted: str, status: ColumnOrName = "status") -> Column:
    """Check whether the status equals ``wanted``, ignoring case. Never returns null."""
    return normalize_status(status) == wanted.lower()


def is_blank(text: ColumnOrName) -> Column:
    """Check whether the text is empty or only spaces. Returns null for null input."""
    return trim(as_column(text)) == ""


def report_title(report_date: ColumnOrName, prefix: str = REPORT_TITLE) -> Column:
    """Build the report title from ``prefix`` and a date formatted like ``05 MAR 2024``."""
    return concat_ws(
        " ", lit(prefix), upper(date_format(as_column(report_date), TITLE_DATE_FORMAT))
    )
