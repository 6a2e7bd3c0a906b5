"""Settings that determine which transactions are included in the report."""

from dataclasses import dataclass
from datetime import date


@dataclass(frozen=True)
class ReportConfig:
    """Filters and join key handling for the report's two channels.

    One channel takes its amounts from orders, the other from payments. Their measures are always named ``pg2_*``
    and ``pg5_*`` after the default gateways, regardless of which gateways are configured.

    Attributes:
        order_gateway: gateway of the orders to include; exact match.
        order_status: status of the orders to include; case-insensitive.
        payment_gateway: gateway of the payments to include; exact match.
        payment_status: status of the payments to include; case-insensitive.
        match_null_keys: whether joins on order id and account code are null-safe. Disable this for feeds with
            many null keys, where every null-key payment would be counted once per null-key order.
        fallback_date: report date to use when no order has a parseable timestamp; defaults to today.
        time_formats: additional Spark datetime patterns, such as ``dd-MMM-yyyy``, for parsing the order timestamp
            that determines the report date.
    """

    order_gateway: str = "PG-2"
    order_status: str = "captured"
    payment_gateway: str = "PG-5"
    payment_status: str = "accepted"
    match_null_keys: bool = True
    fallback_date: date | None = None
    time_formats: tuple[str, ...] = ()


DEFAULT_CONFIG = ReportConfig()
