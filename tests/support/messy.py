"""Small tables with a high rate of every kind of data quality issue. All names and values are synthetic."""

import random
from datetime import datetime, timedelta

# Avoids id collisions with the sample tables, so that the two datasets can be unioned.
FIRST_ID = 10_000_000

CODES = ["A1"] * 6 + [
    "A2",
    "A3",
    "A4",
    "A5",
    "A6",
    "A7",
    "A8",
    "a1",
    "A1 ",
    "",
    " ",
    "ZZ",
    None,
]
HEADS = [
    "North",
    "North East",
    "North Total",
    "north",
    ' Delta, "Up"\r\n',
    "Ｗest",
    "😀",
    "",
    "\\N",
    None,
]
MANAGERS = ["Ann", "Bo", "bo", "", "line\nbreak", None]
RETAILERS = [
    "Café One",
    "Café One",
    "CAFÉ  ONE ",
    "Ｃafé\tOne",
    "Two",
    "Three",
    "Four",
    "A1",
    "",
    "  ",
    None,
]
AMOUNTS = ["50"] * 8 + [
    "50.00",
    " 5E1 ",
    "60",
    "70.5",
    "-30",
    "0",
    "0.00005",
    "90000",
    "1,250.00",
    "NaN",
    "",
    None,
]
ORDER_STATUSES = (
    ["captured"] * 5
    + ["failed"] * 5
    + ["CAPTURED", "Failed", "captured ", "created", "", None]
)
PAYMENT_STATUSES = ["Accepted"] * 6 + ["accepted", "Accepted ", "Rejected", None]

# Timestamps near month ends, a leap day and New York's daylight saving time gap.
BASE_TIMESTAMPS = [
    datetime(2024, 1, 3, 9),
    datetime(2024, 1, 31, 23, 45),
    datetime(2024, 2, 7, 23, 45),
    datetime(2024, 2, 29, 23, 30),
    datetime(2024, 3, 10, 1, 45),
    datetime(2024, 3, 10, 2, 30),
    datetime(2024, 3, 28, 12),
]
OFFSETS = [0, 0, 0.25, 1, 60, 899, 900, 901, 1800, 3600, 3600.5]

LAYOUTS = {
    "orders": [
        ["RequestNo", "code", "Retailer", "status", "PGType", "amount", "AddedDate"],
        [
            None,
            "AMOUNT",
            "amount",
            "Status",
            "pgtype",
            "Retailer",
            "code",
            "RequestNo",
            "code",
        ],
        ["RequestNo", "code", "retailer", "status", "PGType"],
    ],
    "payments": [
        ["Order Id", "Status", "Total Amount", "PGType"],
        ["Total Refund Amount", "Status", "Order Id", "Total Amount", "pgtype"],
        ["Order Id ", "Status", "Fee Amount", "AMOUNT (total)"],
        [None, "Net amount"],
    ],
    "hierarchy": [
        ["code", "head", "asmname", "parentcode"],
        ["head", "asmname", "code", "parentcode", "Beat"],
        ["code"],
    ],
    "refunds": [["Order Id"]],
}


def generate_messy_tables(seed: int = 7) -> dict[str, list[dict]]:
    rng = random.Random(seed)
    choice = rng.choice
    request_ids = (
        [f"R{number}" for number in range(120)]
        + ["007", "7", "", "r-1", "X" * 300]
        + ["HOT", None] * 3
    )

    def make_timestamp() -> datetime:
        return choice(BASE_TIMESTAMPS) + timedelta(seconds=choice(OFFSETS))

    def make_raw_timestamp(timestamp: datetime) -> str | None:
        formats = ["%Y-%m-%d %H:%M:%S"] * 6 + [
            "%Y-%m-%dT%H:%M:%S",
            "%Y-%m-%d",
            "%m/%d/%Y %H:%M",
            "%Y-02-30",
            "junk",
        ]
        return choice([*map(timestamp.strftime, formats), None])

    def make_account() -> dict:
        code = choice(CODES[5:-2] + [None])
        return {
            "code": code,
            "head": choice(HEADS),
            "asm": choice(MANAGERS),
            "parent_code": choice(CODES),
        }

    def simulate_ingestion(rows: list[dict], feed: str) -> list[dict]:
        for row in rows:
            row["source_file"] = f"{feed}_{rng.randrange(12)}.xlsx"
        duplicates = [
            {**row, "source_file": f"{feed}_again.xlsx"}
            for row in rows
            if row["source_file"] == f"{feed}_0.xlsx"
        ]
        return [
            {**row, "row_no": FIRST_ID + 3 * i}
            for i, row in enumerate(rows + duplicates[::-1])
        ]

    orders = [
        {
            "request_no": choice(request_ids),
            "code": choice(CODES),
            "retailer": choice(RETAILERS),
            "status": choice(ORDER_STATUSES),
            "pg_type": choice(["PG-2"] * 4 + ["PG-5"] * 3 + ["PG-1", "pg-2", None]),
            "amount": choice(AMOUNTS),
            "received_at": (received_at := make_timestamp()),
            "added_at": make_raw_timestamp(
                received_at - timedelta(hours=choice([0, 0, 0, 0, -30, 48, 49]))
            ),
        }
        for _ in range(400)
    ]
    payments = [
        {
            "order_id": choice(
                request_ids
                + ["HOT", "NONE"] * 8
                + ["#r12", "R1X", "R999", "0007", "X" * 299, "--"]
            ),
            "status": choice(PAYMENT_STATUSES),
            "amount": choice(AMOUNTS),
            "pg_type": choice(["PG-5"] * 6 + ["PG-3", "PG-3", "PG-5 ", None]),
            "received_at": make_timestamp(),
        }
        for _ in range(300)
    ]
    updates = [
        {
            **make_account(),
            "row_no": FIRST_ID + i,
            "removed": choice([False, False, True, None]),
            "received_at": make_timestamp(),
        }
        for i in range(25)
    ]
    hierarchy = [make_account() for _ in range(16)] + [
        {"code": None, "head": "North", "asm": "Ann", "parent_code": None}
    ]
    hierarchy.append(
        {"code": "A2", "head": "north ", "asm": "ANN", "parent_code": "A1"}
    )

    cell_values = {
        "requestno": request_ids[-12:],
        "order id": request_ids[-14:],
        "code": CODES,
        "retailer": RETAILERS,
        "status": ["captured", "Accepted", None],
        "pgtype": ["PG-2", "PG-5", None],
        "head": HEADS,
        "asmname": MANAGERS,
        "addeddate": [make_raw_timestamp(make_timestamp()) for _ in range(8)],
    }
    layouts = [
        (feed, headers)
        for feed, variants in LAYOUTS.items()
        for headers in [*variants, variants[0], [], None]
    ]
    sheets = [
        {
            "sheet_id": FIRST_ID + i,
            "feed": feed,
            "headers": headers,
            "received_at": make_timestamp(),
        }
        for i, (feed, headers) in enumerate(layouts)
    ]
    sheet_rows = []
    for sheet in [*sheets, {"sheet_id": -1, "headers": ["code"]}]:
        for row_no in range(2, choice([2, 12, 20, 25])):
            cells = [
                choice(cell_values.get(str(header).lower(), AMOUNTS))
                for header in sheet["headers"] or []
            ]
            cells = choice([cells] * 8 + [cells[:-2], cells + ["surplus"], [], None])
            sheet_rows.append(
                {"sheet_id": sheet["sheet_id"], "row_no": row_no, "cells": cells}
            )

    return {
        "gateway_orders": simulate_ingestion(orders, "orders"),
        "payments": simulate_ingestion(payments, "payments"),
        "account_hierarchy": hierarchy + hierarchy[:2],
        "hierarchy_updates": updates,
        "export_sheets": sheets,
        "sheet_rows": sheet_rows,
    }
