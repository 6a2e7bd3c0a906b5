import re
from datetime import date, datetime
from decimal import ROUND_HALF_UP, Decimal, localcontext

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import expr, lit

from gatetally.functions import (
    coerce_amount,
    coerce_timestamp,
    normalize_status,
    parse_amount,
    report_title,
)
from gatetally.functions.times import seconds_between
from tests.support.compare import collect_tuples


def applied(spark, function, values) -> dict:
    df = spark.createDataFrame([(value,) for value in values], "value string")
    return dict(collect_tuples(df.select("value", function("value"))))


def test_parses_valid_amounts(spark):
    expected = {
        "-30": "-30",
        " 50.5 ": "50.5",
        "+.5": "0.5",
        "7.": "7",
        "1.5E+03": "1500",
        "0.00005": "0.0001",
        "-0.00005": "-0.0001",
        "9999999999999999.9999": "9999999999999999.9999",
        "0e99": "0",
        "1e-99999999999": "0",
        "0" * 60 + "1": "1",
    }
    assert applied(spark, parse_amount, expected) == {
        text: Decimal(value) for text, value in expected.items()
    }


def test_invalid_amounts_parse_to_null_and_coerce_to_zero(spark):
    texts = [
        None,
        "",
        " ",
        ".",
        "-",
        "1,250.00",
        "1_000",
        "1d",
        "NaN",
        "inf",
        "₹5",
        "(5)",
        "1 0",
        "\t5",
        "5\n",
        "５",
    ]
    texts += ["1e", "1e16", "9999999999999999.99995", "1e2147483647", "1e99999999999"]
    assert applied(spark, parse_amount, texts) == dict.fromkeys(texts)
    assert applied(spark, coerce_amount, texts) == dict.fromkeys(texts, 0)


def _parse_amount_reference(text: str) -> Decimal | None:
    if not re.fullmatch(r" *[+-]?(\d+\.?\d*|\.\d+)(e[+-]?\d+)? *", text):
        return None
    with localcontext(prec=200):
        value = Decimal(text.strip()).quantize(Decimal("0.0001"), ROUND_HALF_UP)
    return value if abs(value) < 10**16 else None


@settings(max_examples=5, deadline=None, derandomize=True, database=None)
@given(
    st.lists(
        st.from_regex(
            r" ?[+-]?[0-9]{0,18}\.?[0-9]{0,7}(e[+-]?[0-9]{0,2})? ?", fullmatch=True
        ),
        min_size=30,
    )
)
def test_parse_amount_matches_decimal_reference(spark, texts):
    assert applied(spark, parse_amount, texts) == {
        text: _parse_amount_reference(text) for text in texts
    }


def test_parses_valid_timestamps(spark):
    expected = {
        "2024-03-05 10:20:30": datetime(2024, 3, 5, 10, 20, 30),
        "2024-03-05T10:20:30": datetime(2024, 3, 5, 10, 20, 30),
        "2024-02-29": datetime(2024, 2, 29),
        "03/05/2024 10:20": datetime(2024, 3, 5, 10, 20),
        "2024-03-10 02:30:00": datetime(2024, 3, 10, 2, 30),
        "0001-01-01": datetime(1, 1, 1),
    }
    assert applied(spark, coerce_timestamp, expected) == expected


def test_invalid_timestamps_coerce_to_null(spark):
    texts = [
        None,
        "",
        "now",
        "2024",
        "2024-3-5",
        "2023-02-29",
        "0000-01-01",
        "2024-03-05 24:00:00",
        "13/45/2024 09:00",
    ]
    texts += [
        "2024-03-05 23:59:60",
        " 2024-03-05",
        "2024-03-05\n",
        "2024-03-05 10:20",
        "2024-03-05 10:20:30Z",
    ]
    assert applied(spark, coerce_timestamp, texts) == dict.fromkeys(texts)


def test_parses_additional_timestamp_formats(spark):
    actual = applied(
        spark,
        lambda value: coerce_timestamp(value, ["dd.MM.yyyy HH:mm"]),
        ["10.03.2024 02:30", "junk"],
    )
    assert actual == {"10.03.2024 02:30": datetime(2024, 3, 10, 2, 30), "junk": None}


def test_elapsed_seconds_ignore_daylight_saving(spark):
    start = expr("TIMESTAMP_NTZ '2024-03-10 01:00:00'")
    elapsed = applied(
        spark,
        lambda end: seconds_between(start, coerce_timestamp(end)),
        ["2024-03-10 04:00:00"],
    )
    assert list(elapsed.values()) == [3 * 3600]


def test_statuses_are_lowercased_but_not_trimmed(spark):
    assert applied(spark, normalize_status, ["CAPTURED ", None]) == {
        "CAPTURED ": "captured ",
        None: "",
    }


def test_report_title_includes_formatted_date(spark):
    title = spark.range(1).select(report_title(lit(date(2024, 3, 5)))).first()[0]
    assert title == "ASM WISE PG BUSINESS WITH MERCHANT COUNT 05 MAR 2024"
