from datetime import date, datetime
from decimal import Decimal

import pytest

from daybook.functions import convert
from daybook.functions.text import token, trim, truncate
from daybook.operators.projection import data_type
from daybook.runtime.session import configured
from tests.support import evaluate_column_function

CONVERSIONS = {
    "int": {
        " +7 ": 7,
        "-007": -7,
        "2147483647": 2147483647,
        **dict.fromkeys(
            ["2147483648", "1.0", "1e2", "\t1", "1\n", "١٢", "- 1", "", None]
        ),
    },
    "bigint": {"-9223372036854775808": -(2**63), "9223372036854775808": None},
    "decimal(5,2)": {
        "1.005": Decimal("1.01"),
        "-1.005": Decimal("-1.01"),
        ".5": Decimal("0.50"),
        " 5. ": Decimal("5.00"),
        "1.5E2": Decimal("150.00"),
        "0e50": Decimal("0.00"),
        "1e-999999999": Decimal("0.00"),
        "0." + "3" * 60: Decimal("0.33"),
        **dict.fromkeys(["999.995", "1e999999999999", "1,0", "1.2.3", "5-", ".", "e1"]),
    },
    "double": {
        "1e-2": 0.01,
        " -3 ": -3.0,
        **dict.fromkeys(["1e400", "NaN", "Infinity", "1d", "0x1p3"]),
    },
    "date": {
        "20240229": date(2024, 2, 29),
        **dict.fromkeys(
            [
                "20230229",
                "2024011",
                "202401150",
                "2024-01-15",
                " 20240115",
                "00000101",
                "",
            ]
        ),
    },
    "timestamp": {
        "9901151030": datetime(2099, 1, 15, 10, 30),
        "2403100230": datetime(2024, 3, 10, 2, 30),
        **dict.fromkeys(["2413011030", "2401012400", "240101103"]),
    },
    "boolean": {"true": True, "maybe": None},
}


@pytest.mark.parametrize("ansi", ["true", "false"])
@pytest.mark.parametrize("dtype", CONVERSIONS)
def test_convert_is_strict_and_returns_null_for_invalid_input(spark, dtype, ansi):
    cases = CONVERSIONS[dtype]
    with configured(spark, {"spark.sql.ansi.enabled": ansi}):
        assert evaluate_column_function(
            spark, lambda text: convert.convert(text, data_type(dtype)), cases
        ) == list(cases.values())


def test_audit_timestamps_require_exact_format(spark):
    cases = {
        "2024-03-10 02:30:00.000001": datetime(2024, 3, 10, 2, 30, 0, 1),
        **dict.fromkeys(
            [
                "2024-01-15 10:30:00",
                "2024-01-15T10:30:00.000000",
                "2024-02-30 10:30:00.000000",
            ]
        ),
        **dict.fromkeys(
            [
                "2024-01-15 10:30:00.123",
                "2024-01-15 10:30:60.000000",
                "2024-01-15 24:00:00.000000",
            ]
        ),
    }
    parsed = evaluate_column_function(
        spark,
        lambda text: convert.parse_timestamp(text, convert.AUDIT_TIME_PATTERN),
        cases,
    )
    assert parsed == list(cases.values())


def test_explicit_date_patterns_override_default(spark):
    assert evaluate_column_function(
        spark, lambda text: convert.parse_date(text, "dd.MM.yy"), ["15.01.24"]
    ) == [date(2024, 1, 15)]
    assert evaluate_column_function(
        spark, lambda text: convert.parse_date(text, "d MMM yyyy"), ["5 Jan 2024"]
    ) == [date(2024, 1, 5)]


def test_timestamp_arithmetic_ignores_session_time_zone_dst_gap(spark):
    timestamps = [
        datetime(2024, 3, 10, 2, 30, 0, 7),
        datetime(1969, 12, 31, 23, 59, 59, 999999),
    ]
    assert evaluate_column_function(
        spark, convert.epoch_micros, timestamps, "timestamp_ntz"
    ) == [1710037800000007, -1]
    hours = evaluate_column_function(
        spark, convert.hour_start, timestamps, "timestamp_ntz"
    )
    assert hours == [datetime(2024, 3, 10, 2), datetime(1969, 12, 31, 23)]


def test_token_splits_on_literal_delimiter(spark):
    assert evaluate_column_function(
        spark, token, ["11_ANN_OFS", "SYS", "1__X", None]
    ) == ["ANN", None, "", None]
    assert evaluate_column_function(
        spark, lambda text: token(text, ".|", 3), ["a.|b.|c", "a|b.c"]
    ) == ["c", None]


def test_truncate_counts_characters_and_trim_removes_only_spaces(spark):
    assert evaluate_column_function(spark, truncate, ["😀" * 40]) == ["😀" * 35]
    assert evaluate_column_function(spark, trim, ["  a\t "]) == ["a\t"]
