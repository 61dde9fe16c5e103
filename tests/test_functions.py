"""Tests for column expressions on hand-picked edge cases."""

import math
from datetime import date, datetime, timedelta
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from shoplake.functions import text, times
from shoplake.functions.casts import coerce_types, parse_field
from shoplake.functions.measures import label_by_rules, percentage
from shoplake.session import create_local_dataframe
from tests.support import setting


def evaluate_expression(spark, expression, values, data_type="string"):
    df = create_local_dataframe(
        spark, [(value,) for value in values], f"value {data_type}"
    )
    return dict(df.select("value", expression(F.col("value"))).collect())


def coerce_values(spark, values, target_type, found="string"):
    df = create_local_dataframe(
        spark, [(value, value) for value in values], f"original {found}, value {found}"
    )
    return dict(coerce_types(df, {"value": target_type, "absent": "int"}).collect())


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_decimal_coercion_rounds_half_up_or_returns_null(spark, ansi):
    valid = {
        "499.995": "500.00",
        "-0.005": "-0.01",
        " 12.99\t": "12.99",
        "1e2": "100",
        ".5": "0.5",
        "+5.": "5",
    }
    rounds_to_zero = {"1e-999999999": "0", "0e50": "0"}
    invalid = [
        "",
        "x",
        "1,299.00",
        "1000000000",
        "99999999.995",
        "1e999999999",
        "NaN",
        "１２",
        "1 2",
        None,
    ]
    expected = {
        value: Decimal(number) for value, number in (valid | rounds_to_zero).items()
    } | dict.fromkeys(invalid)
    with setting(spark, "spark.sql.ansi.enabled", ansi):
        assert coerce_values(spark, expected, "decimal(10,2)") == expected


def test_double_coercion_rejects_units_and_java_suffixes(spark):
    expected = {"2.5e-2": 0.025, " 3 ": 3.0, "-Infinity": -math.inf} | dict.fromkeys(
        ["1.2 kg", "1,2", "1.5f", "0x1p3"]
    )
    assert coerce_values(spark, expected, "double") == expected
    assert math.isnan(coerce_values(spark, ["NaN"], "double")["NaN"])


def test_integer_coercion_truncates_fractions_and_returns_null_on_overflow(spark):
    expected = {"12.7": 12, "-12.7": -12, "2147483648": None, "12s": None}
    assert coerce_values(spark, expected, "int") == expected
    assert coerce_values(spark, [7, 2**40], "int", found="bigint") == {
        7: 7,
        2**40: None,
    }


@pytest.mark.parametrize(
    ("data_type", "accepted", "refused"),
    [
        (
            "bigint",
            {"+7": 7, "-007": -7, str(2**63 - 1): 2**63 - 1},
            ["2.0", " 7", "7\n", str(2**63), ""],
        ),
        ("boolean", {"TRUE": True, "fAlse": False}, ["yes", "1", "t", " true"]),
        ("float", {"-1.5": -1.5, "2": 2.0}, ["1.5f", "1,5", "1.5W", "NaN"]),
        ("string", {" View ": " View "}, [""]),
        (
            "timestamp_ntz",
            {"2026-03-08T02:30:00.25": datetime(2026, 3, 8, 2, 30, 0, 250_000)},
            [
                "2026-02-30 00:00:00",
                "2026-03-08",
                "2026-03-08 02:30:00Z",
                "08/03/2026 02:30",
            ],
        ),
    ],
)
def test_parse_field_enforces_strict_format_per_type(
    spark, data_type, accepted, refused
):
    expected = accepted | dict.fromkeys(refused)
    assert (
        evaluate_expression(
            spark, lambda value: parse_field(value, data_type), expected
        )
        == expected
    )


def test_percentage_divides_before_multiplying(spark):
    expected = {160: 14.37, 69: 33.33, 0: None, None: None}
    assert (
        evaluate_expression(
            spark, lambda total: percentage(F.lit(23), total, scale=2), expected, "int"
        )
        == expected
    )


def test_label_by_rules_uses_first_match_and_default_for_null(spark):
    def assign_label(value):
        return label_by_rules({"large": value > 10, "positive": value > 0}, "other")

    expected = {11: "large", 10: "positive", 0: "other", None: "other"}
    assert evaluate_expression(spark, assign_label, expected, "int") == expected


def test_calendar_helpers_preserve_timestamps_in_dst_gap(spark):
    def build_calendar_fields(timestamp):
        return F.struct(
            times.hour_start(timestamp),
            times.hour_start(timestamp, 6),
            times.week_start(timestamp),
            times.days_since(timestamp, date(2026, 3, 7)),
            times.seconds_between(
                times.timestamp_ntz_literal(date(2026, 3, 8)), timestamp
            ),
        )

    dst_gap_ts = datetime(2026, 3, 8, 2, 30, 0, 1)
    actual = evaluate_expression(
        spark, build_calendar_fields, [dst_gap_ts], "timestamp_ntz"
    )[dst_gap_ts]
    assert tuple(actual) == (
        datetime(2026, 3, 8, 2),
        datetime(2026, 3, 8),
        date(2026, 3, 2),
        -1,
        Decimal("9000.000001"),
    )


def test_periods_have_equal_length_before_and_after_unix_epoch(spark):
    epoch = datetime(1970, 1, 1)
    hour = timedelta(hours=1)
    microsecond = timedelta(microseconds=1)
    expected = {
        epoch - hour: -1,
        epoch - microsecond: -1,
        epoch: 0,
        epoch + hour - microsecond: 0,
        epoch + hour: 1,
    }
    assert (
        evaluate_expression(
            spark, lambda ts: times.period_number(ts, hour), expected, "timestamp_ntz"
        )
        == expected
    )


def test_csv_fields_respect_quotes(spark):
    expected = {
        "a,,b,": ["a", "", "b", ""],
        '"a,b", c ,""': ["a,b", " c ", ""],
        '"say ""hi"", ok",x': ['say "hi", ok', "x"],
        f'"{"x," * 20_000}"': ["x," * 20_000],
    }
    assert evaluate_expression(spark, text.csv_fields, expected) == expected


def test_referrer_host_drops_scheme_www_and_path(spark):
    expected = {
        " HTTPS://WWW.Shop.Example:8080/a ": "shop.example",
        "shop.example?from=https://other.example": "shop.example",
        "www.www.example#top": "www.example",
        "ftp://files.example": "ftp",
        "https://www./": None,
        None: None,
    }
    assert evaluate_expression(spark, text.referrer_host, expected) == expected
