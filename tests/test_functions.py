from datetime import date, datetime, timedelta, timezone
from decimal import Decimal

import pytest
from pyspark.sql.functions import lit

from tests.builders import collect_by_key, frame
from tillwatch.functions import times
from tillwatch.functions.json_text import (
    mask_json_values,
    is_json_object,
    json_type,
    parse_object_members,
    parse_json_object,
)
from tillwatch.functions.measures import percent, safe_divide
from tillwatch.schemas import DOUBLE, STRING, struct_of


def evaluate_expression(spark, expression, inputs, data_type="string") -> dict:
    df = frame(spark, [(value,) for value in inputs], f"x {data_type}")
    return collect_by_key(df.withColumn("y", expression), "x", "y")


def test_is_json_object_accepts_only_a_single_valid_object(spark):
    # The malformed JSON is synthetic test data.
    expected = {
        "{}": True,
        ' {"a": [1, {"b": null}]} ': True,
        '{"a": 1} and more': False,
        '{"_id":"7"},null] junk': False,
        '{"_id":"7"},{"_end":"0"}] junk': False,
        '{"_end": 1}': True,
        '{"a": 1}{"a": 2}': False,
        '{"a": 1},{"a": 2}': False,
        "{'a': 1}": False,
        '{"a": NaN}': False,
        '{"a": "cut': False,
        '[{"a": 1}]': False,
        "null": False,
        "42": False,
        "": False,
        None: False,
    }
    assert evaluate_expression(spark, is_json_object("x"), expected) == expected


def test_type_mismatch_in_one_field_preserves_other_fields(spark):
    expected = {
        '{"n": "12,50", "s": "kept"}': (None, "kept"),
        '{"s": 7, "n": 2}': (2.0, "7"),
        '{"N": 1}': (None, None),
    }
    assert (
        evaluate_expression(
            spark, parse_json_object("x", struct_of(n=DOUBLE, s=STRING)), expected
        )
        == expected
    )


def test_number_parsed_as_string_preserves_digits(spark):
    numbers = ("12345678901234567890.10", "1.50", "-0", "1E+999")
    expected = {f'{{"n": 1.50, "s" : {number}}}': (1.5, number) for number in numbers}
    expected |= {'{"s": 01}': None, '{"s": "\\"s\\": 1.50 "}': (None, '"s": 1.50 ')}
    assert (
        evaluate_expression(
            spark, parse_json_object("x", struct_of(n=DOUBLE, s=STRING)), expected
        )
        == expected
    )


def test_json_types(spark):
    type_names = {
        '"1"': "string",
        "-1.5": "number",
        "false": "boolean",
        "{}": "object",
        "[]": "array",
    }
    type_names |= {
        "1e999": "number",
        '"true"': "string",
        '""': "string",
        '{"k": 1, "k": 2}': "object",
    }
    expected = {
        f'{{"a": {text}}}': type_name
        for text, type_name in (type_names | {"null": "null"}).items()
    }
    assert (
        evaluate_expression(spark, json_type(parse_object_members("x")["a"]), expected)
        == expected
    )


def test_masking_preserves_keys_types_and_syntax_errors(spark):
    # The malformed JSON is synthetic test data.
    expected = {
        '{"a1": "x\\":1", "b\\"": [-12.5, true, {"c": 7}]}': '{"a1": "0", "b\\"": [-0, true, {"c": 0}]}',
        '{"a": 5, "b": 1e3, "c": 5}': '{"a": 0, "b": 1e3, "c": 5}',
        '{"a": 007}': '{"a": 007}',
        '{"a": "bad \\q escape", "b": 5}': '{"a": "bad \\q escape", "b": 5}',
        '{"a": "x", "b": "cut 5,': '{"a": "0", "b": "cut 5,',
        '{"a": "' + "long\\n" * 50_000 + '"}': '{"a": "0"}',
    }
    assert evaluate_expression(spark, mask_json_values("x"), expected) == expected


def test_iso_timestamps_are_parsed_as_utc(spark):
    expected = {
        "2024-03-10T02:30:00": datetime(2024, 3, 10, 2, 30),
        "2024-03-10T02:30:00.000250Z": datetime(2024, 3, 10, 2, 30, 0, 250),
        "2024-01-01T01:00:00+03:00": datetime(2023, 12, 31, 22),
        "20240101T0100-0530": datetime(2024, 1, 1, 6, 30),
        "2024-02-30T00:00:00": None,
        "2024": None,
        "yesterday": None,
        None: None,
    }
    assert evaluate_expression(spark, times.parse_iso_time("x"), expected) == expected


def test_buckets_ignore_daylight_saving_and_round_down_before_1970(spark):
    expected = {
        datetime(2024, 3, 10, 2, 59, 59, 999_999): datetime(2024, 3, 10, 2),
        datetime(1969, 12, 31, 23, 30): datetime(1969, 12, 31, 23),
    }
    assert (
        evaluate_expression(
            spark, times.bucket_start("x", times.HOUR), expected, "timestamp_ntz"
        )
        == expected
    )


def test_formatted_timestamps_always_have_six_fractional_digits(spark):
    expected = {
        datetime(2024, 3, 10, 2): "2024-03-10 02:00:00.000000",
        datetime(2024, 3, 10, 2, 0, 0, 50): "2024-03-10 02:00:00.000050",
    }
    assert (
        evaluate_expression(
            spark, times.format_timestamp_micros("x"), expected, "timestamp_ntz"
        )
        == expected
    )


def test_weeks_start_on_monday(spark):
    expected = {date(2024, 1, 7): date(2024, 1, 1), date(2024, 1, 8): date(2024, 1, 8)}
    assert (
        evaluate_expression(spark, times.period_start("x", "week"), expected, "date")
        == expected
    )
    with pytest.raises(ValueError, match="unknown grain"):
        times.period_start("x", "fortnight")


def test_timezone_aware_datetime_is_converted_to_utc():
    local_time = datetime(2024, 1, 1, 3, tzinfo=timezone(timedelta(hours=3)))
    assert times.as_utc(local_time) == datetime(2024, 1, 1)


def test_percentages_round_half_up_and_ratios_handle_division_by_zero(spark):
    assert evaluate_expression(spark, percent(lit(1), "x"), [800, 3, 0], "long") == {
        800: Decimal("0.13"),
        3: Decimal("33.33"),
        0: Decimal("0"),
    }
    assert evaluate_expression(spark, safe_divide(lit(1), "x"), [4, 0], "long") == {
        4: 0.25,
        0: None,
    }
