import pytest
from pyspark.sql import functions as F

from marketlake.errors import InvalidInput
from marketlake.functions import intervals, numbers, strict_json, symbols, times
from tests.support import INF, NAN, assert_rows_equal, at, table


def assert_expression_results(spark, data_type: str, expression, cases: dict) -> None:
    input_df = table(spark, f"x {data_type}", [(value,) for value in cases])
    assert_rows_equal(input_df.select("x", expression), cases.items())


def test_parse_decimal_accepts_only_plain_decimal_numbers(spark):
    invalid = [
        "",
        " 1",
        "1 ",
        "1\n",
        "NaN",
        "Infinity",
        "1d",
        "0x1p3",
        "1e",
        ".",
        "١",
        None,
    ]
    valid = {"1": 1.0, "+.5": 0.5, "7.": 7.0, "-1.2e+3": -1200.0}
    assert_expression_results(
        spark,
        "string",
        numbers.parse_decimal(F.col("x")),
        valid | dict.fromkeys(invalid),
    )


def test_parse_feed_number_accepts_nan_but_not_quoted_values(spark):
    cases = {
        "NaN": NAN,
        "-Infinity": -INF,
        " 1e3 ": 1000.0,
        '"3"': None,
        "null": None,
        "": None,
    }
    assert_expression_results(
        spark, "string", numbers.parse_feed_number(F.col("x")), cases
    )


def test_parse_datetime_accepts_only_valid_timestamps_in_expected_format(spark):
    valid = ["2021-01-31", "2024-02-29 23:59:59", "2024-03-10 02:30:00.25"]
    invalid = [
        "2023-02-29",
        "2021-01-31T01:00:00",
        "2021-1-31",
        "2021-01-31 24:00:00",
        "2021",
    ]
    invalid += ["2021-01-31 01:00", "2021-01-31\n", "0000-01-01", "", None]
    cases = {text: at(text) for text in valid} | dict.fromkeys(invalid)
    assert_expression_results(spark, "string", times.parse_datetime(F.col("x")), cases)


def test_from_epoch_rounds_to_nearest_microsecond(spark):
    cases = {
        1728531600.29: at("2024-10-10 03:40:00.290000"),
        0.9999996: at("1970-01-01 00:00:01"),
        -1.5: at("1969-12-31 23:59:58.5"),
    }
    assert_expression_results(spark, "double", times.from_epoch(F.col("x")), cases)


def test_bucket_start_ignores_dst_transition_in_session_timezone(spark):
    expected_starts = {
        "1": "2024-03-10 02:59",
        "45": "2024-03-10 02:15",
        "2H": "2024-03-10 02:00",
        "3H": "2024-03-10 00:00",
        "1D": "2024-03-10",
        "1W": "2024-03-04",
        "1M": "2024-03-01",
    }
    rows = [(code, at("2024-03-10 02:59:59.999999")) for code in expected_starts]
    buckets_df = table(spark, "code string, time timestamp_ntz", rows).select(
        "code", intervals.bucket_start("time", F.col("code"))
    )
    assert_rows_equal(
        buckets_df, [(code, at(start)) for code, start in expected_starts.items()]
    )


@pytest.mark.parametrize("codes", ["1m", ["1D", "7"], []])
def test_unknown_intervals_are_rejected(codes):
    with pytest.raises(InvalidInput):
        intervals.validate_intervals(codes)


def test_file_prefix_is_sanitized_and_truncated(spark):
    cases = {"EX:Ab1!": "ex-ab1-", "é😀/..": "-----", "X" * 70: "x" * 64}
    assert_expression_results(spark, "string", symbols.file_prefix("x"), cases)


def test_parse_strict_requires_exactly_one_json_value(spark):
    # The malformed documents are synthetic.
    malformed = [
        '{"a":1} x',
        '{"a":1}{}',
        '{"a":1}]',
        '{"a":1}}',
        '{"a":1},"b":2',
        '{"a":1',
    ]
    malformed += ["{'a':1}", '{"a":NaN}', '{"a":1,"b":"\t"}', "[]", "null", "", None]
    cases = {' {"a":1} ': 1, '{"b":[1,{"a":2}]}': 1} | dict.fromkeys(malformed, 0)
    assert_expression_results(
        spark,
        "string",
        F.size(strict_json.parse_strict(F.col("x"), "struct<a: variant>")),
        cases,
    )
