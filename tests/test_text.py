"""Test list serialization and list and date parsing. Malformed inputs are synthetic."""

from datetime import date

import pytest
from pyspark.sql.functions import array, col, concat, lit

from stockcurves.functions.calendar import parse_day
from stockcurves.functions.lists import (
    brace_text,
    bracket_text,
    decode_list,
    decode_minutes,
    to_int_minutes,
)
from tests.fleets import UNPARSEABLE_DATES, UNPARSEABLE_LISTS


def evaluate(spark, expression, values, data_type="string"):
    df = spark.createDataFrame([(value,) for value in values], f"value {data_type}")
    return [row[0] for row in df.select(expression).collect()]


def test_decodes_bracket_and_brace_formats(spark):
    expected = {
        "[0, 615, 10079]": [0, 615, 10079],
        "{0.0,615.0}": [0, 615],
        " \t[ -1.5e-20 ,\n2E+3 ]\r\n": [-1.5e-20, 2000],
        "[None,\vNULL,\fnull, NaN]": [None] * 4,
        "[]": [],
        "{ }": [],
    }
    assert evaluate(spark, decode_list("value"), expected) == list(expected.values())


def test_unparseable_lists_decode_to_null(spark):
    assert set(evaluate(spark, decode_list("value"), UNPARSEABLE_LISTS)) == {None}


@pytest.mark.parametrize("as_text", [bracket_text, brace_text])
def test_list_serialization_round_trips(spark, as_text):
    lists = [
        None,
        [],
        [None],
        [0.1 + 0.2, 5e-324, -1.7e308],
        [n / 7 for n in range(10080)],
    ]
    assert (
        evaluate(spark, decode_list(as_text(col("value"))), lists, "array<double>")
        == lists
    )


def test_serializes_to_bracket_and_brace_formats(spark):
    serialized = array(bracket_text(col("value")), brace_text(col("value")))
    assert evaluate(spark, serialized, [[0, None, 9]], "array<int>") == [
        ["[0, None, 9]", "{0,NULL,9}"]
    ]


def test_fractional_and_overflowing_minutes_become_null(spark):
    minutes = evaluate(
        spark, to_int_minutes("value"), [[615.0, 615.5, 1e99]], "array<double>"
    )
    assert minutes == [[615, None, None]]


def test_decoding_matches_with_and_without_normalization(spark):
    texts = [
        "{0,615,10079}",
        "[0, 615.0, 615.5]",
        "[1, 2147483648, 3]",
        f"[1, {'9' * 30}]",
    ]
    texts += [
        "[-0, -0.0, -7]",
        "[1e999, 4.9E-324]",
        "[0, None]",
        "{}",
        "[ ]",
        *UNPARSEABLE_LISTS,
    ]
    padded = concat(lit(" "), "value")
    for direct_expr, normalized_expr in [
        (decode_list("value"), decode_list(padded)),
        (decode_minutes("value"), to_int_minutes(decode_list(padded))),
    ]:
        assert repr(evaluate(spark, direct_expr, texts)) == repr(
            evaluate(spark, normalized_expr, texts)
        )
    minutes = evaluate(spark, decode_minutes("value"), texts[:3])
    assert minutes == [[0, 615, 10079], [0, 615, None], [1, None, 3]]


def test_parse_day_accepts_only_valid_dates_in_exact_format(spark):
    invalid_dates = [*UNPARSEABLE_DATES, "29.02.2025", "01.01.0000", "١٠.03.2025"]
    parsed_dates = evaluate(
        spark, parse_day("value"), ["29.02.2024", "07.04.2025", *invalid_dates]
    )
    assert parsed_dates == [date(2024, 2, 29), date(2025, 4, 7)] + [None] * len(
        invalid_dates
    )
