"""Tests for parsing numbers, dates and column headers from strings."""

import re
from datetime import date
from itertools import product

import pytest

from bolsamart.functions import parsing
from bolsamart.operators.conform import conform_to_schema


def read(spark, parser, texts):
    df = spark.createDataFrame([(text,) for text in texts], "text string")
    return dict(df.select("text", parser("text")).collect())


CASES = {
    parsing.percent_fraction: {
        "1.234,56%": pytest.approx(12.3456),
        " 12,50% ": 0.125,
        "+7,5": 0.075,
        "-300%": -3,
        **dict.fromkeys(
            [None, "", "-", "n/d", "−1%", "1e3", "1,", ",5", "1,2,3", "5%\n", "٣"]
        ),
    },
    parsing.locale_number: {
        "-1.234,56": -1234.56,
        "725.922.000": 725_922_000,
        **dict.fromkeys([None, "", "-", "5%", "NaN", "Infinity", "1 000", "1d"]),
    },
    parsing.whole_number: {
        **{
            "200.0": 200,
            "2.5": 2,
            "3.5": 4,
            "-2.5": -2,
            "+007": 7,
            "2.500000000000000000001": 3,
        },
        **{"2147483647.4": 2**31 - 1, "-2147483648.5": -(2**31)},
        **dict.fromkeys(
            ["2147483647.5", "9" * 50, "cem", "1e2", " 5", "5.", ".5", "1,5"]
        ),
    },
    parsing.iso_date: {
        "2024-02-29": date(2024, 2, 29),
        **dict.fromkeys(
            ["2025-02-29", "2024-1-5", "2024-01-05 ", "2024-01-05T00", "0000-01-01"]
        ),
    },
    parsing.header_name: {
        "P/L": "p_l",
        "Liq. Corr.": "liq_corr",
        "Dív.Brut/ Patrim.": "dívbrut__patrim",
        "COTAÇÃO": "cotação",
    },
}


@pytest.mark.parametrize("reader", CASES, ids=lambda reader: reader.__name__)
def test_parsers_return_expected_values(spark, reader):
    assert read(spark, reader, CASES[reader]) == CASES[reader]


def test_numeric_parsers_match_reference_on_all_short_strings(spark):
    def parse_number(cleaned):
        is_number = re.fullmatch(r"[+-]?[0-9]+(,[0-9]+)?", cleaned)
        return float(cleaned.replace(",", ".")) if is_number else None

    def parse_percent(text):
        percent = parse_number(text.replace(".", "").replace("%", "").strip(" "))
        return percent and percent / 100

    texts = [
        "".join(chars)
        for length in range(6)
        for chars in product("7-,.% ", repeat=length)
    ]
    assert read(spark, parsing.percent_fraction, texts) == {
        text: parse_percent(text) for text in texts
    }
    expected_numbers = {text: parse_number(text.replace(".", "")) for text in texts}
    assert read(spark, parsing.locale_number, texts) == expected_numbers


def test_conform_casts_by_name_and_rounds_half_to_even(spark):
    df = spark.createDataFrame([(2.5, "12", 0), (3.5, "7", 0)], ["size", "id", "other"])
    conformed_df = conform_to_schema(df, "id bigint, size int")
    assert conformed_df.dtypes == [("id", "bigint"), ("size", "int")]
    assert conformed_df.collect() == [(12, 2), (7, 4)]
    with pytest.raises(ValueError, match="absent"):
        conform_to_schema(df, "absent int")
