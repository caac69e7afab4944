import re
import unicodedata
from datetime import date
from decimal import ROUND_HALF_UP, Decimal

import pytest
from hypothesis import given
from hypothesis import settings as hypothesis_settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from firmlake.functions.aggregates import any_match, count_non_null
from firmlake.functions.conversions import (
    compact_date,
    decimal_comma,
    exact_amount,
    intended_amount,
    lenient_int,
    utc_day,
)
from firmlake.functions.identifiers import (
    has_valid_check_digits,
    registration_key,
    repair_key,
)
from firmlake.functions.text import fold_name, squeeze_spaces
from tests.support import at, row_multiset, settings

CASES = {
    lenient_int: {
        **{
            "2062": 2062,
            "05": 5,
            " 49 ": 49,
            "\t3\r\n": 3,
            "+3": 3,
            "-1": -1,
            "3.7": 3,
            "3.": 3,
            "-3.9": -3,
            ".5": 0,
        },
        **{
            "2147483647": 2147483647,
            "-2147483648": -2147483648,
            "0" * 40 + "7": 7,
            "2." + "9" * 30: 2,
        },
        **dict.fromkeys(
            [
                "3,0",
                "1e2",
                "N/D",
                "",
                " ",
                ".",
                "+",
                "2147483648",
                "٣",
                "3 ",
                "1 2",
                None,
            ]
        ),
    },
    decimal_comma: {
        **{
            "000000001000,50": 1000.5,
            " 7,25 ": 7.25,
            "-3,5": -3.5,
            "12.5": 12.5,
            "1,000": 1.0,
        },
        **{
            "123456789,12": 123456792.0,
            "1e2": 100.0,
            "2,5E-1": 0.25,
            "-Infinity": float("-inf"),
        },
        **dict.fromkeys(
            ["1.000,50", "1,2,3", "abc", "12f", "5D", "0x1p3", "1e", "1_0", "", None]
        ),
    },
    intended_amount: {
        **{
            "R$ 1.000,50": Decimal("1000.50"),
            "-300,00": Decimal(300),
            "12.5": Decimal("12.5"),
        },
        **dict.fromkeys(["1,2,3", "N/D", "", None]),
    },
    exact_amount: {
        **{
            "123456789,12": Decimal("123456789.12"),
            "0,005": Decimal("0.01"),
            "-0,005": Decimal("-0.01"),
        },
        **{
            "9999999999999999,994": Decimal("9999999999999999.99"),
            ",5": Decimal("0.5"),
            "+5.": Decimal(5),
        },
        **dict.fromkeys(
            ["9999999999999999,995", "1.000,50", "1e2", "NaN", ",", "", None]
        ),
    },
    compact_date: {
        **{
            "20200229": date(2020, 2, 29),
            "19000101": date(1900, 1, 1),
            "99991231": date(9999, 12, 31),
        },
        **dict.fromkeys(
            [
                "20230231",
                "18991231",
                "00000000",
                "31/01/2020",
                " 20200229",
                "20200229\n",
                "",
                None,
            ]
        ),
    },
    repair_key: {
        **{"1": "00000001", " 12345678 ": "12345678"},
        **dict.fromkeys(["", "123456789", "1\n", "\t1", "A", None]),
    },
    registration_key: {
        "12345678000195": "12345678",
        **dict.fromkeys(["1234567800019", "12345678000195 ", None]),
    },
    has_valid_check_digits: {
        **dict.fromkeys(["12345678000195", "00000000000000"], True),
        **dict.fromkeys(["12345678000185", "12345678000194"], False),
    },
    squeeze_spaces: {"  a   b ": "a b", "a  b": "a  b", "  ": None, None: None},
}


def evaluate(spark, function, texts):
    df = spark.createDataFrame([(text,) for text in texts], "text string")
    return dict(df.select("text", function(F.col("text"))).collect())


def reference_normalize_name(name):
    chars = (
        char
        for char in unicodedata.normalize("NFD", name)
        if unicodedata.category(char)[0] != "M"
    )
    return re.sub("[^A-Z0-9]+", " ", "".join(chars).upper()).strip()


@pytest.mark.parametrize("ansi", ["true", "false"])
@pytest.mark.parametrize("function", CASES, ids=lambda function: function.__name__)
def test_known_values(spark, function, ansi):
    with settings(spark, {"spark.sql.ansi.enabled": ansi}):
        assert evaluate(spark, function, CASES[function]) == CASES[function]


@hypothesis_settings(max_examples=8, deadline=None, database=None)
@given(st.lists(st.text("0123456789+-., \te", max_size=12), min_size=100, max_size=200))
def test_numeric_parsing_matches_python_decimal(spark, texts):
    def parse_decimal(text):
        return (
            Decimal(text)
            if re.fullmatch(r"\s*[+-]?(\d+\.?\d*|\.\d+)\s*", text)
            else None
        )

    for text, actual in evaluate(spark, lenient_int, texts).items():
        value = parse_decimal(text)
        assert actual == (
            int(value) if value is not None and -(2**31) <= int(value) < 2**31 else None
        )
    for text, actual in evaluate(spark, exact_amount, texts).items():
        value = parse_decimal(text.replace(",", "."))
        assert actual == (
            None if value is None else value.quantize(Decimal("0.01"), ROUND_HALF_UP)
        )


def test_name_normalization_matches_unicode_reference(spark):
    # Limit the input to Unicode 3.2 characters, which both Python and the JVM support.
    category = unicodedata.ucd_3_2_0.category
    chars = [
        char
        for char in map(chr, range(0x10000))
        if category(char) not in ("Cn", "Cs", "Co")
    ]
    names = [f"a{char}b" for char in chars]
    assert evaluate(spark, fold_name, names) == {
        name: reference_normalize_name(name) for name in names
    }


def test_timestamps_truncate_to_utc_dates(spark):
    timestamps_df = spark.createDataFrame(
        [(at(-0.001),), (at(0),), (at(1439.999),)], "instant timestamp"
    )
    assert row_multiset(timestamps_df.select(utc_day(F.col("instant")))) == {
        (date(2025, 9, 14),): 1,
        (date(2025, 9, 15),): 2,
    }


def test_aggregates_are_never_null(spark):
    df = spark.createDataFrame(
        [("a", None), ("b", 3), ("b", 3), (None, 2)], "key string, value int"
    )
    summary_df = df.groupBy("key").agg(
        count_non_null("value"), any_match(F.col("value") == 3)
    )
    assert set(row_multiset(summary_df)) == {
        ("a", 0, False),
        ("b", 2, True),
        (None, 1, False),
    }
