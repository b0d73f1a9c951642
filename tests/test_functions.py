"""Tests for the parsing, label and season column expressions."""

import math
import re
from datetime import date
from itertools import product

import pytest
from pyspark.sql.functions import col, struct

from phreatic.functions.calendar import season_flags, split_label
from phreatic.functions.labels import clean_label, sheet_variable
from phreatic.functions.parsing import parse_day, parse_locale_number, parse_number
from phreatic.settings import PreparationSettings, UtmZone
from tests.support import make_df

CELL_SCHEMA = "struct<text: string, number: double>"


def evaluate_column_function(spark, column_fn, values, data_type="string") -> list:
    df = make_df(spark, f"value {data_type}", [(value,) for value in values])
    return [row[0] for row in df.select(column_fn(col("value"))).collect()]


def assert_maps(spark, column_fn, expected: dict, data_type="string") -> None:
    assert (
        dict(
            zip(
                expected,
                evaluate_column_function(spark, column_fn, expected, data_type),
            )
        )
        == expected
    )


def test_parse_number_matches_decimal_grammar(spark):
    decimal_pattern = re.compile(r" *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *", re.ASCII)
    short_texts = [
        "".join(chars)
        for length in range(5)
        for chars in product("1.+-e d,\t\n", repeat=length)
    ]
    texts = [
        *short_texts,
        "0x1p3",
        "0X1P3",
        "1f",
        "NaN",
        "-inf",
        "+Infinity",
        "1e999",
        "1e-999",
        "٣",
        "1٣1",
        "1_0",
        "1.7e308",
    ]
    expected = [
        (
            float(text)
            if decimal_pattern.fullmatch(text) and math.isfinite(float(text))
            else None
        )
        for text in texts
    ]
    assert evaluate_column_function(spark, parse_number, texts) == expected


def test_parse_locale_number_handles_thousands_dot_and_decimal_comma(spark):
    cases = {
        "2.300,45": 2300.45,
        " -7,5 ": -7.5,
        "2300.45": 230045.0,
        "1,2,3": None,
        "3 m": None,
        ".": None,
        None: None,
    }
    assert_maps(spark, parse_locale_number, cases)


def test_parse_day_accepts_only_valid_iso_dates_and_timestamps(spark):
    valid = ["2024-02-29", " 2024-02-29 23:59 ", "2024-02-29T00:00:59"]
    invalid = [
        "2023-02-29",
        "2024-2-29",
        "29/02/2024",
        "2024",
        "2024-02-29 24:00",
        "2024-02-29 10",
        "2024-02-29\n",
        "0000-01-01",
    ]
    assert_maps(
        spark,
        parse_day,
        dict.fromkeys(valid, date(2024, 2, 29)) | dict.fromkeys(invalid),
    )


def test_labels_are_cleaned_but_not_trimmed(spark):
    cases = {
        "Meteorología - T Prom": "meteorologia_t_prom",
        "AÑO   Ü": "ano__u",
        "Valór ": "valor_",
    }
    assert_maps(spark, clean_label, cases)
    assert_maps(
        spark,
        sheet_variable,
        {
            "Meteorología - T Prom": "t_prom",
            "Meteorología-VelVto": "meteorologiavelvto",
        },
    )


def test_season_flags_mark_march_as_fall_and_high_plateau(spark):
    [flags] = evaluate_column_function(
        spark,
        lambda ds: struct(*[v.alias(k) for k, v in season_flags(ds).items()]),
        [date(2024, 3, 9)],
        "date",
    )
    assert flags.asDict() == {
        "summer": 0,
        "fall": 1,
        "winter": 0,
        "spring": 0,
        "high_plateau": 1,
    }


def test_split_label_date_bounds_are_inclusive(spark):
    cases = {
        date(2022, 12, 31): None,
        date(2023, 1, 1): "train",
        date(2024, 12, 31): "train",
        date(2025, 1, 1): "test",
        date(2025, 3, 2): "test",
        date(2025, 3, 3): None,
    }
    assert_maps(
        spark,
        lambda ds: split_label(ds, PreparationSettings(date(2024, 12, 31))),
        cases,
        "date",
    )


def test_settings_reject_invalid_values():
    assert UtmZone.parse("33N") == UtmZone(33, south=False)
    for build_invalid in (
        lambda: UtmZone.parse("19"),
        lambda: UtmZone(61),
        lambda: PreparationSettings(date.today(), horizon=-1),
    ):
        with pytest.raises(ValueError):
            build_invalid()
