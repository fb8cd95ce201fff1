"""Tests for the functions that parse dirty text. All malformed numbers and documents are synthetic."""

import csv
import io
import json

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from vitalake.functions import csv_text, json_text, names, numbers, statistics


def apply_to_texts(frame, column_fn, texts) -> dict:
    df = frame([(text,) for text in texts], "text string").repartition(2)
    return dict(df.select("text", column_fn(col("text"))).collect())


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_to_integer_parses_only_plain_integers(frame, configure, ansi):
    configure({"spark.sql.ansi.enabled": ansi})
    expected = {"2003": 2003, " 2003 ": 2003, "+7": 7, "-7": -7, "007": 7}
    expected |= dict.fromkeys(
        [
            None,
            "",
            "2003.0",
            "2003-2005",
            "FY2009",
            "2e3",
            "20 03",
            "99999999999",
            "٢٠٠٣",
        ]
    )
    assert apply_to_texts(frame, numbers.to_integer, expected) == expected


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_to_float_parses_only_finite_decimals_by_default(frame, configure, ansi):
    configure({"spark.sql.ansi.enabled": ansi})
    expected = {
        "1.5": 1.5,
        " -2 ": -2.0,
        ".5": 0.5,
        "5.": 5.0,
        "3.1e+04": 31000.0,
        "1E2": 100.0,
    }
    expected |= dict.fromkeys(
        [
            None,
            "",
            ".",
            "..",
            "NaN",
            "Infinity",
            "1e50",
            "1,204.50",
            "4,1",
            "1f",
            "0x1p3",
            "n/a",
        ]
    )
    assert apply_to_texts(frame, numbers.to_float, expected) == expected
    expected |= {"1e50": float("inf"), "-1e50": float("-inf")}
    assert (
        apply_to_texts(
            frame, lambda text: numbers.to_float(text, finite=False), expected
        )
        == expected
    )


def test_header_cleaning_is_consistent_for_column_names_and_values(frame):
    expected = {
        "GHO (CODE)": "GHO_CODE",
        "Display Value": "Display_Value",
        "a(b": "ab",
        "_x.Y": "_x.Y",
    }
    assert {header: names.clean_name(header) for header in expected} == expected
    assert apply_to_texts(frame, names.clean_header, expected) == expected
    df = frame([], ", ".join(f"{names.quote(header)} int" for header in expected))
    assert names.clean_column_names(df).columns == list(expected.values())


@settings(max_examples=200)
@given(
    st.sets(
        st.sampled_from(["year", "YEAR", "Country"]) | st.text("aA.%` é_41", max_size=4)
    )
)
def test_codes_map_to_unique_reversible_column_names(codes):
    reserved_names = ["country", "year"]
    columns = {code: names.code_to_column_name(code, reserved_names) for code in codes}
    assert len(
        {*reserved_names, *(column.lower() for column in columns.values())}
    ) == len(codes) + len(reserved_names)
    assert all(
        column and names.column_to_code(column) == code
        for code, column in columns.items()
    )


def test_string_array_literal_preserves_special_characters(spark):
    texts = ["it's", "back\\slash", "", "${env:HOME}", "100%_", "line\nbreak"]
    assert spark.range(1).select(names.string_array_literal(texts)).first()[0] == texts


@given(
    st.lists(
        st.lists(st.text('a ,"#\\é', max_size=5), min_size=1, max_size=6),
        min_size=30,
        max_size=60,
    )
)
def test_csv_parsing_round_trips_with_csv_writer(frame, records):
    buffer = io.StringIO()
    csv.writer(buffer).writerows(records)
    expected = dict(zip(buffer.getvalue().splitlines(), records, strict=True))
    assert apply_to_texts(frame, csv_text.cells, expected) == expected


def test_parses_large_quoted_csv_field_without_truncation(frame):
    line = 'a,"' + 'x,""' * 100_000 + '",b'
    assert apply_to_texts(frame, csv_text.cells, [line]) == {
        line: ["a", 'x,"' * 100_000, "b"]
    }


def test_is_json_object_accepts_only_a_single_valid_object(frame):
    expected = dict.fromkeys(["{}", ' {"a": [1, {"b": null}]} '], True)
    expected |= dict.fromkeys(
        [None, "", "[]", "null", '{"a": 1', '{"a": 1} x', "{}, {}", "{}] [", "<html>"],
        False,
    )
    nonstandard_json = [
        """{"a": {'b': 1}}""",
        '{"a": ["raw\ttab"]}',
        '{"a": {"b": NaN}}',
        '{"a": 01}',
        "{}, 0, 0]",
    ]
    expected |= dict.fromkeys(nonstandard_json, False)
    assert apply_to_texts(frame, json_text.is_json_object, expected) == expected


def test_parse_json_map_nulls_only_members_with_mismatched_type(frame):
    text = '{"1": {"n": 5}, "2": "odd", "3": {"n": 6}}'
    members = apply_to_texts(
        frame, lambda column: json_text.parse_json_map(column, "struct<n: int>"), [text]
    )[text]
    assert {key: member and member.n for key, member in members.items()} == {
        "1": 5,
        "2": None,
        "3": 6,
    }


def test_extract_raw_members_preserves_json_values(frame):
    values = [{"x": [1, 2.5, "é\n"], "id": 2**63 - 1}, "plain", 7, [], True]
    documents = {json.dumps({"m": value, "M": 0}): value for value in values}
    raw_members = apply_to_texts(
        frame,
        lambda column: json_text.extract_raw_members(column, ["m"])["m"],
        documents,
    )
    assert {
        document: json.loads(text) for document, text in raw_members.items()
    } == documents


def test_correlation_with_a_constant_is_null(frame):
    df = frame(
        [(0.1, 1.0, -2.0), (0.1, 2.0, -4.0), (0.1, 4.0, -8.0)],
        "flat double, x double, y double",
    )
    constant, x, y = map(col, df.columns)
    correlations_df = df.select(
        statistics.safe_corr(constant, x), statistics.safe_corr(x, y)
    )
    assert correlations_df.first() == (None, pytest.approx(-1))
