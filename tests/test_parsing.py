"""Tests for the string parsers against Python references. The malformed values are synthetic."""

import math
import re
from datetime import date

import pyarrow as pa
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st

from tests.awkward_chain import BAD_DATES, BAD_DECIMALS, BAD_INTEGERS
from tillbook.functions import parsing
from tillbook.functions.text import literal

ASCII_WHITESPACE = " \t\n\r\f\v"

hypothesis_settings = settings(
    max_examples=10, deadline=None, derandomize=True, database=None
)
number_like_strings = st.lists(
    st.text("0123456789+-.eE \t_fd\x1f", max_size=6), min_size=60
)
date_like_strings = st.lists(
    st.from_regex(
        r"[0-9]{4}-[01][0-9]-[0-3][0-9]|[0-3][0-9]-[01][0-9]-[0-9]{4}", fullmatch=True
    ),
    min_size=30,
)


def evaluate_sql_expr(spark, build_expr, texts):
    df = spark.createDataFrame(pa.table({"text": pa.array(texts, pa.string())}))
    return df.selectExpr(build_expr("text")).toArrow()[0].to_pylist()


def reference_parse_number(number_type, allowed_chars, text):
    stripped = (text or "").strip(ASCII_WHITESPACE)
    try:
        value = number_type(stripped) if set(stripped) <= set(allowed_chars) else None
    except ValueError:
        return None
    in_range = value is not None and (
        math.isfinite(value) if number_type is float else -(2**63) <= value < 2**63
    )
    return value if in_range else None


def reference_parse_date(text):
    parts = (text or "").split("-")
    widths = [len(part) if part.isascii() and part.isdigit() else 0 for part in parts]
    if widths not in ([4, 2, 2], [2, 2, 4]):
        return None
    try:
        return date(*map(int, parts if widths[0] == 4 else reversed(parts)))
    except ValueError:
        return None


@hypothesis_settings
@given(number_like_strings)
@example(
    [
        *BAD_INTEGERS,
        str(2**63 - 1),
        str(2**63),
        str(-(2**63)),
        "0" * 40 + "7",
        "\v+5\f\r\n",
    ]
)
def test_parse_integer_matches_reference(spark, texts):
    expected = [reference_parse_number(int, "0123456789+-", text) for text in texts]
    assert evaluate_sql_expr(spark, parsing.parse_integer, texts) == expected


@hypothesis_settings
@given(number_like_strings)
@example(
    [
        *BAD_DECIMALS,
        ".5",
        "5.",
        "-.5e-3",
        "1e308",
        "1e-400",
        "9" * 400 + ".0",
        "\v1.5\f\r\n",
    ]
)
def test_parse_decimal_matches_reference(spark, texts):
    expected = [
        reference_parse_number(float, "0123456789+-.eE", text) for text in texts
    ]
    assert evaluate_sql_expr(spark, parsing.parse_decimal, texts) == expected


@hypothesis_settings
@given(date_like_strings)
@example(
    [*BAD_DATES, "0001-01-01", "31-12-9999", "1582-10-10", "29-02-1900", "2024-02-29\n"]
)
def test_parse_date_matches_reference(spark, texts):
    assert evaluate_sql_expr(spark, parsing.parse_date, texts) == [
        reference_parse_date(text) for text in texts
    ]


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_parsers_do_not_depend_on_ansi_mode(spark, ansi):
    session = spark.newSession()
    session.conf.set("spark.sql.ansi.enabled", ansi)
    assert not any(evaluate_sql_expr(session, parsing.parse_integer, BAD_INTEGERS))
    assert not any(evaluate_sql_expr(session, parsing.parse_decimal, BAD_DECIMALS))
    assert not any(evaluate_sql_expr(session, parsing.parse_date, BAD_DATES))


def test_id_number_extracts_trailing_digits(spark):
    ids = [
        "TX-0042",
        "7",
        "A1B2",
        "TX-5\n",
        "TX-",
        "",
        None,
        f"X{2**63 - 1}",
        f"X{2**63}",
    ]
    expected = [42, 7, 2, None, None, None, None, 2**63 - 1, None]
    assert evaluate_sql_expr(spark, parsing.id_number, ids) == expected


def test_is_missing_ignores_case_and_unicode_whitespace(spark):
    missing_values = [
        None,
        "",
        "N/A",
        "n/a",
        "NULL",
        "NA",
        "\tnOnE ",
        "\N{NO-BREAK SPACE}",
        "\N{EM SPACE}na",
    ]
    present_values = ["C1", "-", "guest", "N / A", "NANA", "\N{ZERO WIDTH SPACE}"]
    assert all(evaluate_sql_expr(spark, parsing.is_missing, missing_values))
    assert not any(evaluate_sql_expr(spark, parsing.is_missing, present_values))


@pytest.mark.parametrize(
    "value", ["it's", "back\\slash\\", "${env:HOME} 100%", re.escape("a.b"), 1e-7, 3]
)
def test_literals_round_trip_through_sql(spark, value):
    assert spark.range(1).selectExpr(literal(value)).first()[0] == value
