"""Strict parsers for numbers, dates and ids stored as strings. Invalid values become null.

Spark's casts are too lenient (`1.5f`, `NaN`, `2024-3-5`), so each cast is guarded by a regex.
The results are the same with ANSI mode on or off.
"""

from tillbook.functions.text import Sql, literal
from tillbook.schemas import DATE, DECIMAL, INTEGER

INTEGER_PATTERN = r"\s*+[+-]?[0-9]++\s*+"
DECIMAL_PATTERN = r"\s*+[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?\s*+"
ISO_DATE_PATTERN = r"[0-9]{4}-[0-9]{2}-[0-9]{2}"
DAY_FIRST_DATE_PATTERN = r"([0-9]{2})-([0-9]{2})-([0-9]{4})"

# Fast path: nearly all decimals match this pattern, and a match is always finite.
_PLAIN_DECIMAL_PATTERN = r"[0-9]{1,18}+\.[0-9]++"

# Placeholders that tills use for a missing value, in addition to a blank field.
NULL_TOKENS = ("N/A", "NA", "NULL", "NONE")


def matches_pattern(text: Sql, pattern: str) -> Sql:
    """Check whether `text` fully matches a regular expression."""
    anchored = rf"\A{pattern}\z"
    return f"rlike({text}, {literal(anchored)})"


def parse_integer(text: Sql) -> Sql:
    """Parse a 64-bit integer from ASCII digits with an optional sign."""
    return f"IF({matches_pattern(text, INTEGER_PATTERN)}, try_cast({text} AS BIGINT), NULL)"


def parse_decimal(text: Sql) -> Sql:
    """Parse a finite number with an optional decimal point and exponent."""
    value = f"CAST({text} AS DOUBLE)"
    return f"""CASE
        WHEN {matches_pattern(text, _PLAIN_DECIMAL_PATTERN)} THEN {value}
        WHEN {matches_pattern(text, DECIMAL_PATTERN)} THEN IF(abs({value}) < double('inf'), {value}, NULL)
    END"""


def parse_date(text: Sql) -> Sql:
    """A real day of the years 1 to 9999, written YYYY-MM-DD or DD-MM-YYYY."""
    return f"""try_cast(CASE
        WHEN {matches_pattern(text, ISO_DATE_PATTERN)} AND NOT startswith({text}, '0000') THEN {text}
        WHEN {matches_pattern(text, DAY_FIRST_DATE_PATTERN)} AND NOT endswith({text}, '0000')
            THEN concat(substr({text}, 7, 4), substr({text}, 3, 4), substr({text}, 1, 2))
    END AS DATE)"""


def parse_iso_date(text: Sql) -> Sql:
    """Parse a valid date in YYYY-MM-DD format only."""
    return f"IF({matches_pattern(text, ISO_DATE_PATTERN)}, {parse_date(text)}, NULL)"


def parse_as(column_type: str, text: Sql) -> Sql:
    """Parse `text` as the declared column type. Text columns are returned unchanged."""
    parser = {INTEGER: parse_integer, DECIMAL: parse_decimal, DATE: parse_date}.get(
        column_type
    )
    return parser(text) if parser else text


def id_number(identifier: Sql) -> Sql:
    """Extract an id's numeric suffix as an integer; null if it is absent or overflows 64 bits."""
    # A match may start only at the first digit of a run, which keeps the search linear.
    suffix_pattern = literal(r"[0-9](?<![0-9]{2})[0-9]*+\z")
    return f"try_cast(regexp_substr({identifier}, {suffix_pattern}) AS BIGINT)"


def is_missing(text: Sql) -> Sql:
    """Check whether `text` is null, blank or one of `NULL_TOKENS`, ignoring case and padding."""
    padding = r"\p{IsWhite_Space}*+"
    is_blank_or_null_token = matches_pattern(
        text, f"{padding}(?i:{'|'.join(NULL_TOKENS)})?{padding}"
    )
    return f"({text} IS NULL OR {is_blank_or_null_token})"
