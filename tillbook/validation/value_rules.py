"""Generic row-level validation rules that apply to any table."""

from collections.abc import Mapping
from dataclasses import dataclass
from datetime import date

from tillbook.functions.parsing import (
    DAY_FIRST_DATE_PATTERN,
    ISO_DATE_PATTERN,
    NULL_TOKENS,
    matches_pattern,
    is_missing,
    parse_as,
    parse_date,
)
from tillbook.functions.text import Sql, literal, message
from tillbook.schemas import DECIMAL, INTEGER
from tillbook.validation.rule import FIX, FLAG, Rule, RuleOutcome, as_delivered


class CastNumericColumns(Rule):
    """Cast numeric columns from strings to their declared types."""

    name = "types"

    @property
    def columns(self) -> list[str]:
        return self.table.columns_of(INTEGER, DECIMAL)

    @property
    def description(self) -> str:
        return f"Numbers must parse as their column types: {', '.join(self.columns)}."

    def conversions(self) -> Mapping[str, Sql]:
        return {name: parse_as(self.table.types[name], name) for name in self.columns}

    def verdict(self) -> RuleOutcome:
        return RuleOutcome(
            reject=" OR ".join(f"{name} IS NULL" for name in self.columns)
        )

    def reason(self) -> Sql:
        return f"concat_ws('; ', {', '.join(map(self._complaint, self.columns))})"

    @staticmethod
    def _complaint(column: str) -> Sql:
        error_message = message(f"{column}: cannot parse '%s'", as_delivered(column))
        return f"IF({column} IS NULL, {error_message}, NULL)"


@dataclass(frozen=True)
class ParseDate(Rule):
    """Parse a column as dates. Converting from DD-MM-YYYY counts as a fix."""

    column: str

    severity = FIX

    @property
    def name(self) -> str:
        return f"{self.table.export_header(self.column)}_format"

    @property
    def description(self) -> str:
        return f"{self.column} must be a real day written YYYY-MM-DD; DD-MM-YYYY is converted."

    def conversions(self) -> Mapping[str, Sql]:
        return {self.column: parse_date(self.column)}

    def verdict(self) -> RuleOutcome:
        is_day_first = f"substr({as_delivered(self.column)}, 3, 1) = '-'"
        return RuleOutcome(reject=f"{self.column} IS NULL", fix=is_day_first)

    def reason(self) -> Sql:
        raw_column = as_delivered(self.column)
        is_well_formed = f"{matches_pattern(raw_column, ISO_DATE_PATTERN)} OR {matches_pattern(raw_column, DAY_FIRST_DATE_PATTERN)}"
        expected = (
            f"IF({is_well_formed}, 'a real calendar date', 'YYYY-MM-DD or DD-MM-YYYY')"
        )
        return message(f"{self.column} '%s' is not %s", raw_column, expected)


@dataclass(frozen=True)
class NormalizeNulls(Rule):
    """Replace blank strings and null tokens with null."""

    column: str

    severity = FIX

    @property
    def name(self) -> str:
        return f"{self.column}_missing_spellings"

    @property
    def description(self) -> str:
        return (
            f"A {self.column} that is blank or {', '.join(NULL_TOKENS)} becomes null."
        )

    def verdict(self) -> RuleOutcome:
        return RuleOutcome(fix=is_missing(self.column), repairs={self.column: "NULL"})


@dataclass(frozen=True)
class InRange(Rule):
    """Reject numeric values that violate any of the configured bounds."""

    column: str
    above: float | None = None
    at_least: float | None = None
    at_most: float | None = None

    @property
    def name(self) -> str:
        return f"{self.column}_range"

    @property
    def description(self) -> str:
        return f"{self._demand}."

    @property
    def _demand(self) -> str:
        if self.at_least is not None and self.at_most is not None:
            return f"{self.column} must be between {self.at_least} and {self.at_most}"
        bounds = {
            "greater than": self.above,
            "at least": self.at_least,
            "at most": self.at_most,
        }
        constraints = [
            f"{label} {bound}" for label, bound in bounds.items() if bound is not None
        ]
        return f"{self.column} must be {' and '.join(constraints)}"

    def verdict(self) -> RuleOutcome:
        bounds = {"<=": self.above, "<": self.at_least, ">": self.at_most}
        violations = [
            f"{self.column} {operator} {literal(bound)}"
            for operator, bound in bounds.items()
            if bound is not None
        ]
        return RuleOutcome(reject=" OR ".join(violations))

    def reason(self) -> Sql:
        return message(f"{self._demand}, got %s", self.column)


@dataclass(frozen=True)
class AllowedValues(Rule):
    """Require a string column to exactly match one of the allowed values."""

    column: str
    allowed: tuple[str, ...]

    @property
    def name(self) -> str:
        return f"{self.column}_value"

    @property
    def description(self) -> str:
        return f"{self.column} must be one of: {self._choices}."

    @property
    def _choices(self) -> str:
        return ", ".join(sorted(self.allowed))

    def verdict(self) -> RuleOutcome:
        is_allowed = f"{self.column} IN ({', '.join(map(literal, self.allowed))})"
        return RuleOutcome(reject=f"({is_allowed}) IS NOT TRUE")

    def reason(self) -> Sql:
        return message(
            f"{self.column} '%s' is not one of: %s", self.column, literal(self._choices)
        )


@dataclass(frozen=True)
class RejectFutureDate(Rule):
    """Reject a date after the run date."""

    column: str
    as_of: date

    @property
    def name(self) -> str:
        return f"{self.table.export_header(self.column)}_in_future"

    @property
    def description(self) -> str:
        return f"{self.column} should not be after the run date."

    def verdict(self) -> RuleOutcome:
        return RuleOutcome(reject=f"{self.column} > {literal(self.as_of)}")

    def reason(self) -> Sql:
        template = f"{self.column} %s is after the run date {self.as_of}"
        return message(template, f"string({self.column})")


class FlagFutureDate(RejectFutureDate):
    """Flag a date after the run date without rejecting it, for columns that no metric depends on."""

    severity = FLAG

    def verdict(self) -> RuleOutcome:
        return RuleOutcome(flag=super().verdict().reject)
