"""Job filters and thresholds. Values are validated before processing starts."""

import math
import re
from collections.abc import Mapping
from dataclasses import asdict, dataclass, field, fields, replace
from datetime import date
from typing import Any

from tillbook.errors import SettingsError

_DATE_FIELDS = ("date_from", "date_to", "as_of")
_LIST_FIELDS = ("stores", "regions")


@dataclass(frozen=True)
class Settings:
    """Selection filters and thresholds for a job.

    Attributes:
        stores: Store ids to analyse; empty means all.
        regions: Regions to analyse; empty means all. A store must match both filters.
        date_from: First day to analyse; None means no lower bound.
        date_to: Last day to analyse, inclusive; None means no upper bound.
        as_of: The run date. Later dates are treated as invalid future dates.
        price_tolerance: Maximum deviation from the recommended price, as a fraction of that price.
        top_n: Number of articles in each ranking.
        min_units_for_margin_pct: Minimum units sold for an article to be ranked by margin percentage.
    """

    stores: tuple[str, ...] = ()
    regions: tuple[str, ...] = ()
    date_from: date | None = None
    date_to: date | None = None
    as_of: date = field(default_factory=date.today)
    price_tolerance: float = 0.5
    top_n: int = 10
    min_units_for_margin_pct: int = 20

    def __post_init__(self) -> None:
        for name in _LIST_FIELDS:
            object.__setattr__(
                self, name, _parse_string_tuple(name, getattr(self, name))
            )
        for name in _DATE_FIELDS:
            object.__setattr__(self, name, _parse_date(name, getattr(self, name)))
        if self.as_of is None:
            raise SettingsError("as_of must be a date")
        tolerance = self.price_tolerance
        if type(tolerance) not in (int, float) or not 0 < tolerance < math.inf:
            raise SettingsError(
                f"price_tolerance must be a number above 0, got {tolerance!r}"
            )
        _require_int_at_least("top_n", self.top_n, 1)
        _require_int_at_least(
            "min_units_for_margin_pct", self.min_units_for_margin_pct, 0
        )
        if self.date_from and self.date_to and self.date_to < self.date_from:
            raise SettingsError(
                f"The date range ends ({self.date_to}) before it starts ({self.date_from})"
            )

    @classmethod
    def from_mapping(cls, values: Mapping[str, Any]) -> "Settings":
        """Build settings from a mapping, rejecting unknown keys so that typos are not ignored."""
        field_names = [item.name for item in fields(cls)]
        for name in values:
            if name not in field_names:
                raise SettingsError(
                    f"Unknown setting {name!r}. Settings: {', '.join(field_names)}"
                )
        return cls(**values)

    def to_mapping(self) -> dict[str, Any]:
        """Return the settings as a JSON-serialisable dict that `from_mapping` accepts."""
        values = asdict(self)
        values.update({name: list(values[name]) for name in _LIST_FIELDS})
        values.update(
            {name: values[name] and values[name].isoformat() for name in _DATE_FIELDS}
        )
        return values


def _parse_string_tuple(name: str, value: Any) -> tuple[str, ...]:
    if not isinstance(value, (list, tuple)) or not all(
        isinstance(item, str) for item in value
    ):
        raise SettingsError(f"{name} must be a list of text values, got {value!r}")
    return tuple(value)


def _parse_date(name: str, value: Any) -> date | None:
    if value is None or type(value) is date:
        return value
    error = SettingsError(
        f"{name} must be a real date written YYYY-MM-DD, got {value!r}"
    )
    if not isinstance(value, str) or not re.fullmatch(
        r"[0-9]{4}-[0-9]{2}-[0-9]{2}", value
    ):
        raise error
    try:
        return date.fromisoformat(value)
    except ValueError:
        raise error from None


def _require_int_at_least(name: str, value: Any, minimum: int) -> None:
    if type(value) is not int or value < minimum:
        raise SettingsError(
            f"{name} must be a whole number of at least {minimum}, got {value!r}"
        )


# Jobs called without settings use a pinned run date, so their results are reproducible.
DEFAULT_SETTINGS = Settings(as_of=date(2026, 9, 18))

# Settings for the standard regional review, used by default in jobs that report on a selection.
WINTER_REVIEW_SETTINGS = replace(
    DEFAULT_SETTINGS,
    regions=("Amber Coast", "Northmoor"),
    date_from=date(2024, 12, 4),
    date_to=date(2025, 1, 31),
)
