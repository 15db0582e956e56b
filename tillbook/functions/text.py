"""Render identifiers, literals and messages as Spark SQL strings."""

from datetime import date

# A Spark SQL expression.
Sql = str


def quoted(name: str) -> Sql:
    """Quote a column name so that it can safely contain dots, spaces or backticks."""
    return "`" + name.replace("`", "``") + "`"


def literal(value: str | int | float | date) -> Sql:
    """Render a Python value as a SQL literal."""
    if isinstance(value, date):
        return f"DATE '{value.isoformat()}'"
    if isinstance(value, str):
        return (
            "'"
            + value.replace("\\", "\\\\").replace("'", "\\'").replace("{", "\\{")
            + "'"
        )
    return f"{value!r}D" if isinstance(value, float) else str(value)


def message(template: str, *values: Sql) -> Sql:
    """Build an expression that formats a printf-style `template` with row values."""
    return f"format_string({', '.join([literal(template), *values])})"
