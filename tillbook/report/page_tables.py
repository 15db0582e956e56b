"""Render the report page's KPI tables with Spark, as static HTML that needs no JavaScript.

The page script renders filtered tables from the same `SECTIONS` definitions.
"""

from html import escape
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.functions.calendar import week_end
from tillbook.functions.text import Sql, literal
from tillbook.kpis.rankings import RANKING_SORT_KEYS
from tillbook.operators.ordering import sort_rows, with_global_row_numbers
from tillbook.operators.stacking import create_local_table, union_by_name
from tillbook.report.contents import Kpis
from tillbook.storage.workspace import materialize

TEXT = "text"
COUNT = "count"
MONEY = "money"
SHARE = "share"
TIMES = "times"

NO_SALES_MESSAGE = "There are no sales in this selection."
NO_WEEKS_MESSAGE = "No counted week lies wholly inside this selection."
NO_ARTICLES_MESSAGE = "No article qualifies for this list."

# The heading and display format of each column on the page.
FIELDS = {
    "store_id": ("Store", TEXT),
    "store_name": ("Name", TEXT),
    "region": ("Region", TEXT),
    "category": ("Category", TEXT),
    "article_id": ("Article", TEXT),
    "article_name": ("Name", TEXT),
    "month": ("Month", TEXT),
    "week": ("Week", TEXT),
    "day": ("Day", TEXT),
    "period": ("Period", TEXT),
    "rank": ("Rank", COUNT),
    "units": ("Units", COUNT),
    "revenue": ("Revenue, TRY", MONEY),
    "gross_margin": ("Gross margin, TRY", MONEY),
    "gross_margin_pct": ("Margin share", SHARE),
    "weeks": ("Weeks", COUNT),
    "cogs": ("Cost of goods sold, TRY", MONEY),
    "avg_inventory_value": ("Mean stock, TRY", MONEY),
    "turnover": ("Turnover", TIMES),
    "articles": ("Articles", COUNT),
    "inventory_sold_qty": ("Units by stock count", COUNT),
    "transaction_units": ("Units by tills", COUNT),
    "difference": ("Difference", COUNT),
}


class Section(NamedTuple):
    """A table on the page. `member` is its dimension column and `value` is its primary measure.

    Rows are sorted by `order`, nulls last, and then by their text columns.
    """

    name: str
    title: str
    source: str
    columns: tuple[str, ...]
    member: str
    value: str
    order: Sql = "0"
    if_empty: str = NO_SALES_MESSAGE


_STORE_COLUMNS = ("store_id", "store_name", "region")
_SALES_COLUMNS = ("units", "revenue", "gross_margin", "gross_margin_pct")
_INVENTORY_COLUMNS = ("weeks", "cogs", "avg_inventory_value", "turnover")
_RECONCILIATION_COLUMNS = (
    "articles",
    "inventory_sold_qty",
    "transaction_units",
    "difference",
)
_RANKING_LABELS = {
    "revenue": "revenue",
    "gross_margin": "margin",
    "gross_margin_pct": "margin share",
}
_DIMENSIONS = (
    ("store", "Stores", _STORE_COLUMNS),
    ("category", "Categories", ("category",)),
)

SECTIONS = (
    *(
        Section(
            f"{dimension}_{ranking}",
            f"{title} by {_RANKING_LABELS[metric]}",
            f"sales_by_{dimension}",
            (*label_columns, *_SALES_COLUMNS),
            label_columns[0],
            metric,
            f"{ranking}_rank",
        )
        for dimension, title, label_columns in _DIMENSIONS
        for ranking, metric in (("revenue", "revenue"), ("margin", "gross_margin_pct"))
    ),
    *(
        Section(
            grain,
            f"Sales by {grain}",
            f"sales_by_{grain}",
            (grain, *_SALES_COLUMNS),
            grain,
            "revenue",
        )
        for grain in ("month", "week", "day")
    ),
    *(
        Section(
            name,
            f"{name.split('_')[0].title()} articles by {_RANKING_LABELS[sort_key.lstrip('-')]}",
            name,
            ("rank", "article_id", "article_name", *_SALES_COLUMNS),
            "article_id",
            sort_key.lstrip("-"),
            "rank",
            NO_ARTICLES_MESSAGE,
        )
        for name, sort_key in RANKING_SORT_KEYS.items()
    ),
    Section(
        "turnover_period",
        "Period of the stock figures",
        "turnover_period",
        ("period", "weeks"),
        "period",
        "weeks",
        if_empty=NO_WEEKS_MESSAGE,
    ),
    Section(
        "turnover",
        "Stock turnover",
        "inventory_turnover_by_store",
        (*_STORE_COLUMNS, *_INVENTORY_COLUMNS),
        "store_id",
        "turnover",
        # Round to 12 significant digits so that floating-point error cannot break a tie.
        "-try_cast(format_string('%.11e', turnover) AS DOUBLE)",
        NO_WEEKS_MESSAGE,
    ),
    Section(
        "reconcile",
        "Stock counts against tills",
        "sales_vs_inventory",
        ("store_id", "week", *_RECONCILIATION_COLUMNS),
        "store_id",
        "difference",
        if_empty=NO_WEEKS_MESSAGE,
    ),
)

# Line breaks are escaped too, so that each table row stays on one line of HTML.
_HTML_ENTITIES = {"&": "&amp;", "<": "&lt;", ">": "&gt;", "\n": "&#10;", "\r": "&#13;"}
_NUMBER_FORMATS = {
    COUNT: "format_number({}, 0)",
    MONEY: "format_number({}, 2)",
    SHARE: "format_number(100 * {}, 2) || '%'",
    TIMES: "format_number({}, 3)",
}
_LINE_SCHEMA = "place int, number double, texts array<string>, line string"


def render_table_lines(kpis: Kpis) -> DataFrame:
    """Render all `SECTIONS` as lines of HTML, in page order."""
    reconciliation_df = kpis["sales_vs_inventory"]
    period = F.concat_ws(" to ", F.min("week"), week_end(F.max("week"))).alias("period")
    sources = {name: df for name, df in kpis.tables.items() if name not in kpis.empty}
    if "sales_vs_inventory" in sources:
        sources["turnover_period"] = reconciliation_df.agg(
            period, F.count_distinct("week").alias("weeks")
        )

    wrapper_rows, body_dfs = [], []
    for index, section in enumerate(SECTIONS):
        opening_html = f"<p>{section.if_empty}</p>"
        closing_html = ""
        if section.source in sources:
            opening_html = _render_table_header(section)
            closing_html = "</tbody></table></div>"
            body_dfs.append(
                _render_rows(section, sources[section.source], 3 * index + 1)
            )
        wrapper_rows.append(
            (3 * index, None, None, f"<h2>{escape(section.title)}</h2>{opening_html}")
        )
        wrapper_rows.append((3 * index + 2, None, None, closing_html))
    lines_df = materialize(
        union_by_name(
            [
                create_local_table(
                    reconciliation_df.sparkSession, wrapper_rows, _LINE_SCHEMA
                ),
                *body_dfs,
            ]
        )
    )
    return sort_rows(lines_df, "place", F.asc_nulls_last("number"), "texts").select(
        "line"
    )


def _render_table_header(section: Section) -> str:
    field_specs = [FIELDS[name] for name in section.columns]
    cells = "".join(
        f'<th class="{css_class}">{escape(heading)}</th>'
        for heading, css_class in field_specs
    )
    return f'<div class="scroll"><table><thead><tr>{cells}</tr></thead><tbody>'


def _render_rows(section: Section, df: DataFrame, position: int) -> DataFrame:
    role_classes = {section.member: " member", section.value: " value"}
    cell_exprs = [
        f"""'<td class="{FIELDS[name][1]}{role_classes.get(name, "")}">', {_format_cell(name)}, '</td>'"""
        for name in section.columns
    ]
    text_sort_keys = [
        f"string({name})" for name in section.columns if FIELDS[name][1] == TEXT
    ]
    return df.selectExpr(
        f"{position} AS place",
        f"double({section.order}) AS number",
        f"array({', '.join(text_sort_keys)}) AS texts",
        f"""concat('<tr class="{section.name}">', {", ".join(cell_exprs)}, '</tr>') AS line""",
    )


def _format_cell(name: str) -> Sql:
    if number_format := _NUMBER_FORMATS.get(FIELDS[name][1]):
        return f"coalesce({number_format.format(name)}, 'n/a')"
    text_expr = f"string({name})"
    for char, entity in _HTML_ENTITIES.items():
        text_expr = f"replace({text_expr}, {literal(char)}, '{entity}')"
    return text_expr


def parse_page_rows(lines_df: DataFrame) -> DataFrame:
    """Parse a page's HTML lines into the section, position, member and value of each table row."""

    def extract_cell(role: str) -> Column:
        return F.regexp_extract("value", f' {role}">([^<]*)</td>', 1)

    member = extract_cell("member")
    for char, entity in reversed(_HTML_ENTITIES.items()):
        member = F.replace(member, F.lit(entity), F.lit(char))
    numeric_value = F.translate(extract_cell("value"), ",%", "").try_cast("double")
    parsed_df = lines_df.where(F.col("value").startswith('<tr class="')).select(
        F.regexp_extract("value", r'"(\w+)"', 1).alias("section"),
        member.alias("member"),
        (
            numeric_value
            / F.when(extract_cell("value").endswith("%"), 100).otherwise(1)
        ).alias("value"),
        F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("line"),
    )
    numbered_df = with_global_row_numbers(parsed_df, {"place": ["block", "line"]})
    section_starts_df = numbered_df.groupBy("section").agg(
        F.min("place").alias("first")
    )
    return numbered_df.join(section_starts_df, "section").selectExpr(
        "section", "place - first + 1 AS position", "member", "value"
    )
