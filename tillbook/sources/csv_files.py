"""Read and write RFC 4180 CSV, preserving every value exactly as written.

Spark's built-in reader either cannot split a file or alters its line breaks, so each file is read
in parallel as LF-delimited lines. A record ends at the first LF outside quotes, and a CR just
before that LF is part of the line terminator. Any other CR, and a quote that does not open a field,
are literal characters. Empty lines are skipped. The same grammar applies regardless of file size.
"""

import re

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from tillbook.errors import InputError
from tillbook.functions.text import Sql, literal, quoted
from tillbook.operators.lookup import materialize_for_join
from tillbook.storage import files
from tillbook.storage.workspace import materialize, measure

# Options that Spark's CSV source needs to write and count records in this dialect.
CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

_QUOTED_CONTENT_PATTERN = r'(?:[^"]++|"")*+'
_FIELD_PATTERN = rf'(?>"{_QUOTED_CONTENT_PATTERN}"[^,]*+|(?!")[^,]*+)'
_ENDS_IN_QUOTES_PATTERN = rf'\A(?:{_FIELD_PATTERN},)*+"{_QUOTED_CONTENT_PATTERN}\z'
_USER_ERROR_PATTERN = re.compile(
    r"\[USER_RAISED_EXCEPTION\] (.*?)(?: SQLSTATE|$)", re.MULTILINE
)
_IS_BLANK_SQL = r"text IN ('', '\r')"


def write_csv(rows: DataFrame, path: str) -> None:
    """Write a new folder of CSV files, each with a header. Nulls are written as empty fields."""
    rows.write.options(**CSV_OPTIONS).csv(path)


def read_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read a CSV file or folder as non-null strings, padding short records with empty strings.

    The job fails on mismatched headers between files, on an unclosed quote, and on a record with
    more fields than the header, since its values are probably misaligned.
    """
    lines = spark.read.text(files.literal_pattern(path), lineSep="\n").selectExpr(
        "_metadata.file_path AS file",
        "_metadata.file_block_start AS block",
        "value AS text",
    )
    non_blank_lines = lines.where(f"NOT {_IS_BLANK_SQL}")
    header = _with_fields(non_blank_lines.where("block = 0")).first()
    if header is None or len(set(header.fields)) < len(header.fields):
        raise InputError(
            f"{path} is not valid CSV: it needs a header of distinct names"
        )

    records = _with_fields(
        _extract_data_records(lines, header.text, header.fields, path)
    )
    error_message = "'A record has more fields than the header: ' || text"
    field_count_check = (
        f"assert_true(size(fields) <= {len(header.fields)}, {error_message}) IS NULL"
    )
    value_exprs = [
        f"coalesce(get(fields, {i}), '') AS {quoted(name)}"
        for i, name in enumerate(header.fields)
    ]
    return records.where(field_count_check).selectExpr(*value_exprs)


def extract_csv_error(error: Exception) -> str | None:
    """Return the validation message from a `read_csv` failure, or None for an unrelated error."""
    match = _USER_ERROR_PATTERN.search(str(error))
    return match and match[1]


def parse_fields(record: Sql) -> Sql:
    """Build SQL that parses a record, without its line terminator, into an array of values."""
    raw_fields = f"regexp_extract_all(',' || {record}, {literal(f',({_FIELD_PATTERN}|[^,]*+)')}, 1)"
    quoted_pattern = literal(rf'\A"({_QUOTED_CONTENT_PATTERN})"')
    unquoted = f"""replace(regexp_replace(field, {quoted_pattern}, '$1'), '""', '"')"""
    return f"""IF(
        contains({record}, '"'),
        transform({raw_fields}, field -> IF(startswith(field, '"'), {unquoted}, field)),
        split({record}, ',')
    )"""


def _with_fields(records: DataFrame) -> DataFrame:
    stripped_text = F.expr(
        r"IF(endswith(text, '\r'), left(text, length(text) - 1), text)"
    )
    # Wrap in a generator so that downstream filters on the fields do not re-parse the record.
    fields = F.expr(f"explode(array({parse_fields('bare')}))")
    return records.withColumn("bare", stripped_text).withColumn("fields", fields)


def _extract_data_records(
    lines: DataFrame, header_line: str, header: list[str], path: str
) -> DataFrame:
    """Return the `text` of every record, excluding headers.

    A first pass finds simple files, where every line is a record and only the first matches the
    header. These need no shuffle. In the other files, records are reassembled in line order.
    """
    is_header = F.col("text") == header_line
    numbered_lines = lines.where(f"NOT {_IS_BLANK_SQL}").withColumn(
        "line", F.monotonically_increasing_id()
    )
    block_stats = numbered_lines.groupBy("file", "block").agg(
        F.min_by(is_header, "line").alias("has_header"),
        (F.count_if(is_header) + F.count_if(_ends_in_quotes("text"))).alias("special"),
    )
    is_simple = F.expr("min_by(has_header, block) AND sum(special) = 1").alias(
        "is_plain"
    )
    complex_files, metrics = measure(
        block_stats.groupBy("file").agg(is_simple).where("NOT is_plain"),
        files=F.count("*"),
    )
    data_lines = lines.where(~is_header).where(f"NOT {_IS_BLANK_SQL}")
    if not metrics["files"]:
        return data_lines.select("text")

    complex_files = materialize_for_join(complex_files.select("file"))
    records = _assemble_multiline_records(
        lines.join(complex_files, "file", "left_semi")
    ).where(f"NOT {_IS_BLANK_SQL}")
    first_records = records.groupBy("file").agg(
        F.min(F.struct("block", "line", "text")).alias("first")
    )
    file_headers = materialize_for_join(
        _with_fields(first_records.select("file", "first.*")).drop("text", "bare")
    )
    if mismatch := file_headers.where(F.col("fields") != F.lit(header)).first():
        raise InputError(
            f"{path} is not valid CSV: the header differs in {mismatch.file}"
        )
    data_records = records.join(file_headers, ["file", "block", "line"], "left_anti")
    return (
        data_lines.join(complex_files, "file", "left_anti")
        .select("text")
        .union(data_records.select("text"))
    )


def _ends_in_quotes(text: Sql) -> Column:
    return F.expr(
        f"""contains({text}, '"') AND rlike({text}, {literal(_ENDS_IN_QUOTES_PATTERN)})"""
    )


def _assemble_multiline_records(lines: DataFrame) -> DataFrame:
    """Assemble `lines` into records, each with the file, block and line where it starts.

    A task cannot know whether its block starts inside quotes, so it first evaluates both cases. The
    end states of a file's blocks then determine which case applies. No window spans more than one
    block's lines or one row per block.
    """
    block_window = Window.partitionBy("file", "block").orderBy("line")
    file_window = Window.partitionBy("file").orderBy("block")
    line_transitions = lines.select(
        "*",
        F.monotonically_increasing_id().alias("line"),
        _ends_in_quotes("text").alias("from_outside"),
        _ends_in_quotes("""('"' || text)""").alias("from_inside"),
    )
    line_states = materialize(_accumulate_quote_state(line_transitions, block_window))
    block_transitions = line_states.groupBy("file", "block").agg(
        *[
            F.max_by(column, "line").alias(column)
            for column in ("from_outside", "from_inside")
        ]
    )
    block_start_states = _accumulate_quote_state(block_transitions, file_window).select(
        "file",
        "block",
        F.lag("from_outside", 1, False).over(file_window).alias("entered_open"),
    )
    resolved_lines = line_states.join(
        materialize_for_join(block_start_states), ["file", "block"]
    ).withColumn("ends_open", F.expr("IF(entered_open, from_inside, from_outside)"))
    is_continuation = F.coalesce(F.lag("ends_open").over(block_window), "entered_open")
    fragments = materialize(
        _merge_continuations(
            resolved_lines.withColumn("continues", is_continuation),
            block_window,
            "block",
        )
    )
    is_partial = F.col("continues") | F.col("ends_open")
    merged_records = _merge_continuations(
        fragments.where(is_partial), Window.partitionBy("file").orderBy("block", "line")
    )
    closed_quote_check = (
        "assert_true(NOT ends_open, 'A quote is never closed in ' || file) IS NULL"
    )
    return fragments.where(~is_partial).union(merged_records.where(closed_quote_check))


def _accumulate_quote_state(transitions: DataFrame, window: WindowSpec) -> DataFrame:
    """Compose per-row quote state transitions into cumulative transitions over `window`.

    A transition either forces the state, flips it or leaves it unchanged. The current state is
    therefore the last forced state (or the initial state), with all subsequent flips applied.
    """
    has_odd_flips = (
        F.count_if(F.expr("from_outside AND NOT from_inside")).over(window) % 2 == 1
    )
    forced_state = F.expr(
        "IF(from_outside = from_inside, from_outside != flipped, NULL)"
    )
    parity_df = transitions.withColumn("flipped", has_odd_flips)
    states = {
        "from_outside": F.expr("coalesce(forced, false) != flipped"),
        "from_inside": F.expr("coalesce(forced, true) != flipped"),
    }
    forward_filled_df = parity_df.withColumn(
        "forced", F.last(forced_state, ignorenulls=True).over(window)
    )
    return forward_filled_df.withColumns(states).drop("flipped", "forced")


def _merge_continuations(
    fragments: DataFrame, window: WindowSpec, *group_columns: str
) -> DataFrame:
    """Concatenate each fragment flagged as `continues` onto the preceding fragment."""
    record_id = F.count_if(~F.col("continues")).over(window)
    fragment = F.struct("block", "line", "continues", "ends_open", "text")
    grouped = fragments.withColumn("record", record_id).groupBy(
        "file", *group_columns, "record"
    )
    return grouped.agg(
        F.sort_array(F.collect_list(fragment)).alias("pieces")
    ).selectExpr(
        "file",
        *[f"pieces[0].{name} AS {name}" for name in ("block", "line", "continues")],
        "element_at(pieces, -1).ends_open AS ends_open",
        r"array_join(pieces.text, '\n') AS text",
    )
