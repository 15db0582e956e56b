"""Character-by-character till file parser, used as a reference for the Spark implementation."""

from tillbook.schemas import TRANSACTIONS


def split_records(text):
    """Parse RFC 4180 text into records, skipping empty lines. Return None for invalid quoting."""
    records, fields, state = [], [""], "line start"
    for position, char in enumerate(text):
        if state == "quoted":
            if char == '"':
                state = "closed"
            else:
                fields[-1] += char
        elif text.startswith("\r\n", position):
            continue
        elif char == "\n":
            records += [] if state == "line start" else [fields]
            fields, state = [""], "line start"
        elif char == ",":
            fields, state = [*fields, ""], "field start"
        elif char == '"' and state != "bare":
            fields[-1] += '"' if state == "closed" else ""
            state = "quoted"
        elif char == '"' or state == "closed":
            return None
        else:
            fields[-1] += char
            state = "bare"
    if state == "quoted":
        return None
    return records if state == "line start" else [*records, fields]


def reference_parse_till_file(text):
    """Parse a till file and return its status and transaction rows."""
    records = split_records(text.removeprefix("\N{BYTE ORDER MARK}"))
    if not records:
        return "malformed" if records is None else "empty", []
    header, *rows = records
    if len(set(header)) < len(header) or any(len(row) > len(header) for row in rows):
        return "malformed", []
    if not set(TRANSACTIONS.columns) <= set(header):
        return "missing_column", []
    row_dicts = [dict(zip(header, row)) for row in rows]
    return "ok", [
        {name: row.get(name, "") for name in TRANSACTIONS.columns} for row in row_dicts
    ]
