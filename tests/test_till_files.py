"""Test CSV file ingestion against a reference parser. The malformed files are synthetic."""

import csv
import hashlib
import random

import pytest

from tests.builders import to_csv_text, create_data_dir, sale, till_file
from tests.comparing import assert_same_rows, column, records, run_sql
from tests.plain_csv import reference_parse_till_file
from tillbook.schemas import TRANSACTIONS
from tillbook.sources.till_files import read_till_files, till_file_manifest

HEADER = ",".join(TRANSACTIONS.columns)
BOM = "\N{BYTE ORDER MARK}"

EXPECTED_STATUS_BY_CONTENT = {
    "": "empty",
    f"{BOM}\r\n\n": "empty",
    HEADER: "ok",
    f'{BOM}\n{HEADER}\r\n\r\nT1,short\n \n""\nback\\,"a\r\n""b""",lone\rreturn': "ok",
    to_csv_text(
        [dict(reversed(sale(note="extra").items()))], quoting=csv.QUOTE_ALL
    ): "ok",
    to_csv_text(
        [sale(weather_condition='say "x",\n' * 20_000)] + [sale()] * 22_000
    ): "ok",
    f'{HEADER}\nT1,"cut off': "malformed",
    f'{HEADER}\nT1,"closed"late': "malformed",
    f'{HEADER}\nT1,stray"quote"': "malformed",
    f"{HEADER},currency": "malformed",
    f"{HEADER}\n{',' * 10}": "malformed",
    "a,b\n1,2,3": "malformed",
    HEADER.upper(): "missing_column",
    f"{BOM}{BOM}{HEADER}": "missing_column",
}


@pytest.fixture(scope="module")
def broken_dir(tmp_path_factory):
    rng = random.Random(4)
    tokens = [
        '"',
        '""',
        '"a"',
        ",",
        ",",
        "\n",
        "\r\n",
        "\r",
        "x",
        " ",
        "\\",
        "\N{LINE SEPARATOR}",
    ]
    fuzzed_texts = [
        f"{HEADER}\n{''.join(rng.choices(tokens, k=rng.randrange(9)))}"
        for _ in range(1500)
    ]
    files = [
        till_file(i, text)
        for i, text in enumerate([*EXPECTED_STATUS_BY_CONTENT, *fuzzed_texts])
    ]
    return create_data_dir(tmp_path_factory.mktemp("files"), till_files=files)


def test_reference_parser_returns_expected_statuses():
    assert [
        reference_parse_till_file(text)[0] for text in EXPECTED_STATUS_BY_CONTENT
    ] == list(EXPECTED_STATUS_BY_CONTENT.values())


@pytest.mark.parametrize("tables", ["sample_dir", "broken_dir", "empty_dir"])
def test_manifest_matches_reference(spark, request, tmp_path, tables):
    data_dir = request.getfixturevalue(tables)
    expected = []
    first_id_by_content = {}
    for file_row in run_sql(data_dir, "FROM till_files ORDER BY file_id"):
        content = file_row["csv_text"].encode()
        status, rows = reference_parse_till_file(file_row["csv_text"])
        expected.append(
            {
                "file_id": file_row["file_id"],
                "size_bytes": len(content),
                "sha256": hashlib.sha256(content).hexdigest(),
                "status": status,
                "records": len(rows) if status == "ok" else None,
                "duplicate_of": first_id_by_content.get(content),
            }
        )
        first_id_by_content.setdefault(content, file_row["file_id"])

    assert_same_rows(records(till_file_manifest(spark, data_dir, tmp_path)), expected)
    manifest_df = spark.read.schema("file_name string").json(
        f"{tmp_path}/attempt-000001/manifest"
    )
    assert manifest_df.dropna().count() == len(expected)


@pytest.mark.parametrize("tables", ["sample_dir", "broken_dir", "empty_dir"])
def test_reads_valid_files_and_quarantines_invalid_files(
    spark, request, tmp_path, tables
):
    data_dir = request.getfixturevalue(tables)
    expected = []
    rejected_texts = []
    for file_row in run_sql(data_dir, "FROM till_files"):
        status, rows = reference_parse_till_file(file_row["csv_text"])
        lineage = {"file_id": file_row["file_id"]}
        expected += [
            lineage | {"record_number": i + 1} | row for i, row in enumerate(rows)
        ]
        rejected_texts += [] if status == "ok" else [file_row["csv_text"]]

    assert_same_rows(records(read_till_files(spark, data_dir, tmp_path)), expected)
    quarantine_df = spark.read.parquet(f"{tmp_path}/quarantine/till_files")
    assert column(quarantine_df, "csv_text") == sorted(rejected_texts)


def test_manifest_rerun_writes_new_attempt_directory(spark, empty_dir, tmp_path):
    for _ in range(2):
        till_file_manifest(spark, empty_dir, tmp_path)
    assert len(list(tmp_path.glob("attempt-*/manifest"))) == 2
