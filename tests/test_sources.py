"""Tests for reading source tables and fingerprinting files. The edge-case values are synthetic."""

import codecs
import hashlib
from pathlib import Path

import pytest

from tests.builders import (
    article,
    to_csv_text,
    create_data_dir,
    create_input_df,
    sale,
    snapshot,
    store,
)
from tests.comparing import column, collect_tuples
from tillbook.chain import Chain
from tillbook.errors import InputError
from tillbook.kpis.sales import sales_summary
from tillbook.schemas import STORES
from tillbook.sources.csv_files import read_csv, write_csv
from tillbook.sources.fingerprints import fingerprint, input_fingerprints
from tillbook.sources.tables import list_records, read_raw

EDGE_CASE_TEXTS = [
    *[
        "",
        "007",
        " padded ",
        "\t",
        "N/A",
        "NULL",
        "a,b",
        '"',
        '""',
        'say "hi"',
        '"start',
        'end"',
    ],
    *[
        "back\\slash",
        "end\\",
        '\\"',
        "one\ntwo",
        "one\r\ntwo",
        "lone\rreturn",
        "\n",
        "\r",
        "#comment",
    ],
    *[
        "e\N{COMBINING ACUTE ACCENT}",
        "\N{CONVENIENCE STORE}",
        "nul\0byte",
        "long " * 4000,
    ],
]


def test_csv_round_trip_preserves_values(spark, tmp_path):
    rows = [store(text, city=text, area_sqft=text) for text in [*EDGE_CASE_TEXTS, None]]
    rows += [dict.fromkeys(STORES.columns)] * 2
    write_csv(
        create_input_df(spark, STORES.name, rows).repartition(3),
        f"{tmp_path}/stores.csv",
    )

    loaded_df = read_raw(spark, tmp_path, STORES)

    assert collect_tuples(loaded_df) == sorted(
        tuple(row[name] or "" for name in STORES.columns) for row in rows
    )


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_source_export_loads_without_preprocessing(spark, tmp_path, line_end):
    exports = {
        "stores.csv": [store(manager="Extra Column")],
        "articles.csv": [article(article_name='Tea, "green"\nloose')],
        "transactions.csv": [sale("T1"), sale("T2", quantity="2")],
        "inventory.csv": [snapshot()],
    }
    for name, rows in exports.items():
        text = to_csv_text(rows, lineterminator=line_end)
        text = text.replace("sale_date", "date").replace("snapshot_date", "date")
        (tmp_path / name).write_bytes(text.encode("utf-8-sig"))
    assert collect_tuples(sales_summary(spark, tmp_path)) == [
        (2, 3, 300, 180, 120, 0.4)
    ]
    actual = [fields for _, fields in collect_tuples(list_records(spark, tmp_path))]
    expected_tables = (exports | {"stores.csv": [store()]}).values()
    assert sorted(actual) == sorted(
        list(row.values()) for rows in expected_tables for row in rows
    )


def test_short_record_is_padded_and_long_record_raises(spark, tmp_path):
    (tmp_path / "short.csv").write_text("a,b\n1\n\n2,3\n")
    (tmp_path / "long.csv").write_text("a,b\n1,2,3\n")
    assert collect_tuples(read_csv(spark, f"{tmp_path}/short.csv")) == [
        ("1", ""),
        ("2", "3"),
    ]
    with pytest.raises(Exception, match="more fields than the header"):
        read_csv(spark, f"{tmp_path}/long.csv").count()


@pytest.mark.parametrize(
    "parts",
    [
        [to_csv_text([store()]) + ",,,,,,,surplus\n"],
        [to_csv_text([store()]), to_csv_text([dict(reversed(store().items()))])],
        [to_csv_text([store()]), to_csv_text([store(extra="x")])],
        [to_csv_text([store()]) + '"never closed\n'],
        [""],
    ],
    ids=["long record", "other order", "other width", "open quote", "no header"],
)
def test_malformed_csv_raises_descriptive_input_error(spark, tmp_path, parts):
    (tmp_path / "stores.csv").mkdir()
    for i, text in enumerate(parts):
        (tmp_path / f"stores.csv/{i}.csv").write_text(text)
    with pytest.raises(
        InputError, match="stores.csv is not valid CSV|stores.csv is empty"
    ):
        Chain(spark, tmp_path).ledger(STORES)


@pytest.mark.parametrize("block_bytes", [700, 2**27], ids=["many tasks", "one task"])
def test_csv_parsing_is_independent_of_input_splits(spark, tmp_path, block_bytes):
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", str(block_bytes))
    texts = [
        *EDGE_CASE_TEXTS[:-1],
        '"\n",\n""',
        "\n\na,b\n",
        "many\r\nlines," * 300,
    ] * 3
    quoted_rows = [(text, str(i)) for i, text in enumerate(texts)] + [("a", "b")]
    contents = {
        "quoted.csv": to_csv_text(
            [dict(zip("ab", row)) for row in quoted_rows], lineterminator="\r\n"
        ),
        "plain.csv": "a,b\n" + '1,x\r\n2,p\rq\n3,5" nail\n' * 50,
        "stray.csv": '\n"a","b"\n5" nail,"x\ny"\n7" nail,',
    }
    for name, text in contents.items():
        (tmp_path / name).write_bytes(text.encode())
    plain_rows = [("1", "x"), ("2", "p\rq"), ("3", '5" nail')] * 50
    stray_quote_rows = [('5" nail', "x\ny"), ('7" nail', "")]

    assert collect_tuples(read_csv(session, str(tmp_path))) == sorted(
        quoted_rows + plain_rows + stray_quote_rows
    )
    plain_df = read_csv(session, f"{tmp_path}/plain.csv")
    assert collect_tuples(plain_df) == sorted(plain_rows)
    assert (plain_df.rdd.getNumPartitions() > 1) == (block_bytes == 700)


def test_mismatched_headers_across_files_raise(spark, tmp_path):
    (tmp_path / "one.csv").write_text("a,b\n1,2\n")
    (tmp_path / "two.csv").write_text("b,a\n2,1\n")
    with pytest.raises(Exception, match="header"):
        read_csv(spark, str(tmp_path)).collect()


def test_input_error_names_missing_file_or_column(spark, tmp_path):
    with pytest.raises(InputError, match="stores.csv"):
        read_raw(spark, tmp_path, STORES)
    (tmp_path / "stores.csv").write_text(
        to_csv_text([store()]).replace("region", "area")
    )
    with pytest.raises(InputError, match="lacks the column.* region"):
        read_raw(spark, tmp_path, STORES)


def test_paths_may_contain_spaces_and_glob_characters(spark, tmp_path):
    data_dir = create_data_dir(
        tmp_path / "export [2024] {a} 100%", pos_transactions=[sale()]
    )
    assert column(sales_summary(spark, data_dir), "revenue") == [100]


def test_every_input_file_is_fingerprinted(spark, tmp_path):
    data_dir = Path(create_data_dir(tmp_path))
    expected = [
        (name, path.stat().st_size, hashlib.sha256(path.read_bytes()).hexdigest())
        for name in ("articles", "inventory", "pos_transactions", "stores")
        for path in data_dir.glob(f"{name}.parquet/*")
    ]
    fingerprints_df = input_fingerprints(spark, data_dir)
    assert (
        collect_tuples(fingerprints_df, "table_name", "size_bytes", "sha256")
        == expected
    )


def test_large_files_are_hashed_via_session_configured_filesystem(spark, tmp_path):
    payload = bytes(range(256)) * 4000
    contents = {
        "small.csv": b"tiny",
        "large one.csv.gz": payload,
        "binary.parquet": payload + b"\n\n",
        "marked.csv": codecs.BOM_UTF8 + payload,
        "marked and ended.csv": codecs.BOM_UTF8 + payload + b"\r\n",
    }
    for name, content in contents.items():
        (tmp_path / name).write_bytes(content)
    spark._jsc.hadoopConfiguration().set(
        "fs.viewfs.mounttable.lake.link./in", tmp_path.as_uri()
    )

    expected = [
        (f"viewfs://lake/in/{name}", len(content), hashlib.sha256(content).hexdigest())
        for name, content in sorted(contents.items())
    ]
    for in_memory_bytes in (100, 2**30):
        assert (
            collect_tuples(fingerprint(spark, "viewfs://lake/in", in_memory_bytes))
            == expected
        )
