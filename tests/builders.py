"""Builders for small input tables. All stores, articles, customers and errors are synthetic."""

import csv
import io
import uuid
from datetime import datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from tillbook.schemas import ARTICLES, TABLES, TRANSACTIONS


def _string_fields(table):
    return [(name, pa.string()) for name in table.columns]


_TIMESTAMP_TYPE = pa.timestamp("us")
SCHEMAS = {
    **{table.name: _string_fields(table) for table in TABLES},
    "till_files": [
        ("file_id", pa.int64()),
        ("file_name", pa.string()),
        ("received_at", _TIMESTAMP_TYPE),
        ("csv_text", pa.string()),
    ],
    "transaction_corrections": [
        ("correction_id", pa.int64()),
        ("reviewed_at", _TIMESTAMP_TYPE),
        ("decision", pa.string()),
        *_string_fields(TRANSACTIONS),
    ],
    "article_updates": [
        ("update_id", pa.int64()),
        ("changed_at", _TIMESTAMP_TYPE),
        *_string_fields(ARTICLES),
    ],
    "report_requests": [
        ("request_id", pa.int64()),
        ("store_ids", pa.list_(pa.string())),
        ("regions", pa.list_(pa.string())),
        ("date_from", pa.string()),
        ("date_to", pa.string()),
        ("top_n", pa.int64()),
        ("min_units_for_margin_pct", pa.int64()),
    ],
}
SCHEMAS |= {
    "stores_reissued": SCHEMAS["stores"],
    "articles_reissued": SCHEMAS["articles"],
    "recent_till_files": SCHEMAS["till_files"],
}


def store(store_id="S1", **changes):
    return {
        "store_id": store_id,
        "store_name": "Corner Shop",
        "city": "Elmford",
        "region": "North",
        "store_type": "Express",
        "opening_date": "2020-01-01",
        "area_sqft": "1000",
        **changes,
    }


def article(article_id="A1", **changes):
    return {
        "article_id": article_id,
        "article_name": "Green Tea",
        "category": "Drinks",
        "sub_category": "Tea",
        "brand": "Leafy",
        "purchase_price": "60",
        "recommended_selling_price": "100",
        **changes,
    }


def sale(transaction_id="T1", sale_date="2024-03-04", **changes):
    return {
        "transaction_id": transaction_id,
        "sale_date": sale_date,
        "store_id": "S1",
        "article_id": "A1",
        "quantity": "1",
        "selling_price": "100",
        "currency": "TRY",
        "discount_pct": "0",
        "customer_id": "C1",
        "weather_condition": "Clear",
        **changes,
    }


def snapshot(snapshot_date="2024-03-04", **changes):
    return {
        "snapshot_date": snapshot_date,
        "store_id": "S1",
        "article_id": "A1",
        "opening_stock": "10",
        "received_qty": "5",
        "sold_qty": "3",
        "closing_stock": "12",
        **changes,
    }


def to_csv_text(rows, **csv_options):
    buffer = io.StringIO()
    writer = csv.DictWriter(buffer, list(rows[0]), **csv_options)
    writer.writeheader()
    writer.writerows(rows)
    return buffer.getvalue()


def till_file(file_id, content, received_at=datetime(2024, 3, 10, 12)):
    """Build a `till_files` row from either raw CSV text or a list of sales."""
    csv_text = content if isinstance(content, str) else to_csv_text(content)
    return {
        "file_id": file_id,
        "file_name": "till.csv",
        "received_at": received_at,
        "csv_text": csv_text,
    }


def append_tables(data_dir, **tables):
    """Append one Parquet file to each named table in `data_dir` and return the directory path."""
    for table_name, rows in tables.items():
        path = Path(data_dir) / f"{table_name}.parquet"
        path.mkdir(parents=True, exist_ok=True)
        arrow_table = pa.Table.from_pylist(list(rows), pa.schema(SCHEMAS[table_name]))
        pq.write_table(arrow_table, path / f"{uuid.uuid4().hex}.parquet")
    return str(data_dir)


def create_data_dir(parent, **tables):
    """Create a data directory with all tables, by default empty but for one store and article."""
    defaults = {name: [] for name in SCHEMAS} | {
        "stores": [store()],
        "articles": [article()],
    }
    return append_tables(Path(parent) / "data", **(defaults | tables))


def create_input_df(spark, table_name, rows):
    """Create a DataFrame from `rows` using the schema of the named input table."""
    return spark.createDataFrame(
        pa.Table.from_pylist(list(rows), pa.schema(SCHEMAS[table_name]))
    )
