"""Schemas and primary keys of the four tables that a store chain exports."""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql.types import StringType, StructField, StructType

TEXT = "string"
INTEGER = "bigint"
DECIMAL = "double"
DATE = "date"


@dataclass(frozen=True, eq=False)
class Table:
    """An input table schema. Columns are read as strings and cast to `types` during validation.

    `label` is the table's name in source exports and the prefix of its rule ids. `dated_by` is
    the column whose header in those exports is just "date".
    """

    name: str
    label: str
    types: Mapping[str, str]
    key: tuple[str, ...]
    dated_by: str | None = None

    @property
    def columns(self) -> list[str]:
        return list(self.types)

    @property
    def text_schema(self) -> StructType:
        return StructType([StructField(column, StringType()) for column in self.types])

    def columns_of(self, *dtypes: str) -> list[str]:
        return [column for column, dtype in self.types.items() if dtype in dtypes]

    def export_header(self, column: str) -> str:
        return "date" if column == self.dated_by else column


STORES = Table(
    name="stores",
    label="stores",
    types={
        "store_id": TEXT,
        "store_name": TEXT,
        "city": TEXT,
        "region": TEXT,
        "store_type": TEXT,
        "opening_date": DATE,
        "area_sqft": INTEGER,
    },
    key=("store_id",),
)

ARTICLES = Table(
    name="articles",
    label="articles",
    types={
        "article_id": TEXT,
        "article_name": TEXT,
        "category": TEXT,
        "sub_category": TEXT,
        "brand": TEXT,
        "purchase_price": DECIMAL,
        "recommended_selling_price": DECIMAL,
    },
    key=("article_id",),
)

TRANSACTIONS = Table(
    name="pos_transactions",
    label="transactions",
    types={
        "transaction_id": TEXT,
        "sale_date": DATE,
        "store_id": TEXT,
        "article_id": TEXT,
        "quantity": INTEGER,
        "selling_price": DECIMAL,
        "currency": TEXT,
        "discount_pct": DECIMAL,
        "customer_id": TEXT,
        "weather_condition": TEXT,
    },
    key=("transaction_id",),
    dated_by="sale_date",
)

INVENTORY = Table(
    name="inventory",
    label="inventory",
    types={
        "snapshot_date": DATE,
        "store_id": TEXT,
        "article_id": TEXT,
        "opening_stock": INTEGER,
        "received_qty": INTEGER,
        "sold_qty": INTEGER,
        "closing_stock": INTEGER,
    },
    key=("snapshot_date", "store_id", "article_id"),
    dated_by="snapshot_date",
)

# Master tables come first because the other two are validated against their clean rows.
MASTER_TABLES = (STORES, ARTICLES)
TABLES = (*MASTER_TABLES, TRANSACTIONS, INVENTORY)
