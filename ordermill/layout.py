"""Source layouts: what each landed source looks like and what the layers expect of it.

A landed source is a table whose columns carry lower-case names; each column stands for
one field of the source file header (JSON keys, CSV header, workbook header row). The raw
layer renames every column to its source field name with the U+0020 spaces deleted.
"""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class SourceLayout:
    """One source: its label, landed columns and source field names, both in source order."""

    name: str
    columns: tuple[str, ...]
    fields: tuple[str, ...]
    key_column: str
    metadata_columns: tuple[str, ...] = ()

    @property
    def raw_names(self) -> tuple[str, ...]:
        """Raw-layer column names: the source field names with every space deleted."""
        return tuple(normalized_name(f) for f in self.fields)

    def field_for(self, column: str) -> str:
        return self.fields[self.columns.index(column)]


def normalized_name(name: str) -> str:
    """Raw-layer name of a source field: delete every U+0020 space, keep everything else."""
    return name.replace(" ", "")


# Order JSON record fields, in the order JSON schema inference lists them (alphabetical).
ORDER = SourceLayout(
    name="order",
    columns=(
        "customer_id", "discount", "order_date", "order_id", "price", "product_id",
        "profit", "quantity", "row_id", "ship_date", "ship_mode",
    ),
    fields=(
        "Customer ID", "Discount", "Order Date", "Order ID", "Price", "Product ID",
        "Profit", "Quantity", "Row ID", "Ship Date", "Ship Mode",
    ),
    key_column="row_id",
    metadata_columns=("source_file", "landed_at"),
)

# Product CSV header, in file order.
PRODUCT = SourceLayout(
    name="product",
    columns=("product_id", "category", "sub_category", "product_name", "state", "price_per_product"),
    fields=("Product ID", "Category", "Sub-Category", "Product Name", "State", "Price per product"),
    key_column="product_id",
)

# Customer workbook header row, in sheet order.
CUSTOMER = SourceLayout(
    name="customer",
    columns=(
        "customer_id", "customer_name", "email", "phone", "address", "segment",
        "country", "city", "state", "postal_code", "region",
    ),
    fields=(
        "Customer ID", "Customer Name", "email", "phone", "address", "Segment",
        "Country", "City", "State", "Postal Code", "Region",
    ),
    key_column="customer_id",
)

SOURCES = (ORDER, PRODUCT, CUSTOMER)

# Required key lengths in characters: customer 8, product 15, order 14.
CUSTOMER_ID_LENGTH = 8
PRODUCT_ID_LENGTH = 15
ORDER_ID_LENGTH = 14

# Double-typed order fields in which NaN makes a line incomplete.
ORDER_MEASURES = ("Discount", "Price", "Profit")

# Master table key, in the order the uniqueness check names it.
MASTER_KEY = ("Year", "Product_Category", "CustomerName", "Product_Sub_Category")
# Master table columns, in table order.
MASTER_COLUMNS = ("Year", "Product_Category", "Product_Sub_Category", "CustomerName", "Profit")

# Layer table names as reported by the refresh.
RAW_ORDER, RAW_PRODUCT, RAW_CUSTOMER = "raw.order", "raw.product", "raw.customer"
CUSTOMER_EN, PRODUCT_EN, ORDER_EN, ORDER_MASTER = "customer_en", "product_en", "order_en", "order_master"
LAYER_TABLES = (RAW_ORDER, RAW_PRODUCT, RAW_CUSTOMER, CUSTOMER_EN, PRODUCT_EN, ORDER_EN, ORDER_MASTER)
