"""Declared schemas of the raw tables and of the typed tables written from them.

Parquet binds a declared schema by column name, so a file with extra or
reordered columns still reads correctly; a missing column reads as NULL.
"""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(n, t, True) for n, t in fields])


HISTORY_TEXT = [
    "store_id",
    "product_id",
    "brand",
    "subcategory",
    "product_name",
    "category",
    "region",
    "location_detail",
]

# The 13 history columns in the order the training table lists them.
HISTORY_COLUMNS = [
    "date",
    "store_id",
    "product_id",
    "brand",
    "subcategory",
    "product_name",
    "category",
    "region",
    "location_detail",
    "units_sold",
    "inventory_level",
    "price",
    "holiday_promotion",
]

DEMAND_HISTORY = _schema(
    ("seq", LongType()),
    ("date", DateType()),
    *[(c, StringType()) for c in HISTORY_TEXT],
    ("units_sold", DoubleType()),
    ("inventory_level", LongType()),
    ("price", DoubleType()),
    ("holiday_promotion", IntegerType()),
)

STOCK_SHEET = _schema(
    ("seq", LongType()),
    ("product_id", StringType()),
    ("brand", StringType()),
    ("category", StringType()),
    ("subcategory", StringType()),
    ("product_name", StringType()),
    ("stock", LongType()),
)

CHECKOUT_LOG = _schema(
    ("seq", LongType()),
    ("tx_id", StringType()),
    ("username", StringType()),
    ("branch", StringType()),
    ("brand", StringType()),
    ("product_name", StringType()),
    ("shade", StringType()),
    ("quantity", LongType()),
    ("price", DoubleType()),
    ("total", DoubleType()),
    ("date", DateType()),
)

CART_LINE = StructType(
    [
        StructField("brand", StringType(), True),
        StructField("product_name", StringType(), True),
        StructField("shade", StringType(), True),
        StructField("price", DoubleType(), True),
        StructField("quantity", LongType(), True),
    ]
)

CART_ORDERS = _schema(
    ("cart_id", LongType()),
    ("checkout_ts", TimestampType()),
    ("received_at", TimestampType()),
    ("username", StringType()),
    ("branch", StringType()),
    ("promo_code", StringType()),
    ("cart", ArrayType(CART_LINE, True)),
)

STOCK_RECEIPTS = _schema(
    ("receipt_id", LongType()),
    ("received_at", TimestampType()),
    ("brand", StringType()),
    ("product_name", StringType()),
    ("quantity_received", StringType()),
)

CATALOG_ENTRIES = _schema(
    ("entry_id", LongType()),
    ("entered_at", TimestampType()),
    ("store_id", StringType()),
    ("product_id", StringType()),
    ("brand", StringType()),
    ("product_name", StringType()),
    ("subcategory", StringType()),
    ("price", StringType()),
)

FORECAST_REQUESTS = _schema(
    ("request_id", LongType()),
    ("requested_at", TimestampType()),
    ("store_id", StringType()),
    ("product_id", StringType()),
    ("price", DoubleType()),
    ("stock", LongType()),
    ("holiday_context", StringType()),
)

# Sale lines written by checkout: the log's columns, then the cart they came from.
SALES_TABLE = StructType([*CHECKOUT_LOG.fields, StructField("cart_id", LongType(), True)])

RAW_TABLES: dict[str, StructType] = {
    "demand_history": DEMAND_HISTORY,
    "stock_sheet": STOCK_SHEET,
    "checkout_log": CHECKOUT_LOG,
    "cart_orders": CART_ORDERS,
    "stock_receipts": STOCK_RECEIPTS,
    "catalog_entries": CATALOG_ENTRIES,
    "forecast_requests": FORECAST_REQUESTS,
}

# Advice on forecast requests.
FORECAST_ADVICE = _schema(
    ("request_id", LongType()),
    ("scored", BooleanType()),
    ("holiday_surge_applied", BooleanType()),
    ("predicted_demand", LongType()),
    ("deficit", LongType()),
    ("recommendation", StringType()),
    ("adjusted_demand", LongType()),
    ("strategy", StringType()),
)
