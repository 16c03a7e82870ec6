"""Scans of the raw tables and the cleaned views every job reads.

Each scan declares its schema (bound by column name) and strips text once,
at the scan, so later joins and groupings compare exact, case-sensitive
values.  Nothing here drops, merges or reorders rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from shelfcast.functions.text import strip
from shelfcast.sources import schemas, snapshots


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def scan(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read Parquet with a declared schema, columns bound by name and kept in schema order
    (a date-partitioned folder would otherwise return ``date`` last)."""
    return spark.read.schema(schema).parquet(path).select(*schema.fieldNames())


def scan_or_empty(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """As :func:`scan`, but a missing path reads as an empty table.

    The path is looked up in the filesystem that Spark reads it from."""
    if not snapshots.exists(spark, path):
        return spark.createDataFrame([], schema)
    return scan(spark, path, schema)


def raw(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """One raw table of ``tables_dir`` with its declared schema."""
    return scan(spark, table_path(tables_dir, name), schemas.RAW_TABLES[name])


def _strip_columns(df: DataFrame, text_columns: list[str]) -> DataFrame:
    return df.select(*[strip(c).alias(c) if c in text_columns else F.col(c) for c in df.columns])


def clean_history(df: DataFrame) -> DataFrame:
    """Demand history with its eight text columns stripped; all else unchanged."""
    return _strip_columns(df, schemas.HISTORY_TEXT)


def clean_stock(df: DataFrame) -> DataFrame:
    """Stock sheet (wide or narrow rows) with text stripped; stock unchanged."""
    return _strip_columns(df, ["product_id", "brand", "category", "subcategory", "product_name"])


def clean_sales(df: DataFrame) -> DataFrame:
    """Till log with text stripped; numbers and dates unchanged."""
    return _strip_columns(df, ["tx_id", "username", "branch", "brand", "product_name", "shade"])


def history(spark: SparkSession, tables_dir: str) -> DataFrame:
    return clean_history(raw(spark, tables_dir, "demand_history"))


def stock(spark: SparkSession, tables_dir: str) -> DataFrame:
    return clean_stock(raw(spark, tables_dir, "stock_sheet"))


def sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    path = table_path(tables_dir, "checkout_log")
    return clean_sales(scan_or_empty(spark, path, schemas.CHECKOUT_LOG))


def carts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return raw(spark, tables_dir, "cart_orders")


def receipts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return raw(spark, tables_dir, "stock_receipts")


def catalog_entries(spark: SparkSession, tables_dir: str) -> DataFrame:
    return raw(spark, tables_dir, "catalog_entries")


def forecast_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    return raw(spark, tables_dir, "forecast_requests")
