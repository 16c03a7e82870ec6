"""Catalogue queries over a folder of tables: pickers, first-seen prices, lookups."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfcast.operators import catalog as ops
from shelfcast.operators import inventory as inv
from shelfcast.plans.sql import clean_history, clean_stock
from shelfcast.sources import tables


def catalog_brands(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sorted distinct brands of the master catalogue, for brand pickers."""
    return ops.catalog_brands(tables.history(spark, tables_dir))


def brand_subcategories(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each brand's sorted distinct subcategories, for cascading filters."""
    return ops.brand_subcategories(tables.history(spark, tables_dir))


def brand_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each brand's sorted distinct product names, for cascading filters."""
    return ops.brand_products(tables.history(spark, tables_dir))


def catalog_subcategories(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sorted distinct subcategories, including rows with no brand."""
    return ops.catalog_subcategories(tables.history(spark, tables_dir))


def stock_brands(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sorted distinct brands on the stock sheet, for the stock filter."""
    return ops.stock_brands(tables.stock(spark, tables_dir))


def catalog_map(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per brand, products in first-seen order with their first-seen price."""
    return ops.catalog_map(tables.history(spark, tables_dir))


def catalog_map_nested(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per brand, one row with its products as an ordered array of {product_name, price}."""
    return ops.catalog_map_nested(tables.history(spark, tables_dir))


def product_details(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Product id and price for every stock-sheet name from its first history row."""
    return ops.product_details(tables.stock(spark, tables_dir), tables.history(spark, tables_dir))


def catalog_price(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every stock-sheet line with its first-seen catalogue price."""
    return ops.catalog_price(tables.stock(spark, tables_dir), tables.history(spark, tables_dir))


def store_dimension(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each store's region and location from its first history row."""
    return ops.store_dimension(tables.history(spark, tables_dir))


def series_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per store and product: rows, labelled rows, units and date span."""
    return ops.series_summary(tables.history(spark, tables_dir))


def duplicate_history_observations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """History observations logged more than once."""
    return ops.duplicate_history_observations(tables.history(spark, tables_dir))


def stock_value_by_brand(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stock on hand per brand valued at first-seen catalogue prices."""
    stock = tables.stock(spark, tables_dir)
    prices = ops.catalog_price(stock, tables.history(spark, tables_dir))
    return inv.stock_value_by_brand(stock, prices)


def low_stock_with_price(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Low-stock lines with their catalogue price, to cost a replenishment order."""
    stock = tables.stock(spark, tables_dir)
    prices = ops.catalog_price(stock, tables.history(spark, tables_dir))
    return inv.low_stock_with_price(stock, prices)


_H = f"WITH h AS ({clean_history()})"
_S = f"s AS ({clean_stock()})"

CATALOG_BRANDS_SQL = f"""{_H}
SELECT CAST(row_number() OVER (ORDER BY brand) - 1 AS INT) AS position, brand
FROM (SELECT DISTINCT brand FROM h WHERE brand IS NOT NULL)"""

CATALOG_SUBCATEGORIES_SQL = f"""{_H}
SELECT CAST(row_number() OVER (ORDER BY subcategory) - 1 AS INT) AS position, subcategory
FROM (SELECT DISTINCT subcategory FROM h WHERE subcategory IS NOT NULL)"""

STOCK_BRANDS_SQL = f"""WITH {_S}
SELECT CAST(row_number() OVER (ORDER BY brand) - 1 AS INT) AS position, brand
FROM (SELECT DISTINCT brand FROM s WHERE brand IS NOT NULL)"""

BRAND_SUBCATEGORIES_SQL = f"""{_H}
SELECT brand, CAST(row_number() OVER (PARTITION BY brand ORDER BY subcategory) - 1 AS INT) AS position, subcategory
FROM (SELECT DISTINCT brand, subcategory FROM h WHERE brand IS NOT NULL AND subcategory IS NOT NULL)"""

BRAND_PRODUCTS_SQL = f"""{_H}
SELECT brand, CAST(row_number() OVER (PARTITION BY brand ORDER BY product_name) - 1 AS INT) AS position, product_name
FROM (SELECT DISTINCT brand, product_name FROM h WHERE brand IS NOT NULL AND product_name IS NOT NULL)"""

_FIRST_SEEN = """first_seen AS (
  SELECT h.brand, h.product_name, h.seq AS first_seq, coalesce(h.price, 0.0) AS price
  FROM h JOIN (SELECT brand, product_name, min(seq) AS m FROM h
               WHERE brand IS NOT NULL AND product_name IS NOT NULL GROUP BY brand, product_name) k
    ON h.brand = k.brand AND h.product_name = k.product_name AND h.seq = k.m)"""

CATALOG_MAP_SQL = f"""{_H}, {_FIRST_SEEN}
SELECT brand, CAST(row_number() OVER (PARTITION BY brand ORDER BY first_seq) - 1 AS INT) AS position,
       product_name, price
FROM first_seen"""

CATALOG_PRICE_SQL = f"""{_H}, {_S}, {_FIRST_SEEN}
SELECT s.seq, s.brand, s.product_name, f.price
FROM s LEFT JOIN first_seen f ON s.brand = f.brand AND s.product_name = f.product_name"""

PRODUCT_DETAILS_SQL = f"""{_H}, {_S},
names AS (SELECT DISTINCT product_name FROM s WHERE product_name IS NOT NULL),
first AS (SELECT product_name, min(seq) AS m FROM h WHERE product_name IS NOT NULL GROUP BY product_name),
firstrow AS (SELECT h.product_name, h.product_id, h.price FROM h JOIN first f
             ON h.product_name = f.product_name AND h.seq = f.m)
SELECT n.product_name, f.product_name IS NOT NULL AS found,
       CASE WHEN f.product_name IS NOT NULL THEN f.product_id ELSE 'P0001' END AS product_id,
       CASE WHEN f.product_name IS NOT NULL THEN f.price ELSE 0.0 END AS price
FROM names n LEFT JOIN firstrow f ON n.product_name = f.product_name"""

STORE_DIMENSION_SQL = f"""{_H},
first AS (SELECT store_id, min(seq) AS m FROM h WHERE store_id IS NOT NULL GROUP BY store_id)
SELECT h.store_id, h.region, h.location_detail FROM h JOIN first f ON h.store_id = f.store_id AND h.seq = f.m"""

SERIES_SUMMARY_SQL = f"""{_H}
SELECT store_id, product_id, count(*) AS n_rows, count(units_sold) AS n_labelled,
       coalesce(sum(units_sold), 0.0) AS units, min(date) AS first_date, max(date) AS last_date
FROM h WHERE store_id IS NOT NULL AND product_id IS NOT NULL GROUP BY store_id, product_id"""

DUPLICATE_HISTORY_OBSERVATIONS_SQL = f"""{_H}
SELECT min(seq) AS first_seq, count(*) AS copies, store_id, product_id, date
FROM h
GROUP BY date, store_id, product_id, brand, subcategory, product_name, category, region, location_detail,
         units_sold, inventory_level, price, holiday_promotion
HAVING count(*) >= 2"""

STOCK_VALUE_BY_BRAND_SQL = f"""{_H}, {_S}, {_FIRST_SEEN},
priced AS (SELECT s.*, f.price FROM s LEFT JOIN first_seen f ON s.brand = f.brand AND s.product_name = f.product_name)
SELECT brand, count(*) AS lines, CAST(coalesce(sum(coalesce(stock, 0)), 0) AS BIGINT) AS units,
       count(price) AS priced_lines,
       coalesce(sum(CASE WHEN stock IS NOT NULL AND price IS NOT NULL THEN stock * price END), 0.0) AS value
FROM priced WHERE brand IS NOT NULL GROUP BY brand"""

LOW_STOCK_WITH_PRICE_SQL = f"""{_H}, {_S}, {_FIRST_SEEN}
SELECT s.seq, s.brand, s.product_name, s.stock, f.price
FROM s LEFT JOIN first_seen f ON s.brand = f.brand AND s.product_name = f.product_name
WHERE coalesce(s.stock, 0) < 10"""
