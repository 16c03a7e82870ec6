"""Sales reports over the till log: units by day, brand, branch and subcategory."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.operators import baskets
from shelfcast.operators import features as feat
from shelfcast.operators import sales as ops
from shelfcast.plans.sql import clean_sales, clean_stock
from shelfcast.sources import tables

# The last business day of the till log, the default reporting day.
AS_OF = dt.date(2026, 6, 30)


def units_today(spark: SparkSession, tables_dir: str, as_of: dt.date = AS_OF) -> DataFrame:
    """Units sold on one business day across all branches."""
    return ops.units_today(tables.sales(spark, tables_dir), as_of)


def units_by_brand(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All-time units per brand across all branches."""
    return ops.units_by_brand(tables.sales(spark, tables_dir))


def units_by_subcategory(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Units per subcategory as the raw log reports them (all in the default group)."""
    return ops.units_by_subcategory(tables.sales(spark, tables_dir))


def daily_units(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Units per calendar day over the whole log."""
    return ops.daily_units(tables.sales(spark, tables_dir))


def trend_30d(spark: SparkSession, tables_dir: str, as_of: dt.date = AS_OF) -> DataFrame:
    """Thirty-day zero-filled unit trend ending at ``as_of``, labelled for a chart."""
    return ops.trend_30d(tables.sales(spark, tables_dir), as_of)


def brand_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each brand's share of all units sold."""
    return ops.brand_share(tables.sales(spark, tables_dir))


def store_brand_units(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Units per branch and brand."""
    return ops.store_brand_units(tables.sales(spark, tables_dir))


def daily_brand_units(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Units per day and brand."""
    return ops.daily_brand_units(tables.sales(spark, tables_dir))


def daily_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines, units and money taken per day."""
    return ops.daily_revenue(tables.sales(spark, tables_dir))


def dashboard_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The dashboard record: units per day, units per brand, low-stock line count."""
    return ops.dashboard_metrics(tables.sales(spark, tables_dir), tables.stock(spark, tables_dir))


def _subcategory_copies(spark: SparkSession, tables_dir: str, keys: list[str]) -> DataFrame:
    """Units per sale key, spread over every matching stock row's subcategory.

    Lines are summed per (keys, brand, product_name) before the join, so the
    join sees one row per distinct key instead of one per line.
    """
    sales = tables.sales(spark, tables_dir)
    per_key = sales.groupBy(*keys, "brand", "product_name").agg(
        F.sum(F.coalesce("quantity", F.lit(0))).cast("long").alias("units")
    )
    stock = tables.stock(spark, tables_dir).select("brand", "product_name", "subcategory", "seq", "product_id", "category")
    copies = feat.enriched_sales(per_key.withColumn("seq", F.lit(None).cast("long")), stock.drop("seq"))
    return copies.select(*keys, F.coalesce("subcategory", F.lit("Other")).alias("subcategory"), "units")


def units_by_catalog_subcategory(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Units per real catalogue subcategory, matching each line to the stock sheet."""
    copies = _subcategory_copies(spark, tables_dir, [])
    return copies.groupBy("subcategory").agg(F.sum("units").cast("long").alias("units"))


def daily_subcategory_units(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Units per day and real catalogue subcategory."""
    copies = _subcategory_copies(spark, tables_dir, ["date"]).where(F.col("date").isNotNull())
    return copies.groupBy("date", "subcategory").agg(F.sum("units").cast("long").alias("units"))


_L = f"WITH l AS ({clean_sales()})"
_U = "CAST(coalesce(sum(coalesce(quantity, 0)), 0) AS BIGINT)"

def bought_together(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pairs of products that customers buy in one basket."""
    return baskets.bought_together(tables.sales(spark, tables_dir))


def forecast_next_30_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each brand's expected units for the next 30 days, and how the same forecast did on the last 30."""
    return ops.brand_outlook(tables.sales(spark, tables_dir))


UNITS_TODAY_SQL = f"""{_L}
SELECT DATE '2026-06-30' AS as_of, {_U} AS units FROM l WHERE date = DATE '2026-06-30'"""

UNITS_BY_BRAND_SQL = f"""{_L}
SELECT brand, {_U} AS units FROM l WHERE brand IS NOT NULL GROUP BY brand"""

UNITS_BY_SUBCATEGORY_SQL = f"""{_L}
SELECT 'Other' AS subcategory, {_U} AS units FROM l GROUP BY ALL HAVING count(*) > 0"""

DAILY_UNITS_SQL = f"""{_L}
SELECT date, {_U} AS units FROM l WHERE date IS NOT NULL GROUP BY date"""

TREND_30D_SQL = f"""{_L},
cal AS (SELECT CAST(i AS INT) AS position, CAST(DATE '2026-06-30' - INTERVAL (29 - i) DAY AS DATE) AS date
        FROM range(30) t(i))
SELECT c.position, c.date, strftime(c.date, '%m/%d') AS label,
       CAST(coalesce(sum(coalesce(l.quantity, 0)), 0) AS BIGINT) AS units
FROM cal c LEFT JOIN l ON l.date = c.date GROUP BY c.position, c.date"""

BRAND_SHARE_SQL = f"""{_L},
b AS (SELECT brand, {_U} AS units FROM l WHERE brand IS NOT NULL GROUP BY brand)
SELECT brand, units, CASE WHEN (SELECT sum(units) FROM b) = 0 THEN NULL
                          ELSE units / (SELECT sum(units) FROM b) END AS share
FROM b"""

STORE_BRAND_UNITS_SQL = f"""{_L}
SELECT branch, brand, {_U} AS units FROM l WHERE branch IS NOT NULL AND brand IS NOT NULL GROUP BY branch, brand"""

DAILY_BRAND_UNITS_SQL = f"""{_L}
SELECT date, brand, {_U} AS units FROM l WHERE date IS NOT NULL AND brand IS NOT NULL GROUP BY date, brand"""

DAILY_REVENUE_SQL = f"""{_L}
SELECT date, count(*) AS lines, {_U} AS units, coalesce(sum(total), 0.0) AS revenue
FROM l WHERE date IS NOT NULL GROUP BY date"""

_COPIES = f"""{_L}, s AS ({clean_stock()}),
c AS (SELECT l.date, coalesce(s.subcategory, 'Other') AS subcategory, l.quantity
      FROM l LEFT JOIN s ON l.brand IS NOT DISTINCT FROM s.brand
                        AND l.product_name IS NOT DISTINCT FROM s.product_name)"""

UNITS_BY_CATALOG_SUBCATEGORY_SQL = f"""{_COPIES}
SELECT subcategory, {_U} AS units FROM c GROUP BY subcategory"""

DAILY_SUBCATEGORY_UNITS_SQL = f"""{_COPIES}
SELECT date, subcategory, {_U} AS units FROM c WHERE date IS NOT NULL GROUP BY date, subcategory"""

DASHBOARD_METRICS_SQL = f"""{_L}, s AS ({clean_stock()}),
d AS (SELECT strftime(date, '%Y-%m-%d') AS k, {_U} AS v FROM l WHERE date IS NOT NULL GROUP BY date),
b AS (SELECT brand AS k, {_U} AS v FROM l WHERE brand IS NOT NULL GROUP BY brand)
SELECT (SELECT map_from_entries(list({{'k': k, 'v': v}})) FROM d) AS trend,
       (SELECT map_from_entries(list({{'k': k, 'v': v}})) FROM b) AS brands,
       (SELECT count(*) FILTER (WHERE stock < 10) FROM s) AS low_stock_items"""

BOUGHT_TOGETHER_SQL = f"""WITH l AS ({clean_sales()}),
h AS (SELECT DISTINCT tx_id, username, branch, brand, product_name FROM l
      WHERE tx_id IS NOT NULL AND brand IS NOT NULL AND product_name IS NOT NULL),
p AS (SELECT brand, product_name, count(*) AS n FROM h GROUP BY ALL),
t AS (SELECT count(*) AS n FROM (SELECT DISTINCT tx_id, username, branch FROM h)),
ab AS (SELECT a.brand AS brand_a, a.product_name AS product_a, b.brand AS brand_b, b.product_name AS product_b, count(*) AS baskets
       FROM h a JOIN h b ON a.tx_id = b.tx_id AND a.username IS NOT DISTINCT FROM b.username
         AND a.branch IS NOT DISTINCT FROM b.branch AND (a.brand, a.product_name) < (b.brand, b.product_name)
       GROUP BY ALL)
SELECT ab.*, pa.n AS baskets_a, pb.n AS baskets_b, baskets * t.n / (pa.n * pb.n) AS lift
FROM ab CROSS JOIN t JOIN p pa ON pa.brand = brand_a AND pa.product_name = product_a
JOIN p pb ON pb.brand = brand_b AND pb.product_name = product_b"""
