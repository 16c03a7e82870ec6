"""Closing business days: a day's carts, stock receipts and catalogue entries go into the stored tables.

Days close in order.  Each adds its sale lines to the sales table, its entries to the
history and one stock snapshot, puts invalid receipts into the quarantine, and leaves a row
in the table of closed days.  A later run takes up the days after the last closed one; a
stopped run goes on where it was, as no step adds anything twice.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, DoubleType, LongType, StructField, StructType

from shelfcast.operators import catalog as cat
from shelfcast.operators import checkout as co
from shelfcast.operators import inventory as inv
from shelfcast.plans import ingest
from shelfcast.plans.checkout import CHECKOUT_CARTS_SQL
from shelfcast.plans.sql import clean_history, clean_stock, strip
from shelfcast.sources import schemas, snapshots, tables
from shelfcast.sources.workspace import workspace

CLOSED_DAYS = StructType(
    [
        StructField("day", DateType()),
        StructField("carts", LongType()),
        StructField("lines", LongType()),
        StructField("units", LongType()),
        StructField("revenue", DoubleType()),
        StructField("receipts", LongType()),
        StructField("rejected", LongType()),
        StructField("units_received", LongType()),
        StructField("low_stock_items", LongType()),
        StructField("new_products", LongType()),
    ]
)


def close_business_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What came in on each day: carts and sales, receipts, low stock at its end, and new products."""
    root = workspace(spark, tables_dir, "business-days")
    if snapshots.version_path(spark, f"{root}/stock", 0) is None:
        ingest.write_stock_snapshot(tables.stock(spark, tables_dir), f"{root}/stock", 0)
    return close_days(
        tables.carts(spark, tables_dir),
        tables.receipts(spark, tables_dir),
        tables.catalog_entries(spark, tables_dir),
        tables.history(spark, tables_dir),
        ingest.load_sales_table(spark, tables_dir),
        root,
    )


def new_products(entries: DataFrame, known: DataFrame) -> DataFrame:
    """Products of ``entries`` that the history ``known`` lacks, each with the day of its first entry.

    Both sides are shuffled, as a broadcast of the history would pass through Spark's driver.
    """
    product = ["brand", "product_name"]
    first = entries.where("brand is not null and product_name is not null").groupBy(*product).agg(F.min("date").alias("day"))
    return first.join(known.select(*product).distinct().hint("merge"), product, "left_anti")


def close_days(
    carts: DataFrame, receipts: DataFrame, entries: DataFrame, history: DataFrame, sales_root: str, root: str
) -> DataFrame:
    """Close all days of the three feeds after the last closed one, and return every closed day.

    A row belongs to the UTC day on which it arrived.  ``history`` is the catalogue that the entries extend;
    ``root`` holds stock snapshot 0 at first, and then all that closing writes but for the sale lines.
    """
    spark = carts.sparkSession
    closed = snapshots.read_all(spark, f"{root}/days", CLOSED_DAYS)
    last, n_closed = closed.agg(F.max("day"), F.count("day")).first()

    def fresh(feed: DataFrame, arrival: str) -> DataFrame:
        dated = feed.withColumn("day", co.utc_date(F.col(arrival)))
        return dated if last is None else dated.where(F.col("day") > F.lit(last))

    carts, receipts, entries = fresh(carts, "received_at"), fresh(receipts, "received_at"), fresh(entries, "entered_at")
    arrived = reduce(DataFrame.union, [feed.select("day") for feed in (carts, receipts, entries)])
    # One entry for each day of trading.
    days = [r.day for r in arrived.where("day is not null").distinct().orderBy("day").collect()]
    if not days:
        return closed
    for batch, day in enumerate(days, n_closed):
        ingest.restock_batch(spark, receipts.where(F.col("day") == F.lit(day)), f"{root}/stock", batch, f"{root}/rejected")
    ingest.append_checkout_carts(spark, carts, sales_root)
    ingest.append_catalog_entries_to(spark, entries, f"{root}/history", history)

    known = ingest.read_history_table(spark, f"{root}/history", history)
    known = known.where("entry_id is null" if last is None else F.col("entry_id").isNull() | (F.col("date") <= F.lit(last)))
    stock = snapshots.read_versions(spark, f"{root}/stock", schemas.STOCK_SHEET, n_closed + 1, n_closed + len(days))
    figures = [
        co.distinct_carts(carts).groupBy("day").agg(F.count(F.lit(1)).alias("carts")),
        co.checkout_carts(carts, keep=["day"])
        .groupBy("day")
        .agg(F.count(F.lit(1)).alias("lines"), F.sum("quantity").alias("units"), F.sum("total").alias("revenue")),
        inv.receipt_checks(inv.distinct_receipts(receipts))
        .groupBy("day")
        .agg(
            F.count_if(F.col("reason").isNull()).alias("receipts"),
            F.count("reason").alias("rejected"),
            F.sum(F.when(F.col("reason").isNull(), F.col("qty"))).alias("units_received"),
        ),
        new_products(cat.catalog_entry_rows(entries), known).groupBy("day").agg(F.count(F.lit(1)).alias("new_products")),
    ]
    report = spark.createDataFrame(list(enumerate(days, n_closed + 1)), "version long, day date").join(
        stock.groupBy("version").agg(F.count_if(F.col("stock") < inv.LOW_STOCK).alias("low_stock_items")), "version", "left"
    )
    report = reduce(lambda rows, part: rows.join(part, "day", "left"), figures, report).fillna(0)
    snapshots.write_version(report.select(*CLOSED_DAYS.fieldNames()).coalesce(1), f"{root}/days", n_closed + 1)
    return snapshots.read_all(spark, f"{root}/days", CLOSED_DAYS)


CLOSE_BUSINESS_DAYS_SQL = f"""WITH s AS (SELECT *, row_number() OVER () AS line FROM ({clean_stock()})),
c AS (SELECT DISTINCT ON (cart_id) cart_id, CAST(timezone('UTC', received_at) AS DATE) AS day FROM cart_orders ORDER BY cart_id),
l AS (SELECT c.day, x.quantity, x.total FROM ({CHECKOUT_CARTS_SQL}) x JOIN c USING (cart_id)),
r AS (SELECT {strip('brand')} AS brand, {strip('product_name')} AS product_name, {strip('quantity_received')} AS qt,
             CAST(timezone('UTC', received_at) AS DATE) AS day
      FROM (SELECT DISTINCT ON (receipt_id) * FROM stock_receipts ORDER BY receipt_id)),
v AS (SELECT brand, product_name, day, CAST({ingest._digits_sql('qt')} AS BIGINT) AS qty FROM r
      WHERE brand IS NOT NULL AND product_name IS NOT NULL AND regexp_full_match(qt, '\\p{{Nd}}+')),
e AS (SELECT {strip('brand')} AS brand, {strip('product_name')} AS product_name,
             CAST(timezone('UTC', entered_at) AS DATE) AS day FROM catalog_entries),
h AS ({clean_history()}),
p AS (SELECT min(day) AS day FROM e WHERE brand IS NOT NULL AND product_name IS NOT NULL
        AND NOT EXISTS (SELECT 1 FROM h WHERE h.brand = e.brand AND h.product_name = e.product_name)
      GROUP BY brand, product_name),
d AS (SELECT day FROM c UNION SELECT day FROM r UNION SELECT day FROM e),
t AS (SELECT d.day, CASE WHEN count(v.qty) > 0 THEN coalesce(any_value(s.stock), 0) + sum(v.qty) ELSE any_value(s.stock) END AS stock
      FROM d CROSS JOIN s LEFT JOIN v ON v.brand = s.brand AND v.product_name = s.product_name AND v.day <= d.day
      GROUP BY d.day, s.line
      UNION ALL SELECT d.day, sum(v.qty) FROM d JOIN v ON v.day <= d.day
      WHERE NOT EXISTS (SELECT 1 FROM s WHERE s.brand = v.brand AND s.product_name = v.product_name)
      GROUP BY d.day, v.brand, v.product_name)
SELECT day, (SELECT count(*) FROM c WHERE c.day = d.day) AS carts, (SELECT count(*) FROM l WHERE l.day = d.day) AS lines,
       CAST(coalesce((SELECT sum(quantity) FROM l WHERE l.day = d.day), 0) AS BIGINT) AS units,
       coalesce((SELECT sum(total) FROM l WHERE l.day = d.day), 0.0) AS revenue,
       (SELECT count(*) FROM v WHERE v.day = d.day) AS receipts,
       (SELECT count(*) FROM r WHERE r.day = d.day) - (SELECT count(*) FROM v WHERE v.day = d.day) AS rejected,
       CAST(coalesce((SELECT sum(qty) FROM v WHERE v.day = d.day), 0) AS BIGINT) AS units_received,
       (SELECT count(*) FROM t WHERE t.day = d.day AND stock < 10) AS low_stock_items,
       (SELECT count(*) FROM p WHERE p.day = d.day) AS new_products
FROM d"""
