"""Cart queries: priced sale lines, subtotals, per-cart summaries, promo totals."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfcast.operators import checkout as ops
from shelfcast.plans import ingest
from shelfcast.plans.sql import WS
from shelfcast.sources import tables


def checkout_carts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Submitted carts priced into sale lines with the promo applied, and appended to the sales table, each cart once."""
    carts = tables.carts(spark, tables_dir)
    # The till log goes in first, so that the carts' lines are numbered after it.
    root = ingest.load_sales_table(spark, tables_dir)
    ingest.append_checkout_carts(spark, carts, root)
    return ops.checkout_carts(carts)


def cart_subtotals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pre-discount subtotal per cart line, rounded to cents."""
    return ops.cart_subtotals(tables.carts(spark, tables_dir))


def cart_summaries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One summary per submitted cart."""
    return ops.cart_summaries(tables.carts(spark, tables_dir))


def shared_transaction_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Transaction ids shared by carts checked out in the same second."""
    return ops.shared_transaction_ids(tables.carts(spark, tables_dir))


def promo_discount_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per branch: carts, discounted carts, gross value and discount given."""
    return ops.promo_discount_totals(tables.carts(spark, tables_dir))


_CARTS = f"""c AS (SELECT DISTINCT ON (cart_id) * FROM cart_orders ORDER BY cart_id),
f AS (SELECT *, CASE WHEN trim(promo_code, {WS}) = 'FESTIVE10' THEN 0.9 ELSE 1.0 END AS factor,
             'TX-' || CAST(epoch(checkout_ts) AS BIGINT) AS tx_id FROM c),
l AS (SELECT f.cart_id, f.tx_id, f.username, f.branch, f.factor, f.checkout_ts,
             CAST(u.i - 1 AS INT) AS line_no, f.cart[u.i] AS line
      FROM f, LATERAL (SELECT unnest(range(1, len(f.cart) + 1)) AS i) u),
q AS (SELECT *, CASE WHEN line.quantity IS NULL OR line.quantity = 0 THEN 1 ELSE line.quantity END AS qty FROM l)"""

CHECKOUT_CARTS_SQL = f"""WITH {_CARTS}
SELECT cart_id, line_no, tx_id, username, branch, line.brand AS brand, line.product_name AS product_name,
       'Default' AS shade, CAST(qty AS BIGINT) AS quantity, line.price * factor AS price,
       (line.price * factor) * qty AS total, CAST(timezone('UTC', checkout_ts) AS DATE) AS date
FROM q"""

CART_SUBTOTALS_SQL = f"""WITH {_CARTS}
SELECT cart_id, line_no,
       CAST(round(CAST(CAST(line.price * qty AS VARCHAR) AS DECIMAL(38, 12)), 2) AS DOUBLE) AS subtotal
FROM q"""

_TOTALS = f"""{_CARTS},
t AS (SELECT f.cart_id, f.branch, f.tx_id, f.factor, CAST(len(f.cart) AS INT) AS n_lines,
             coalesce(sum(q.qty), 0) AS units,
             coalesce(sum(q.line.price * q.qty), 0.0) AS gross,
             coalesce(sum((q.line.price * f.factor) * q.qty), 0.0) AS net
      FROM f LEFT JOIN q ON f.cart_id = q.cart_id
      GROUP BY f.cart_id, f.branch, f.tx_id, f.factor, f.cart)"""

CART_SUMMARIES_SQL = f"""WITH {_TOTALS}
SELECT cart_id, tx_id, n_lines, CAST(units AS BIGINT) AS units, gross, net, factor = 0.9 AS promo_applied FROM t"""

SHARED_TRANSACTION_IDS_SQL = f"""WITH {_CARTS}
SELECT tx_id, count(*) AS n_carts, min(cart_id) AS first_cart_id
FROM f WHERE len(cart) > 0 GROUP BY tx_id HAVING count(*) >= 2"""

PROMO_DISCOUNT_TOTALS_SQL = f"""WITH {_TOTALS}
SELECT branch, count(*) AS carts, count(*) FILTER (WHERE factor = 0.9) AS discounted_carts,
       sum(gross) AS gross, sum(gross) - sum(net) AS discount
FROM t WHERE n_lines > 0 GROUP BY branch"""
