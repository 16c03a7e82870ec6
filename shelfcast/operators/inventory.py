"""Stock-sheet reports, receipt validation and additive restock.

The stock table has no store column: one row per catalogue line, keyed by
(brand, product_name), and a key may appear on more than one row.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.functions.numbers import safe_ratio
from shelfcast.functions.ordering import global_position
from shelfcast.functions.text import WHITESPACE, digits_to_long, is_decimal_digits, lower_contains, strip

STOCK_COLUMNS = ["seq", "product_id", "brand", "category", "subcategory", "product_name", "stock"]
# Stock below which a line is low.
LOW_STOCK = 10


def stock_ledger(stock: DataFrame) -> DataFrame:
    """Brand, product and stock per sheet row, numbered from 0 in sheet (seq) order."""
    ranked = global_position(stock, [F.col("seq").asc()])
    return ranked.select("seq", "position", "brand", "product_name", "stock")


def stock_status(stock: DataFrame, threshold: int = 10) -> DataFrame:
    """'low' when stock is below ``threshold`` or missing (counted as 0), else 'in-stock'."""
    low = F.coalesce(F.col("stock"), F.lit(0)) < threshold
    return stock.select(
        "seq", "brand", "product_name", "stock", F.when(low, "low").otherwise("in-stock").alias("status")
    )


def search_stock(
    stock: DataFrame,
    query: str | None = "lip",
    brand: str | None = None,
    status: str | None = "low",
    threshold: int = 10,
) -> DataFrame:
    """AND of three optional tests on the status listing; a NULL or empty parameter is no test."""
    rows = stock_status(stock, threshold)
    cond = F.lit(True)
    q = (query or "").strip(WHITESPACE)
    if q:
        hit = lower_contains("brand", q) | lower_contains("product_name", q)
        cond = cond & F.coalesce(hit, F.lit(False))
    if brand:
        cond = cond & F.coalesce(F.col("brand") == F.lit(brand), F.lit(False))
    if status:
        cond = cond & (F.col("status") == F.lit(status))
    return rows.where(cond)


def low_stock_count(stock: DataFrame, threshold: int = 10) -> DataFrame:
    """Rows with a known stock below ``threshold``; missing stock is not counted."""
    return stock.agg(F.count_if(F.col("stock") < threshold).cast("long").alias("n"))


def low_stock_with_price(stock: DataFrame, prices: DataFrame, threshold: int = 10) -> DataFrame:
    """Low-status lines with their catalogue price (``prices`` is catalog_price output)."""
    low = stock_status(stock, threshold).where(F.col("status") == "low")
    return low.join(prices.select("seq", "price"), "seq", "left").select("seq", "brand", "product_name", "stock", "price")


def duplicate_stock_keys(stock: DataFrame) -> DataFrame:
    """(brand, product_name) keys on two or more sheet rows."""
    return (
        stock.where(F.col("brand").isNotNull() & F.col("product_name").isNotNull())
        .groupBy("brand", "product_name")
        .agg(
            F.count(F.lit(1)).alias("n_rows"),
            F.count_distinct("product_id").alias("n_product_ids"),
            F.coalesce(F.sum(F.coalesce("stock", F.lit(0))), F.lit(0)).cast("long").alias("stock_total"),
        )
        .where(F.col("n_rows") >= 2)
    )


def stock_value_by_brand(stock: DataFrame, prices: DataFrame) -> DataFrame:
    """Lines, units and value at first-seen catalogue price, per stock-sheet brand."""
    priced = stock.join(prices.select("seq", "price"), "seq", "left").where(F.col("brand").isNotNull())
    value = F.when(F.col("stock").isNotNull() & F.col("price").isNotNull(), F.col("stock") * F.col("price"))
    return priced.groupBy("brand").agg(
        F.count(F.lit(1)).alias("lines"),
        F.coalesce(F.sum(F.coalesce("stock", F.lit(0))), F.lit(0)).cast("long").alias("units"),
        F.count("price").alias("priced_lines"),
        F.coalesce(F.sum(value), F.lit(0.0)).alias("value"),
    )


def stock_on_hand_by_product(stock: DataFrame) -> DataFrame:
    """Summed stock per non-NULL product id, missing stock as 0."""
    return (
        stock.where(F.col("product_id").isNotNull())
        .groupBy("product_id")
        .agg(F.sum(F.coalesce("stock", F.lit(0))).cast("long").alias("stock"))
    )


# --- receipts -------------------------------------------------------------

def distinct_receipts(receipts: DataFrame) -> DataFrame:
    """One row per receipt_id; redelivered receipts are identical copies."""
    return receipts.dropDuplicates(["receipt_id"])


def receipt_checks(receipts: DataFrame) -> DataFrame:
    """Adds the stripped key, the parsed quantity and ``reason`` (NULL when valid).

    The reason is the first failing test: missing_brand, missing_product,
    bad_quantity (missing, empty, not only Unicode decimal digits, or too large
    for BIGINT).
    """
    qty_text = strip(F.col("quantity_received"))
    qty = digits_to_long(qty_text)
    reason = (
        F.when(strip("brand").isNull(), "missing_brand")
        .when(strip("product_name").isNull(), "missing_product")
        .when(qty_text.isNull() | ~is_decimal_digits(qty_text) | qty.isNull(), "bad_quantity")
    )
    return receipts.select(
        "*",
        strip("brand").alias("key_brand"),
        strip("product_name").alias("key_product_name"),
        qty.alias("qty"),
        reason.alias("reason"),
    )


def rejected_receipts(receipts: DataFrame) -> DataFrame:
    """Distinct invalid receipts with the first failing reason and the raw fields."""
    checked = receipt_checks(distinct_receipts(receipts))
    return checked.where(F.col("reason").isNotNull()).select(
        "receipt_id", "reason", "brand", "product_name", "quantity_received"
    )


def receipt_totals(receipts: DataFrame) -> DataFrame:
    """Valid quantity per stripped (brand, product_name), receipts taken once each."""
    checked = receipt_checks(distinct_receipts(receipts))
    return (
        checked.where(F.col("reason").isNull())
        .groupBy(F.col("key_brand").alias("brand"), F.col("key_product_name").alias("product_name"))
        .agg(F.sum("qty").cast("long").alias("qty"))
    )


def apply_receipt_totals(stock: DataFrame, totals: DataFrame) -> DataFrame:
    """Add each key's received quantity to every stock row of that key; insert unknown keys.

    Restock is additive, so summing a batch per key first gives the same table
    as applying its receipts one by one in time order.  Both sides are shuffled, as a
    broadcast would pass through Spark's driver with each batch.
    """
    matched = stock.join(totals.hint("merge"), ["brand", "product_name"], "left").select(
        "seq",
        "product_id",
        "brand",
        "category",
        "subcategory",
        "product_name",
        F.when(F.col("qty").isNotNull(), F.coalesce("stock", F.lit(0)) + F.col("qty"))
        .otherwise(F.col("stock"))
        .cast("long")
        .alias("stock"),
    )
    known = stock.where(F.col("brand").isNotNull() & F.col("product_name").isNotNull()).select("brand", "product_name")
    inserted = totals.join(known.hint("merge"), ["brand", "product_name"], "left_anti").select(
        F.lit(None).cast("long").alias("seq"),
        F.lit(None).cast("string").alias("product_id"),
        "brand",
        F.lit(None).cast("string").alias("category"),
        F.lit(None).cast("string").alias("subcategory"),
        "product_name",
        F.col("qty").alias("stock"),
    )
    return matched.unionByName(inserted)


def stock_reconciliation(stock: DataFrame, receipts: DataFrame, lines: DataFrame) -> DataFrame:
    """What should be left per product: the sheet's stock plus valid receipts less units sold.

    ``stock`` is the cleaned sheet before all receipts and carts, ``lines`` the priced cart
    lines (checkout_carts).  All three join one signed ledger, which is summed once.
    """
    zero = F.lit(0).cast("long")

    def entries(rows: DataFrame, part: str, amount: Column) -> DataFrame:
        amounts = [(F.coalesce(amount, zero) if p == part else zero).alias(p) for p in ("sheet_stock", "received", "sold")]
        return rows.select("brand", "product_name", *amounts)

    sold = lines.select(strip("brand").alias("brand"), strip("product_name").alias("product_name"), "quantity")
    ledger = (
        entries(stock, "sheet_stock", F.col("stock"))
        .unionByName(entries(receipt_totals(receipts), "received", F.col("qty")))
        .unionByName(entries(sold, "sold", F.col("quantity")))
        .where("brand is not null and product_name is not null")
    )
    sums = [F.sum(c).cast("long").alias(c) for c in ("sheet_stock", "received", "sold")]
    expected = (F.col("sheet_stock") + F.col("received") - F.col("sold")).alias("expected_stock")
    return ledger.groupBy("brand", "product_name").agg(*sums).select("*", expected)


def stock_runout(stock: DataFrame, sales: DataFrame, as_of: dt.date, days: int = 30) -> DataFrame:
    """Days that each product's stock lasts at its selling rate over the ``days`` days up to ``as_of``.

    0.0 without stock; NULL if nothing sold, as the stock then never runs out.  Both
    sides are summed per product before the join, so each sale line counts once.
    """
    end = F.lit(as_of).cast("date")
    zero = F.lit(0).cast("long")
    held = (
        stock.where("brand is not null and product_name is not null")
        .groupBy("brand", "product_name")
        .agg(F.sum(F.coalesce("stock", zero)).alias("stock"))
    )
    sold = (
        sales.where(F.col("date").between(F.date_sub(end, days - 1), end))
        .groupBy("brand", "product_name")
        .agg(F.sum(F.coalesce("quantity", zero)).alias("_sold"))
    )
    units = F.coalesce("_sold", zero)
    lasts = F.when(F.col("stock") <= 0, F.lit(0.0)).when(units > 0, safe_ratio(F.col("stock") * F.lit(float(days)), units))
    return held.join(sold, ["brand", "product_name"], "left").select(
        "brand", "product_name", "stock", units.alias(f"units_{days}d"), lasts.alias("days_left")
    )


def restock(stock: DataFrame, receipts: DataFrame) -> DataFrame:
    """The stock table after applying every valid receipt once."""
    return apply_receipt_totals(stock, receipt_totals(receipts))
