"""Pricing submitted carts into sale lines, and per-cart reports.

A cart is one row with an array of lines.  Per-cart figures use higher-order
array functions on that row, so they need no explode and no shuffle; only the
line listing explodes.  Redelivered carts are identical copies of one
``cart_id`` and are taken once.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.functions.numbers import round_cents
from shelfcast.functions.text import strip_keep_empty

PROMO_CODE = "FESTIVE10"
PROMO_FACTOR = 0.90


def distinct_carts(carts: DataFrame) -> DataFrame:
    return carts.dropDuplicates(["cart_id"])


def promo_factor(code: Column, promo: str = PROMO_CODE, factor: float = PROMO_FACTOR) -> Column:
    """``factor`` when the stripped code equals ``promo`` exactly, else 1.0 (NULL too)."""
    return F.when(strip_keep_empty(code) == F.lit(promo), F.lit(factor)).otherwise(F.lit(1.0))


def line_quantity(q: Column) -> Column:
    """A missing or zero quantity sells one unit."""
    return F.when(q.isNull() | (q == 0), F.lit(1).cast("long")).otherwise(q)


def transaction_id(ts: Column) -> Column:
    """'TX-' and the whole epoch seconds of the checkout time; carts in one second share it."""
    return F.concat(F.lit("TX-"), F.unix_seconds(ts).cast("string"))


def utc_date(ts: Column) -> Column:
    """Calendar date of an instant in UTC, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(ts) / F.lit(86400)).cast("int"))


def cart_lines(carts: DataFrame, deduplicate: bool = True) -> DataFrame:
    """One row per line of each distinct cart, line_no from 0 in array order."""
    if deduplicate:
        carts = distinct_carts(carts)
    return carts.select("*", F.posexplode("cart").alias("line_no", "line")).drop("cart")


def checkout_carts(
    carts: DataFrame,
    promo: str = PROMO_CODE,
    factor: float = PROMO_FACTOR,
    deduplicate: bool = True,
    keep_shade: bool = False,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Priced sale lines: promo applied to the unit price, total unrounded.

    The till stores every line with shade 'Default'; ``keep_shade=True`` keeps
    the chosen shade instead (still 'Default' when none was chosen).  A stream
    passes ``deduplicate=False`` after removing redelivered carts itself.  ``keep``
    names columns of the carts that each line gets too.
    """
    lines = cart_lines(carts, deduplicate)
    qty = line_quantity(F.col("line.quantity"))
    price = F.col("line.price") * promo_factor(F.col("promo_code"), promo, factor)
    return lines.select(
        "cart_id",
        F.col("line_no").cast("int").alias("line_no"),
        transaction_id(F.col("checkout_ts")).alias("tx_id"),
        "username",
        "branch",
        F.col("line.brand").alias("brand"),
        F.col("line.product_name").alias("product_name"),
        (F.coalesce(F.col("line.shade"), F.lit("Default")) if keep_shade else F.lit("Default")).alias("shade"),
        qty.alias("quantity"),
        price.alias("price"),
        (price * qty).alias("total"),
        utc_date(F.col("checkout_ts")).alias("date"),
        *keep,
    )


def cart_subtotals(carts: DataFrame) -> DataFrame:
    """Pre-discount subtotal per line, rounded to cents."""
    lines = cart_lines(carts)
    qty = line_quantity(F.col("line.quantity"))
    return lines.select(
        "cart_id",
        F.col("line_no").cast("int").alias("line_no"),
        round_cents(F.col("line.price") * qty).alias("subtotal"),
    )


def _sum_over_lines(cart: Column, value) -> Column:
    """Sum of ``value(line)`` over the array, ignoring NULL values, 0.0 for none."""
    return F.aggregate(cart, F.lit(0.0), lambda acc, x: acc + F.coalesce(value(x), F.lit(0.0)))


def cart_totals(carts: DataFrame, promo: str = PROMO_CODE, factor: float = PROMO_FACTOR) -> DataFrame:
    """Per distinct cart: lines, units, gross and net value, promo flag."""
    f = promo_factor(F.col("promo_code"), promo, factor)
    cart = F.col("cart")
    return distinct_carts(carts).select(
        "cart_id",
        "branch",
        transaction_id(F.col("checkout_ts")).alias("tx_id"),
        F.size(cart).cast("int").alias("n_lines"),
        F.aggregate(cart, F.lit(0).cast("long"), lambda acc, x: acc + line_quantity(x["quantity"])).alias("units"),
        _sum_over_lines(cart, lambda x: x["price"] * line_quantity(x["quantity"])).alias("gross"),
        _sum_over_lines(cart, lambda x: (x["price"] * f) * line_quantity(x["quantity"])).alias("net"),
        (f == F.lit(factor)).alias("promo_applied"),
    )


def cart_summaries(carts: DataFrame, promo: str = PROMO_CODE, factor: float = PROMO_FACTOR) -> DataFrame:
    return cart_totals(carts, promo, factor).select(
        "cart_id", "tx_id", "n_lines", "units", "gross", "net", "promo_applied"
    )


def shared_transaction_ids(carts: DataFrame) -> DataFrame:
    """Transaction ids held by two or more distinct non-empty carts."""
    return (
        distinct_carts(carts)
        .where(F.size("cart") > 0)
        .groupBy(transaction_id(F.col("checkout_ts")).alias("tx_id"))
        .agg(F.count(F.lit(1)).alias("n_carts"), F.min("cart_id").alias("first_cart_id"))
        .where(F.col("n_carts") >= 2)
    )


def promo_discount_totals(carts: DataFrame, promo: str = PROMO_CODE, factor: float = PROMO_FACTOR) -> DataFrame:
    """Per branch: non-empty carts, discounted carts, gross value and discount given."""
    totals = cart_totals(carts, promo, factor).where(F.col("n_lines") > 0)
    return (
        totals.groupBy("branch")
        .agg(
            F.count(F.lit(1)).alias("carts"),
            F.count_if("promo_applied").alias("discounted_carts"),
            F.sum("gross").alias("gross"),
            F.sum("net").alias("_net"),
        )
        .select("branch", "carts", "discounted_carts", "gross", (F.col("gross") - F.col("_net")).alias("discount"))
    )


def carts_from_json(df: DataFrame, column: str = "cart_json") -> DataFrame:
    """Replace a JSON text column holding a cart's lines with the typed ``cart`` array.

    Malformed text gives a NULL cart, which explodes to no lines.
    """
    from shelfcast.sources.schemas import CART_LINE
    from pyspark.sql.types import ArrayType

    return df.withColumn("cart", F.from_json(F.col(column), ArrayType(CART_LINE))).drop(column)
