"""Catalogue questions answered from the demand history (the master catalogue).

Inputs are the cleaned tables of :mod:`shelfcast.sources.tables`: text is
already stripped and blank text is NULL.  "First seen" always means the row
with the smallest ``seq``, taken with ``min_by`` (a partial aggregate, so a
hot product or brand is combined map-side before any shuffle).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.functions.ordering import global_position, position_in_group


def _sorted_distinct(df: DataFrame, column: str) -> DataFrame:
    values = df.where(F.col(column).isNotNull()).select(column).distinct()
    ranked = global_position(values, [F.col(column).asc()])
    return ranked.select(F.col("position").cast("int").alias("position"), column)


def catalog_brands(history: DataFrame) -> DataFrame:
    """Distinct non-NULL brands, numbered from 0 in code-point order."""
    return _sorted_distinct(history, "brand")


def catalog_subcategories(history: DataFrame) -> DataFrame:
    """Distinct non-NULL subcategories, whether or not the row has a brand."""
    return _sorted_distinct(history, "subcategory")


def stock_brands(stock: DataFrame) -> DataFrame:
    """Distinct non-NULL brands of the stock sheet, narrow rows included."""
    return _sorted_distinct(stock, "brand")


def _sorted_pairs(history: DataFrame, child: str) -> DataFrame:
    pairs = history.where(F.col("brand").isNotNull() & F.col(child).isNotNull()).select("brand", child).distinct()
    ranked = position_in_group(pairs, ["brand"], [F.col(child).asc()])
    return ranked.select("brand", F.col("position").cast("int").alias("position"), child)


def brand_subcategories(history: DataFrame) -> DataFrame:
    """For each brand, its distinct subcategories in code-point order."""
    return _sorted_pairs(history, "subcategory")


def brand_products(history: DataFrame) -> DataFrame:
    """For each brand, its distinct product names in code-point order."""
    return _sorted_pairs(history, "product_name")


def first_seen_products(history: DataFrame) -> DataFrame:
    """One row per (brand, product_name): smallest seq and the price on that row (0.0 if NULL)."""
    return (
        history.where(F.col("brand").isNotNull() & F.col("product_name").isNotNull())
        .groupBy("brand", "product_name")
        .agg(
            F.min("seq").alias("first_seq"),
            F.coalesce(F.min_by("price", "seq"), F.lit(0.0)).alias("price"),
        )
    )


def catalog_map(history: DataFrame) -> DataFrame:
    """Per brand, products in first-seen order with their first-seen price (flat form)."""
    ranked = position_in_group(first_seen_products(history), ["brand"], [F.col("first_seq").asc()])
    return ranked.select("brand", F.col("position").cast("int").alias("position"), "product_name", "price")


def catalog_map_nested(history: DataFrame) -> DataFrame:
    """The same map as one row per brand with an ordered array of {product_name, price}."""
    flat = first_seen_products(history)
    return flat.groupBy("brand").agg(
        F.transform(
            F.sort_array(F.collect_list(F.struct("first_seq", "product_name", "price"))),
            lambda s: F.struct(s["product_name"].alias("product_name"), s["price"].alias("price")),
        ).alias("products")
    )


def product_details(stock: DataFrame, history: DataFrame) -> DataFrame:
    """Product id and price of the first history row with each stock-sheet product name.

    The match ignores brand; a name with no history row gets the form
    defaults ``P0001`` and 0.0 with ``found`` false.
    """
    names = stock.where(F.col("product_name").isNotNull()).select("product_name").distinct()
    first = first_rows(history, "product_name", ["product_id", "price"]).withColumn("_found", F.lit(True))
    joined = names.join(first, "product_name", "left")
    found = F.col("_found").isNotNull()
    return joined.select(
        "product_name",
        found.alias("found"),
        F.when(found, F.col("product_id")).otherwise(F.lit("P0001")).alias("product_id"),
        F.when(found, F.col("price")).otherwise(F.lit(0.0)).alias("price"),
    )


def catalog_price(stock: DataFrame, history: DataFrame) -> DataFrame:
    """Every stock line with the first-seen catalogue price of its (brand, product_name)."""
    prices = first_seen_products(history).select("brand", "product_name", "price")
    return stock.join(prices, ["brand", "product_name"], "left").select("seq", "brand", "product_name", "price")


def first_rows(rows: DataFrame, key: str, columns: list[str]) -> DataFrame:
    """For each non-NULL ``key``, ``columns`` of its row with the smallest seq (seq is unique).

    Each task reduces its rows to one for each key before anything is shuffled.
    """
    first = rows.where(F.col(key).isNotNull()).groupBy(key).agg(F.min_by(F.struct(*columns), "seq").alias("_first"))
    return first.select(key, "_first.*")


def store_dimension(history: DataFrame) -> DataFrame:
    """Region and location of each store, both taken from its first history row."""
    return first_rows(history, "store_id", ["region", "location_detail"])


def series_summary(history: DataFrame) -> DataFrame:
    """Per (store_id, product_id): rows, labelled rows, units and date span."""
    return (
        history.where(F.col("store_id").isNotNull() & F.col("product_id").isNotNull())
        .groupBy("store_id", "product_id")
        .agg(
            F.count(F.lit(1)).alias("n_rows"),
            F.count("units_sold").alias("n_labelled"),
            F.coalesce(F.sum("units_sold"), F.lit(0.0)).alias("units"),
            F.min("date").alias("first_date"),
            F.max("date").alias("last_date"),
        )
    )


def duplicate_history_observations(history: DataFrame) -> DataFrame:
    """Groups of history rows equal in every column but seq (NULL equal to NULL)."""
    from shelfcast.sources.schemas import HISTORY_COLUMNS

    # Nearly all rows differ, so grouping them before the shuffle would fill a task's memory and save nothing.
    # groupBy treats NULLs as one group, which is the NULL-equal-to-NULL rule.
    return (
        history.repartition(*HISTORY_COLUMNS)
        .groupBy(*HISTORY_COLUMNS)
        .agg(F.min("seq").alias("first_seq"), F.count(F.lit(1)).alias("copies"))
        .where(F.col("copies") >= 2)
        .select("first_seq", "copies", "store_id", "product_id", "date")
    )


# Defaults written on a catalogue entry made through the admin form.
ENTRY_DEFAULTS = {
    "category": "makeup",
    "region": "Bagmati",
    "location_detail": "Kathmandu",
    "units_sold": 0.0,
    "inventory_level": 100,
    "holiday_promotion": 0,
}


def catalog_entry_rows(entries: DataFrame, defaults: dict | None = None) -> DataFrame:
    """One zero-sales history row per admin catalogue entry (no duplicate check)."""
    from shelfcast.functions.text import parse_decimal, strip
    from shelfcast.operators.checkout import utc_date

    d = {**ENTRY_DEFAULTS, **(defaults or {})}
    return entries.select(
        "entry_id",
        "entered_at",
        utc_date(F.col("entered_at")).alias("date"),
        strip("store_id").alias("store_id"),
        strip("product_id").alias("product_id"),
        strip("brand").alias("brand"),
        strip("subcategory").alias("subcategory"),
        strip("product_name").alias("product_name"),
        F.lit(d["category"]).alias("category"),
        F.lit(d["region"]).alias("region"),
        F.lit(d["location_detail"]).alias("location_detail"),
        F.lit(float(d["units_sold"])).alias("units_sold"),
        F.lit(int(d["inventory_level"])).cast("long").alias("inventory_level"),
        parse_decimal(F.col("price")).alias("price"),
        F.lit(int(d["holiday_promotion"])).cast("int").alias("holiday_promotion"),
    )
