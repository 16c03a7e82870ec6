"""The demand model's training table: live sales conformed to history rows,
rolling lag means per series, price-to-stock ratio and label codes.

Series order is (store_id, product_id, date, src, seq), NULLs last.  Rows are
numbered once in that total order (``functions.ordering.global_position``);
the positional 80/20 split and the lag windows both reuse that number, so
there is one range shuffle instead of a sort per consumer.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfcast.functions.numbers import safe_ratio
from shelfcast.functions.ordering import global_position
from shelfcast.sources.schemas import HISTORY_COLUMNS

LAG_WINDOWS = (7, 14)
# Rows per window block: bounds the rows one task holds for the lag windows,
# whatever the size of the largest series.
DEFAULT_BLOCK_ROWS = 2_000_000
FEATURE_COLUMNS = [
    "product_code",
    "store_code",
    "price",
    "holiday_promotion",
    "lag_7",
    "lag_14",
    "price_inventory_ratio",
]


def enriched_sales(sales: DataFrame, stock: DataFrame) -> DataFrame:
    """Each sale line joined to every stock row with the same (brand, product_name).

    NULL matches NULL; k matching rows give k output rows, no match keeps the
    line once with NULL catalogue columns.  The null-safe keys still plan as
    an equi-join (hash or sort-merge), never a nested loop.
    """
    catalog = stock.select(
        F.col("brand").alias("s_brand"),
        F.col("product_name").alias("s_product_name"),
        "product_id",
        "category",
        "subcategory",
    )
    cond = sales["brand"].eqNullSafe(catalog["s_brand"]) & sales["product_name"].eqNullSafe(catalog["s_product_name"])
    return sales.join(catalog, cond, "left").drop("s_brand", "s_product_name")


def enrich_sales_products(sales: DataFrame, stock: DataFrame) -> DataFrame:
    return enriched_sales(sales, stock).select("seq", "brand", "product_name", "product_id", "category", "subcategory")


def unmatched_sales_lines(sales: DataFrame, stock: DataFrame) -> DataFrame:
    """Sale lines whose (brand, product_name) is on no stock row (NULL equal to NULL)."""
    keys = stock.select(F.col("brand").alias("s_brand"), F.col("product_name").alias("s_product_name")).distinct()
    cond = sales["brand"].eqNullSafe(keys["s_brand"]) & sales["product_name"].eqNullSafe(keys["s_product_name"])
    return sales.join(keys, cond, "left_anti").select("seq", "brand", "product_name", "quantity")


def conformed_sales(sales: DataFrame, stock: DataFrame, stores: DataFrame) -> DataFrame:
    """Enriched sale lines reshaped into history rows (branch is the store)."""
    lines = enriched_sales(sales, stock)
    return lines.join(stores, lines["branch"] == stores["store_id"], "left").select(
        lines["seq"],
        lines["date"],
        lines["branch"].alias("store_id"),
        lines["product_id"],
        lines["brand"],
        lines["subcategory"],
        lines["product_name"],
        lines["category"],
        stores["region"],
        stores["location_detail"],
        lines["quantity"].cast("double").alias("units_sold"),
        F.lit(0).cast("long").alias("inventory_level"),
        lines["price"],
        F.lit(0).cast("int").alias("holiday_promotion"),
    )


def training_set(history: DataFrame, conformed: DataFrame) -> DataFrame:
    """History (src 0) UNION ALL conformed sales (src 1); nothing is de-duplicated."""
    cols = ["src", "seq", *HISTORY_COLUMNS]
    return history.select(F.lit(0).alias("src"), "*").select(cols).unionByName(
        conformed.select(F.lit(1).alias("src"), "*").select(cols)
    )


def labelled(rows: DataFrame) -> DataFrame:
    return rows.where(F.col("units_sold").isNotNull())


def model_rows(history: DataFrame, sales: DataFrame, stock: DataFrame) -> DataFrame:
    """The labelled rows of :func:`training_set`, with only the columns that the model's features need.

    Names and locations are left out, so sales need no join with the stores.
    """
    lines = enriched_sales(sales, stock).select(
        F.lit(1).alias("src"),
        "seq",
        F.col("branch").alias("store_id"),
        "product_id",
        "date",
        F.col("quantity").cast("double").alias("units_sold"),
        F.lit(0).cast("long").alias("inventory_level"),
        "price",
        F.lit(0).cast("int").alias("holiday_promotion"),
    )
    return labelled(history.withColumn("src", F.lit(0)).select(lines.columns).unionByName(lines))


def global_sales_mean(rows: DataFrame) -> DataFrame:
    """Count and mean of units over labelled rows (one row)."""
    return labelled(rows).agg(F.count(F.lit(1)).alias("n"), F.avg("units_sold").alias("mean"))


def series_order() -> list[Column]:
    return [
        F.col("store_id").asc_nulls_last(),
        F.col("product_id").asc_nulls_last(),
        F.col("date").asc_nulls_last(),
        F.col("src").asc(),
        F.col("seq").asc(),
    ]


def date_order() -> list[Column]:
    return [
        F.col("date").asc_nulls_last(),
        F.col("src").asc(),
        F.col("seq").asc(),
        F.col("product_id").asc_nulls_last(),
    ]


def sort_by_date(rows: DataFrame, *ties: str) -> DataFrame:
    """The training table in date order (missing dates last), ties by source, seq and the columns ``ties``.

    A global sort, planned by Spark as a range-partitioned shuffle; the
    feature plan does not need it, since series positions carry their own order.
    """
    return rows.orderBy(*[F.col(c).asc_nulls_last() for c in ("date", "src", "seq", *ties)])


def with_positions(rows: DataFrame, order: list[Column], name: str = "position") -> DataFrame:
    return global_position(rows, order, name)


def mark_split(positioned: DataFrame, fraction: float = 0.8, position: str = "position") -> DataFrame:
    """``is_train`` for the first floor(fraction * n) positions."""
    n = positioned.agg(F.count(F.lit(1))).scalar()
    return positioned.withColumn("is_train", F.col(position) < F.floor(n * F.lit(fraction)))


def lag_means(
    positioned: DataFrame,
    mean: Column,
    windows: tuple[int, ...] = LAG_WINDOWS,
    block_rows: int = DEFAULT_BLOCK_ROWS,
) -> DataFrame:
    """Mean units of the up-to-k rows just before each row of its series, for k in ``windows``.

    ``positioned`` carries ``position`` in series order, so a series is a run
    of consecutive positions.  Positions are cut into blocks of
    ``block_rows``; the last ``max(windows)`` rows of each block are copied
    into the next block as look-back rows.  A window partitioned by
    (block, store_id, product_id) then sees every earlier row a frame needs,
    and no window partition holds more than ``block_rows + max(windows)``
    rows, even for a series holding a third of the table.  The first row of a
    series, and rows with no store or product, take ``mean``.
    """
    reach = max(windows)
    if block_rows <= reach:
        raise ValueError("block_rows must exceed the longest window")
    home = F.floor(F.col("position") / F.lit(block_rows))
    in_tail = F.pmod(F.col("position"), F.lit(block_rows)) >= F.lit(block_rows - reach)
    blocks = F.when(in_tail, F.array(home, home + 1)).otherwise(F.array(home))
    spread = positioned.withColumn("_home", home).withColumn("_block", F.explode(blocks))
    w = Window.partitionBy("_block", "store_id", "product_id").orderBy("position")
    no_series = F.col("store_id").isNull() | F.col("product_id").isNull()
    out = spread
    for k in windows:
        lag = F.avg("units_sold").over(w.rowsBetween(-k, -1))
        out = out.withColumn(f"lag_{k}", F.when(no_series, mean).otherwise(F.coalesce(lag, mean)))
    return out.where(F.col("_block") == F.col("_home")).drop("_block", "_home")


def label_codes(rows: DataFrame, columns: tuple[str, ...] = ("store_id", "product_id")) -> DataFrame:
    """Integer codes per label column: sorted distinct labels from 0, NULL last.

    Same codes as a label encoder fitted on the labelled rows; the distinct
    label lists are small next to the rows, and numbering them uses the
    partitioned ``global_position``.
    """
    parts = []
    for column in columns:
        labels = rows.select(F.col(column).alias("label")).distinct()
        known = labels.where(F.col("label").isNotNull())
        coded = global_position(known, [F.col("label").asc()], "code")
        n_known = known.agg(F.count(F.lit(1))).scalar()
        null_row = labels.where(F.col("label").isNull()).select("label", n_known.alias("code"))
        parts.append(
            coded.unionByName(null_row).select(
                F.lit(column).alias("label_column"), "label", F.col("code").cast("int").alias("code")
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def attach_codes(rows: DataFrame, codes: DataFrame, column: str, code_name: str) -> DataFrame:
    """Left join the code of ``column``; NULL labels take the NULL label's code."""
    c = codes.where(F.col("label_column") == column).select(F.col("label").alias("_label"), F.col("code").alias(code_name))
    return rows.join(c, rows[column].eqNullSafe(c["_label"]), "left").drop("_label")


def price_inventory_ratio(price: Column, stock: Column) -> Column:
    """price / (stock + 1); NULL when stock is -1 or either side is NULL."""
    return safe_ratio(price, stock + F.lit(1))


def training_features(
    rows: DataFrame,
    codes: DataFrame,
    mean: Column,
    block_rows: int = DEFAULT_BLOCK_ROWS,
) -> DataFrame:
    """Feature table over labelled rows that already carry ``position`` in series order."""
    lagged = lag_means(rows, mean, LAG_WINDOWS, block_rows)
    coded = attach_codes(attach_codes(lagged, codes, "store_id", "store_code"), codes, "product_id", "product_code")
    ratio = price_inventory_ratio(F.col("price"), F.col("inventory_level"))
    feats = coded.withColumn("price_inventory_ratio", ratio)
    usable = F.col("units_sold").isNotNull()
    for c in FEATURE_COLUMNS:
        usable = usable & F.col(c).isNotNull()
    return feats.withColumn("usable", usable)
