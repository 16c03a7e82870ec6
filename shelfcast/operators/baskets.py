"""Which products are bought together."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Products of one basket that meet in a task; larger baskets are paired block by block.
BLOCK = 500


def bought_together(lines: DataFrame, block: int = BLOCK) -> DataFrame:
    """Pairs of products that share a basket, with their counts and lift.

    A basket is all ``lines`` (cleaned till lines) with one tx_id, username and branch; a
    product counts once in it.  Lines without tx_id, brand or product name are left out.
    """
    basket = F.to_json(F.struct("tx_id", "username", "branch"))
    product = F.struct("brand", "product_name")
    known = lines.where("tx_id is not null and brand is not null and product_name is not null")
    held = known.select(basket.alias("basket"), product.alias("product")).distinct()
    singles = held.groupBy("product").agg(F.count(F.lit(1)).alias("baskets"))
    total = held.select("basket").distinct().agg(F.count(F.lit(1))).scalar()

    # A basket of k blocks gives k(k+1)/2 pairs of blocks, which spread over the tasks.
    sizes = held.groupBy("basket").agg(F.ceil(F.count(F.lit(1)) / block).alias("blocks")).where("blocks > 0")
    placed = held.join(sizes, "basket").withColumn("own", F.pmod(F.xxhash64("product"), "blocks"))
    left = placed.select("basket", F.col("own").alias("i"), F.explode(F.sequence("own", F.col("blocks") - 1)).alias("j"), F.col("product").alias("a"))
    right = placed.select("basket", F.explode(F.sequence(F.lit(0).cast("long"), "own")).alias("i"), F.col("own").alias("j"), F.col("product").alias("b"))
    pairs = left.join(right, ["basket", "i", "j"]).where("i < j or a < b").where("a <> b")
    counted = pairs.groupBy(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).agg(F.count(F.lit(1)).alias("baskets"))

    of = lambda side: singles.select(F.col("product").alias(side), F.col("baskets").alias(f"baskets_{side}"))
    return counted.join(of("a"), "a").join(of("b"), "b").select(
        F.col("a.brand").alias("brand_a"),
        F.col("a.product_name").alias("product_a"),
        F.col("b.brand").alias("brand_b"),
        F.col("b.product_name").alias("product_b"),
        "baskets",
        "baskets_a",
        "baskets_b",
        (F.col("baskets") * total / (F.col("baskets_a") * F.col("baskets_b"))).alias("lift"),
    )
