"""Results do not depend on how the input happens to be partitioned."""

import re

from pyspark.sql import functions as F

from conftest import data_dir
from helpers import bag
from shelfcast.operators import catalog as cat
from shelfcast.operators import features as feat
from shelfcast.operators import forecast as fc
from shelfcast.operators import inventory
from shelfcast.plans import closing
from shelfcast.sources import tables
from shelfcast.sources.schemas import DEMAND_HISTORY, STOCK_SHEET


def _both(spark):
    history = tables.history(spark, data_dir("sf0.001"))
    shuffled = history.repartition(17, F.rand(5)).sortWithinPartitions(F.rand(6))
    return history, shuffled


def test_order_sensitive_operators_ignore_partitioning(spark):
    history, shuffled = _both(spark)
    for op in (cat.catalog_map, cat.brand_products, cat.store_dimension, fc.recent_demand, fc.recent_demand_file_order):
        assert bag(op(history).collect()) == bag(op(shuffled).collect()), op.__name__


def test_lags_and_codes_ignore_partitioning(spark):
    history, shuffled = _both(spark)
    rows = history.withColumn("src", F.lit(0))
    other = shuffled.withColumn("src", F.lit(0))

    def features(df):
        positioned = feat.with_positions(feat.labelled(df), feat.series_order())
        return feat.lag_means(positioned, F.lit(1.0), block_rows=500).select("seq", "position", "lag_7", "lag_14")

    assert bag(features(rows).collect()) == bag(features(other).collect())
    assert bag(feat.label_codes(feat.labelled(rows)).collect()) == bag(feat.label_codes(feat.labelled(other)).collect())


def test_store_dimension_reduces_before_it_shuffles(spark):
    history = spark.createDataFrame(
        [("S1", 2, "late", None), ("S1", 1, None, "first"), (None, 0, "none", "none"), ("S2", 3, "x", "y")],
        "store_id string, seq long, region string, location_detail string",
    )
    stores = cat.store_dimension(history)
    assert bag(stores.collect()) == bag([("S1", None, "first"), ("S2", "x", "y")])
    plan = stores._jdf.queryExecution().sparkPlan().toString()
    assert "Join" not in plan and "partial_min_by" in plan


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_duplicates_are_grouped_after_the_shuffle_only(spark):
    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in DEMAND_HISTORY.fields)
    plan = _plan(cat.duplicate_history_observations(spark.createDataFrame([], schema)))
    # Plans are printed from the last step to the first.
    assert plan.count("Exchange") == 1 and "Aggregate" not in plan[plan.index("Exchange"):]


def test_restocking_sends_nothing_through_the_driver(spark):
    stock = spark.createDataFrame([(0, "P", "B", None, None, "x", 1)], STOCK_SHEET)
    totals = spark.createDataFrame([("B", "x", 2), ("B", "y", 3)], "brand string, product_name string, qty long")
    out = inventory.apply_receipt_totals(stock, totals)
    assert "Broadcast" not in _plan(out)
    assert sorted((r.product_name, r.stock) for r in out.collect()) == [("x", 3), ("y", 3)]


def test_new_products_are_found_without_sending_the_history_through_the_driver(spark):
    day = "brand string, product_name string, date string"
    entries = spark.createDataFrame([("B", "x", "2"), ("B", "y", "3"), ("B", "y", "2"), (None, "z", "1")], day)
    out = closing.new_products(entries, spark.createDataFrame([("B", "x", "1"), ("B", "x", "1")], day))
    assert "Broadcast" not in _plan(out)
    assert [tuple(r) for r in out.collect()] == [("B", "y", "2")]


def test_recent_demand_sorts_by_product_before_store(spark):
    # Ids of the few stores would leave most comparisons undecided.
    rows = spark.createDataFrame([("S", "P", 1, 2.0), ("S", "P", 2, 4.0)], "store_id string, product_id string, seq long, units_sold double")
    out = fc.recent_demand_file_order(rows)
    assert re.search(r"Sort \[product_id", _plan(out)) and not re.search(r"Sort \[store_id", _plan(out))
    assert [tuple(r) for r in out.collect()] == [("S", "P", 2, 3.0, 3.0)]
