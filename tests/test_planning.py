"""Reports that plan ahead: stock run-out, holiday uplift, the brands' outlook, forest settings and the CSV export."""

import datetime as dt

from pyspark.sql import functions as F

from conftest import data_dir
from shelfcast.operators import forecast, inventory
from shelfcast.operators import sales as ops
from shelfcast.plans import sales, training
from shelfcast.sources.schemas import STOCK_SHEET

DAY = dt.date(2026, 6, 30)


def test_stock_lasts_by_recent_sales(spark):
    stock = spark.createDataFrame(
        [("B", "two rows", 4), ("B", "two rows", 6), ("B", "unsold", 5), ("B", "empty", -1), ("B", "unknown", None), (None, "x", 9)],
        "brand string, product_name string, stock long",
    )
    sold = [(DAY, 40), (DAY - dt.timedelta(29), 20), (DAY - dt.timedelta(30), 99), (DAY + dt.timedelta(1), 99), (DAY, None)]
    sales_lines = spark.createDataFrame(
        [("B", "two rows", d, q) for d, q in sold], "brand string, product_name string, date date, quantity long"
    )
    out = {r.product_name: r[2:] for r in inventory.stock_runout(stock, sales_lines, DAY).collect()}
    assert out == {"two rows": (10, 60, 5.0), "unsold": (5, 0, None), "empty": (-1, 0, 0.0), "unknown": (0, 0, 0.0)}


def test_uplift_compares_promotions_with_normal_days(spark):
    rows = [
        ("S", "P", "lips", 2.0, 0), ("S", "P", None, 4.0, 0), ("S", "P", "lips", 6.0, 1),
        ("S", "Q", "lips", 8.0, 1),  # no normal day
        ("S", "R", None, 0.0, 0), ("S", "R", None, 5.0, 1),  # a level of 0
        ("S", "P", "lips", None, 1), ("S", "P", "lips", 9.0, None), (None, "P", "lips", 9.0, 1),
    ]
    history = spark.createDataFrame(rows, "store_id string, product_id string, category string, units_sold double, holiday_promotion int")
    out = {r.category: r[1:] for r in forecast.holiday_uplift(history).collect()}
    assert out == {"lips": (1, 1, 6.0, 3.0, 2.0), None: (1, 1, 5.0, 0.0, None)}


def test_outlook_covers_sixty_days_and_beats_last_week(spark):
    out = sales.forecast_next_30_days(spark, data_dir("sf0.01"))
    error = lambda guess: F.sum((F.col("actual") - F.col(guess)) ** 2)
    inside = F.avg(F.col("actual").between(F.col("low"), F.col("high")).cast("int"))
    ours, naive, covered = out.where("actual is not null").agg(error("forecast"), error("naive"), inside).first()
    assert ours < naive and covered >= 0.8
    assert out.where("not (0 <= low and low <= forecast and forecast <= high and naive is not null)").count() == 0
    per_brand = out.groupBy("brand").agg(F.count_distinct("date").alias("days"), F.count("actual").alias("known"))
    assert {tuple(r) for r in per_brand.select("days", "known").distinct().collect()} == {(60, 30)}


def test_outlook_of_a_short_or_empty_log(spark):
    schema = "date date, brand string, quantity long"
    assert ops.brand_outlook(spark.createDataFrame([], schema)).count() == 0
    out = ops.brand_outlook(spark.createDataFrame([(DAY, "B", 7), (None, "B", 1), (DAY, None, 1)], schema))
    by_day = {r.date: r for r in out.collect()}
    assert len(by_day) == 60
    assert tuple(by_day[DAY])[2:] == (7, 0, 0.0, 0.0, 0.0)
    assert tuple(by_day[DAY + dt.timedelta(7)])[2:] == (None, 7, 7.0, 7.0, 7.0)


def test_a_new_export_takes_the_place_of_the_last(spark):
    folder = data_dir("sf0.001")
    first, second = (training.export_training_csv(spark, folder) for _ in range(2))
    assert first.count() == second.count() == training.training_set(spark, folder).count()


def test_forest_settings_are_compared_on_later_rows(spark):
    folder = data_dir("sf0.001")
    out = training.tune_demand_model(spark, folder, depths=(2, 4), leaf_rows=(2, 20), num_trees=3).collect()
    assert [(r.max_depth, r.min_leaf_rows) for r in out] == [(2, 2), (2, 20), (4, 2), (4, 20)]
    n = training.write_feature_table(spark, folder, "date").where("is_train and usable").count()
    assert {(r.n_fit, r.n_score) for r in out} == {(int(0.8 * n), n - int(0.8 * n))}
    assert [r.r2 for r in out if r.best] == [max(r.r2 for r in out)]
