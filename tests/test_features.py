"""Lag windows, series split and recent demand on series built here."""

import datetime as dt
import random

from pyspark.sql import Window
from pyspark.sql import functions as F

from conftest import data_dir
from helpers import bag
from shelfcast.operators import features as feat
from shelfcast.operators import forecast as fc
from shelfcast.plans.training import TrainingInputs


def _series(spark):
    day = dt.date(2024, 1, 1)
    rows = [(0, i, day + dt.timedelta(days=i), "S1", "A", float(i)) for i in range(1, 17)]
    rows.append((0, 100, day, "S2", "B", 34.0))
    return spark.createDataFrame(rows, "src int, seq long, date date, store_id string, product_id string, units_sold double")


def test_lag_means_worked_example(spark):
    rows = _series(spark)
    mean = rows.agg(F.avg("units_sold")).scalar()
    positioned = feat.with_positions(rows, feat.series_order())
    got = {r["seq"]: (r["lag_7"], r["lag_14"]) for r in feat.lag_means(positioned, mean, block_rows=20).collect()}
    assert got[1] == (10.0, 10.0) and got[100] == (10.0, 10.0)
    assert got[2] == (1.0, 1.0)
    assert got[9] == (5.0, 4.5)
    assert got[16] == (12.0, 8.5)


def test_blocked_lags_equal_plain_window(spark):
    rnd = random.Random(3)
    rows = []
    for i in range(2500):
        store = "S1" if rnd.random() < 0.4 else rnd.choice(["S2", "S3", None])
        product = "P1" if rnd.random() < 0.5 else rnd.choice(["P2", "P3", None])
        date = None if rnd.random() < 0.02 else dt.date(2024, 1, 1) + dt.timedelta(days=rnd.randint(0, 60))
        rows.append((rnd.randint(0, 1), i, date, store, product, float(rnd.randint(0, 20))))
    df = spark.createDataFrame(rows, "src int, seq long, date date, store_id string, product_id string, units_sold double")
    mean = 7.5
    positioned = feat.with_positions(df, feat.series_order())
    # Blocks of 40 rows force most series across several blocks.
    blocked = {r["seq"]: (r["lag_7"], r["lag_14"]) for r in feat.lag_means(positioned, F.lit(mean), block_rows=40).collect()}
    w = Window.partitionBy("store_id", "product_id").orderBy(*feat.series_order())
    no_series = F.col("store_id").isNull() | F.col("product_id").isNull()
    plain = df.select(
        "seq",
        *[
            F.when(no_series, F.lit(mean)).otherwise(F.coalesce(F.avg("units_sold").over(w.rowsBetween(-k, -1)), F.lit(mean))).alias(f"l{k}")
            for k in (7, 14)
        ],
    )
    want = {r["seq"]: (r["l7"], r["l14"]) for r in plain.collect()}
    assert blocked.keys() == want.keys()
    for k in want:
        assert abs(blocked[k][0] - want[k][0]) < 1e-9 and abs(blocked[k][1] - want[k][1]) < 1e-9


def test_split_and_recent_demand(spark):
    rows = _series(spark)
    split = feat.mark_split(feat.with_positions(rows, feat.series_order()))
    flags = {r["seq"]: r["is_train"] for r in split.collect()}
    assert sum(flags.values()) == 13
    assert [flags[s] for s in (14, 15, 16, 100)] == [False, False, False, False]
    recent = {r["store_id"]: (r["lag_7"], r["lag_14"], r["n_rows"]) for r in fc.recent_demand(rows.withColumn("brand", F.lit(None))).collect()}
    assert recent["S1"] == (13.0, 9.5, 16) and recent["S2"] == (34.0, 34.0, 1)


def test_label_codes_sort_by_code_point_and_put_null_last(spark):
    df = spark.createDataFrame([("P2",), ("P10",), ("P1",), (None,), ("P2",)], "product_id string").withColumn("store_id", F.lit("S1"))
    codes = {r["label"]: r["code"] for r in feat.label_codes(df, ("product_id",)).collect()}
    assert codes == {"P1": 0, "P10": 1, "P2": 2, None: 3}


def test_model_rows_are_the_labelled_training_rows(spark):
    inputs = TrainingInputs.load(spark, data_dir("sf0.001"))
    rows = inputs.model_rows()
    assert bag(rows.collect()) == bag(feat.labelled(inputs.rows()).select(rows.columns).collect())
