"""The demand forest on a planted signal: accuracy, save/load round trip, missing model."""

import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from shelfcast.operators import forecast as fc
from shelfcast.operators.features import FEATURE_COLUMNS

SMALL = fc.ForestParams(num_trees=12, max_depth=6, trees_per_part=5)


def _planted(spark):
    # Invented demand: units = 10 + 2 * product + 15 * holiday + noise of +-2.
    rnd = random.Random(42)
    rows = []
    for store in range(5):
        for product in range(20):
            for day in range(120):
                holiday = 1 if day % 30 < 8 else 0
                units = 10 + 2 * product + 15 * holiday + rnd.uniform(-2, 2)
                rows.append((store, product, rnd.uniform(5, 50), holiday, 20.0, 20.0, rnd.uniform(0, 1), units, day))
    cols = "store_code int, product_code int, price double, holiday_promotion int, lag_7 double, lag_14 double, price_inventory_ratio double, units_sold double, day int"
    return spark.createDataFrame(rows, cols)


def test_forest_beats_the_mean_and_reloads(spark, scratch):
    data = _planted(spark)
    train, valid = data.where("day < 96"), data.where("day >= 96")
    model = fc.fit_demand_model(train, SMALL, f"{scratch}/parts")
    scored = fc.predict(model, valid)
    r2 = fc.r2(scored).first()["r2"]
    assert r2 > 0.8
    codes = spark.createDataFrame([("store_id", "S1", 0)], "label_column string, label string, code int")
    fc.save_bundle(model, codes, 25.0, SMALL, f"{scratch}/model")
    bundle = fc.load_bundle(spark, f"{scratch}/model")
    again = fc.predict(bundle.model, valid).select("day", "store_code", "product_code", F.col("prediction").alias("p2"))
    joined = scored.join(again, ["day", "store_code", "product_code"])
    assert joined.where(F.abs(F.col("prediction") - F.col("p2")) > 1e-9).count() == 0
    assert bundle.mean == 25.0 and fc.bundle_params(spark, bundle.path) == SMALL
    assert set(FEATURE_COLUMNS) <= set(data.columns)


def test_a_stopped_fit_goes_on_with_the_missing_parts(spark, scratch):
    data = _planted(spark)
    # The first part is the same in a forest of any size.
    first = fc.fit_demand_model(data, fc.ForestParams(num_trees=5, max_depth=6, trees_per_part=5), scratch).parts
    whole = fc.fit_demand_model(data, SMALL, scratch).parts
    assert len(whole) == 3 and whole[:1] == first
    assert fc.fit_demand_model(data, SMALL, scratch).parts == whole


def test_passes_give_the_mean_over_all_trees(spark, scratch, monkeypatch):
    data = _planted(spark)
    forest = fc.fit_demand_model(data, SMALL, scratch)
    at_once = {tuple(r)[:-1]: r.prediction for r in fc.predict(forest, data).collect()}
    monkeypatch.setattr(fc, "NODES_PER_PASS", 1)
    one_by_one = fc.predict(forest, data)
    assert one_by_one.columns == [*data.columns, "prediction"]
    assert all(abs(at_once[tuple(r)[:-1]] - r.prediction) < 1e-9 for r in one_by_one.collect())
    parts = [fc.predict(fc.DemandForest((p,)), data.limit(1)).first().prediction for p in forest.parts]
    want = (5 * parts[0] + 5 * parts[1] + 2 * parts[2]) / 12
    row = fc.predict(forest, data.limit(1)).first()
    assert abs(row.prediction - want) < 1e-9


def test_a_deep_forest_needs_few_passes_over_its_rows(spark, scratch):
    # Each level of each tree as a job of its own would be hundreds.
    data = _planted(spark)
    spark.sparkContext.setJobGroup("deep-forest", "fit")
    try:
        fc.fit_demand_model(data, fc.ForestParams(num_trees=20, max_depth=18, trees_per_part=2), scratch)
        jobs = spark.sparkContext.statusTracker().getJobIdsForGroup("deep-forest")
    finally:
        spark.sparkContext._jsc.clearJobGroup()
    assert 0 < len(jobs) <= 100


def test_forests_fitted_together_share_their_rows(spark, scratch, monkeypatch):
    data = _planted(spark)
    settings = [fc.ForestParams(num_trees=3, max_depth=depth) for depth in (3, 6)]
    alone = [fc.fit_demand_model(data, p, f"{scratch}/alone-{p.max_depth}") for p in settings]
    stored, store = [], fc.materialize
    monkeypatch.setattr(fc, "materialize", lambda df: stored.append(df) or store(df))
    together = fc.fit_demand_models(data, {f"{scratch}/{p.max_depth}": p for p in settings})
    assert len(stored) == 1
    for one, other in zip(alone, together):
        trees = [sorted(map(tuple, spark.read.parquet(*f.parts).collect())) for f in (one, other)]
        assert trees[0] == trees[1]


def test_missing_model_is_an_error(spark, scratch):
    with pytest.raises(FileNotFoundError):
        fc.load_bundle(spark, f"{scratch}/no-model-here")
