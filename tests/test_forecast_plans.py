"""Model-backed queries on the small tables: consistency with their own model and with each other."""

import shutil
import tempfile

import pytest

from conftest import data_dir
from shelfcast.plans import training
from shelfcast.sources import tables


@pytest.fixture(scope="module", autouse=True)
def saved_model(spark):
    training.train_demand_model(spark, data_dir("sf0.001"))


@pytest.mark.parametrize(
    "query",
    [training.holdout_r2],
)
def test_scoring_without_a_saved_model_is_an_error(spark, query):
    untrained = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    shutil.copytree(data_dir("sf0.001"), untrained, dirs_exist_ok=True)
    with pytest.raises(FileNotFoundError):
        query(spark, untrained)


def test_holdout_r2_equals_training_report(spark):
    folder = data_dir("sf0.001")
    report = training.train_demand_model(spark, folder).first()
    holdout = training.holdout_r2(spark, folder).first()
    assert report["n_valid"] == holdout["n_valid"] and report["n_train"] + report["n_valid"] <= report["n_rows"]
    assert abs(report["r2"] - holdout["r2"]) < 1e-9
    mean = training.global_sales_mean(spark, folder).first()
    assert report["n_rows"] == mean["n"] and abs(report["global_mean"] - mean["mean"]) < 1e-9
