"""Training-table queries and the demand-model training job.

The feature table is written once per run to the shared workspace and read
back, which cuts its lineage before the forest makes its many passes over it.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Sequence
from dataclasses import asdict, dataclass, field
from itertools import product

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.operators import catalog as cat
from shelfcast.operators import features as feat
from shelfcast.operators import forecast as fc
from shelfcast.plans.sql import clean_history, clean_sales, clean_stock
from shelfcast.sources import schemas, snapshots, tables
from shelfcast.sources.csv import HISTORY_HEADERS, read_csv_table, write_csv_table
from shelfcast.sources.workspace import materialize, workspace, written_output

# Bumped whenever the feature logic changes, so saved tables of older code are not reused.
FEATURE_LAYOUT = "features-v2"


@dataclass
class TrainingInputs:
    """The cleaned inputs and derived tables every training query starts from."""

    history: DataFrame
    sales: DataFrame
    stock: DataFrame
    tables_dir: str | None = None
    _labelled: DataFrame | None = field(default=None, repr=False)

    @classmethod
    def load(cls, spark: SparkSession, tables_dir: str) -> TrainingInputs:
        return cls(
            tables.history(spark, tables_dir), tables.sales(spark, tables_dir), tables.stock(spark, tables_dir), tables_dir
        )

    def conformed(self) -> DataFrame:
        return feat.conformed_sales(self.sales, self.stock, cat.store_dimension(self.history))

    def rows(self) -> DataFrame:
        return feat.training_set(self.history, self.conformed())

    def model_rows(self) -> DataFrame:
        """Labelled training rows with the columns that features need."""
        return feat.model_rows(self.history, self.sales, self.stock)

    def labelled(self) -> DataFrame:
        """The same rows, written once and shared by the passes that number them."""
        if self._labelled is None:
            self._labelled = materialize(self.model_rows())
        return self._labelled

    def _written(self, name: str, build: Callable[[], DataFrame]) -> DataFrame:
        """``build()``, written once per input set when loaded from a folder."""
        if self.tables_dir is None:
            return build()
        return written_output(self.history.sparkSession, self.tables_dir, name, build)

    def mean(self) -> Column:
        """The mean units of the labelled rows."""
        return self._written("global_mean", lambda: feat.global_sales_mean(self.model_rows())).select("mean").scalar()

    def codes(self) -> DataFrame:
        """Label codes of the labelled rows."""

        def build() -> DataFrame:
            # One pass over the rows; numbering then reads only the distinct labels.
            return feat.label_codes(materialize(self.model_rows().select("store_id", "product_id").distinct()))

        return self._written("label_codes", build).select("label_column", "label", "code")


def enrich_sales_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Catalogue product id, category and subcategory for each sale line."""
    return feat.enrich_sales_products(tables.sales(spark, tables_dir), tables.stock(spark, tables_dir))


def conformed_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Enriched sale lines reshaped into demand-history rows."""
    return TrainingInputs.load(spark, tables_dir).conformed()


def training_set(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Demand history plus conformed live sales, the model's training table."""
    return TrainingInputs.load(spark, tables_dir).rows()


def export_training_csv(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The training table written as CSV files in date order under the shop's headers, and read back.

    Each run writes a new export, which takes the place of the one before; earlier ones stay on disk.
    """
    root = workspace(spark, tables_dir, "training-csv")
    path = f"{root}/v={(snapshots.latest_version(spark, root) or 0) + 1:09d}-{uuid.uuid4().hex[:12]}"
    # A sale line that matches several stock rows has a copy for each.
    rows = feat.sort_by_date(training_set(spark, tables_dir), "product_id", "category", "subcategory")
    write_csv_table(rows.select(*[F.col(c).alias(header) for c, header in HISTORY_HEADERS.items()]), path)
    back = read_csv_table(spark, path, schemas.DEMAND_HISTORY, multiline=True, required=list(HISTORY_HEADERS))
    return back.select(F.col("seq").alias("position"), *HISTORY_HEADERS)


def global_sales_mean(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean units over labelled training rows, the lag fallback."""
    return feat.global_sales_mean(TrainingInputs.load(spark, tables_dir).model_rows())


def label_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Integer codes for store and product labels."""
    return TrainingInputs.load(spark, tables_dir).codes()


_POSITION_COLUMNS = ["src", "seq", "store_id", "product_id", "date", "position"]


def series_positions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Labelled training rows numbered in series order (read from the written feature table)."""
    return write_feature_table(spark, tables_dir, "series").select(*_POSITION_COLUMNS)


def train_test_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The positional 80/20 split in series order (read from the written feature table)."""
    return write_feature_table(spark, tables_dir, "series").select(*_POSITION_COLUMNS, "is_train")


def train_test_split_by_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    """An 80/20 split in date order, holding out the latest days."""
    rows = TrainingInputs.load(spark, tables_dir).labelled()
    positioned = feat.with_positions(rows, feat.date_order())
    return feat.mark_split(positioned).select(*_POSITION_COLUMNS, "is_train")


def feature_rows(inputs: TrainingInputs, block_rows: int = feat.DEFAULT_BLOCK_ROWS) -> DataFrame:
    """Labelled rows with series position, lag means, ratio, codes and ``usable``."""
    positioned = feat.with_positions(inputs.labelled(), feat.series_order())
    return feat.training_features(positioned, inputs.codes(), inputs.mean(), block_rows)


FEATURE_OUTPUT = [
    "src",
    "seq",
    "store_id",
    "product_id",
    "date",
    "units_sold",
    "price",
    "holiday_promotion",
    "lag_7",
    "lag_14",
    "price_inventory_ratio",
    "store_code",
    "product_code",
    "usable",
]


def build_training_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The demand model's feature table, one row per labelled training row, written once."""
    return write_feature_table(spark, tables_dir, "series").select(*FEATURE_OUTPUT)


# --- model training ----------------------------------------------------------

SPLITS = ("series", "date")
DATE_SPLIT_MODEL = "demand_forest_date_split"


def _model_root(spark: SparkSession, tables_dir: str, name: str, params: fc.ForestParams) -> str:
    tag = "-".join(f"{v}" for v in asdict(params).values())
    return workspace(spark, tables_dir, FEATURE_LAYOUT, "models", name, tag)


def write_feature_table(spark: SparkSession, tables_dir: str, split: str) -> DataFrame:
    """Features with the split flag, written once to the workspace and read back."""
    if split not in SPLITS:
        raise ValueError(f"split must be one of {SPLITS}")
    root = workspace(spark, tables_dir, FEATURE_LAYOUT, "features", split)
    path = snapshots.version_path(spark, root, 1)
    if path is None:
        if split == "series":
            flagged = feat.mark_split(feature_rows(TrainingInputs.load(spark, tables_dir)))
        else:
            # Same features, renumbered in date order: reuse the written series table.
            series = write_feature_table(spark, tables_dir, "series").drop("position", "is_train")
            dated = feat.with_positions(series, feat.date_order(), "position")
            flagged = feat.mark_split(dated)
        path = snapshots.write_version(flagged, root, 1)
    return spark.read.parquet(path)


def train_and_save(
    spark: SparkSession,
    tables_dir: str,
    params: fc.ForestParams = fc.ForestParams(),
    split: str = "series",
    name: str = "demand_forest",
) -> str:
    """Fit the forest on the usable training part and save it with codes and mean; a stopped run goes on where it was."""
    features = write_feature_table(spark, tables_dir, split)
    train = features.where(F.col("is_train") & F.col("usable"))
    root = _model_root(spark, tables_dir, name, params)
    model = fc.fit_demand_model(train, params, f"{root}/parts")
    inputs = TrainingInputs.load(spark, tables_dir)
    mean = spark.range(1).select(inputs.mean()).first()[0]
    return fc.save_bundle(model, inputs.codes(), mean, params, root)


def ensure_model(
    spark: SparkSession,
    tables_dir: str,
    params: fc.ForestParams = fc.ForestParams(),
    split: str = "series",
    name: str = "demand_forest",
) -> fc.DemandModel:
    """Load the saved model for these tables and settings, training it first if none is saved."""
    root = _model_root(spark, tables_dir, name, params)
    if snapshots.latest_version(spark, root) is None:
        train_and_save(spark, tables_dir, params, split, name)
    return fc.load_bundle(spark, root)


def load_model(
    spark: SparkSession, tables_dir: str, params: fc.ForestParams = fc.ForestParams(), name: str = "demand_forest"
) -> fc.DemandModel:
    """Load a saved model; a missing model is an error."""
    return fc.load_bundle(spark, _model_root(spark, tables_dir, name, params))


def training_report(spark: SparkSession, tables_dir: str, bundle: fc.DemandModel, split: str) -> DataFrame:
    """Row counts, global mean and validation r2 of a saved model."""
    features = write_feature_table(spark, tables_dir, split)
    valid = features.where(~F.col("is_train") & F.col("usable"))
    scored = fc.predict(bundle.model, valid)
    counts = features.agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(F.col("is_train") & F.col("usable")).alias("n_train"),
        F.count_if(~F.col("is_train") & F.col("usable")).alias("n_valid"),
        F.avg("units_sold").alias("global_mean"),
    )
    return counts.select("n_rows", "n_train", "n_valid", "global_mean", fc.r2(scored).select("r2").scalar().alias("r2"))


def train_demand_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Train (or reuse) the demand forest on the series split and report validation r2; with the
    default 300 trees of depth 18."""
    bundle = ensure_model(spark, tables_dir)
    return training_report(spark, tables_dir, bundle, "series")


def train_demand_model_date_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Train (or reuse) the demand forest holding out the latest dates, and report r2."""
    bundle = ensure_model(spark, tables_dir, split="date", name=DATE_SPLIT_MODEL)
    return training_report(spark, tables_dir, bundle, "date")


def tune_demand_model(
    spark: SparkSession,
    tables_dir: str,
    depths: Sequence[int] = (6, 12, 18),
    leaf_rows: Sequence[int] = (2, 20),
    num_trees: int = 20,
) -> DataFrame:
    """r2 of small forests with each depth and least leaf size, fitted on earlier dates and scored on later ones.

    Uses the training part of the date split only, so its validation rows stay unseen.  Forests
    are saved as they are fitted; a stopped run goes on with the missing ones.
    """
    features = write_feature_table(spark, tables_dir, "date")
    train = features.where("is_train and usable").drop("is_train")
    rows = feat.mark_split(feat.with_positions(train, [F.col("position").asc()], "_place"), position="_place")
    fit, later = rows.where("is_train"), rows.where("not is_train")
    n_fit = fit.count()
    settings = [
        fc.ForestParams(num_trees=num_trees, max_depth=depth, min_instances_per_node=least)
        for depth, least in product(depths, leaf_rows)
    ]
    models = fc.fit_demand_models(fit, {f"{_model_root(spark, tables_dir, 'tuning', p)}/parts": p for p in settings})
    results = [
        (p.max_depth, p.min_instances_per_node, n_fit, *fc.r2(fc.predict(model, later)).first())
        for p, model in zip(settings, models)
    ]
    scored = [r for r in results if r[4] is not None]
    # Of equally good settings, the one with the smallest trees.
    best = min(scored, key=lambda r: (-r[4], r[0], -r[1]), default=None)
    schema = "max_depth int, min_leaf_rows int, n_fit long, n_score long, r2 double, best boolean"
    return spark.createDataFrame([(*r, r is best) for r in results], schema)


def holdout_r2(spark: SparkSession, tables_dir: str) -> DataFrame:
    """r2 of the saved series-split model on its usable validation rows; a missing model is an error."""
    bundle = load_model(spark, tables_dir)
    features = write_feature_table(spark, tables_dir, "series")
    valid = features.where(~F.col("is_train") & F.col("usable"))
    return fc.r2(fc.predict(bundle.model, valid))


def backtest_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Errors per month of the date-split model and of the recent mean, on dates the model never saw.

    A missing model is an error.
    """
    bundle = load_model(spark, tables_dir, name=DATE_SPLIT_MODEL)
    features = write_feature_table(spark, tables_dir, "date")
    scored = fc.predict(bundle.model, features.where(~F.col("is_train") & F.col("usable")))
    error = lambda guess: F.sqrt(F.avg((F.col("units_sold") - F.col(guess)) ** 2))
    return scored.groupBy(F.trunc("date", "month").alias("month")).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.sum("units_sold").alias("units"),
        error("prediction").alias("rmse_model"),
        error("lag_7").alias("rmse_naive"),
    )


TRAINING_ROWS_SQL = f"""WITH h AS ({clean_history()}), s AS ({clean_stock()}), l AS ({clean_sales()}),
sd AS (SELECT h.store_id, h.region, h.location_detail FROM h
       JOIN (SELECT store_id, min(seq) AS m FROM h WHERE store_id IS NOT NULL GROUP BY store_id) f
       ON h.store_id = f.store_id AND h.seq = f.m),
e AS (SELECT l.*, s.product_id, s.category, s.subcategory FROM l LEFT JOIN s
      ON l.brand IS NOT DISTINCT FROM s.brand AND l.product_name IS NOT DISTINCT FROM s.product_name),
cs AS (SELECT e.seq, e.date, e.branch AS store_id, e.product_id, e.brand, e.subcategory, e.product_name, e.category,
              sd.region, sd.location_detail, CAST(e.quantity AS DOUBLE) AS units_sold,
              CAST(0 AS BIGINT) AS inventory_level, e.price, CAST(0 AS INT) AS holiday_promotion
       FROM e LEFT JOIN sd ON e.branch = sd.store_id),
t AS (SELECT 0 AS src, * FROM h UNION ALL SELECT 1 AS src, * FROM cs),
lab AS (SELECT * FROM t WHERE units_sold IS NOT NULL)"""

ENRICH_SALES_PRODUCTS_SQL = f"""{TRAINING_ROWS_SQL}
SELECT seq, brand, product_name, product_id, category, subcategory FROM e"""

CONFORMED_SALES_SQL = f"""{TRAINING_ROWS_SQL}
SELECT * FROM cs"""

TRAINING_SET_SQL = f"""{TRAINING_ROWS_SQL}
SELECT * FROM t"""

EXPORT_TRAINING_CSV_SQL = f"""{TRAINING_ROWS_SQL}
SELECT row_number() OVER (ORDER BY date NULLS LAST, src, seq, product_id NULLS LAST, category NULLS LAST,
                                   subcategory NULLS LAST) - 1 AS position, * EXCLUDE (src, seq)
FROM t"""

GLOBAL_SALES_MEAN_SQL = f"""{TRAINING_ROWS_SQL}
SELECT count(*) AS n, avg(units_sold) AS mean FROM lab"""

LABEL_CODES_SQL = f"""{TRAINING_ROWS_SQL},
st AS (SELECT DISTINCT store_id AS label FROM lab),
pr AS (SELECT DISTINCT product_id AS label FROM lab)
SELECT 'store_id' AS label_column, label,
       CAST(CASE WHEN label IS NULL THEN (SELECT count(*) FROM st WHERE label IS NOT NULL)
            ELSE row_number() OVER (ORDER BY label NULLS LAST) - 1 END AS INT) AS code FROM st
UNION ALL
SELECT 'product_id' AS label_column, label,
       CAST(CASE WHEN label IS NULL THEN (SELECT count(*) FROM pr WHERE label IS NOT NULL)
            ELSE row_number() OVER (ORDER BY label NULLS LAST) - 1 END AS INT) AS code FROM pr"""

SERIES_POSITIONS_SQL = f"""{TRAINING_ROWS_SQL}
SELECT src, seq, store_id, product_id, date,
       row_number() OVER (ORDER BY store_id NULLS LAST, product_id NULLS LAST, date NULLS LAST, src, seq) - 1
         AS position
FROM lab"""

TRAIN_TEST_SPLIT_SQL = f"""{TRAINING_ROWS_SQL},
p AS (SELECT src, seq, store_id, product_id, date,
             row_number() OVER (ORDER BY store_id NULLS LAST, product_id NULLS LAST, date NULLS LAST, src, seq) - 1
               AS position FROM lab)
SELECT *, position < floor(0.8 * (SELECT count(*) FROM lab)) AS is_train FROM p"""

TRAIN_TEST_SPLIT_BY_DATE_SQL = f"""{TRAINING_ROWS_SQL},
p AS (SELECT src, seq, store_id, product_id, date,
             row_number() OVER (ORDER BY date NULLS LAST, src, seq, product_id NULLS LAST) - 1 AS position
      FROM lab)
SELECT *, position < floor(0.8 * (SELECT count(*) FROM lab)) AS is_train FROM p"""

BUILD_TRAINING_FEATURES_SQL = f"""{TRAINING_ROWS_SQL},
m AS (SELECT avg(units_sold) AS mean FROM lab),
sc AS (SELECT label, CASE WHEN label IS NULL THEN (SELECT count(*) FROM (SELECT DISTINCT store_id FROM lab)
                                                  WHERE store_id IS NOT NULL)
                          ELSE row_number() OVER (ORDER BY label NULLS LAST) - 1 END AS code
       FROM (SELECT DISTINCT store_id AS label FROM lab)),
pc AS (SELECT label, CASE WHEN label IS NULL THEN (SELECT count(*) FROM (SELECT DISTINCT product_id FROM lab)
                                                  WHERE product_id IS NOT NULL)
                          ELSE row_number() OVER (ORDER BY label NULLS LAST) - 1 END AS code
       FROM (SELECT DISTINCT product_id AS label FROM lab)),
w AS (SELECT lab.*,
             avg(units_sold) OVER (PARTITION BY store_id, product_id ORDER BY date NULLS LAST, src, seq
                                   ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING) AS l7,
             avg(units_sold) OVER (PARTITION BY store_id, product_id ORDER BY date NULLS LAST, src, seq
                                   ROWS BETWEEN 14 PRECEDING AND 1 PRECEDING) AS l14
      FROM lab),
f AS (SELECT w.src, w.seq, w.store_id, w.product_id, w.date, w.units_sold, w.price, w.holiday_promotion,
             CASE WHEN w.store_id IS NULL OR w.product_id IS NULL THEN m.mean ELSE coalesce(w.l7, m.mean) END AS lag_7,
             CASE WHEN w.store_id IS NULL OR w.product_id IS NULL THEN m.mean ELSE coalesce(w.l14, m.mean) END AS lag_14,
             CASE WHEN w.inventory_level + 1 = 0 THEN NULL ELSE w.price / (w.inventory_level + 1) END
               AS price_inventory_ratio,
             CAST(sc.code AS INT) AS store_code, CAST(pc.code AS INT) AS product_code
      FROM w CROSS JOIN m
      LEFT JOIN sc ON w.store_id IS NOT DISTINCT FROM sc.label
      LEFT JOIN pc ON w.product_id IS NOT DISTINCT FROM pc.label)
SELECT *, units_sold IS NOT NULL AND product_code IS NOT NULL AND store_code IS NOT NULL AND price IS NOT NULL
          AND holiday_promotion IS NOT NULL AND lag_7 IS NOT NULL AND lag_14 IS NOT NULL
          AND price_inventory_ratio IS NOT NULL AS usable
FROM f"""
