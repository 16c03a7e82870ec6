"""Scoring features, the random-forest demand model and reorder advice.

The forest is fitted and saved in parts of a few trees each, several at a time:
a stopped run goes on with the parts that are missing.  The trees stay on the
executors.  A model bundle names the parts and
holds the label codes and the global mean they were fitted with, so a scoring job
reloads exactly what training used.
"""

from __future__ import annotations

import uuid
from dataclasses import asdict, dataclass
from multiprocessing.pool import ThreadPool

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfcast.functions.numbers import demand_units, round_half_up, safe_ratio
from shelfcast.functions.text import strip
from shelfcast.operators.checkout import utc_date
from shelfcast.operators.features import FEATURE_COLUMNS, attach_codes, price_inventory_ratio
from shelfcast.operators.regression_trees import TREE, Growth, binned, cut_points, fit_trees, tree_means
from shelfcast.sources import snapshots
from shelfcast.sources.workspace import materialize

# Months (September, October, November) in which a request counts as holiday season.
SURGE_MONTHS = (9, 10, 11)
# Event uplift factors and the advice shown for each event.
EVENT_FACTORS = {"valentines": 1.65, "festive": 1.40, "clearance": 1.20}
EVENT_STRATEGIES = {"valentines": "restock_now", "festive": "monitor", "clearance": "do_not_restock"}
# Form defaults for a request with missing fields.
DEFAULT_STORE = "S001"
DEFAULT_PRODUCT = "P0001"


@dataclass(frozen=True)
class ForestParams:
    """Random-forest settings; the defaults are the production model's."""

    num_trees: int = 300
    max_depth: int = 18
    min_instances_per_node: int = 2
    feature_subset_strategy: str = "all"
    seed: int = 42
    # Product codes run into thousands; more bins find better places to split them.
    max_bins: int = 64
    trees_per_part: int = 10


# Parts fitted at the same time.
MOST_FITS = 8
# Tree nodes that one task scores with, about 13 bytes each.
NODES_PER_PASS = 4_000_000


# --- recent demand ---------------------------------------------------------

def _recent(rows: DataFrame, order: list[Column]) -> DataFrame:
    """Count plus means of the first 7 and 14 rows of each series in ``order``.

    ``row_number() <= 14`` plans a group limit that also runs before the
    shuffle, so each map task sends at most 14 rows per series however large
    the series is.  Products come first, as there are far more of them than stores:
    sorting then seldom compares more than their ids.
    """
    series = ["product_id", "store_id"]
    w = Window.partitionBy(*series).orderBy(*order)
    top = rows.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") <= 14)
    means = top.groupBy(*series).agg(
        F.avg(F.when(F.col("_rn") <= 7, F.col("units_sold"))).alias("lag_7"),
        F.avg("units_sold").alias("lag_14"),
    )
    counts = rows.groupBy(*series).agg(F.count(F.lit(1)).alias("n_rows"))
    return counts.join(means, series).select("store_id", "product_id", "n_rows", "lag_7", "lag_14")


def recent_demand(history: DataFrame) -> DataFrame:
    """Means of the latest 7 and 14 dated history rows per series, latest row included."""
    rows = history.where(
        F.col("store_id").isNotNull()
        & F.col("product_id").isNotNull()
        & F.col("date").isNotNull()
        & F.col("units_sold").isNotNull()
    )
    return _recent(rows, [F.col("date").desc(), F.col("seq").desc()])


def recent_demand_file_order(history: DataFrame) -> DataFrame:
    """As :func:`recent_demand` but latest means last in file (seq) order, undated rows included."""
    rows = history.where(
        F.col("store_id").isNotNull() & F.col("product_id").isNotNull() & F.col("units_sold").isNotNull()
    )
    return _recent(rows, [F.col("seq").desc()])


# --- scoring features --------------------------------------------------------

def holiday_flag(ts: Column) -> Column:
    return F.month(utc_date(ts)).isin(*SURGE_MONTHS).cast("int")


def request_defaults(requests: DataFrame) -> DataFrame:
    """Stripped ids with the form defaults for missing store, product, price and stock."""
    return requests.select(
        "request_id",
        "requested_at",
        F.coalesce(strip("store_id"), F.lit(DEFAULT_STORE)).alias("store_id"),
        F.coalesce(strip("product_id"), F.lit(DEFAULT_PRODUCT)).alias("product_id"),
        F.coalesce(F.col("price"), F.lit(0.0)).alias("price"),
        F.coalesce(F.col("stock"), F.lit(0).cast("long")).alias("stock"),
        "holiday_context",
        holiday_flag(F.col("requested_at")).alias("holiday_promotion"),
    )


def scoring_features(requests: DataFrame, codes: DataFrame, recent: DataFrame, mean: Column) -> DataFrame:
    """Seven model features per request, with ``scored`` false when it cannot be scored."""
    base = request_defaults(requests)
    coded = attach_codes(attach_codes(base, codes, "store_id", "store_code"), codes, "product_id", "product_code")
    lags = recent.select("store_id", "product_id", F.col("lag_7").alias("_l7"), F.col("lag_14").alias("_l14"))
    joined = coded.join(lags, ["store_id", "product_id"], "left")
    scored = F.col("store_code").isNotNull() & F.col("product_code").isNotNull() & (F.col("stock") != -1)
    return joined.select(
        "request_id",
        "requested_at",
        "holiday_context",
        "store_id",
        "product_id",
        "store_code",
        "product_code",
        "price",
        "stock",
        "holiday_promotion",
        F.coalesce("_l7", mean).alias("lag_7"),
        F.coalesce("_l14", mean).alias("lag_14"),
        price_inventory_ratio(F.col("price"), F.col("stock")).alias("price_inventory_ratio"),
        scored.alias("scored"),
    )


def request_errors(features: DataFrame) -> DataFrame:
    """Unscorable requests with the first failing reason."""
    reason = (
        F.when(F.col("product_code").isNull(), "unseen_product")
        .when(F.col("store_code").isNull(), "unseen_store")
        .when(F.col("stock") == -1, "bad_stock")
    )
    return features.where(~F.col("scored")).select("request_id", reason.alias("reason"), "store_id", "product_id")


# --- advice ----------------------------------------------------------------

def _event_factor(event: Column) -> Column:
    expr = None
    for name, factor in EVENT_FACTORS.items():
        expr = (F.when(event == name, F.lit(factor)) if expr is None else expr.when(event == name, F.lit(factor)))
    return expr.otherwise(F.lit(1.0))


def _event_strategy(event: Column) -> Column:
    expr = None
    for name, text in EVENT_STRATEGIES.items():
        expr = F.when(event == name, F.lit(text)) if expr is None else expr.when(event == name, F.lit(text))
    return expr


def reorder_advice(scored: DataFrame, prediction: Column, with_event: bool = True) -> DataFrame:
    """Demand, deficit and advice; NULL demand columns where ``scored`` is false.

    The deficit uses the model's demand; the event uplift (exact, unstripped
    event names) only adjusts the reported demand and strategy.
    """
    ok = F.col("scored")
    demand = F.when(ok, demand_units(prediction))
    deficit = F.when(ok, F.greatest(F.lit(0).cast("long"), demand - F.col("stock")))
    cols = [
        "*",
        demand.alias("predicted_demand"),
        deficit.alias("deficit"),
        F.when(ok, F.when(deficit > 0, "add_stock").otherwise("sufficient")).alias("recommendation"),
    ]
    out = scored.select(*cols)
    if with_event:
        event = F.col("holiday_context")
        out = out.withColumn(
            "adjusted_demand", F.when(ok, round_half_up(F.col("predicted_demand") * _event_factor(event)))
        ).withColumn("strategy", F.when(ok, _event_strategy(event)))
    return out


def holiday_uplift(history: DataFrame) -> DataFrame:
    """How much more each category sells on holiday promotions than its series sell on normal days.

    A series is a store and product; its normal level is its mean over all rows without
    a promotion.  Rows are summed per series and category first, so the levels are found
    among those few sums, however many rows a series has.
    """
    promoted = F.col("holiday_promotion") == 1
    units = F.col("units_sold")
    sums = (
        history.where("store_id is not null and product_id is not null and units_sold is not null")
        .where(F.col("holiday_promotion").isin(0, 1))
        .groupBy("store_id", "product_id", "category")
        .agg(
            F.count_if(promoted).alias("promo_rows"),
            F.sum(F.when(promoted, units)).alias("units"),
            F.count_if(~promoted).alias("_normal_rows"),
            F.sum(F.when(~promoted, units)).alias("_normal_units"),
        )
    )
    series = Window.partitionBy("store_id", "product_id")
    level = safe_ratio(F.sum("_normal_units").over(series), F.sum("_normal_rows").over(series))
    return (
        sums.withColumn("_level", level)
        .where("promo_rows > 0 and _level is not null")
        .groupBy("category")
        .agg(
            F.sum("promo_rows").alias("promo_rows"),
            F.count(F.lit(1)).alias("series"),
            F.sum("units").alias("units"),
            F.sum(F.col("promo_rows") * F.col("_level")).alias("expected_units"),
        )
        .withColumn("uplift", safe_ratio(F.col("units"), F.col("expected_units")))
    )


def replenishment_order(advice: DataFrame, stock: DataFrame, history: DataFrame) -> DataFrame:
    """Units to order and their cost per product of ``advice``, net of the stock all stores share.

    The price is that of the product's first history row, 0.0 if it has none; products
    without any scored series have no demand, order or cost.
    """
    demand = advice.groupBy("product_id").agg(
        F.count(F.lit(1)).alias("series"),
        F.count_if("scored").alias("series_scored"),
        F.sum("predicted_demand").alias("predicted_demand"),
    )
    prices = history.groupBy("product_id").agg(F.min_by("price", "seq").alias("price"))
    zero = F.lit(0).cast("long")
    order = F.when(F.col("predicted_demand").isNotNull(), F.greatest(zero, F.col("predicted_demand") - F.col("stock")))
    return (
        demand.join(stock, "product_id", "left")
        .join(prices, "product_id", "left")
        .fillna({"stock": 0, "price": 0.0})
        .withColumn("order_units", order)
        .select(
            "product_id", "series", "series_scored", "predicted_demand", "stock", "order_units", "price",
            (F.col("order_units") * F.col("price")).alias("cost"),
        )
    )


# --- model -----------------------------------------------------------------

def _values() -> list[Column]:
    """The features as numbers; rows that cannot be scored get zeros (their output is discarded)."""
    return [F.coalesce(F.col(c).cast("double"), F.lit(0.0)).alias(c) for c in FEATURE_COLUMNS]


@dataclass(frozen=True)
class DemandForest:
    """The saved parts of a forest; its prediction is the mean over the trees of all parts."""

    parts: tuple[str, ...]


def part_sizes(params: ForestParams) -> list[int]:
    """Numbers of trees of the forest's parts."""
    full, rest = divmod(params.num_trees, params.trees_per_part)
    return [params.trees_per_part] * full + [rest] * (rest > 0)


def fit_demand_models(train: DataFrame, forests: dict[str, ForestParams]) -> list[DemandForest]:
    """Fit the parts of each forest that its folder does not hold yet, and save each as soon as it is done.

    All forests read the same stored rows, and parts of several forests are fitted at a time.
    """
    spark = train.sparkSession
    done = {root: snapshots.complete_versions(spark, root) for root in forests}
    missing = [(root, part) for root, params in forests.items() for part in range(len(part_sizes(params))) if part not in done[root]]
    data = train.select(*_values(), "units_sold")
    inputs = {}
    for bins in sorted({forests[root].max_bins for root, _ in missing}):
        cuts = cut_points(data, FEATURE_COLUMNS, bins)
        rows = materialize(binned(data, FEATURE_COLUMNS, "units_sold", cuts))
        inputs[bins] = rows, rows.agg(F.sum("rows")).first()[0] or 0, cuts

    def fit(job: tuple[str, int]) -> None:
        root, part = job
        params = forests[root]
        rows, n_rows, cuts = inputs[params.max_bins]
        how = Growth(
            params.max_depth, params.min_instances_per_node, params.max_bins, len(FEATURE_COLUMNS),
            params.feature_subset_strategy, params.seed,
        )
        first = part * params.trees_per_part
        trees = fit_trees(rows, n_rows, range(first, first + part_sizes(params)[part]), cuts, how)
        snapshots.write_version(trees, root, part)

    if missing:
        with ThreadPool(MOST_FITS) as pool:
            pool.map(inheritable_thread_target(spark)(fit), missing, chunksize=1)
        done = {root: snapshots.complete_versions(spark, root) for root in forests}
    return [DemandForest(tuple(done[root][i] for i in range(len(part_sizes(params))))) for root, params in forests.items()]


def fit_demand_model(train: DataFrame, params: ForestParams, root: str) -> DemandForest:
    """Fit one forest under ``root``, as :func:`fit_demand_models` does."""
    return fit_demand_models(train, {root: params})[0]


def predict(forest: DemandForest, features: DataFrame) -> DataFrame:
    """``features`` with ``prediction``, the mean over all trees."""
    rows = materialize(features.withColumn("_row", F.monotonically_increasing_id()))
    trees = features.sparkSession.read.schema(TREE).parquet(*forest.parts)
    nodes = trees.agg(F.sum("nodes")).first()[0]
    groups = min(-(-nodes // NODES_PER_PASS), trees.count())
    means = tree_means(rows.select(F.col("_row").alias("row"), *_values()), FEATURE_COLUMNS, trees, groups)
    return rows.join(means, rows["_row"] == means["row"]).drop("_row", "row")


def r2(scored: DataFrame, label: str = "units_sold", prediction: str = "prediction") -> DataFrame:
    """1 - SSres/SStot over the rows given (NULL when SStot is 0), in one pass.

    SStot is the population variance times n, so the rows are scanned once
    however many partitions they span, and large sums don't cancel.
    """
    y = F.col(label)
    stats = scored.agg(
        F.count(F.lit(1)).alias("n_valid"),
        F.sum((y - F.col(prediction)) ** 2).alias("_ss_res"),
        F.var_pop(y).alias("_variance"),
    )
    ss_tot = F.col("_variance") * F.col("n_valid")
    return stats.select("n_valid", (F.lit(1.0) - F.try_divide(F.col("_ss_res"), ss_tot)).alias("r2"))


@dataclass
class DemandModel:
    """A loaded model bundle."""

    model: DemandForest
    codes: DataFrame
    mean: float
    path: str


def save_bundle(model: DemandForest, codes: DataFrame, mean: float | None, params: ForestParams, root: str) -> str:
    """Write the names of the forest's parts, codes and mean into a new attempt folder, then mark it complete."""
    spark = codes.sparkSession
    version = (snapshots.latest_version(spark, root) or 0) + 1
    path = f"{root.rstrip('/')}/v={version:09d}-{uuid.uuid4().hex[:12]}"
    codes.write.mode("errorifexists").parquet(f"{path}/label_codes")
    settings = asdict(params)
    meta = spark.createDataFrame([(mean, list(model.parts), *settings.values())], ["global_mean", "parts", *settings.keys()])
    meta.coalesce(1).write.mode("errorifexists").parquet(f"{path}/meta")
    snapshots.mark_complete(spark, path)
    return path


def load_bundle(spark: SparkSession, root: str) -> DemandModel:
    """The newest complete bundle under ``root``; a missing model is an error."""
    version = snapshots.latest_version(spark, root)
    if version is None:
        raise FileNotFoundError(f"no saved demand model under {root}")
    path = snapshots.complete_versions(spark, root)[version]
    meta = spark.read.parquet(f"{path}/meta").first()
    codes = spark.read.parquet(f"{path}/label_codes")
    return DemandModel(model=DemandForest(tuple(meta["parts"])), codes=codes, mean=meta["global_mean"], path=path)


def bundle_params(spark: SparkSession, path: str) -> ForestParams:
    row = spark.read.parquet(f"{path}/meta").first().asDict()
    del row["global_mean"], row["parts"]
    return ForestParams(**row)
