"""Unit and money totals over the sales log, for the dashboard and reports.

Every figure is a grouped sum with partial (map-side) aggregation, so a branch
or brand holding a large share of the lines is combined before the shuffle.
Units are quantities, with a missing quantity counted as 0.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfcast.sources.workspace import materialize

# Days of sales that a brand's outlook is fitted on.
OUTLOOK_HISTORY_DAYS = 84
# Weeks of the brand's overall mean that are mixed into the mean of each weekday.
OUTLOOK_PRIOR_WEEKS = 12
# Quantiles of the fitted days' errors that bound a forecast.
OUTLOOK_BOUNDS = (0.05, 0.95)


def _units_sum():
    """Sum of quantity with a missing quantity as 0; 0 over no lines."""
    units = F.coalesce(F.col("quantity"), F.lit(0)).cast("long")
    return F.coalesce(F.sum(units), F.lit(0)).cast("long").alias("units")


def units_today(sales: DataFrame, as_of: dt.date) -> DataFrame:
    """Units sold on ``as_of`` over all branches; 0 when there are none."""
    day = F.lit(as_of).cast("date")
    return sales.where(F.col("date") == day).agg(_units_sum()).select(day.alias("as_of"), "units")


def units_by_brand(sales: DataFrame) -> DataFrame:
    """All-time units per non-NULL brand (NULL dates included)."""
    return sales.where(F.col("brand").isNotNull()).groupBy("brand").agg(_units_sum())


def units_by_subcategory(sales: DataFrame, default: str = "Other") -> DataFrame:
    """The raw log has no subcategory, so every line falls into ``default``."""
    return sales.groupBy(F.lit(default).alias("subcategory")).agg(_units_sum())


def daily_units(sales: DataFrame) -> DataFrame:
    """Units per non-NULL date; days without lines are absent."""
    return sales.where(F.col("date").isNotNull()).groupBy("date").agg(_units_sum())


def trend_30d(sales: DataFrame, as_of: dt.date, days: int = 30) -> DataFrame:
    """Units for each of the ``days`` days ending at ``as_of``, zero-filled, labelled MM/dd."""
    spark = sales.sparkSession
    end = F.lit(as_of).cast("date")
    calendar = spark.range(days).select(
        F.col("id").cast("int").alias("position"),
        F.date_sub(end, F.lit(days - 1) - F.col("id").cast("int")).alias("date"),
    )
    start = F.date_sub(end, days - 1)
    window_units = sales.where((F.col("date") >= start) & (F.col("date") <= end)).groupBy("date").agg(_units_sum())
    # The calendar has exactly ``days`` rows, so broadcasting it is bounded.
    return (
        F.broadcast(calendar)
        .join(window_units, "date", "left")
        .select(
            "position",
            "date",
            F.date_format("date", "MM/dd").alias("label"),
            F.coalesce(F.col("units"), F.lit(0)).cast("long").alias("units"),
        )
    )


def brand_share(sales: DataFrame) -> DataFrame:
    """Each brand's fraction of all branded units; NULL share when the total is 0."""
    by_brand = units_by_brand(sales)
    total = by_brand.agg(F.sum("units")).scalar()
    return by_brand.select("brand", "units", F.try_divide(F.col("units").cast("double"), total.cast("double")).alias("share"))


def store_brand_units(sales: DataFrame) -> DataFrame:
    """Units per (branch, brand), both non-NULL."""
    return sales.where(F.col("branch").isNotNull() & F.col("brand").isNotNull()).groupBy("branch", "brand").agg(_units_sum())


def daily_brand_units(sales: DataFrame) -> DataFrame:
    """Units per (date, brand), both non-NULL; the batch form of the streaming totals."""
    return sales.where(F.col("date").isNotNull() & F.col("brand").isNotNull()).groupBy("date", "brand").agg(_units_sum())


def daily_revenue(sales: DataFrame) -> DataFrame:
    """Lines, units and stored totals per non-NULL date."""
    return (
        sales.where(F.col("date").isNotNull())
        .groupBy("date")
        .agg(
            F.count(F.lit(1)).alias("lines"),
            _units_sum(),
            F.coalesce(F.sum("total"), F.lit(0.0)).alias("revenue"),
        )
    )


def dashboard_metrics(sales: DataFrame, stock: DataFrame, threshold: int = 10) -> DataFrame:
    """The dashboard record: date->units map, brand->units map, low-stock line count.

    Both maps are built from already-aggregated rows (one per date, one per
    brand), so only those small results meet in the final single row.
    """
    trend = daily_units(sales).agg(
        F.map_from_entries(F.collect_list(F.struct(F.date_format("date", "yyyy-MM-dd"), F.col("units"))))
    )
    brands = units_by_brand(sales).agg(F.map_from_entries(F.collect_list(F.struct("brand", "units"))))
    low = stock.agg(F.count_if(F.col("stock") < threshold).cast("long"))
    spark = sales.sparkSession
    return spark.range(1).select(
        F.coalesce(trend.scalar(), F.create_map().cast("map<string,bigint>")).alias("trend"),
        F.coalesce(brands.scalar(), F.create_map().cast("map<string,bigint>")).alias("brands"),
        low.scalar().alias("low_stock_items"),
    )


def dashboard_metrics_json(sales: DataFrame, stock: DataFrame, threshold: int = 10) -> DataFrame:
    """The dashboard record as one JSON text column, as a metrics endpoint serves it."""
    record = dashboard_metrics(sales, stock, threshold)
    return record.select(F.to_json(F.struct("trend", "brands", "low_stock_items")).alias("metrics"))


def brand_outlook(sales: DataFrame, days: int = 30) -> DataFrame:
    """Each brand's daily units over the last ``days`` days of sales and the next ``days``, with forecasts.

    The same method runs twice: from the day before the last ``days`` days, so that its forecasts
    can be held against what was sold, and from the last day.  A forecast is the brand's mean on that
    weekday over the latest 12 weeks, drawn towards its mean of all days; ``low`` and ``high`` add the errors
    that 90 % of those weeks' days stay within, widened to whole units.  Days without sales count as 0.
    """
    daily = materialize(daily_brand_units(sales))
    first, last = (F.lit(day).cast("date") for day in daily.agg(F.min("date"), F.max("date")).first())
    brands = daily.select("brand").distinct()
    runs = brands.select("brand", F.explode(F.array(F.date_sub(last, days), last)).alias("cutoff"))

    def with_days(start, end) -> DataFrame:
        """The runs' days from ``start`` to ``end``, with the units sold."""
        dates = runs.select("*", F.explode(F.sequence(start, end)).alias("date"))
        return dates.join(daily, ["brand", "date"], "left").fillna(0, ["units"]).withColumn("weekday", F.weekday("date"))

    cutoff = F.col("cutoff")
    run, weekday = Window.partitionBy("brand", "cutoff"), Window.partitionBy("brand", "cutoff", "weekday")
    prior = F.avg("units").over(run) * OUTLOOK_PRIOR_WEEKS
    mean = (F.sum("units").over(weekday) + prior) / (F.count("units").over(weekday) + OUTLOOK_PRIOR_WEEKS)
    past = with_days(F.date_sub(cutoff, OUTLOOK_HISTORY_DAYS - 1), cutoff).where(F.col("date") >= first)
    errors = past.withColumn("mean", mean).withColumn("error", F.col("units") - F.col("mean"))
    bounds = [F.percentile("error", q).over(run).alias(name) for q, name in zip(OUTLOOK_BOUNDS, ("under", "over"))]
    fitted = (
        errors.select("*", *bounds)
        .groupBy("brand", "cutoff", "weekday")
        .agg(F.max_by("units", "date").alias("naive"), *[F.first(c).alias(c) for c in ("mean", "under", "over")])
    )
    forecast = F.greatest(F.lit(0.0), "mean")
    low = F.greatest(F.lit(0.0), F.least(forecast, F.floor(F.col("mean") + F.col("under"))))
    return (
        with_days(F.date_add(cutoff, 1), F.date_add(cutoff, days))
        .join(fitted, ["brand", "cutoff", "weekday"], "left")
        .fillna(0, ["naive", "mean", "under", "over"])
        .select(
            "brand",
            "date",
            F.when(F.col("date") <= last, F.col("units")).alias("actual"),
            "naive",
            forecast.alias("forecast"),
            low.alias("low"),
            F.greatest(forecast, F.ceil(F.col("mean") + F.col("over"))).alias("high"),
        )
    )
