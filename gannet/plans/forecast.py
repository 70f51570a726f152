"""Forecast weekly sales per store and department, and tell how good the forecasts are.

A forecast looks as many weeks ahead as there are weeks to fill.  So the model
learns from the latest stretch of that length, seen from the week before it, and
is then used from the last week of sales.  Each week is described by the series' level,
its recent level, and what was sold around the same week a year earlier, in the series
itself and in the department as a whole.  A robust linear regression weighs these.
"""

from __future__ import annotations

import os

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gannet.plans.retail import (prepare_weekly_sales, stored_weekly_sales, training_weeks, upcoming_weeks)
from gannet.session import fresh_path, work_root
from gannet.sources.sinks import write_csv, write_parquet
from gannet.sources.tables import Tables

KEYS = ["Store", "Dept", "Date"]
SERIES = ["Store", "Dept"]
FEATURES = ["level", "recent", "year_ago", "season"]
RECENT_WEEKS = 13
# A year is 52 weeks here, so that weeks stay Fridays.
YEAR_DAYS = 364


def describe(targets: DataFrame, history: DataFrame) -> DataFrame:
    """Add ``FEATURES`` to ``targets`` (Store, Dept, Date), using the sales in ``history`` only.

    Targets whose store and department have no history are left out.  What a year
    before can't tell is taken from the series' level.
    """
    last = history.agg(F.max("Date").alias("last"))
    is_recent = F.col("Date") > F.date_sub("last", 7 * RECENT_WEEKS)
    # ``last`` is one row.
    levels = (history.crossJoin(F.broadcast(last)).groupBy(*SERIES)
              .agg(F.avg("Weekly_Sales").alias("level"), F.avg(F.when(is_recent, F.col("Weekly_Sales"))).alias("recent")))
    # A week's sales also speak for the weeks beside it, a year later.
    around = history.withColumn("Date", F.explode(F.array(*[F.date_add("Date", YEAR_DAYS + days) for days in (-7, 0, 7)])))
    year_ago = around.groupBy(*KEYS).agg(F.avg("Weekly_Sales").alias("year_ago"))
    departments = history.groupBy("Dept").agg(F.avg("Weekly_Sales").alias("dept_level"))
    weeks = (history.withColumn("Date", F.date_add("Date", YEAR_DAYS)).groupBy("Dept", "Date")
             .agg(F.avg("Weekly_Sales").alias("dept_week")).join(departments, "Dept")
             .select("Dept", "Date", F.try_divide("dept_week", "dept_level").alias("factor")))
    return (targets.join(levels, SERIES).join(year_ago, KEYS, "left").join(weeks, ["Dept", "Date"], "left")
            .withColumns({"recent": F.coalesce("recent", "level"), "year_ago": F.coalesce("year_ago", "level"),
                          "season": F.col("level") * F.coalesce(F.when(F.col("factor").between(0, 10), F.col("factor")), F.lit(1.0))})
            .drop("factor"))


def fit_forecast(weekly: DataFrame, weeks: list, ahead: int, path: str) -> PipelineModel | None:
    """Fit on the last ``ahead`` of ``weeks``, seen from the week before, and save; None without earlier weeks.

    Returns the model as it was saved and loaded again.
    """
    ahead = min(ahead, len(weeks) // 2)
    past, seen = weeks[:len(weeks) - ahead], weeks[len(weeks) - ahead:]
    rows = stored_features(describe(weekly.where(F.col("Date").isin(seen)), weekly.where(F.col("Date").isin(past))))
    if not seen or rows.isEmpty():
        return None
    regression = LinearRegression(featuresCol="features", labelCol="Weekly_Sales", predictionCol="Forecast", loss="huber")
    Pipeline(stages=[VectorAssembler(inputCols=FEATURES, outputCol="features"), regression]).fit(rows).save(path)
    return PipelineModel.load(path)


def stored_features(rows: DataFrame) -> DataFrame:
    """Written once: fitting reads the rows many times."""
    path = fresh_path(work_root(rows.sparkSession), "forecast-features")
    write_parquet(rows, path)
    return rows.sparkSession.read.parquet(path)


def forecast(model: PipelineModel | None, targets: DataFrame, history: DataFrame) -> DataFrame:
    """``targets`` with ``Forecast``: the model's, or the series' level where there was too little to learn from."""
    described = describe(targets, history)
    found = described.withColumn("Forecast", F.col("level")) if model is None else model.transform(described)
    return found.select(*targets.columns, "level", "Forecast")


def forecast_weekly_sales_job(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """The expected sales of every store and department in all weeks that have features but no sales yet.

    Returns Store, Dept, Date, IsHoliday and Forecast.  The model and the
    forecasts (as CSV) are written to ``out_dir``, by default a new folder under
    the work folder.
    """
    out_dir = out_dir or fresh_path(work_root(spark), "forecast")
    t = Tables(spark, tables_dir)
    ahead = prepare_weekly_sales(upcoming_weeks(t.weekly_sales, t.store_features), t.stores, t.store_features, target=False)
    # Repeated feature rows repeat a week; it is forecast once.
    targets = ahead.groupBy(*KEYS).agg(F.bool_or("IsHoliday").alias("IsHoliday"))
    weekly = stored_weekly_sales(spark, tables_dir)
    weeks, _ = training_weeks(weekly, 1.0)
    n_ahead = targets.select("Date").distinct().count()
    model = fit_forecast(weekly, weeks, n_ahead, os.path.join(out_dir, "model"))
    write_parquet(forecast(model, targets, weekly).drop("level"), os.path.join(out_dir, "forecasts"))
    found = spark.read.parquet(os.path.join(out_dir, "forecasts"))
    write_csv(found, os.path.join(out_dir, "forecasts_csv"), order_by=KEYS)
    return found


def backtest_sales_forecast_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far forecasts of the latest fifth of weeks are off, against the plain average of each series.

    One row: train_weeks, test_weeks, test_rows, baseline_mae and model_mae.
    """
    weekly = stored_weekly_sales(spark, tables_dir)
    earlier, later = training_weeks(weekly)
    history = weekly.where(F.col("Date").isin(earlier))
    model = fit_forecast(history, earlier, len(later), fresh_path(work_root(spark), "backtest-model"))
    tested = forecast(model, weekly.where(F.col("Date").isin(later)), history)
    off = {name: F.avg(F.abs(F.col("Weekly_Sales") - F.col(c))) for name, c in (("baseline_mae", "level"), ("model_mae", "Forecast"))}
    return tested.agg(F.count(F.lit(1)).alias("test_rows"), *[value.alias(name) for name, value in off.items()]).select(
        F.lit(len(earlier)).cast("long").alias("train_weeks"), F.lit(len(later)).cast("long").alias("test_weeks"),
        "test_rows", "baseline_mae", "model_mae")
