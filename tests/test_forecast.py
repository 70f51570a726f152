import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from gannet.plans import forecast, retail
from gannet.session import fresh_path, work_root

SCHEMA = "Store long, Dept long, Date date, Weekly_Sales double"
FIRST = dt.date(2020, 1, 3)


def week(n):
    return FIRST + dt.timedelta(weeks=n)


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_backtest_beats_the_plain_average(spark, request, folder):
    root = request.getfixturevalue(folder)
    row = forecast.backtest_sales_forecast_job(spark, root).first()
    weekly = retail.stored_weekly_sales(spark, root).toPandas()
    dates = sorted(weekly.Date.unique())
    past = weekly[weekly.Date.isin(dates[:math.floor(0.8 * len(dates))])]
    means = past.groupby(["Store", "Dept"]).Weekly_Sales.mean().rename("level").reset_index()
    tested = weekly[~weekly.Date.isin(past.Date)].merge(means, on=["Store", "Dept"])
    assert (row.train_weeks, row.test_weeks) == (past.Date.nunique(), len(dates) - past.Date.nunique())
    assert row.test_rows == len(tested)
    assert row.baseline_mae == pytest.approx((tested.Weekly_Sales - tested.level).abs().mean())
    assert 0 <= row.model_mae < row.baseline_mae


def test_every_upcoming_week_is_forecast_once(spark, sf001):
    out = fresh_path(work_root(spark), "test-forecast")
    found = forecast.forecast_weekly_sales_job(spark, sf001, out)
    ahead = retail.prepare_upcoming_weeks_job(spark, sf001).select("Store", "Dept", "Date").distinct()
    assert found.count() == ahead.count() == found.join(ahead, ["Store", "Dept", "Date"]).count() > 0
    assert found.where(F.col("Forecast").isNull() | F.isnan("Forecast") | (F.abs("Forecast") == math.inf)).isEmpty()
    assert spark.read.option("header", True).csv(f"{out}/forecasts_csv").count() == found.count()
    # The saved model gives the same forecasts again.
    again = forecast.forecast(forecast.PipelineModel.load(f"{out}/model"), found.drop("Forecast"),
                              retail.stored_weekly_sales(spark, sf001))
    same = found.withColumnRenamed("Forecast", "first").join(again, ["Store", "Dept", "Date"])
    assert same.agg(F.max(F.abs(F.col("first") - F.col("Forecast")))).first()[0] < 1e-6


def test_forecasts_use_no_later_sales_and_need_a_single_week(spark):
    # Made-up series: one long, one with a single week, one that only sells later.
    rows = [(1, 1, week(n), 100.0 + n % 52) for n in range(80)] + [(1, 2, week(79), 7.0), (1, 3, week(80), 5.0)]
    history = spark.createDataFrame([r for r in rows if r[2] < week(80)], SCHEMA)
    targets = spark.createDataFrame([(1, d, week(80)) for d in (1, 2, 3)], "Store long, Dept long, Date date")
    got = {r.Dept: r for r in forecast.describe(targets, history).collect()}
    assert set(got) == {1, 2} and got[2].level == got[2].recent == got[2].year_ago == got[2].season == 7.0
    assert got[1].year_ago == pytest.approx(sum(100.0 + n % 52 for n in (27, 28, 29)) / 3)
    assert [r.Forecast for r in forecast.forecast(None, targets.where("Dept = 2"), history).collect()] == [7.0]
