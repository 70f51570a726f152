"""Retail: prepare weekly store sales and build the sales reports and reorder points.

Flow: ``prepare_weekly_sales`` joins the weekly facts to store attributes and
store-week features, fills CPI and unemployment gaps, and adds promotion
intensity and calendar fields.  The reports below all read that prepared
table.  Money is totalled as fixed-point decimals so totals do not depend on
partitioning.

Scale notes
- Stores and store-week features are dimension tables; Spark's adaptive
  execution broadcasts them only when their measured size is under the
  broadcast threshold, and otherwise keeps a sort-merge join.
- The CPI and unemployment fill runs on the store-week grain (at most one row
  per store and week that has sales) and is joined back on ``(Store, Date)``,
  so no window ever holds a store's fact rows.
"""

from __future__ import annotations

import math
import os
from functools import reduce
from statistics import NormalDist

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gannet.functions.calendar import sunday_week_start, year_week
from gannet.functions.numeric import MONEY, exact_mean, exact_total, size_bucket
from gannet.operators.history import fill_gaps
from gannet.operators.quality import (duplicate_rows, null_profile, require_columns, row_count_audit, select_present,
                                      trim_column_names)
from gannet.operators.ranking import preview, top_n_by_total
from gannet.session import fresh_path, work_root
from gannet.sources.sinks import write_csv, write_parquet
from gannet.sources.tables import Tables

MARKDOWNS = [f"MarkDown{i}" for i in range(1, 6)]
REQUIRED = {
    "weekly_sales": ["Store", "Dept", "Date", "Weekly_Sales", "IsHoliday"],
    "stores": ["Store", "Type", "Size"],
    "store_features": ["Store", "Date", "Temperature", "Fuel_Price", "CPI", "Unemployment", *MARKDOWNS],
}
PREPARED_COLUMNS = ["Store", "Dept", "Date", "Weekly_Sales", "IsHoliday", "Type", "Size", "Temperature",
                    "Fuel_Price", "CPI", "Unemployment", "Promo_Intensity", *MARKDOWNS, "Year", "Week"]

# Store size bands: [0, 80000] Small, (80000, 140000] Medium, (140000, 300000] Large.
SIZE_EDGES = [0, 80000, 140000, 300000]
SIZE_LABELS = ["Small", "Medium", "Large"]

LEAD_WEEKS = 2
SERVICE_LEVEL = 0.95


# --------------------------------------------------------------------------- preparation

def _checked(sales: DataFrame, stores: DataFrame, features: DataFrame, target: bool = True):
    sales, stores, features = (trim_column_names(t) for t in (sales, stores, features))
    required = REQUIRED if target else REQUIRED | {"weekly_sales": ["Store", "Dept", "Date"]}
    require_columns({"weekly_sales": sales, "stores": stores, "store_features": features}, required)
    if "IsHoliday" not in sales.columns:
        sales = sales.withColumn("IsHoliday", F.lit(False))
    return sales, stores, features


def fill_feature_gaps(features: DataFrame) -> DataFrame:
    """CPI and Unemployment filled within each store: last value forward, then first value backward."""
    # Rows of one store-week are copies, so ordering by date alone is enough.
    return fill_gaps(features.select("Store", "Date", "CPI", "Unemployment"),
                     ["CPI", "Unemployment"], by=["Store"], order=["Date"])


def prepare_weekly_sales(sales: DataFrame, stores: DataFrame, features: DataFrame, target: bool = True) -> DataFrame:
    """One row per sales row and matching feature row, with the prepared columns.

    A store-week with several feature rows yields one row per match; null
    keys match nothing; unmatched markdowns become 0; IsHoliday is the sales
    flag OR the feature flag (null as false).

    Without ``target`` the rows are weeks to come: they need no Weekly_Sales and
    no holiday flag, and the result has none of the former.  Gaps are filled from
    the given weeks alone, so nothing crosses between past and future tables.
    """
    sales, stores, features = _checked(sales, stores, features, target)
    feat = features.select("Store", "Date", "Temperature", "Fuel_Price", "CPI", "Unemployment", *MARKDOWNS,
                           (F.col("IsHoliday") if "IsHoliday" in features.columns
                            else F.lit(None).cast("boolean")).alias("_feat_holiday"))

    # Store-week grain: the weeks each store sells in, with that week's CPI and
    # unemployment (feature rows of one store-week are copies), filled in time order.
    weeks = sales.select("Store", "Date").distinct()
    week_values = feat.groupBy("Store", "Date").agg(F.max("CPI").alias("CPI"),
                                                    F.max("Unemployment").alias("Unemployment"))
    filled = fill_gaps(weeks.join(week_values, ["Store", "Date"], "left"),
                       ["CPI", "Unemployment"], by=["Store"], order=["Date"])

    # Dimension at store-week grain, keeping repeated feature rows for the fan-out.
    dim = filled.join(feat.drop("CPI", "Unemployment"), ["Store", "Date"], "left")
    joined = (sales.withColumnRenamed("IsHoliday", "_sales_holiday")
              .join(stores.select("Store", "Type", "Size"), "Store", "left")
              .join(dim, ["Store", "Date"], "left"))
    md = [F.coalesce(F.col(c), F.lit(0.0)).alias(c) for c in MARKDOWNS]
    year, week = year_week("Date")
    out = joined.select(
        "Store", "Dept", "Date", *(["Weekly_Sales"] if target else []),
        (F.coalesce("_sales_holiday", F.lit(False)) | F.coalesce("_feat_holiday", F.lit(False))).alias("IsHoliday"),
        "Type", "Size", "Temperature", "Fuel_Price", "CPI", "Unemployment", *md)
    promo = sum((F.col(c) for c in MARKDOWNS), F.lit(0.0))
    derived = out.withColumns({"Promo_Intensity": promo, "Year": year, "Week": week})
    return select_present(derived, PREPARED_COLUMNS)


def upcoming_weeks(sales: DataFrame, features: DataFrame) -> DataFrame:
    """Store, department and week of everything still to be sold.

    Every department that a store has sold in, once for each week after the last
    week of sales that the store has features for.
    """
    last = sales.agg(F.max("Date")).first()[0]
    weeks = features.where(F.col("Date") > F.lit(last)).select("Store", "Date").distinct()
    return sales.select("Store", "Dept").distinct().join(weeks, "Store").select("Store", "Dept", "Date")


def ensure_derived(prepared: DataFrame) -> DataFrame:
    """Add promotion intensity, year and week where a prepared table lacks them."""
    year, week = year_week("Date")
    promo = sum((F.coalesce(F.col(c), F.lit(0.0)) for c in MARKDOWNS if c in prepared.columns), F.lit(0.0))
    derived = {"Promo_Intensity": promo, "Year": year, "Week": week}
    return prepared.withColumns({name: value for name, value in derived.items() if name not in prepared.columns})


def join_fanout_audit(sales: DataFrame, stores: DataFrame, features: DataFrame, target: bool = True) -> DataFrame:
    """Row counts before the joins, after the store join and after the feature join."""
    sales, stores, features = _checked(sales, stores, features, target)
    after_stores = sales.join(stores.select("Store"), "Store", "left")
    feature_keys = features.select("Store", "Date")
    after_features = after_stores.select("Store", "Date").join(feature_keys, ["Store", "Date"], "left")
    return row_count_audit({"sales_rows": sales, "after_stores": after_stores,
                            "after_features": after_features})


def duplicate_key_counts(sales: DataFrame, prepared: DataFrame) -> DataFrame:
    """Rows beyond the first per ``(Store, Dept, Date)`` in the raw and the prepared table."""
    keys = ["Store", "Dept", "Date"]
    raw = duplicate_rows(sales, keys).select(F.lit("weekly_sales").alias("table_name"), "duplicate_rows")
    prep = duplicate_rows(prepared, keys).select(F.lit("prepared").alias("table_name"), "duplicate_rows")
    return raw.unionByName(prep)


def prepared_null_profile(prepared: DataFrame, top: int = 12) -> DataFrame:
    """Type and null count of the prepared table's columns, most nulls first."""
    return null_profile(prepared, top).select("column_name", "data_type", "null_count", "rank")


# --------------------------------------------------------------------------- reports

def weekly_total_sales(prepared: DataFrame) -> DataFrame:
    """Total sales per week across all stores and departments."""
    return prepared.groupBy("Date").agg(exact_total("Weekly_Sales").alias("Weekly_Sales"))


def store_dept_weekly_sales(prepared: DataFrame) -> DataFrame:
    """Sales per store, department and week; repeated keys add up."""
    return (prepared.groupBy("Store", "Dept", "Date")
            .agg(exact_total("Weekly_Sales").alias("Weekly_Sales")))


def _count_total_mean(prepared: DataFrame, key) -> DataFrame:
    return prepared.groupBy(key).agg(
        F.count("Weekly_Sales").alias("Count"),
        exact_total("Weekly_Sales").alias("Total_Sales"),
        exact_mean("Weekly_Sales").alias("Avg_Weekly_Sales"))


def holiday_vs_regular(prepared: DataFrame) -> DataFrame:
    """Row count, total and mean sales for holiday against regular weeks."""
    return _count_total_mean(prepared, "IsHoliday")


def promo_impact(prepared: DataFrame) -> DataFrame:
    """The same measures for rows with and without a promotion (markdown sum above 0)."""
    return _count_total_mean(prepared, (F.col("Promo_Intensity") > 0).alias("Has_Promo"))


def store_total_sales(prepared: DataFrame) -> DataFrame:
    """Every store's total sales."""
    return prepared.groupBy("Store").agg(exact_total("Weekly_Sales").alias("Weekly_Sales"))


def department_total_sales(prepared: DataFrame) -> DataFrame:
    """Every department's total sales over all stores."""
    return prepared.groupBy("Dept").agg(exact_total("Weekly_Sales").alias("Weekly_Sales"))


def avg_sales_by_store_type(prepared: DataFrame) -> DataFrame:
    """Mean weekly sales per store type over fact rows; rows without a store type are left out."""
    return (prepared.where(F.col("Type").isNotNull()).groupBy("Type")
            .agg(exact_mean("Weekly_Sales").alias("Avg_Weekly_Sales")))


def avg_sales_by_store_size(prepared: DataFrame) -> DataFrame:
    """Mean weekly sales per size band, always the three bands Small, Medium, Large."""
    spark = prepared.sparkSession
    banded = (prepared.select(size_bucket("Size", SIZE_EDGES, SIZE_LABELS).alias("StoreSizeBin"), "Weekly_Sales")
              .where(F.col("StoreSizeBin").isNotNull())
              .groupBy("StoreSizeBin").agg(exact_mean("Weekly_Sales").alias("Avg_Weekly_Sales")))
    bands = spark.createDataFrame([(i, b) for i, b in enumerate(SIZE_LABELS)], "band_order int, StoreSizeBin string")
    # The band list has three rows: a fixed-size broadcast.
    return (F.broadcast(bands).join(banded, "StoreSizeBin", "left")
            .select("StoreSizeBin", "Avg_Weekly_Sales", "band_order"))


def reorder_points(prepared: DataFrame, lead_weeks: int = LEAD_WEEKS,
                   service_level: float = SERVICE_LEVEL) -> DataFrame:
    """Per store and department: demand mean and sample deviation, safety stock and reorder point.

    Safety stock is ``z * std * sqrt(lead)`` (a missing deviation counts as 0)
    and the reorder point ``lead * mean + safety stock``.
    """
    z = NormalDist().inv_cdf(service_level)
    stats = prepared.groupBy("Store", "Dept").agg(
        exact_mean("Weekly_Sales").alias("Demand_Avg"),
        F.stddev_samp("Weekly_Sales").alias("Demand_Std"))
    safety = F.lit(z) * F.coalesce(F.col("Demand_Std"), F.lit(0.0)) * F.lit(math.sqrt(lead_weeks))
    return (stats.withColumn("Safety_Stock", safety)
            .withColumn("ROP", F.lit(float(lead_weeks)) * F.col("Demand_Avg") + F.col("Safety_Stock")))


def training_weeks(weekly: DataFrame, fraction: float = 0.8) -> tuple[list, list]:
    """The distinct weeks of a table, cut into the first ``fraction`` of them and the rest.

    There is one date for each week of the calendar, however many rows there are.
    """
    weeks = sorted(r.Date for r in weekly.select("Date").distinct().collect())
    cut = math.floor(fraction * len(weeks))
    return weeks[:cut], weeks[cut:]


def backtest_reorder_points(weekly: DataFrame, fraction: float = 0.8) -> DataFrame:
    """Whether reorder points hold: set from the earlier weeks, tried on the later ones.

    ``weekly`` has one row per store, department and week.  For every store and
    department with an earlier week: ROP, Spans (later weeks followed by another
    one seven days on), Stockouts (spans that sold more than the reorder point)
    and Service_Level, the share of spans without one.
    """
    earlier, later = training_weeks(weekly, fraction)
    points = reorder_points(weekly.where(F.col("Date").isin(earlier))).select("Store", "Dept", "ROP")
    series = Window.partitionBy("Store", "Dept").orderBy("Date")
    following = F.lead(F.struct("Date", "Weekly_Sales")).over(series)
    spans = (weekly.where(F.col("Date").isin(later)).withColumn("_next", following)
             .where(F.col("_next.Date") == F.date_add("Date", 7))
             .select("Store", "Dept", (F.col("Weekly_Sales") + F.col("_next.Weekly_Sales")).alias("_sold")))
    # Totals of money are exact to a tenth of a cent at best.
    short = F.col("_sold") > F.col("ROP") + 0.001
    return (points.join(spans, ["Store", "Dept"], "left").groupBy("Store", "Dept")
            .agg(F.first("ROP").alias("ROP"), F.count("_sold").alias("Spans"), F.count_if(short).alias("Stockouts"))
            .withColumn("Service_Level", 1 - F.try_divide("Stockouts", "Spans")))


def weekly_sales_trend(prepared: DataFrame) -> DataFrame:
    """Dashboard trend: total sales per calendar week starting on Sunday."""
    return (prepared.groupBy(sunday_week_start("Date").alias("Week_Start"))
            .agg(exact_total("Weekly_Sales").alias("Weekly_Sales")))


def top_ten_stores(prepared: DataFrame, n: int = 10) -> DataFrame:
    """The stores with the largest totals, ranked."""
    return top_n_by_total(store_total_sales(prepared), "Store", "Weekly_Sales", n)


def top_ten_departments(prepared: DataFrame, n: int = 10) -> DataFrame:
    """The departments with the largest totals over all stores, ranked."""
    return top_n_by_total(department_total_sales(prepared), "Dept", "Weekly_Sales", n)


def top_store_weekly_detail(prepared: DataFrame, n: int = 10) -> DataFrame:
    """Weekly sales (all departments) of the top stores only.

    The top list has at most ``n`` rows, so it is broadcast and the detail
    rows are filtered with a semi join before aggregating.
    """
    top = F.broadcast(top_ten_stores(prepared, n).select("Store"))
    return (prepared.join(top, "Store", "left_semi")
            .groupBy("Store", "Date").agg(exact_total("Weekly_Sales").alias("Weekly_Sales")))


CUBE_DIMENSIONS = ["Type", "StoreSizeBin", "IsHoliday", "Has_Promo"]
ALL = "(all)"


def sales_cube(prepared: DataFrame) -> DataFrame:
    """Count, total and mean of sales for every combination of any of the four dashboard dimensions.

    A dimension that a row doesn't tell apart reads ``(all)``; a missing type or
    size band is a value of its own and stays null.  The sales rows are read and
    summed up once, per full combination; the sixteen groupings are made from
    these few sums.
    """
    table = ensure_derived(prepared).withColumns({
        "StoreSizeBin": size_bucket("Size", SIZE_EDGES, SIZE_LABELS), "IsHoliday": F.col("IsHoliday").cast("string"),
        "Has_Promo": (F.col("Promo_Intensity") > 0).cast("string")})
    finest = table.groupBy(*CUBE_DIMENSIONS).agg(F.count("Weekly_Sales").alias("n"),
                                                 F.sum(F.col("Weekly_Sales").cast(MONEY)).alias("total"))
    values = [F.when(F.grouping(c) == 1, ALL).otherwise(F.col(c)).alias(f"_{c}") for c in CUBE_DIMENSIONS]
    cube = finest.cube(*CUBE_DIMENSIONS).agg(F.sum("n").alias("Count"), F.sum("total").cast("double").alias("_total"), *values)
    return cube.select(*[F.col(f"_{c}").alias(c) for c in CUBE_DIMENSIONS], "Count",
                       F.coalesce("_total", F.lit(0.0)).alias("Total_Sales"),
                       F.try_divide("_total", "Count").alias("Avg_Weekly_Sales"))


REPORTS = {
    "weekly_total_sales": (weekly_total_sales, ["Date"]),
    "store_dept_weekly_sales": (store_dept_weekly_sales, ["Store", "Dept", "Date"]),
    "holiday_vs_regular": (holiday_vs_regular, ["IsHoliday"]),
    "promo_impact_summary": (promo_impact, ["Has_Promo"]),
    "top_stores_total_sales": (store_total_sales, ["-Weekly_Sales", "Store"]),
    "top_departments_total_sales": (department_total_sales, ["-Weekly_Sales", "Dept"]),
    "avg_sales_by_store_type": (avg_sales_by_store_type, ["Type"]),
    "avg_sales_by_store_size": (avg_sales_by_store_size, ["band_order"]),
    "inventory_policy": (reorder_points, ["Store", "Dept"]),
}


def retail_reports(prepared: DataFrame, out_dir: str) -> dict[str, str]:
    """Write all nine reports from one prepared table as header CSVs; returns name to path."""
    paths = {}
    for name, (build, order) in REPORTS.items():
        report = build(prepared)
        path = os.path.join(out_dir, name)
        ordered = report.orderBy(*[F.desc(c[1:]) if c.startswith("-") else F.asc(c) for c in order])
        if "band_order" in report.columns:
            ordered = ordered.drop("band_order")
        write_csv(ordered, path)
        paths[name] = path
    return paths


# --------------------------------------------------------------------------- jobs over a table folder

def _inputs(spark: SparkSession, tables_dir: str):
    t = Tables(spark, tables_dir)
    return t.weekly_sales, t.stores, t.store_features


def prepared_from(spark: SparkSession, tables_dir: str) -> DataFrame:
    return prepare_weekly_sales(*_inputs(spark, tables_dir))


def write_prepared(prepared: DataFrame, inputs: tuple[DataFrame, DataFrame, DataFrame], out_dir: str) -> DataFrame:
    """Write a prepared table with the reports that show whether the joins went well; returns the stored table.

    Under ``out_dir``: the table as Parquet and as CSV, row counts before and
    after the joins, rows beyond the first of each key, and the first five rows.
    """
    write_parquet(prepared, os.path.join(out_dir, "prepared.parquet"))
    stored = prepared.sparkSession.read.parquet(os.path.join(out_dir, "prepared.parquet"))
    write_csv(stored, os.path.join(out_dir, "prepared_csv"))
    write_csv(join_fanout_audit(*inputs, target="Weekly_Sales" in stored.columns), os.path.join(out_dir, "row_counts"))
    write_csv(duplicate_key_counts(inputs[0], stored), os.path.join(out_dir, "duplicate_keys"))
    write_csv(preview(stored, ["Store", "Date"]), os.path.join(out_dir, "preview"))
    return stored


def prepare_weekly_sales_job(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Prepare the weekly table and write it, by default to a new folder under the work folder."""
    inputs = _inputs(spark, tables_dir)
    return write_prepared(prepare_weekly_sales(*inputs), inputs, out_dir or fresh_path(work_root(spark), "prepared-sales"))


def prepare_upcoming_weeks_job(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Prepare the weeks still to be sold like the weekly table, and write them in the same way."""
    sales, stores, features = _inputs(spark, tables_dir)
    inputs = upcoming_weeks(sales, features), stores, features
    return write_prepared(prepare_weekly_sales(*inputs, target=False), inputs,
                          out_dir or fresh_path(work_root(spark), "upcoming-weeks"))


def backtest_reorder_points_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return backtest_reorder_points(stored_weekly_sales(spark, tables_dir))


def stored_weekly_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sales per store, department and week, written under the work folder, for jobs that read them several times."""
    path = fresh_path(work_root(spark), "store-dept-weeks")
    write_parquet(store_dept_weekly_sales(prepared_from(spark, tables_dir)), path)
    return spark.read.parquet(path)


def sales_cube_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sales_cube(prepared_from(spark, tables_dir))


def retail_reports_job(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Prepare once, write the nine reports as CSV and count what the files hold.

    Everything is written to ``out_dir``, by default a new folder under the
    work folder.  Returns one row per report: report, path, rows.
    """
    out_dir = out_dir or fresh_path(work_root(spark), "retail-reports")
    paths = retail_reports(prepare_weekly_sales_job(spark, tables_dir, out_dir), os.path.join(out_dir, "reports"))
    written = [spark.read.option("header", True).csv(path).agg(F.count(F.lit(1)).alias("rows"))
               .select(F.lit(name).alias("report"), F.lit(path).alias("path"), "rows") for name, path in paths.items()]
    return reduce(DataFrame.unionByName, written)


def fill_feature_gaps_job(spark, tables_dir):
    return fill_feature_gaps(Tables(spark, tables_dir).store_features)


def join_fanout_audit_job(spark, tables_dir):
    return join_fanout_audit(*_inputs(spark, tables_dir))


def duplicate_key_count_job(spark, tables_dir):
    return duplicate_key_counts(Tables(spark, tables_dir).weekly_sales, prepared_from(spark, tables_dir))


def null_profile_job(spark, tables_dir):
    return prepared_null_profile(prepared_from(spark, tables_dir))


def _report_job(build, csv_order: str | None = None):
    def job(spark: SparkSession, tables_dir: str, out_path: str | None = None) -> DataFrame:
        out = build(prepared_from(spark, tables_dir))
        out = out.drop("band_order") if "band_order" in out.columns else out
        if csv_order or out_path:
            write_csv(out, out_path or fresh_path(work_root(spark), build.__name__), order_by=csv_order.split() if csv_order else ())
        return out
    job.__name__ = f"{build.__name__}_job"
    job.__doc__ = (f"{build.__doc__}\n\nReads the table folder and prepares the weekly table first."
                   + ("  The report is also written as CSV, by default under the work folder." if csv_order else ""))
    return job


weekly_total_sales_job = _report_job(weekly_total_sales, csv_order="Date")
store_dept_weekly_sales_job = _report_job(store_dept_weekly_sales)
holiday_vs_regular_job = _report_job(holiday_vs_regular)
promo_impact_job = _report_job(promo_impact)
store_total_sales_job = _report_job(store_total_sales)
department_total_sales_job = _report_job(department_total_sales)
avg_sales_by_store_type_job = _report_job(avg_sales_by_store_type)
avg_sales_by_store_size_job = _report_job(avg_sales_by_store_size)
reorder_points_job = _report_job(reorder_points, csv_order="Store Dept")
weekly_sales_trend_job = _report_job(weekly_sales_trend)
top_ten_stores_job = _report_job(top_ten_stores)
top_ten_departments_job = _report_job(top_ten_departments)
top_store_weekly_detail_job = _report_job(top_store_weekly_detail)


# --------------------------------------------------------------------------- reference SQL (DuckDB)

PREPARED_SALES_SQL = """
WITH j AS (
  SELECT s.Store, s.Dept, s.Date, s.Weekly_Sales, s.IsHoliday AS h1, st.Type, st.Size,
         f.Temperature, f.Fuel_Price, f.CPI, f.Unemployment,
         f.MarkDown1, f.MarkDown2, f.MarkDown3, f.MarkDown4, f.MarkDown5, f.IsHoliday AS h2
  FROM weekly_sales s
  LEFT JOIN stores st ON s.Store = st.Store
  LEFT JOIN store_features f ON s.Store = f.Store AND s.Date = f.Date)
SELECT Store, Dept, Date, Weekly_Sales,
  coalesce(h1, false) OR coalesce(h2, false) AS IsHoliday, Type, Size, Temperature, Fuel_Price,
  coalesce(last_value(CPI IGNORE NULLS) OVER (PARTITION BY Store ORDER BY Date
             ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW),
           first_value(CPI IGNORE NULLS) OVER (PARTITION BY Store ORDER BY Date
             ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING)) AS CPI,
  coalesce(last_value(Unemployment IGNORE NULLS) OVER (PARTITION BY Store ORDER BY Date
             ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW),
           first_value(Unemployment IGNORE NULLS) OVER (PARTITION BY Store ORDER BY Date
             ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING)) AS Unemployment,
  coalesce(MarkDown1, 0) + coalesce(MarkDown2, 0) + coalesce(MarkDown3, 0)
    + coalesce(MarkDown4, 0) + coalesce(MarkDown5, 0) AS Promo_Intensity,
  coalesce(MarkDown1, 0) AS MarkDown1, coalesce(MarkDown2, 0) AS MarkDown2, coalesce(MarkDown3, 0) AS MarkDown3,
  coalesce(MarkDown4, 0) AS MarkDown4, coalesce(MarkDown5, 0) AS MarkDown5,
  CAST(year(Date) AS INTEGER) AS Year, CAST(weekofyear(Date) AS INTEGER) AS Week
FROM j
"""


def _over_prepared(body: str) -> str:
    return f"WITH prepared AS ({PREPARED_SALES_SQL})\n{body}"


FILL_FEATURE_GAPS_SQL = """
SELECT Store, Date,
  coalesce(last_value(CPI IGNORE NULLS) OVER w_up, first_value(CPI IGNORE NULLS) OVER w_down) AS CPI,
  coalesce(last_value(Unemployment IGNORE NULLS) OVER w_up,
           first_value(Unemployment IGNORE NULLS) OVER w_down) AS Unemployment
FROM store_features
WINDOW w_up AS (PARTITION BY Store ORDER BY Date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW),
       w_down AS (PARTITION BY Store ORDER BY Date ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING)
"""

JOIN_FANOUT_AUDIT_SQL = """
SELECT (SELECT count(*) FROM weekly_sales) AS sales_rows,
       (SELECT count(*) FROM weekly_sales s LEFT JOIN stores st ON s.Store = st.Store) AS after_stores,
       (SELECT count(*) FROM weekly_sales s LEFT JOIN stores st ON s.Store = st.Store
          LEFT JOIN store_features f ON s.Store = f.Store AND s.Date = f.Date) AS after_features
"""

DUPLICATE_KEY_COUNT_SQL = _over_prepared("""
SELECT 'weekly_sales' AS table_name,
  (SELECT count(*) FROM weekly_sales) - (SELECT count(*) FROM (SELECT DISTINCT Store, Dept, Date FROM weekly_sales)) AS duplicate_rows
UNION ALL
SELECT 'prepared', (SELECT count(*) FROM prepared) - (SELECT count(*) FROM (SELECT DISTINCT Store, Dept, Date FROM prepared))
""")

WEEKLY_TOTAL_SALES_SQL = _over_prepared(
    "SELECT Date, coalesce(sum(Weekly_Sales), 0) AS Weekly_Sales FROM prepared GROUP BY Date")
STORE_DEPT_WEEKLY_SALES_SQL = _over_prepared(
    "SELECT Store, Dept, Date, coalesce(sum(Weekly_Sales), 0) AS Weekly_Sales FROM prepared GROUP BY ALL")
HOLIDAY_VS_REGULAR_SQL = _over_prepared(
    "SELECT IsHoliday, count(Weekly_Sales) AS Count, coalesce(sum(Weekly_Sales), 0) AS Total_Sales, "
    "avg(Weekly_Sales) AS Avg_Weekly_Sales FROM prepared GROUP BY IsHoliday")
PROMO_IMPACT_SQL = _over_prepared(
    "SELECT Promo_Intensity > 0 AS Has_Promo, count(Weekly_Sales) AS Count, "
    "coalesce(sum(Weekly_Sales), 0) AS Total_Sales, avg(Weekly_Sales) AS Avg_Weekly_Sales "
    "FROM prepared GROUP BY 1")
STORE_TOTAL_SALES_SQL = _over_prepared(
    "SELECT Store, coalesce(sum(Weekly_Sales), 0) AS Weekly_Sales FROM prepared GROUP BY Store")
DEPARTMENT_TOTAL_SALES_SQL = _over_prepared(
    "SELECT Dept, coalesce(sum(Weekly_Sales), 0) AS Weekly_Sales FROM prepared GROUP BY Dept")
AVG_SALES_BY_STORE_TYPE_SQL = _over_prepared(
    "SELECT Type, avg(Weekly_Sales) AS Avg_Weekly_Sales FROM prepared WHERE Type IS NOT NULL GROUP BY Type")
AVG_SALES_BY_STORE_SIZE_SQL = _over_prepared("""
, banded AS (
  SELECT CASE WHEN Size >= 0 AND Size <= 80000 THEN 'Small'
              WHEN Size > 80000 AND Size <= 140000 THEN 'Medium'
              WHEN Size > 140000 AND Size <= 300000 THEN 'Large' END AS StoreSizeBin, Weekly_Sales
  FROM prepared)
SELECT b.StoreSizeBin, avg(x.Weekly_Sales) AS Avg_Weekly_Sales
FROM (VALUES ('Small'), ('Medium'), ('Large')) b(StoreSizeBin)
LEFT JOIN banded x ON x.StoreSizeBin = b.StoreSizeBin
GROUP BY b.StoreSizeBin
""")
REORDER_POINTS_SQL = _over_prepared("""
SELECT Store, Dept, avg(Weekly_Sales) AS Demand_Avg, stddev_samp(Weekly_Sales) AS Demand_Std,
  1.64485362695147 * coalesce(stddev_samp(Weekly_Sales), 0) * sqrt(2) AS Safety_Stock,
  2 * avg(Weekly_Sales) + 1.64485362695147 * coalesce(stddev_samp(Weekly_Sales), 0) * sqrt(2) AS ROP
FROM prepared GROUP BY Store, Dept
""")
WEEKLY_SALES_TREND_SQL = _over_prepared(
    "SELECT CAST(Date - CAST(dayofweek(Date) AS INTEGER) AS DATE) AS Week_Start, "
    "coalesce(sum(Weekly_Sales), 0) AS Weekly_Sales FROM prepared GROUP BY 1")
TOP_TEN_STORES_SQL = _over_prepared("""
SELECT Store, Weekly_Sales, CAST(row_number() OVER (ORDER BY Weekly_Sales DESC, Store) AS INTEGER) AS rank
FROM (SELECT Store, coalesce(sum(Weekly_Sales), 0) AS Weekly_Sales FROM prepared GROUP BY Store)
QUALIFY rank <= 10
""")
TOP_TEN_DEPARTMENTS_SQL = _over_prepared("""
SELECT Dept, Weekly_Sales, CAST(row_number() OVER (ORDER BY Weekly_Sales DESC, Dept) AS INTEGER) AS rank
FROM (SELECT Dept, coalesce(sum(Weekly_Sales), 0) AS Weekly_Sales FROM prepared GROUP BY Dept)
QUALIFY rank <= 10
""")
TOP_STORE_WEEKLY_DETAIL_SQL = _over_prepared("""
, top AS (SELECT Store FROM (SELECT Store, coalesce(sum(Weekly_Sales), 0) AS t FROM prepared GROUP BY Store)
          ORDER BY t DESC, Store LIMIT 10)
SELECT Store, Date, coalesce(sum(Weekly_Sales), 0) AS Weekly_Sales
FROM prepared WHERE Store IN (SELECT Store FROM top) GROUP BY Store, Date
""")

SALES_CUBE_SQL = _over_prepared("""
, d AS (SELECT Type, CASE WHEN Size BETWEEN 0 AND 80000 THEN 'Small' WHEN Size > 80000 AND Size <= 140000 THEN 'Medium'
          WHEN Size > 140000 AND Size <= 300000 THEN 'Large' END AS Bin,
          CAST(IsHoliday AS VARCHAR) AS Holiday, CAST(Promo_Intensity > 0 AS VARCHAR) AS Promo, Weekly_Sales FROM prepared)
SELECT CASE WHEN grouping(Type) = 1 THEN '(all)' ELSE Type END AS Type,
  CASE WHEN grouping(Bin) = 1 THEN '(all)' ELSE Bin END AS StoreSizeBin,
  CASE WHEN grouping(Holiday) = 1 THEN '(all)' ELSE Holiday END AS IsHoliday,
  CASE WHEN grouping(Promo) = 1 THEN '(all)' ELSE Promo END AS Has_Promo,
  count(Weekly_Sales) AS Count, coalesce(sum(Weekly_Sales), 0) AS Total_Sales, avg(Weekly_Sales) AS Avg_Weekly_Sales
FROM d GROUP BY CUBE (d.Type, d.Bin, d.Holiday, d.Promo)
""")

PREPARE_UPCOMING_WEEKS_SQL = """
WITH u AS (
  SELECT k.Store, k.Dept, w.Date FROM (SELECT DISTINCT Store, Dept FROM weekly_sales) k
  JOIN (SELECT DISTINCT Store, Date FROM store_features
        WHERE Date > (SELECT max(Date) FROM weekly_sales)) w ON w.Store = k.Store)
SELECT u.Store, u.Dept, u.Date, coalesce(f.IsHoliday, false) AS IsHoliday, s.Type, s.Size, f.Temperature, f.Fuel_Price,
  coalesce(last_value(f.CPI IGNORE NULLS) OVER up, first_value(f.CPI IGNORE NULLS) OVER down) AS CPI,
  coalesce(last_value(f.Unemployment IGNORE NULLS) OVER up, first_value(f.Unemployment IGNORE NULLS) OVER down) AS Unemployment,
  coalesce(MarkDown1, 0) + coalesce(MarkDown2, 0) + coalesce(MarkDown3, 0) + coalesce(MarkDown4, 0)
    + coalesce(MarkDown5, 0) AS Promo_Intensity, coalesce(MarkDown1, 0) AS MarkDown1, coalesce(MarkDown2, 0) AS MarkDown2,
  coalesce(MarkDown3, 0) AS MarkDown3, coalesce(MarkDown4, 0) AS MarkDown4, coalesce(MarkDown5, 0) AS MarkDown5,
  CAST(year(u.Date) AS INTEGER) AS Year, CAST(weekofyear(u.Date) AS INTEGER) AS Week
FROM u LEFT JOIN stores s ON s.Store = u.Store LEFT JOIN store_features f ON f.Store = u.Store AND f.Date = u.Date
WINDOW up AS (PARTITION BY u.Store ORDER BY u.Date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW),
       down AS (PARTITION BY u.Store ORDER BY u.Date ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING)
"""

BACKTEST_REORDER_POINTS_SQL = _over_prepared("""
, w AS (SELECT Store, Dept, Date, coalesce(sum(Weekly_Sales), 0) AS s FROM prepared GROUP BY ALL),
n AS (SELECT Date, row_number() OVER (ORDER BY Date) <= floor(0.8 * count(*) OVER ()) AS trains FROM (SELECT DISTINCT Date FROM w)),
r AS (SELECT Store, Dept, 2 * avg(s) + 1.64485362695147 * coalesce(stddev_samp(s), 0) * sqrt(2) AS ROP
      FROM w JOIN n USING (Date) WHERE trains GROUP BY Store, Dept),
t AS (SELECT w.* FROM w JOIN n USING (Date) WHERE NOT trains),
p AS (SELECT a.Store, a.Dept, a.s + b.s AS sold FROM t a JOIN t b ON a.Store = b.Store AND a.Dept = b.Dept AND b.Date = a.Date + 7)
SELECT r.Store, r.Dept, r.ROP, count(p.sold) AS Spans, count(*) FILTER (WHERE p.sold > r.ROP + 0.001) AS Stockouts,
  1 - count(*) FILTER (WHERE p.sold > r.ROP + 0.001) / nullif(count(p.sold), 0) AS Service_Level
FROM r LEFT JOIN p ON r.Store = p.Store AND r.Dept = p.Dept GROUP BY r.Store, r.Dept, r.ROP
""")
