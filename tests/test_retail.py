import pytest

from gannet.plans import retail
from gannet.session import fresh_path, work_root
from tests.oracle import assert_same_rows, duck

CASES = [
    (retail.prepare_weekly_sales_job, retail.PREPARED_SALES_SQL),
    (retail.fill_feature_gaps_job, retail.FILL_FEATURE_GAPS_SQL),
    (retail.join_fanout_audit_job, retail.JOIN_FANOUT_AUDIT_SQL),
    (retail.duplicate_key_count_job, retail.DUPLICATE_KEY_COUNT_SQL),
    (retail.weekly_total_sales_job, retail.WEEKLY_TOTAL_SALES_SQL),
    (retail.store_dept_weekly_sales_job, retail.STORE_DEPT_WEEKLY_SALES_SQL),
    (retail.holiday_vs_regular_job, retail.HOLIDAY_VS_REGULAR_SQL),
    (retail.promo_impact_job, retail.PROMO_IMPACT_SQL),
    (retail.store_total_sales_job, retail.STORE_TOTAL_SALES_SQL),
    (retail.department_total_sales_job, retail.DEPARTMENT_TOTAL_SALES_SQL),
    (retail.avg_sales_by_store_type_job, retail.AVG_SALES_BY_STORE_TYPE_SQL),
    (retail.avg_sales_by_store_size_job, retail.AVG_SALES_BY_STORE_SIZE_SQL),
    (retail.reorder_points_job, retail.REORDER_POINTS_SQL),
    (retail.weekly_sales_trend_job, retail.WEEKLY_SALES_TREND_SQL),
    (retail.top_ten_stores_job, retail.TOP_TEN_STORES_SQL),
    (retail.top_ten_departments_job, retail.TOP_TEN_DEPARTMENTS_SQL),
    (retail.top_store_weekly_detail_job, retail.TOP_STORE_WEEKLY_DETAIL_SQL),
    (retail.sales_cube_job, retail.SALES_CUBE_SQL),
    (retail.prepare_upcoming_weeks_job, retail.PREPARE_UPCOMING_WEEKS_SQL),
    (retail.backtest_reorder_points_job, retail.BACKTEST_REORDER_POINTS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_retail_matches_sql(spark, request, folder, job, sql):
    root = request.getfixturevalue(folder)
    assert_same_rows(job(spark, root), duck(root, sql))


def test_reports_are_written_as_sorted_csv(spark, sf001):
    out = fresh_path(work_root(spark), "retail-out")
    written = {r.report: r.path for r in retail.retail_reports_job(spark, sf001, out_dir=out).collect()}
    assert set(written) == set(retail.REPORTS)
    prepared = spark.read.parquet(out + "/prepared.parquet")
    for name, (build, _) in retail.REPORTS.items():
        back = spark.read.option("header", True).option("inferSchema", True).csv(written[name])
        assert back.count() == build(prepared).count(), name
    stores = spark.read.option("header", True).option("inferSchema", True).csv(written["top_stores_total_sales"])
    totals = [r.Weekly_Sales for r in stores.collect()]
    assert totals == sorted(totals, reverse=True)


def test_prepared_tables_are_written_with_their_reports(spark, sf001):
    out = fresh_path(work_root(spark), "upcoming-out")
    table = retail.prepare_upcoming_weeks_job(spark, sf001, out)
    assert table.columns == [c for c in retail.PREPARED_COLUMNS if c != "Weekly_Sales"]

    def read(name):
        return spark.read.option("header", True).option("inferSchema", True).csv(f"{out}/{name}")

    assert read("prepared_csv").columns == table.columns and read("prepared_csv").count() == table.count()
    counts = read("row_counts").first()
    assert counts.sales_rows == counts.after_stores <= counts.after_features == table.count()
    assert {r.table_name for r in read("duplicate_keys").collect()} == {"weekly_sales", "prepared"}
    first = table.orderBy("Store", "Date").limit(5).collect()
    assert [(r.Store, str(r.Date)) for r in read("preview").collect()] == [(r.Store, str(r.Date)) for r in first]


def test_cube_derives_what_a_prepared_table_lacks(spark, sf001):
    prepared = retail.prepared_from(spark, sf001)
    bare = prepared.drop("Promo_Intensity", "Year", "Week")
    assert_same_rows(retail.sales_cube(bare), retail.sales_cube(prepared).toPandas())
    assert set(retail.ensure_derived(bare).columns) == set(prepared.columns)
