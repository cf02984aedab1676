"""Every query with reference SQL equals that SQL run by DuckDB over the same tables."""

import pytest

from strata.plans import hotel_weather as hw
from strata.plans import product_history
from strata.plans import documents, shop, staff
from strata.plans.catalog_jobs import sales_summary_view
from tests.compare import assert_same, duckdb_over

ORDERED = {"top_city_daily_series", "order_quantity_frequencies", "dept_staff_by_salary"}


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_top_city_series_in_order(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    assert_same(hw.top_city_daily_series(spark, data_dir), hw.TOP_CITY_DAILY_SERIES_SQL, duckdb_over(data_dir), ordered=True)


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_dept_staff_in_order(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    assert_same(staff.dept_staff_by_salary_from_dir(spark, data_dir), staff.DEPT_STAFF_BY_SALARY_SQL,
                duckdb_over(data_dir), ordered=True)


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_quantity_frequencies_in_order(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    assert_same(shop.order_quantity_frequencies_from_dir(spark, data_dir), shop.ORDER_QUANTITY_FREQUENCIES_SQL,
                duckdb_over(data_dir), ordered=True)
