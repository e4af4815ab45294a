"""Stored models and replayed forecasts on two small made-up series."""

from __future__ import annotations

import datetime as dt
import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from tillcast.operators import audit, preparation, series, statistical

DAYS = 160


@pytest.fixture(scope="module")
def daily(spark):
    """A weekly pattern with a trend and a null day, and a short series without a region."""
    day = lambda i: dt.date(2023, 1, 1) + dt.timedelta(days=i)
    rows = [("EU", "A", day(i), None if i == 50 else 100.0 + i + 20 * math.sin(i * 6.28 / 7), i % 5, 1 + i % 3) for i in range(DAYS)]
    rows += [(None, "B", day(i), 10.0 * i, 1, 1) for i in range(40)]
    return spark.createDataFrame(rows, "region string, category string, date date, daily_revenue double, daily_quantity long, nr_orders long").cache()


def test_null_days_keep_their_row(daily):
    rows = daily.where("category = 'A'").select("date", *series.moving_average_columns("daily_revenue")).orderBy("date").collect()
    assert [r["daily_revenue_ma_7"] is None for r in rows] == [True] * 6 + [False] * (DAYS - 6)


def test_guard_fails_on_what_is_not_finite(spark):
    cells = spark.createDataFrame([("x", "y", dt.date(2024, 1, 1), v) for v in (1.0, None, math.inf)], "region string, category string, date date, value double")
    assert tuple(preparation.finite_feature_guard(cells).first()) == ("x", "y", 1, 3, 2)
    with pytest.raises(Exception, match="non-finite model feature"):
        cells.select(preparation.finite(F.col("value"))).collect()


def test_order_limit_is_part_of_the_result():
    draw = [math.sin(i * 12.9898) * 43758.5453 % 1 for i in range(60)]
    assert statistical.search_order(draw)["max_order"] == 10
    assert statistical.search_order(draw, max_order=2)["max_order"] == 2
    assert statistical.search_order(draw[:21])["max_order"] < 10


def test_one_member_without_a_name_is_no_violation(spark):
    tables = {"dim_product": spark.createDataFrame([(1, None), (2, "a"), (3, "a")], "id long, name string")}
    assert [r["violations"] for r in audit.warehouse_audit(tables).where("check = 'duplicate_key'").collect()] == [1]
