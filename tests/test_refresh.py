"""Report refreshes: unfinished runs are repeated, other slices are computed, current ones reused."""

from __future__ import annotations

import tempfile

from tests.conftest import data_dir
from tillcast.plans import reporting
from tillcast.sources.warehouse import Warehouse


def test_each_slice_gets_its_own_figures(spark):
    out, tables = tempfile.mkdtemp(prefix="tillcast-refresh-"), data_dir("sf0.001")
    regions = [r["region"] for r in reporting.regional_performance(spark, tables).collect() if r["region"]][:2]
    seen = [reporting.refresh_sales_report(spark, tables, out, regions=[r]).first().asDict() for r in regions]
    assert seen[0] != seen[1]
    assert reporting.refresh_sales_report(spark, tables, out, regions=[regions[1]]).first().asDict() == seen[1]


def test_unfinished_product_refresh_is_repeated(spark):
    out, tables = tempfile.mkdtemp(prefix="tillcast-refresh-"), data_dir("sf0.001")
    Warehouse(spark, out).overwrite("product_rollup", spark.createDataFrame([(1, "old")], "product_id long, data_version string"))
    assert reporting.refresh_product_report(spark, tables, out).count() > 1
    assert Warehouse(spark, out).exists("top_products")
