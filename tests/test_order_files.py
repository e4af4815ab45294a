"""Raw order files in any layout, the first load of an empty warehouse, and the nightly job."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tests.conftest import data_dir
from tests.test_sources import minimal_xlsx
from tillcast.plans import loading
from tillcast.tables import read_table

# All rows below are made up for the tests.
NAMES = ["order_id", "order_date", "product_name", "category", "subcategory", "customer_name", "city", "country", "region", "segment", "quantity"]
TITLES = ["Order ID", "Order Date", "Product Name", "Category", "Sub-Category", "Customer Name", "City", "Country", "Region", "Segment", "Quantity"]
REST = ["Lamp", "F", "S", "Ann", "Oslo", "Norway", "EU", "C"]


def line(*cells):
    return ",".join(cells) + "\r\n"


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    """A folder of warehouse tables with one stored order, and order files of every kind."""
    root = str(tmp_path_factory.mktemp("files"))
    for name in ("dim_product", "dim_customer", "dim_region", "dim_date"):
        read_table(spark, data_dir("sf0.001"), name).write.parquet(f"{root}/{name}.parquet")
    stored = read_table(spark, data_dir("sf0.001"), "fact_sales").limit(1).withColumn("source_order_id", F.lit("OLD"))
    stored.write.parquet(f"{root}/fact_sales.parquet")
    plain = line(*NAMES, "revenue", "Sales") + line("A", "2024-01-05", '"Big, ""red""\nlamp"', *REST[1:], "2", "10", "99")
    plain += line("", "", "", "") + line(" OLD ", "1/6/2024", *REST, "1", "5", "1") + line("", "1/6/2024", *REST, "1", "5", "1")
    plain += line("B", "soon", *REST, "1", "5", "1")
    # The same columns, turned around, without revenue, discount and profit.
    turned = line(*reversed(TITLES)) + line("3", *reversed(REST), "2024-02-01", "A") + line("4", *reversed(REST), "2024-02-01", "C")
    book = minimal_xlsx([[*TITLES, "Profit"], [77.0, (45300.75,), *REST, 2.0, -1.5], ["D", (45300,), *REST, 2.5, 1.0]])
    files = {
        "b/a.CSV": plain.encode(), "b/b.csv": turned.encode(), "b/c.xlsx": book, "b/notes.txt": b"hello", "b/broken.xlsx": b"no workbook",
        "b/short.csv": line(*[n.upper() if n == "city" else n for n in NAMES if n != "order_date"]).encode(), "b/head.csv": line(*NAMES).encode(),
    }
    spark.createDataFrame(list(files.items()), "path string, content binary").write.parquet(f"{root}/order_files.parquet")
    return root


def test_files_load_by_header(spark, tables):
    rows = {r["source_order_id"]: r for r in loading.order_files_load(spark, tables).collect()}
    assert set(rows) == {"A", "C", "77"}
    a, c, n = rows["A"], rows["C"], rows["77"]
    assert (a["product_name"], a["revenue"], a["discount"], a["source"]) == ('Big, "red"\nlamp', 10.0, 0.0, "AWS S3: b/a.CSV")
    assert (c["quantity"], c["revenue"], c["profit"], c["city"]) == (4, 0.0, 0.0, "Oslo")
    assert (n["order_date"], n["quantity"], n["profit"]) == (dt.date(2024, 1, 9), 2, -1.5)


def test_report_counts_every_row(spark, tables):
    rows = {r["path"]: tuple(r)[1:] for r in loading.order_file_report(spark, tables).collect()}
    assert rows == {
        "b/a.CSV": ("loaded", None, 4, 3, 1, 1, 1), "b/b.csv": ("loaded", None, 2, 2, 1, 1, 0), "b/c.xlsx": ("loaded", None, 2, 1, 1, 0, 0),
        "b/notes.txt": ("unsupported", None, 0, 0, 0, 0, 0), "b/broken.xlsx": ("unsupported", None, 0, 0, 0, 0, 0),
        "b/short.csv": ("missing_columns", "order_date,city", 0, 0, 0, 0, 0), "b/head.csv": ("loaded", None, 0, 0, 0, 0, 0),
    }


def test_first_load_fills_an_empty_warehouse(spark):
    folder = data_dir("sf0.001")
    facts = loading.warehouse_bootstrap(spark, folder)
    valid = loading.tagged_all_sources(spark, folder).where("reject_reason is null")
    assert facts.count() == valid.select("order_id").distinct().count() == facts.select("source_order_id").distinct().count()
    named = {(r["product_name"], r["category"], r["brand"]) for r in facts.select("product_name", "category", "brand").distinct().collect()}
    assert len(named) == len({n for n, _, _ in named})


def test_nightly_report_equals_a_full_computation(spark):
    folder = data_dir("sf0.001")
    report = loading.nightly_refresh(spark, folder)
    rows = report.collect()
    new = loading.multi_source_orders_load(spark, folder)
    # Stored facts end in 2023, the raw sources in 2024.
    latest = new.agg(F.max(F.year("order_date"))).first()[0]
    assert {r["year"] for r in rows} == {latest}
    assert sum(r["orders"] for r in rows) == new.where(F.year("order_date") == latest).count()
    assert len({(r["region"], r["category"]) for r in rows}) == len(rows)
