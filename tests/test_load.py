"""A dirty CSV batch through cleaning, dimensions and facts, then a real load and a rerun."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from tests.conftest import data_dir
from tillcast.operators import cleaning, sales, star
from tillcast.plans import loading
from tillcast.plans.loading import run_load
from tillcast.sources.warehouse import Warehouse
from tillcast.tables import WAREHOUSE_TABLES

COLUMNS = (
    "src_file string, line_no bigint, order_id string, order_date string, ship_mode string, product_name string, "
    "category string, sub_category string, customer_name string, city string, country string, region string, "
    "segment string, quantity string, sales string, discount string, profit string, email string"
)


def batch(spark):
    def line(n, oid, date, product, category, qty, sales_, profit):
        return ("exports/f1.csv", n, oid, date, "Standard", product, category, "Sub", "Ann", "Oslo", "Norway", "Europe", "Consumer", qty, sales_, "0", profit, None)

    rows = [
        line(2, "A-1", "1/3/2016", "Acme Desk", "Furniture", "2", "100", "20"),
        line(3, "  A-1  ", "1/3/2016", "Zed Pen", "Office", "1", "5", "1"),
        line(4, "A-2", "1/4/2016", "Acme Desk", "Office", "1", "50", "0"),
        line(5, "A-3", "never", "Acme Desk", "Furniture", "1", "50", "5"),
        line(6, "A-3", "1/5/2016", "Acme Desk", "Furniture", "0", "50", "-30"),
        line(7, "A-4", "1/5/2016", "Acme Desk", "Furniture", "", "10", "1"),
        line(8, "A-5", "1/6/2016", "Acme Desk", "Furniture", "1", "", "1"),
    ]
    return spark.createDataFrame(rows, COLUMNS)


def empty_dims(spark):
    return {
        "fact_sales": spark.createDataFrame([], "id bigint, source_order_id string, date_id bigint, product_id bigint, customer_id bigint, region_id bigint, quantity int, unit_price double, revenue double, discount double, profit double, source string, created_at timestamp"),
        "dim_product": spark.createDataFrame([], "id bigint, name string, category string, subcategory string, brand string"),
        "dim_customer": spark.createDataFrame([], "id bigint, name string, email string, city string, country string, segment string"),
        "dim_region": spark.createDataFrame([], "id bigint, city string, country string, region string"),
        "dim_date": spark.createDataFrame([], "id bigint, date date, year int, month int, quarter int, week int"),
    }


def test_dirty_batch_outcomes(spark):
    tagged = cleaning.tag_csv_lines(batch(spark))
    t = empty_dims(spark)
    new = star.new_facts(tagged, t["fact_sales"])
    stats = star.load_statistics(tagged, new).first().asDict()
    assert stats == {"extracted": 7, "validated": 4, "inserted": 3, "skipped": 1, "errors": 0}
    facts = {r["source_order_id"]: r for r in star.fact_rows(new).collect()}
    assert sorted(facts) == ["A-1", "A-2", "A-3"]
    assert facts["A-1"]["unit_price"] == 50.0
    assert facts["A-3"]["unit_price"] is None and facts["A-3"]["profit"] == -30.0
    assert facts["A-1"]["source"] == "CSV Local: f1.csv"
    products = {r["name"]: r for r in star.new_dim_products(tagged, t["dim_product"]).collect()}
    assert set(products) == {"Acme Desk", "Zed Pen"}
    assert products["Acme Desk"]["category"] == "Furniture"
    dates = star.new_dim_dates(tagged, t["dim_date"]).collect()
    assert len(dates) == 3
    d2016 = [r for r in dates if r["date"] == dt.date(2016, 1, 3)][0]
    assert (d2016["year"], d2016["week"]) == (2016, 53)
    reasons = sorted(r["reason"] for r in star.load_rejects(tagged).collect())
    assert reasons == ["bad_date", "bad_quantity", "bad_revenue"]


def test_null_order_id_is_an_error(spark):
    rows = batch(spark).limit(1).withColumn("order_id", F.lit("   "))
    tagged = cleaning.tag_csv_lines(rows)
    stats = star.load_statistics(tagged, star.new_facts(tagged, empty_dims(spark)["fact_sales"])).first().asDict()
    assert stats["errors"] == 1 and stats["inserted"] == 0 and stats["validated"] == 1


def test_missing_required_column_is_named(spark):
    df = batch(spark).drop("sales")
    try:
        cleaning.tag_csv_lines(df)
    except cleaning.MissingColumnsError as e:
        assert "sales" in str(e)
    else:
        raise AssertionError("expected a missing-column error")


def test_run_load_then_rerun_inserts_nothing(spark):
    root = tempfile.mkdtemp(prefix="tillcast-wh-")
    wh = Warehouse(spark, root)
    for name, df in empty_dims(spark).items():
        wh.overwrite(name, df)
    tagged = cleaning.tag_csv_lines(batch(spark))
    first = run_load(spark, wh, tagged, dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)).first()
    assert (first["inserted"], first["skipped"]) == (3, 1)
    second = run_load(spark, wh, tagged, dt.datetime(2024, 1, 2, tzinfo=dt.timezone.utc)).first()
    assert (second["inserted"], second["skipped"]) == (0, 4)
    assert wh.read("fact_sales").count() == 3
    assert wh.read("dim_product").count() == 2
    view = sales.sales_view(wh.read("fact_sales"), wh.read("dim_date"), wh.read("dim_region"), wh.read("dim_product"))
    k = sales.sales_kpis(view).first()
    assert k["total_orders"] == 3 and k["total_revenue"] == 200.0 and k["total_profit"] == -10.0
    assert abs(k["profit_margin"] + 5.0) < 1e-12 and abs(k["avg_order_value"] - 200.0 / 3) < 1e-9
    statuses = {r["order_id"]: r["profit_status"] for r in view.collect()}
    assert statuses == {"A-1": "Profitabil", "A-2": "Neprofitabil", "A-3": "Neprofitabil"}


def test_whole_table_load_is_idempotent(spark):
    root = tempfile.mkdtemp(prefix="tillcast-wh-")
    src = data_dir("sf0.001")
    wh = Warehouse.create_from(spark, src, root, WAREHOUSE_TABLES)
    raw = spark.read.parquet(os.path.join(src, "order_lines.parquet"))
    stats = run_load(spark, wh, cleaning.tag_csv_lines(raw)).first()
    assert stats["validated"] == stats["inserted"] + stats["skipped"] + stats["errors"]
    assert stats["inserted"] > 0
    assert run_load(spark, wh, cleaning.tag_csv_lines(raw)).first()["inserted"] == 0
    facts = wh.read("fact_sales")
    assert facts.count() == facts.select("source_order_id").distinct().count()
    orphans = facts.join(wh.read("dim_product").select(F.col("id").alias("product_id")), "product_id", "left_anti")
    assert orphans.count() == 0


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_figures_by_source_agree_with_single_loads(spark, folder):
    d = data_dir(folder)
    stats = {r["source"]: r for r in loading.load_statistics_by_source(spark, d).collect()}
    assert set(stats) == {"order_lines", "bucket_rows", "sheet_rows"}
    assert all(r["validated"] == r["inserted"] + r["skipped"] + r["errors"] for r in stats.values())
    assert tuple(stats["order_lines"])[1:] == tuple(loading.load_statistics(spark, d).first())
    assert sum(r["inserted"] for r in stats.values()) == loading.multi_source_orders_load(spark, d).count()

    rejects = loading.load_rejects_by_source(spark, d)
    lines = rejects.where("source like 'CSV Local: %'").select("location", "position", "order_id", "reason")
    single = loading.load_rejects(spark, d)
    assert lines.exceptAll(single).isEmpty() and single.exceptAll(lines).isEmpty()
    assert rejects.count() == sum(r["extracted"] - r["validated"] + r["errors"] for r in stats.values())


def test_retried_load_keeps_its_counts(spark, monkeypatch):
    wh = Warehouse(spark, tempfile.mkdtemp(prefix="tillcast-wh-"))
    for name, df in empty_dims(spark).items():
        wh.overwrite(name, df)
    tagged = cleaning.tag_csv_lines(batch(spark))
    append = wh.append

    def stop_before_facts(name, df):
        if name == "fact_sales":
            raise OSError("made-up failure")
        append(name, df)

    monkeypatch.setattr(wh, "append", stop_before_facts)
    with pytest.raises(OSError, match="made-up"):
        run_load(spark, wh, tagged, load_id="one")
    monkeypatch.undo()
    for _ in range(2):
        assert run_load(spark, wh, tagged, load_id="one").first()["inserted"] == 3
    assert [wh.read(t).count() for t in ("fact_sales", "load_statistics", "load_rejects")] == [3, 1, 3]


def test_load_on_top_of_a_snapshot_leaves_it_alone(spark):
    base, top = (tempfile.mkdtemp(prefix="tillcast-wh-") for _ in range(2))
    for name, df in empty_dims(spark).items():
        Warehouse(spark, base).overwrite(name, df)
    wh = Warehouse(spark, top, base=base)
    tagged = cleaning.tag_csv_lines(batch(spark))
    assert [run_load(spark, wh, tagged).first()["inserted"] for _ in range(2)] == [3, 0]
    assert wh.read("fact_sales").count() == 3 and Warehouse(spark, base).read("fact_sales").isEmpty()
