"""Line facts, member merging, baskets and series tests on small rows made up for the tests."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter
from itertools import combinations

from tests.conftest import data_dir
from tests.frames import assert_same_rows
from tillcast.operators import baskets, cleaning, sales, series, star, stationarity
from tillcast.plans import loading
from tillcast.session import scratch_path
from tillcast.sources.profiles import CSV_PROFILE
from tillcast.sources.warehouse import Warehouse
from tillcast.tables import WAREHOUSE_TABLES, read_table


def test_basket_pairs_count_each_order_once(spark):
    sold = [("1", "pen"), ("1", "ink"), ("1", "pen"), ("2", "pen"), ("2", "ink"), ("2", "Pen"), ("3", "ink"), ("3", None), ("4", None)]
    rows = baskets.order_products(spark.createDataFrame(sold, "order_id string, product_name string"))
    found = {(r.product_a, r.product_b): r for r in baskets.basket_pairs(rows).collect()}
    orders = {}
    for order, product in sold:
        if product is not None:
            orders.setdefault(order, set()).add(product)
    pairs = Counter(p for products in orders.values() for p in combinations(sorted(products), 2))
    assert {p: r.orders for p, r in found.items()} == pairs
    ink_pen = found["ink", "pen"]
    assert (ink_pen.orders_a, ink_pen.orders_b) == (3, 2)
    assert math.isclose(ink_pen.support, 2 / 3) and math.isclose(ink_pen.confidence_ab, 2 / 3)
    assert ink_pen.confidence_ba == 1 and math.isclose(ink_pen.lift, 1.0)


def test_basket_pairs_without_orders(spark):
    rows = spark.createDataFrame([], "order_id string, product_name string")
    assert baskets.basket_pairs(baskets.order_products(rows)).count() == 0


def test_line_facts_hold_every_line_and_order(spark):
    tables = data_dir("odd")
    warehouse = Warehouse(spark, scratch_path(spark, "test"), base=tables)
    tagged = loading.tagged_all_sources(spark, tables)
    loading.load_line_facts(warehouse, tagged)
    lines = warehouse.appended("fact_lines").toPandas()

    rows = [r.asDict(recursive=True) for r in cleaning.loadable_rows(tagged).select("src_rank", "src_pos", "order_id", "revenue").collect()]
    place = lambda r: (r["src_rank"], r["src_pos"]["p1"] or "", r["src_pos"]["p2"] or "")
    first = {}
    for r in rows:
        first[r["order_id"]] = min(first.get(r["order_id"], place(r)), place(r))
    kept, seen = Counter(), set()
    for r in rows:
        key = (place(r), r["src_pos"]["p3"])
        if place(r) != first[r["order_id"]] or (r["src_rank"] == CSV_PROFILE.rank and key in seen):
            continue
        seen.add(key)
        kept[r["order_id"], r["src_pos"]["p3"], r["revenue"]] += 1
    from_files = lines[lines.position.notna()]
    assert Counter(zip(from_files.source_order_id, from_files.position.astype(int), from_files.revenue)) == kept
    stored = {r[0] for r in read_table(spark, tables, "fact_sales").select("source_order_id").collect()}
    assert set(lines[lines.position.isna()].source_order_id) == stored - set(first)

    loading.load_line_facts(warehouse, tagged)
    assert warehouse.appended("fact_lines").count() == len(lines)
    rejected = star.rejects_by_source(tagged).count()
    assert warehouse.appended("load_rejects").count() == rejected


def test_counters_taken_while_writing(spark):
    tables = data_dir("odd")
    counted = loading.load_statistics_by_source(spark, tables)
    tagged = loading.tagged_all_sources(spark, tables)
    warehouse = Warehouse(spark, scratch_path(spark, "test"), base=tables)
    stats = loading.run_load(spark, warehouse, tagged).drop("load_id")
    assert sorted(stats.collect()) == sorted(counted.collect())
    assert loading.run_load(spark, warehouse, tagged.limit(0), load_id="nothing").count() == 0


def test_report_grows_by_new_facts_alone(spark, monkeypatch):
    tables = data_dir("odd")
    warehouse = Warehouse(spark, scratch_path(spark, "test"), base=tables)
    summed, year_totals = [], sales.year_totals
    monkeypatch.setattr(sales, "year_totals", lambda view: summed.append(view.count()) or year_totals(view))
    loading.load_and_report(warehouse, loading.tagged_order_lines(spark, tables))
    report = loading.load_and_report(warehouse, loading.tagged_all_sources(spark, tables)).drop("version")
    again = loading.load_and_report(warehouse, loading.tagged_all_sources(spark, tables)).drop("version")
    view = sales.sales_view(*(warehouse.read(name) for name in ("fact_sales", "dim_date", "dim_region", "dim_product")))
    assert summed[0] + summed[1] == view.count() and summed[1] > 0 and summed[2] == 0
    whole = sales.latest_year(year_totals(view)).toPandas()
    assert_same_rows(report.toPandas(), whole)
    assert_same_rows(again.toPandas(), whole)


def test_merging_members_twice_changes_nothing(spark):
    stored = Warehouse(spark, data_dir("odd"))
    once = Warehouse(spark, scratch_path(spark, "test"))
    twice = Warehouse(spark, scratch_path(spark, "test"))
    merges = loading.merge_members(stored, once)
    assert merges.where("id <> kept_id").count() > 0
    again = loading.merge_members(once, twice)
    assert again.where("id <> kept_id").count() == 0
    for name in WAREHOUSE_TABLES:
        assert once.read(name).exceptAll(twice.read(name)).isEmpty() and once.read(name).count() == twice.read(name).count()
    measures = ["id", "source_order_id", "quantity", "unit_price", "revenue", "discount", "profit", "source", "created_at"]
    assert stored.read("fact_sales").select(measures).exceptAll(once.read("fact_sales").select(measures)).isEmpty()


def days(values):
    return [(dt.date(2020, 1, 1) + dt.timedelta(days=i), v) for i, v in enumerate(values)]


def test_differencing_tells_trends_from_stationary_series(spark):
    swinging = [float((i * 7919) % 101) for i in range(200)]
    made = {
        "level": swinging,
        "trend": [10.0 * i + v for i, v in enumerate(swinging)],
        "equal": [5.0] * 40,
        "one": [3.0],
        "two": [3.0, 9.0],
        "line": [2.0 * i for i in range(50)],
    }
    rows = [(name, *day) for name, values in made.items() for day in days(values)]
    tested = stationarity.differencing_order(spark.createDataFrame(rows, "name string, date date, x double"), "x", ["name"]).collect()
    order = {name: max(r.d for r in tested if r.name == name) for name in made}
    assert order == {"level": 0, "trend": 1, "equal": 0, "one": 0, "two": 1, "line": 1}
    assert all(r.stationary == (r.d == order[r.name]) for r in tested)
    assert [r.statistic for r in tested if r.name in ("equal", "one")] == [None, None]


def test_alerts_after_equal_days(spark):
    values = [4.0] * 30 + [4.0, 5.0, None]
    rows = [("all", None, None, *day) for day in days(values)]
    slices = spark.createDataFrame(rows, "level string, region string, category string, date date, daily_revenue double")
    found = [(r.date.day, r.date.month, r.expected, r.direction) for r in series.sales_alerts(slices).collect()]
    assert found == [(1, 2, 4.0, "high"), (2, 2, 4 + 1 / 30, "low")]
