"""Order-loading jobs over a folder of tables.

Each ``<query>(spark, tables_dir)`` function reads the raw sources and warehouse tables
of one folder.  Single steps return what they compute, without writing.  The ``*_load``
jobs append to a new folder on top of those tables and return the new facts.  ``run_load``
appends dimensions, the load's counters and rejects, then facts, and is safe to rerun.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tillcast.functions.parse import finite_or_null
from tillcast.functions.text import brand_of
from tillcast.operators import audit, baskets, cleaning, members, sales, star
from tillcast.sources.profiles import CANONICAL_COLUMNS, FILE_PROFILE, PROFILES
from tillcast.session import checkpoint_root, scratch_path
from tillcast.sources.order_files import LOADED, read_order_files
from tillcast.sources.warehouse import Warehouse
from tillcast.tables import WAREHOUSE_TABLES, read_table

COMMON_TAGGED = ("src_rank", "src_pos", "source", "raw_order_id", *CANONICAL_COLUMNS, "reject_reason")
LOAD_PROFILES = (*PROFILES, FILE_PROFILE)
STATISTICS = "source string, extracted long, validated long, inserted long, skipped long, errors long, load_id string"


def tagged_order_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cleaning.tag_csv_lines(read_table(spark, tables_dir, "order_lines"))


def tagged_bucket_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cleaning.tag_bucket_rows(read_table(spark, tables_dir, "bucket_rows"))


def tagged_sheet_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cleaning.tag_sheet_rows(read_table(spark, tables_dir, "sheet_rows"))


def tagged_all_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The three sources, each tagged by its own rules, as one frame ranked by source."""
    parts = [
        tagged_order_lines(spark, tables_dir),
        tagged_bucket_rows(spark, tables_dir),
        tagged_sheet_rows(spark, tables_dir),
    ]
    out = parts[0].select(*COMMON_TAGGED)
    for p in parts[1:]:
        out = out.unionByName(p.select(*COMMON_TAGGED))
    return out


# ---------------------------------------------------------------- single steps


def product_brands(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Brand label of every distinct raw product name (null included)."""
    names = read_table(spark, tables_dir, "order_lines").select("product_name").distinct()
    return names.select("product_name", brand_of(F.col("product_name")).alias("brand"))


def clean_order_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw CSV lines mapped, parsed and validated into the canonical clean batch."""
    return cleaning.clean_batch(tagged_order_lines(spark, tables_dir))


def new_dim_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    return star.new_dim_products(tagged_order_lines(spark, tables_dir), read_table(spark, tables_dir, "dim_product"))


def new_dim_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return star.new_dim_customers(tagged_order_lines(spark, tables_dir), read_table(spark, tables_dir, "dim_customer"))


def new_dim_regions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return star.new_dim_regions(tagged_order_lines(spark, tables_dir), read_table(spark, tables_dir, "dim_region"))


def new_dim_dates(spark: SparkSession, tables_dir: str) -> DataFrame:
    return star.new_dim_dates(tagged_order_lines(spark, tables_dir), read_table(spark, tables_dir, "dim_date"))


def first_line_per_order(spark: SparkSession, tables_dir: str) -> DataFrame:
    values = ("src_file", "line_no", "order_date", "product_name", "customer_name", "quantity", "revenue", "profit")
    return star.first_line_per_order(tagged_order_lines(spark, tables_dir), values)


def resent_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    return star.resent_orders(tagged_order_lines(spark, tables_dir), read_table(spark, tables_dir, "fact_sales"))


def source_profile_mapping(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per raw source and canonical column: the supplying header, or the fallback used.

    Headers are checked against each source table's actual schema.
    """
    rows = []
    for profile in PROFILES:
        present = set(read_table(spark, tables_dir, profile.name).columns)
        for canonical in CANONICAL_COLUMNS:
            header = profile.source_column(canonical)
            header = header if header in present else None
            fallback = None
            if header is None and canonical == "unit_price":
                fallback = "derived"
            elif header is None and canonical == "email":
                fallback = "default"
            rows.append((profile.name, canonical, header, fallback))
    schema = "source string, canonical string, source_column string, fallback string"
    return spark.createDataFrame(rows, schema)


def _load_on_top(spark: SparkSession, tables_dir: str, tagged: DataFrame) -> DataFrame:
    """Load ``tagged`` into a new folder on top of the warehouse tables; the facts it added."""
    new, _ = _load_batch(Warehouse(spark, scratch_path(spark, "load"), base=tables_dir), tagged)
    return star.fact_rows(new)


def csv_orders_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load the CSV exports: first clean line per order id not already stored."""
    return _load_on_top(spark, tables_dir, tagged_order_lines(spark, tables_dir))


def object_store_orders_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _load_on_top(spark, tables_dir, tagged_bucket_rows(spark, tables_dir))


def sheet_orders_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _load_on_top(spark, tables_dir, tagged_sheet_rows(spark, tables_dir))


def multi_source_orders_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load all three sources in one run; the earlier-ranked source wins an id."""
    return _load_on_top(spark, tables_dir, tagged_all_sources(spark, tables_dir))


def load_statistics(spark: SparkSession, tables_dir: str) -> DataFrame:
    tagged = tagged_order_lines(spark, tables_dir)
    return star.load_statistics(tagged, star.new_facts(tagged, read_table(spark, tables_dir, "fact_sales")))


def load_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    return star.load_rejects(tagged_order_lines(spark, tables_dir))


def load_rejects_by_source(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every row that a load of all three sources rejects, with its source, place and reason."""
    return star.rejects_by_source(tagged_all_sources(spark, tables_dir))


def load_statistics_by_source(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counters of a load of all three sources, one row per source, also for an empty one."""
    tagged = tagged_all_sources(spark, tables_dir).select("src_rank", "src_pos", "order_id", "reject_reason")
    return _named_statistics(tagged, star.new_facts(tagged, read_table(spark, tables_dir, "fact_sales")))


def _named_statistics(tagged: DataFrame, new: DataFrame) -> DataFrame:
    """Counters by source name, also of sources without rows."""
    names = tagged.sparkSession.createDataFrame([(p.rank, p.name) for p in PROFILES], "src_rank int, name string")
    counts = [F.coalesce(c, F.lit(0).cast("bigint")).alias(c) for c in ("extracted", "validated", "inserted", "skipped", "errors")]
    found = star.statistics_by_source(tagged, new)
    return names.join(found, "src_rank", "left").select(F.col("name").alias("source"), *counts)


def order_revenue_gap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What the one-line-per-order rule leaves out of each exported order."""
    return star.order_revenue_gap(clean_order_lines(spark, tables_dir), read_table(spark, tables_dir, "fact_sales"))


def _parsed_order_files(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    """What each raw order file is (path, status, missing), and the tagged rows of those that load."""
    path = scratch_path(spark, "order-files")
    read_order_files(read_table(spark, tables_dir, "order_files")).write.parquet(path)
    rows = spark.read.parquet(path)
    return rows.where("row_no = 0").select("path", "status", "missing"), cleaning.tag_file_rows(rows.where("row_no > 0"))


def _file_report(files: DataFrame, tagged: DataFrame, new: DataFrame) -> DataFrame:
    """Every file with its load counters, zero for files that were not loaded."""
    error = F.col("reject_reason") == cleaning.ERROR_MISSING_ORDER_ID
    counts = tagged.groupBy("source").agg(
        F.count("*").alias("extracted"),
        F.count_if(F.col("reject_reason").isNull() | error).alias("validated"),
        F.count_if(error).alias("errors"),
    )
    counts = counts.join(new.groupBy("source").agg(F.count("*").alias("inserted")), "source", "left")
    named = files.withColumn("source", F.concat(F.lit(FILE_PROFILE.label_prefix), "path")).join(counts, "source", "left")
    named = named.fillna(0, ["extracted", "validated", "inserted", "errors"])
    skipped = F.col("validated") - F.col("inserted") - F.col("errors")
    return named.select("path", "status", "missing", "extracted", "validated", "inserted", skipped.alias("skipped"), "errors")


def order_file_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per raw order file: whether it loads, the columns it lacks, and what became of its rows."""
    files, tagged = _parsed_order_files(spark, tables_dir)
    return _file_report(files, tagged, star.new_facts(tagged, read_table(spark, tables_dir, "fact_sales")))


def order_files_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load raw order files of any layout on top of the warehouse tables; the facts they added.

    The load's folder also gets ``load_files``, the report on every file, and ``failed_files``,
    the ones set aside.
    """
    files, tagged = _parsed_order_files(spark, tables_dir)
    warehouse = Warehouse(spark, scratch_path(spark, "load"), base=tables_dir)
    new, _ = _load_batch(warehouse, tagged)
    warehouse.append("load_files", _file_report(files, tagged, new))
    warehouse.append("failed_files", files.where(F.col("status") != LOADED))
    return star.fact_rows(new)


def warehouse_bootstrap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First load of all three sources into an empty warehouse; its facts with their members' attributes."""
    warehouse = Warehouse(spark, scratch_path(spark, "warehouse"))
    warehouse.create_missing()
    run_load(spark, warehouse, tagged_all_sources(spark, tables_dir))
    return star.whole_facts(*(warehouse.read(name) for name in WAREHOUSE_TABLES))


def nightly_refresh(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load all three sources, then report the latest year's sales per region and category."""
    warehouse = Warehouse(spark, scratch_path(spark, "load"), base=tables_dir)
    return load_and_report(warehouse, tagged_all_sources(spark, tables_dir)).drop("version")


def load_and_report(warehouse: Warehouse, tagged: DataFrame) -> DataFrame:
    """Load a batch and return the latest year's sales, also kept in ``nightly_sales`` by data version.

    ``sales_totals`` holds the totals of every year for each data version.  If it knows the version
    before the load, only the new facts are summed and added; else, as on the first night or after
    a run that broke off, all facts are.  Loads never add to a stored order, so distinct orders add up.
    """
    load_time = dt.datetime.now(dt.timezone.utc)
    before = _version(warehouse)
    run_load(warehouse.spark, warehouse, tagged, load_time)
    after = _version(warehouse)
    facts = warehouse.read("fact_sales")
    known = None
    if warehouse.exists("sales_totals"):
        known = warehouse.appended("sales_totals").where(F.col("version") == before).drop("version")
    merge = known is not None and not known.isEmpty()
    if merge:
        facts = facts.where(F.col("created_at") == F.lit(load_time))
    totals = sales.year_totals(sales.sales_view(facts, *(warehouse.read(name) for name in ("dim_date", "dim_region", "dim_product"))))
    if merge:
        totals = sales.merged_totals(known.unionByName(totals))
    totals = _append_once(warehouse, "sales_totals", totals.withColumn("version", F.lit(after)), after, "version")
    return _append_once(warehouse, "nightly_sales", sales.latest_year(totals), after, "version")


def _version(warehouse: Warehouse) -> str:
    return audit.data_version(warehouse.read("fact_sales")).first()["version"]


def basket_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which products customers buy in one order, over the valid rows of all three sources."""
    rows = baskets.order_products(cleaning.loadable_rows(tagged_all_sources(spark, tables_dir)))
    path = scratch_path(spark, "baskets")
    rows.write.parquet(path)
    return baskets.basket_pairs(spark.read.parquet(path))


def order_line_facts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sales facts with one row per order line, for all orders of the sources and the warehouse."""
    warehouse = Warehouse(spark, scratch_path(spark, "line-facts"), base=tables_dir)
    load_line_facts(warehouse, tagged_all_sources(spark, tables_dir))
    dims = [warehouse.read(name) for name in ("dim_date", "dim_product", "dim_customer")]
    return star.named_lines(warehouse.appended("fact_lines"), *dims)


def merge_duplicate_members(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merge members stored twice into a new warehouse folder; what became of every member."""
    merged = Warehouse(spark, scratch_path(spark, "merged"))
    return merge_members(Warehouse(spark, tables_dir), merged)


def merge_members(warehouse: Warehouse, merged: Warehouse) -> DataFrame:
    """Write the warehouse tables without duplicate members to ``merged``, with facts that follow.

    ``member_merges`` is written first and says, for each member, which one stands for it.
    """
    facts = warehouse.read("fact_sales")
    for table in members.NATURAL_KEYS:
        merged.append("member_merges", members.member_merges(table, warehouse.read(table), facts))
    merges = merged.appended("member_merges")
    for table in members.NATURAL_KEYS:
        merged.append(table, members.kept_members(warehouse.read(table), merges.where(F.col("table_name") == table)))
    merged.append("fact_sales", members.repoint_facts(facts, merges))
    return merges


# ---------------------------------------------------------------- a real load


def load_line_facts(warehouse: Warehouse, tagged: DataFrame, load_id: str = "line-facts") -> None:
    """Fill ``fact_lines``: all lines of the batch's orders, and the stored fact of every other order.

    Unseen members are appended and rejected rows set aside first.  Orders that ``fact_lines``
    already holds are left alone, so a rerun under the same ``load_id`` adds nothing.
    """
    batch = _stored_batch(tagged)
    _append_members(warehouse, batch)
    _append_once(warehouse, "load_rejects", star.rejects_by_source(batch).withColumn("load_id", F.lit(load_id)), load_id)
    orders = cleaning.loadable_rows(batch).select(F.col("order_id").alias("source_order_id"))
    columns = ("source_order_id", "position", "date_id", "product_id", "customer_id", "region_id", "quantity", "revenue", "discount", "profit", "source")
    lines = star.whole_orders(batch).withColumn("source_order_id", F.col("order_id")).withColumn("position", F.col("src_pos.p3"))
    others = warehouse.read("fact_sales").join(orders, "source_order_id", "left_anti").withColumn("position", F.lit(None).cast("bigint"))
    others = others.withColumn("profit", finite_or_null(F.col("profit")))
    rows = _resolve_keys(lines, warehouse).select(*columns).unionByName(others.select(*columns))
    if warehouse.exists("fact_lines"):
        rows = rows.join(warehouse.appended("fact_lines").select("source_order_id"), "source_order_id", "left_anti")
    warehouse.append("fact_lines", rows)


def _dimension_id(*cols) -> F.Column:
    """Deterministic surrogate for a new member: a 64-bit hash of its whole natural key.

    Hashing the JSON of the key keeps nulls and composite keys distinct, and a retried
    load assigns the same ids, so a half-finished load can simply be rerun.
    """
    return F.xxhash64(F.to_json(F.struct(*cols)))


def run_load(
    spark: SparkSession,
    warehouse: Warehouse,
    tagged: DataFrame,
    load_time: dt.datetime | None = None,
    load_id: str | None = None,
) -> DataFrame:
    """Append one tagged batch to the warehouse and return its statistics, one row per source.

    Steps: write the tagged batch to the shared folder, so it is parsed once and survives
    executor loss; append unseen product, customer, region and date
    members; append the counters to ``load_statistics`` and the rejected rows to
    ``load_rejects``; append the kept first line of each new order, resolved to dimension
    ids and stamped with ``load_time``.  Loading a batch again appends no fact.  A load
    retried under its ``load_id`` keeps the counters and rejects of its first try: these
    are written before the facts, so they count what the load inserts in all.
    """
    return _load_batch(warehouse, tagged, load_time, load_id)[1]


def _stored_batch(tagged: DataFrame) -> DataFrame:
    """The tagged batch, parsed once and kept in columns, so each later step reads only what it needs."""
    path = scratch_path(tagged.sparkSession, "batch")
    tagged.write.parquet(path)
    return tagged.sparkSession.read.schema(tagged.schema).parquet(path)


def _counted_write(df: DataFrame, purpose: str, counters: dict[str, F.Column]) -> tuple[DataFrame, list[dict[str, int]]]:
    """Write the rows in columns, counting them per source as they pass; the stored rows and the counts."""
    seen, path = Observation(), scratch_path(df.sparkSession, purpose)
    each = [
        F.count_if((F.col("src_rank") == p.rank) & counter).alias(f"{name}_{p.rank}")
        for p in LOAD_PROFILES
        for name, counter in counters.items()
    ]
    df.observe(seen, *each).write.parquet(path)
    found = seen.get
    counts = [{name: found[f"{name}_{p.rank}"] for name in counters} for p in LOAD_PROFILES]
    return df.sparkSession.read.schema(df.schema).parquet(path), counts


def _append_members(warehouse: Warehouse, batch: DataFrame) -> None:
    """Append the products, customers, regions and dates that the dimensions lack."""
    dims = {
        "dim_product": star.new_dim_products(batch, warehouse.read("dim_product")).select(
            _dimension_id("name").alias("id"), "name", "category", "subcategory", "brand"
        ),
        "dim_customer": star.new_dim_customers(batch, warehouse.read("dim_customer")).select(
            _dimension_id("name").alias("id"), "name", "email", "city", "country", "segment"
        ),
        "dim_region": star.new_dim_regions(batch, warehouse.read("dim_region")).select(
            _dimension_id("city", "country").alias("id"), "city", "country", "region"
        ),
        "dim_date": star.new_dim_dates(batch, warehouse.read("dim_date")).select(
            _dimension_id("date").alias("id"), "date", "year", "month", "quarter", "week"
        ),
    }
    checkpoint_root(warehouse.spark)
    for name, unseen in dims.items():
        warehouse.append(name, unseen.checkpoint(eager=True))


def _load_batch(
    warehouse: Warehouse, tagged: DataFrame, load_time: dt.datetime | None = None, load_id: str | None = None
) -> tuple[DataFrame, DataFrame]:
    """The new facts with their natural keys, and the statistics of the load."""
    load_time = load_time or dt.datetime.now(dt.timezone.utc)
    load_id = load_id or load_time.strftime("%Y%m%dT%H%M%S%f")
    error = F.coalesce(F.col("reject_reason") == cleaning.ERROR_MISSING_ORDER_ID, F.lit(False))
    counters = {"extracted": F.lit(True), "validated": F.col("reject_reason").isNull() | error, "errors": error}
    batch, read = _counted_write(tagged, "batch", counters)
    _append_members(warehouse, batch)

    new, added = _counted_write(star.new_facts(batch, warehouse.read("fact_sales")), "new-facts", {"inserted": F.lit(True)})
    facts = _resolve_keys(new, warehouse).select(
        _dimension_id("source_order_id").alias("id"),
        "source_order_id",
        "date_id",
        "product_id",
        "customer_id",
        "region_id",
        "quantity",
        "unit_price",
        "revenue",
        "discount",
        "profit",
        "source",
        F.lit(load_time).cast("timestamp").alias("created_at"),
    )
    stats = [
        (p.name, r["extracted"], r["validated"], a["inserted"], r["validated"] - a["inserted"] - r["errors"], r["errors"], load_id)
        for p, r, a in zip(LOAD_PROFILES, read, added)
        if r["extracted"]
    ]
    stats = warehouse.spark.createDataFrame(stats, STATISTICS)
    rejects = star.rejects_by_source(batch).withColumn("load_id", F.lit(load_id))
    _append_once(warehouse, "load_rejects", rejects, load_id)
    stored = _append_once(warehouse, "load_statistics", stats, load_id)
    warehouse.append("fact_sales", facts)
    return new, stored


def _append_once(warehouse: Warehouse, name: str, rows: DataFrame, load_id: str, column: str = "load_id") -> DataFrame:
    """Append a load's side rows unless an earlier try stored them; the rows as stored."""

    def stored() -> DataFrame:
        return warehouse.spark.read.schema(rows.schema).parquet(warehouse.path(name)).where(F.col(column) == load_id)

    if not warehouse.exists(name) or stored().isEmpty():
        warehouse.append(name, rows)
    return stored()


def _resolve_keys(new: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Look up the four dimension ids of each new fact by natural key (null-safe).

    A natural key stored twice resolves to its highest id, so a duplicated member can
    never multiply a fact.
    """

    def lookup(name: str, keys: dict[str, str], id_name: str) -> DataFrame:
        dim = warehouse.read(name)
        return dim.groupBy(*[F.col(k).alias(a) for k, a in keys.items()]).agg(F.max("id").alias(id_name))

    p = lookup("dim_product", {"name": "_p"}, "product_id")
    c = lookup("dim_customer", {"name": "_c"}, "customer_id")
    r = lookup("dim_region", {"city": "_city", "country": "_country"}, "region_id")
    d = lookup("dim_date", {"date": "_d"}, "date_id")
    out = new.join(p, new["product_name"].eqNullSafe(p["_p"]), "left")
    out = out.join(c, out["customer_name"].eqNullSafe(c["_c"]), "left")
    out = out.join(r, out["city"].eqNullSafe(r["_city"]) & out["country"].eqNullSafe(r["_country"]), "left")
    out = out.join(d, out["order_date"] == d["_d"], "left")
    return out
