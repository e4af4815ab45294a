"""Star-schema loading: new dimension members, first line per order, new facts.

"First row wins" decisions use ``min_by(row, position)`` aggregates rather than a
``row_number`` window: the aggregate combines map-side, so a hot key (one best-selling
product or a re-sent order holding a third of a batch) ships one partial row per
partition instead of every row to one task.

Dimension membership and stored-order checks are anti-joins on natural keys.  Keys
compare with null-safe equality, so a null name or city is a member like any other.
Spark rewrites ``<=>`` into a hashable key, so these stay equi-joins and pick broadcast
or sort-merge plans by size.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillcast.functions.text import brand_of
from tillcast.operators.cleaning import loadable_rows, rejected_rows, valid_rows
from tillcast.sources.profiles import CSV_PROFILE

ORDER_POSITION = ("src_rank", "src_pos")
FACT_OUTPUT = (
    "source_order_id",
    "order_date",
    "product_name",
    "customer_name",
    "city",
    "country",
    "quantity",
    "unit_price",
    "revenue",
    "discount",
    "profit",
    "source",
)


def _position() -> Column:
    return F.struct(*[F.col(c) for c in ORDER_POSITION])


def first_by_key(df: DataFrame, keys: list[str], values: list[str]) -> DataFrame:
    """Per key, the value columns of the row that comes first by source position."""
    picked = F.min_by(F.struct(*[F.col(c) for c in values]), _position()).alias("_first")
    return df.groupBy(*keys).agg(picked).select(*keys, *[F.col(f"_first.{c}").alias(c) for c in values])


def _null_safe_on(left: DataFrame, right: DataFrame, pairs: list[tuple[str, str]]) -> Column:
    cond = None
    for lcol, rcol in pairs:
        c = left[lcol].eqNullSafe(right[rcol])
        cond = c if cond is None else cond & c
    return cond


def new_dim_products(tagged: DataFrame, dim_product: DataFrame) -> DataFrame:
    """Product names of all valid rows that the dimension lacks, with first-seen attributes.

    The brand rule runs after the aggregate, once per new name rather than once per line.
    """
    firsts = first_by_key(valid_rows(tagged), ["product_name"], ["category", "subcategory"])
    existing = dim_product.select(F.col("name").alias("_name"))
    new = firsts.join(existing, _null_safe_on(firsts, existing, [("product_name", "_name")]), "left_anti")
    return new.select(
        F.col("product_name").alias("name"), "category", "subcategory", brand_of(F.col("product_name")).alias("brand")
    )


def new_dim_customers(tagged: DataFrame, dim_customer: DataFrame) -> DataFrame:
    """Customer names the dimension lacks; the first valid row gives email, city, country, segment."""
    firsts = first_by_key(valid_rows(tagged), ["customer_name"], ["email", "city", "country", "segment"])
    existing = dim_customer.select(F.col("name").alias("_name"))
    new = firsts.join(existing, _null_safe_on(firsts, existing, [("customer_name", "_name")]), "left_anti")
    return new.select(F.col("customer_name").alias("name"), "email", "city", "country", "segment")


def new_dim_regions(tagged: DataFrame, dim_region: DataFrame) -> DataFrame:
    """(city, country) pairs the dimension lacks; the first valid row's region wins."""
    firsts = first_by_key(valid_rows(tagged), ["city", "country"], ["region"])
    existing = dim_region.select(F.col("city").alias("_city"), F.col("country").alias("_country"))
    cond = _null_safe_on(firsts, existing, [("city", "_city"), ("country", "_country")])
    return firsts.join(existing, cond, "left_anti").select("city", "country", "region")


def calendar_of(date: Column) -> list[Column]:
    """year, month, quarter and ISO-8601 week of a date."""
    return [
        F.year(date).alias("year"),
        F.month(date).alias("month"),
        F.quarter(date).alias("quarter"),
        F.weekofyear(date).alias("week"),
    ]


def new_dim_dates(tagged: DataFrame, dim_date: DataFrame) -> DataFrame:
    """Order dates of valid rows that the date dimension lacks, with calendar attributes."""
    dates = valid_rows(tagged).select(F.col("order_date").alias("date")).distinct()
    new = dates.join(dim_date.select("date"), "date", "left_anti")
    return new.select("date", *calendar_of(F.col("date")))


def first_line_per_order(tagged: DataFrame, values: Sequence[str]) -> DataFrame:
    """``values`` of the first valid row of each trimmed order id (rows with a null id excluded)."""
    return first_by_key(loadable_rows(tagged), ["order_id"], list(values))


def stored_order_ids(fact_sales: DataFrame) -> DataFrame:
    return fact_sales.select(F.col("source_order_id").alias("order_id"))


def new_facts(tagged: DataFrame, fact_sales: DataFrame) -> DataFrame:
    """One row per order whose first valid row is not already stored.

    The order id is the shuffle key of both the first-row aggregate and the stored-id
    anti-join, so the aggregate's partitioning is reused and only the stored ids move.
    """
    firsts = first_line_per_order(tagged, [c for c in ("src_rank", *FACT_OUTPUT) if c in tagged.columns])
    fresh = firsts.join(stored_order_ids(fact_sales), "order_id", "left_anti")
    return fresh.withColumnRenamed("order_id", "source_order_id")


def fact_rows(new: DataFrame) -> DataFrame:
    return new.select(*FACT_OUTPUT)


def resent_orders(tagged: DataFrame, fact_sales: DataFrame) -> DataFrame:
    """Order ids of the batch already stored: lines in the batch and the stored load time."""
    lines = loadable_rows(tagged).groupBy("order_id").agg(F.count(F.lit(1)).alias("lines"))
    stored = fact_sales.select(F.col("source_order_id").alias("order_id"), F.col("created_at").alias("stored_created_at"))
    return lines.join(stored, "order_id", "inner").select("order_id", "lines", "stored_created_at")


def load_statistics(tagged: DataFrame, new: DataFrame) -> DataFrame:
    """extracted, validated, inserted, skipped and error counts of one load.

    validated = inserted + skipped + errors, and extracted - validated = rejected rows.
    """
    error = F.col("reject_reason") == "missing_order_id"
    counts = tagged.agg(
        F.count("*").alias("extracted"),
        F.count_if(F.col("reject_reason").isNull() | error).alias("validated"),
        F.count_if(error).alias("errors"),
    )
    both = counts.unionByName(new.agg(F.count("*").alias("inserted")), allowMissingColumns=True)
    total = both.agg(*[F.sum(c).alias(c) for c in ("extracted", "validated", "errors", "inserted")])
    return total.select(
        "extracted",
        "validated",
        "inserted",
        (F.col("validated") - F.col("inserted") - F.col("errors")).alias("skipped"),
        "errors",
    )


def load_rejects(tagged: DataFrame, position: tuple[str, ...] = ("src_file", "line_no")) -> DataFrame:
    """Rows not loaded for a data reason, with the first reason that applies."""
    return tagged.where(F.col("reject_reason").isNotNull()).select(
        *position, F.col("raw_order_id").alias("order_id"), F.col("reject_reason").alias("reason")
    )


def rejects_by_source(tagged: DataFrame) -> DataFrame:
    """Rejected rows of all sources: source label, file, object or sheet, row position, raw order id, reason."""
    return rejected_rows(tagged).select(
        "source",
        F.concat_ws("/", "src_pos.p1", "src_pos.p2").alias("location"),
        F.col("src_pos.p3").alias("position"),
        F.col("raw_order_id").alias("order_id"),
        F.col("reject_reason").alias("reason"),
    )


def statistics_by_source(tagged: DataFrame, new: DataFrame) -> DataFrame:
    """(src_rank, extracted, validated, inserted, skipped, errors) of each source that has rows."""
    error = F.col("reject_reason") == "missing_order_id"
    counts = tagged.groupBy("src_rank").agg(
        F.count("*").alias("extracted"),
        F.count_if(F.col("reject_reason").isNull() | error).alias("validated"),
        F.count_if(error).alias("errors"),
    )
    inserted = new.groupBy("src_rank").agg(F.count("*").alias("inserted"))
    inserted_n = F.coalesce("inserted", F.lit(0).cast("bigint"))
    return counts.join(inserted, "src_rank", "left").select(
        "src_rank", "extracted", "validated", inserted_n.alias("inserted"),
        (F.col("validated") - F.col("errors") - inserted_n).alias("skipped"), "errors",
    )


def order_revenue_gap(clean: DataFrame, fact_sales: DataFrame) -> DataFrame:
    """Each order's full revenue and quantity beside what a load keeps of it, one line.

    An order is the clean lines of the file that first names it; copies of a line count once.
    """
    lines = clean.where("order_id is not null").groupBy("order_id", "src_file", "line_no").agg(
        F.first("revenue").alias("revenue"), F.first("quantity").cast("bigint").alias("quantity")
    )
    files = lines.groupBy("order_id", "src_file").agg(
        F.count("*").alias("lines"),
        F.sum("revenue").alias("order_revenue"),
        F.sum("quantity").alias("order_quantity"),
        F.min_by(F.struct("revenue", "quantity"), "line_no").alias("first"),
    )
    order = F.struct("lines", "order_revenue", "order_quantity", "first")
    orders = files.groupBy("order_id").agg(F.min_by(order, "src_file").alias("o")).select("order_id", "o.*")
    stored = fact_sales.select(
        F.col("source_order_id").alias("order_id"), F.col("revenue").alias("stored_revenue"),
        F.col("quantity").cast("bigint").alias("stored_quantity"), F.lit(True).alias("stored"),
    )
    there = F.col("stored").isNotNull()
    return orders.join(stored, "order_id", "left").select(
        "order_id", "lines", "order_revenue", "order_quantity",
        F.when(there, F.col("stored_revenue")).otherwise(F.col("first.revenue")).alias("kept_revenue"),
        F.when(there, F.col("stored_quantity")).otherwise(F.col("first.quantity")).alias("kept_quantity"),
        there.alias("already_stored"),
    )


def whole_orders(tagged: DataFrame) -> DataFrame:
    """Every line of each order, taken from the file, object or sheet that names the order first.

    Lines elsewhere are re-sendings.  Exported CSV lines repeat as copies, which count once.
    """
    rows = loadable_rows(tagged)
    first = rows.groupBy("order_id").agg(F.min(_position()).alias("first"))
    here = F.col("src_rank") == F.col("first.src_rank")
    for part in ("p1", "p2"):
        here &= F.col(f"src_pos.{part}").eqNullSafe(F.col(f"first.src_pos.{part}"))
    lines = rows.join(first, "order_id").where(here).drop("first")
    exported = F.col("src_rank") == CSV_PROFILE.rank
    return lines.where(exported).dropDuplicates(["order_id", "src_pos"]).unionByName(lines.where(~exported))


def decode_facts(facts: DataFrame, dim_date: DataFrame, dim_product: DataFrame, dim_customer: DataFrame, dim_region: DataFrame) -> DataFrame:
    """Stored facts with their natural keys (order date, product, customer, location)."""
    d = dim_date.select(F.col("id").alias("date_id"), F.col("date").alias("order_date"))
    p = dim_product.select(F.col("id").alias("product_id"), F.col("name").alias("product_name"))
    c = dim_customer.select(F.col("id").alias("customer_id"), F.col("name").alias("customer_name"))
    r = dim_region.select(F.col("id").alias("region_id"), "city", "country")
    out = facts.join(d, "date_id", "left").join(p, "product_id", "left").join(c, "customer_id", "left").join(r, "region_id", "left")
    return out.select(*FACT_OUTPUT)


def whole_facts(facts: DataFrame, dim_product: DataFrame, dim_customer: DataFrame, dim_region: DataFrame, dim_date: DataFrame) -> DataFrame:
    """Every fact with the attributes of its members."""
    p = dim_product.select(F.col("id").alias("product_id"), F.col("name").alias("product_name"), "category", "subcategory", "brand")
    c = dim_customer.select(F.col("id").alias("customer_id"), F.col("name").alias("customer_name"), "email", "segment")
    r = dim_region.select(F.col("id").alias("region_id"), "city", "country", "region")
    d = dim_date.select(F.col("id").alias("date_id"), F.col("date").alias("order_date"), "week")
    joined = facts.join(d, "date_id").join(p, "product_id").join(c, "customer_id").join(r, "region_id")
    return joined.select(
        "source_order_id", "order_date", "week", "product_name", "category", "subcategory", "brand", "customer_name",
        "email", "segment", "city", "country", "region", "quantity", "revenue", "profit", "source",
    )


def named_lines(lines: DataFrame, dim_date: DataFrame, dim_product: DataFrame, dim_customer: DataFrame) -> DataFrame:
    """Line facts with their order date, product and customer name; null where no member matches."""
    d = dim_date.select(F.col("id").alias("date_id"), F.col("date").alias("order_date"))
    p = dim_product.select(F.col("id").alias("product_id"), F.col("name").alias("product_name"))
    c = dim_customer.select(F.col("id").alias("customer_id"), F.col("name").alias("customer_name"))
    return lines.join(d, "date_id", "left").join(p, "product_id", "left").join(c, "customer_id", "left").select(
        "source_order_id", "position", "order_date", "product_name", "customer_name", "quantity", "revenue", "profit", "source"
    )
