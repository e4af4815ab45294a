"""Warehouse data-quality audit and the fact table's change token.

The audit reads each table once: one aggregate per table computes every count for that
table, and foreign-key orphans come from left joins against the (deduplicated) dimension
ids in the same pass over the facts.  The long result is stacked from those few rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillcast.functions.formatting import utc_timestamp_text

MAX_TEXT = 200
FOREIGN_KEYS = (("date_id", "dim_date"), ("product_id", "dim_product"), ("customer_id", "dim_customer"), ("region_id", "dim_region"))
FACT_MEASURES = ("quantity", "unit_price", "revenue", "discount", "profit")
NATURAL_KEYS = {
    "dim_product": ("name",),
    "dim_customer": ("name",),
    "dim_region": ("city", "country"),
    "dim_date": ("date",),
    "fact_sales": ("source_order_id",),
}


def _non_finite(name: str, dtype: str):
    if dtype in ("float", "double"):
        c = F.col(name)
        return F.count_if(F.isnan(c) | (F.abs(c) == F.lit(float("inf"))))
    return F.lit(0).cast("bigint")


def _stack(row: DataFrame, entries: list[tuple[str, str, str, str]]) -> DataFrame:
    """Turn one row of counters into (check, table_name, column_name, violations) rows."""
    cols = [
        F.struct(F.lit(check).alias("check"), F.lit(table).alias("table_name"), F.lit(column).alias("column_name"), F.col(alias).cast("bigint").alias("violations"))
        for check, table, column, alias in entries
    ]
    return row.select(F.explode(F.array(*cols)).alias("e")).select("e.*")


def warehouse_audit(tables: dict[str, DataFrame]) -> DataFrame:
    parts = []
    for name, df in tables.items():
        dtypes = dict(df.dtypes)
        aggs, entries = [], []
        key = NATURAL_KEYS[name]
        # In a struct, null counts as one key.
        aggs.append((F.count(F.lit(1)) - F.count_distinct(F.struct(*key))).alias("dup"))
        entries.append(("duplicate_key", name, ",".join(key), "dup"))
        for col, dtype in df.dtypes:
            if dtype == "string":
                alias = f"long_{col}"
                aggs.append(F.count_if(F.length(col) > MAX_TEXT).alias(alias))
                entries.append(("too_long", name, col, alias))
        source = df
        if name == "fact_sales":
            for fk, dim in FOREIGN_KEYS:
                ids = tables[dim].select(F.col("id").alias(f"_{fk}"), F.lit(True).alias(f"_has_{fk}")).distinct()
                source = source.join(ids, source[fk] == ids[f"_{fk}"], "left")
                aggs.append(F.count_if(F.col(fk).isNotNull() & F.col(f"_has_{fk}").isNull()).alias(f"orphan_{fk}"))
                aggs.append(F.count_if(F.col(fk).isNull()).alias(f"null_{fk}"))
                entries.append(("orphan", name, fk, f"orphan_{fk}"))
                entries.append(("null_key", name, fk, f"null_{fk}"))
            for m in FACT_MEASURES:
                aggs.append(_non_finite(m, dtypes.get(m, "")).alias(f"nf_{m}"))
                entries.append(("non_finite", name, m, f"nf_{m}"))
        parts.append(_stack(source.agg(*aggs), entries))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def data_version(fact: DataFrame) -> DataFrame:
    """Row count, latest load time and the token '<rows>_<latest load time in UTC>'."""
    t = fact.agg(F.count(F.lit(1)).alias("row_count"), F.max("created_at").alias("latest_created_at"))
    return t.select(
        "row_count",
        "latest_created_at",
        F.concat_ws("_", F.col("row_count").cast("string"), utc_timestamp_text(F.col("latest_created_at"))).alias("version"),
    )
