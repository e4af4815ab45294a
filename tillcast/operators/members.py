"""Merging dimension members that were stored twice under slightly different keys.

Loads match members exactly, so "Ann Lee" and "ann  lee" become two customers.  Here members
whose keys differ only in case and white space become one, and facts follow them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillcast.functions.text import WS_CLASS, strip_ws

# Natural key of each dimension, and the fact column that points to it.
NATURAL_KEYS = {
    "dim_product": ("product_id", ("name",)),
    "dim_customer": ("customer_id", ("name",)),
    "dim_region": ("region_id", ("city", "country")),
    "dim_date": ("date_id", ("date",)),
}


def _loose_key(columns: tuple[str, ...]) -> Column:
    """Lower-cased key with single inner spaces; JSON keeps null and empty text apart."""
    texts = [strip_ws(F.lower(F.col(c).cast("string"))) for c in columns]
    return F.to_json(F.struct(*[F.regexp_replace(t, rf"(?U){WS_CLASS}+", " ").alias(c) for t, c in zip(texts, columns)]))


def member_merges(table: str, members: DataFrame, facts: DataFrame) -> DataFrame:
    """(table_name, id, kept_id, facts) of every member: the highest id of equal keys stays."""
    fact_key, columns = NATURAL_KEYS[table]
    keyed = members.select("id", _loose_key(columns).alias("key"))
    kept = keyed.groupBy("key").agg(F.max("id").alias("kept_id"))
    used = facts.groupBy(F.col(fact_key).alias("id")).agg(F.count("*").alias("facts"))
    merged = keyed.join(kept, "key").join(used, "id", "left")
    return merged.select(F.lit(table).alias("table_name"), "id", "kept_id", F.coalesce("facts", F.lit(0)).cast("bigint").alias("facts"))


def kept_members(members: DataFrame, merges: DataFrame) -> DataFrame:
    return members.join(merges.where("id = kept_id").select("id"), "id", "left_semi")


def repoint_facts(facts: DataFrame, merges: DataFrame) -> DataFrame:
    """The facts with the keys of merged members replaced; nothing else changes."""
    columns = facts.columns
    for table, (fact_key, _) in NATURAL_KEYS.items():
        gone = merges.where((F.col("table_name") == table) & (F.col("id") != F.col("kept_id")))
        facts = facts.join(gone.select(F.col("id").alias(fact_key), "kept_id"), fact_key, "left")
        facts = facts.withColumn(fact_key, F.coalesce("kept_id", fact_key)).drop("kept_id")
    return facts.select(*columns)
