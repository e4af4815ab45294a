"""Cut a corpus into shards of bounded size by extendible hashing.

Documents are placed by the leading bits of a hash.  All start in one shard; a shard over
the byte limit, and only such a shard, is split on the next bit, until every shard fits.
The sizes of all prefixes come from one aggregate over (hash prefix, bytes); deeper bits
are counted only for the rows of prefixes that are still too large.

The first 40 bits hash the key.  The rest hash the row's number in the stored table, so
rows that share a key, however many, also spread out.  A single document over the limit
stands in a shard of its own bits, marked by its size.

Defined cases: null keys are one key; null and empty texts take no bytes; an empty table
gives no shards; extra columns are kept.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillcast.llm.storage import stored

SHARD_BYTES = 64 << 20
KEY_BITS = 40
ALL_BITS = 62
MORE_BITS = 6


def _hash(key: Column) -> Column:
    """62 bits: 40 of the key, then 22 of the row's number."""
    rest = ALL_BITS - KEY_BITS
    head = F.shiftrightunsigned(F.xxhash64(key), 64 - KEY_BITS)
    tail = F.shiftrightunsigned(F.xxhash64(F.monotonically_increasing_id()), 64 - rest)
    return F.shiftleft(head, rest).bitwiseOR(tail)


def _prefix(value: Column, bits: int | Column) -> Column:
    return F.call_function("shiftright", value, (F.lit(ALL_BITS) - bits).cast("int"))


def _directory(cells: DataFrame, top: int, depth: int, limit: int) -> DataFrame:
    """For each prefix of ``depth`` bits: the fewest bits (from ``top``) at which it fits.

    ``bits`` is null where even all of them leave too much.
    """
    levels = F.explode(F.sequence(F.lit(top), F.lit(depth))).alias("bits")
    spread = cells.select("cell", "bytes", "docs", levels)
    cut = F.call_function("shiftright", F.col("cell"), (F.lit(depth) - F.col("bits")).cast("int"))
    sums = spread.groupBy("bits", cut.alias("head")).agg(F.sum("bytes").alias("bytes"), F.sum("docs").alias("docs"))
    fits = sums.where((F.col("bytes") <= limit) | (F.col("docs") == 1)).select("bits", "head")
    chosen = spread.withColumn("head", cut).join(fits, ["bits", "head"]).groupBy("cell").agg(F.min("bits").alias("bits"))
    return cells.select("cell").join(chosen, "cell", "left")


def assign_shards(
    docs: DataFrame, key: str = "doc_id", text: str = "text", limit: int = SHARD_BYTES, shard: str = "shard"
) -> DataFrame:
    """The documents with their shard: the hash prefix as a string of bits ('' if one shard holds all).

    ``docs`` should be a stored table, whose rows keep their numbers when a task is repeated.
    """
    size = F.coalesce(F.octet_length(docs[text]), F.lit(0)).cast("long")
    rows = docs.select(_hash(docs[key]).alias("hash"), size.alias("bytes"))
    total = rows.agg(F.sum("bytes")).first()[0] or 0
    depth = min(ALL_BITS, max(0, math.ceil(math.log2(max(total, 1) / limit))) + 2)
    top, levels, left = 0, [], rows
    while True:
        cells = left.groupBy(_prefix(F.col("hash"), depth).alias("cell")).agg(F.sum("bytes").alias("bytes"), F.count("*").alias("docs"))
        found = stored(_directory(stored(cells, "cells"), top, depth, limit), "directory")
        levels.append((depth, found))
        over = found.where(F.col("bits").isNull()).select("cell")
        if depth == ALL_BITS or over.isEmpty():
            break
        left = left.join(over, _prefix(F.col("hash"), depth) == F.col("cell"), "left_semi")
        top, depth = depth + 1, min(ALL_BITS, depth + MORE_BITS)
    placed = docs.select(F.struct(*[docs[c] for c in docs.columns]).alias("row"), _hash(docs[key]).alias("hash"))
    bits = F.lit(None).cast("int")
    for n, (depth, found) in enumerate(levels):
        found = found.select(F.col("cell").alias(f"cell{n}"), F.col("bits").alias(f"bits{n}"))
        placed = placed.join(found, _prefix(F.col("hash"), depth) == F.col(f"cell{n}"), "left")
        bits = F.coalesce(bits, F.col(f"bits{n}"))
    bits = F.coalesce(bits, F.lit(ALL_BITS))
    name = F.substring(F.lpad(F.bin("hash"), ALL_BITS, "0"), F.lit(1), bits)
    kept = [F.col("row")[c].alias(c) for c in docs.columns if c.lower() != shard.lower()]
    return placed.select(*kept, name.alias(shard))


def write_shards(docs: DataFrame, path: str, **options) -> None:
    """Write each shard as a folder of Parquet files under ``path``."""
    assign_shards(docs, **options).repartition("shard").write.partitionBy("shard").parquet(path)


def sharding_report(spark, tables_dir: str) -> DataFrame:
    """The shard of every document, with its size in bytes."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    size = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long")
    return assign_shards(docs.select("doc_id", "text")).select("doc_id", "shard", size.alias("bytes"))
