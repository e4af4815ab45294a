"""Live regional KPIs over a growing fact table (Structured Streaming).

New fact files are joined to the dimension tables (stream-static joins, as in the sales
view) and aggregated per region in complete mode; every trigger rewrites the full,
updated result table.  Orders are counted as fact rows: each fact is one order, and a
streaming aggregate cannot keep an exact distinct count without unbounded state.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillcast.operators.sales import nan_to_null


def regional_kpis_stream(facts: DataFrame, dim_date: DataFrame, dim_region: DataFrame, dim_product: DataFrame) -> DataFrame:
    f = facts.select("date_id", "region_id", "product_id", "revenue", "profit")
    joined = (
        f.join(dim_date.select(F.col("id").alias("date_id")), "date_id")
        .join(dim_region.select(F.col("id").alias("region_id"), "region"), "region_id")
        .join(dim_product.select(F.col("id").alias("product_id")), "product_id")
    )
    return joined.groupBy("region").agg(
        F.sum("revenue").alias("revenue"),
        F.sum(nan_to_null(F.col("profit"))).alias("profit"),
        F.count(F.lit(1)).alias("orders"),
    )


def start_live_kpis(
    spark: SparkSession,
    fact_dir: str,
    dims: dict[str, DataFrame],
    out_path: str,
    checkpoint_dir: str,
    available_now: bool = True,
    max_files_per_trigger: int | None = None,
):
    """Stream ``fact_dir`` (Parquet files) into the complete KPI table at ``out_path``."""
    schema = spark.read.parquet(fact_dir).schema
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    facts = reader.parquet(fact_dir)
    kpis = regional_kpis_stream(facts, dims["dim_date"], dims["dim_region"], dims["dim_product"])

    def publish(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(out_path)

    writer = kpis.writeStream.outputMode("complete").foreachBatch(publish).option("checkpointLocation", checkpoint_dir)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()
