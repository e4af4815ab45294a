"""Incremental order ingestion from a folder of CSV exports (Structured Streaming).

Each micro-batch is one ordinary load (``run_load``) against the warehouse: the stored
fact table is the state that makes an order id a duplicate for ever, so there is no
watermark and no lateness cutoff -- old order dates are always accepted.  Progress is
kept in the checkpoint folder, so a stopped stream resumes at the first unprocessed
file; a batch that is replayed after a failure appends nothing twice because every load
anti-joins against what is already stored.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from tillcast.operators.cleaning import tag_csv_lines
from tillcast.operators.star import decode_facts
from tillcast.plans.loading import run_load
from tillcast.sources.csv_files import name_columns, stream_order_csv
from tillcast.sources.warehouse import Warehouse


def ingest_orders_stream(
    spark: SparkSession,
    source_dir: str,
    warehouse: Warehouse,
    checkpoint_dir: str,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
):
    """Start the ingestion query; with ``available_now`` it processes every file present
    and stops.  Returns the ``StreamingQuery``."""
    stream = stream_order_csv(spark, source_dir, max_files_per_trigger=max_files_per_trigger)

    def load_batch(batch: DataFrame, batch_id: int) -> None:
        load_time = dt.datetime.now(dt.timezone.utc)
        run_load(spark, warehouse, tag_csv_lines(name_columns(batch)), load_time, load_id=f"stream-{batch_id}")

    writer = stream.writeStream.foreachBatch(load_batch).option("checkpointLocation", checkpoint_dir)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def appended_facts(warehouse: Warehouse) -> DataFrame:
    """Facts that loads added on top of the warehouse's snapshot, with their natural keys."""
    dims = [warehouse.read(n) for n in ("dim_date", "dim_product", "dim_customer", "dim_region")]
    return decode_facts(warehouse.appended("fact_sales"), *dims)
