"""Products that are bought together."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def order_products(loadable: DataFrame) -> DataFrame:
    """The distinct products of every order."""
    return loadable.where("product_name is not null").select("order_id", "product_name").distinct()


def basket_pairs(baskets: DataFrame) -> DataFrame:
    """Support, confidence and lift of every pair of products that share an order.

    ``baskets`` holds one row per order and product.  It is read several times, so pass a
    stored frame.  Pairs are counted before they move, so a best-selling product sends one row
    per task and partner.
    """
    total = F.lit(baskets.agg(F.count_distinct("order_id")).first()[0])
    other = baskets.withColumnRenamed("product_name", "product_b")
    pairs = baskets.withColumnRenamed("product_name", "product_a").join(other, "order_id").where("product_a < product_b")
    pairs = pairs.groupBy("product_a", "product_b").agg(F.count("*").alias("orders"))
    sold = baskets.groupBy("product_name").agg(F.count("*").alias("n"))
    for side in ("a", "b"):
        pairs = pairs.join(sold.select(F.col("product_name").alias(f"product_{side}"), F.col("n").alias(f"orders_{side}")), f"product_{side}")
    orders, a, b = (F.col(c) for c in ("orders", "orders_a", "orders_b"))
    return pairs.select(
        "product_a", "product_b", "orders", "orders_a", "orders_b",
        (orders / total).alias("support"),
        (orders / a).alias("confidence_ab"),
        (orders / b).alias("confidence_ba"),
        (orders / a / (b / total)).alias("lift"),
    )
