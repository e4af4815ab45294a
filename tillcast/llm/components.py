"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillcast.llm.storage import stored


def connected_components(links: DataFrame) -> DataFrame:
    """(id, component) for every end of a link (a, b); the component is its smallest id.

    Each round joins every vertex to its smallest neighbour and contracts the links, which
    at least halves the vertices of every component that is not yet a single one.
    """
    links = stored(links.where("a <> b").distinct(), "links")
    members = None
    while not links.isEmpty():
        both = links.union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        parents = stored(both.groupBy("a").agg(F.least(F.col("a"), F.min("b")).alias("up")), "parents")
        if members is None:
            members = parents.select(F.col("a").alias("id"), F.col("up").alias("component"))
        else:
            moved = members.join(parents, members["component"] == parents["a"], "left")
            members = stored(moved.select("id", F.coalesce("up", "component").alias("component")), "members")
        left = links.join(parents, "a").select(F.col("up").alias("a"), "b")
        to = parents.select(F.col("a").alias("b"), F.col("up").alias("to"))
        links = stored(left.join(to, "b").select("a", F.col("to").alias("b")).where("a <> b").distinct(), "links")
    return members if members is not None else links.select(F.col("a").alias("id"), F.col("b").alias("component"))
