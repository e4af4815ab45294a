"""Intermediate tables in the cluster's shared folder."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from tillcast.session import scratch_path


@dataclass
class Stored:
    """A written table: the frame that reads it, and where it lies."""

    frame: DataFrame
    path: str

    def drop(self) -> None:
        """Delete the files; nothing may read the frame any more."""
        context = self.frame.sparkSession.sparkContext
        path = context._jvm.org.apache.hadoop.fs.Path(self.path)
        path.getFileSystem(context._jsc.hadoopConfiguration()).delete(path, True)


def store(df: DataFrame, purpose: str) -> Stored:
    """Write a frame as Parquet under the shared checkpoint folder.

    Reading it back cuts the lineage, survives lost executors, and gives the planner the real size.
    """
    path = scratch_path(df.sparkSession, purpose)
    df.write.parquet(path)
    return Stored(df.sparkSession.read.schema(df.schema).parquet(path), path)


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """As ``store``, for tables that stay until the checkpoint folder is cleared."""
    return store(df, purpose).frame


def free_name(df: DataFrame, name: str) -> str:
    """``name``, with underscores added until the frame has no such column."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name


def numbered(df: DataFrame, key: str, purpose: str) -> tuple[DataFrame, str]:
    """The rows with a number of their own, and the name of its column.

    The key serves if it is a whole number, never null and never repeated.  Otherwise the rows
    are stored with a new number each.
    """
    name = free_name(df, "row_number")
    if isinstance(df.schema[key].dataType, IntegralType):
        each = df.groupBy(df[key].alias("key")).agg(F.count("*").alias("rows"))
        if each.where("key is null or rows > 1").isEmpty():
            return df.withColumn(name, df[key].cast("long")), name
    return stored(df.withColumn(name, F.monotonically_increasing_id()), purpose), name
