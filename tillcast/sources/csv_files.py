"""Headered CSV order exports: every cell read as text, with its file and position.

A first pass over the text notes each file's header and whether a quoted cell holds a line
break.  Files without one are read line by line, a large file by many tasks.  The others are
parsed whole, each in one task, and so are files that arrive in a stream.  ``line_no`` grows
along a file either way, enough for every "first line wins" decision.  An unquoted empty cell
is null; a quoted empty cell stays an empty string.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillcast.session import scratch_path

# Header of the order exports, in file order.
EXPORT_HEADER = (
    "order_id",
    "order_date",
    "ship_mode",
    "product_name",
    "category",
    "sub_category",
    "customer_name",
    "city",
    "country",
    "region",
    "segment",
    "quantity",
    "sales",
    "discount",
    "profit",
    "email",
)

_NEVER_NULL_TOKEN = "\u0000"
FILE_OPTIONS = {"recursiveFileLookup": "true", "pathGlobFilter": "*.csv"}
CSV_OPTIONS = {
    "header": "false",
    "multiLine": "true",
    "escape": '"',
    "encoding": "UTF-8",
    "nullValue": _NEVER_NULL_TOKEN,
    **FILE_OPTIONS,
}


# Other spellings under which exports name a column, beside "Order Date" for order_date.
OTHER_NAMES = {"order_id": ("Order ID",), "sub_category": ("Sub-Category", "subcategory"), "sales": ("revenue",)}
REQUIRED = ("order_id", "order_date", "quantity", "sales")
# Value of cells whose column an export lacks; other columns are null then.
ABSENT = {"discount": "0.0", "profit": "0.0"}
# Lines with more cells than these are split from their text.
USUAL_COLUMNS = 64
_RAW = "raw_line"


def header_names(column: str) -> list[str]:
    return [column, column.replace("_", " ").title(), *OTHER_NAMES.get(column, ())]


def decoded_file_path() -> F.Column:
    """The scanned file's path with URI escapes (such as %20) decoded; '+' stays '+'."""
    return F.url_decode(F.regexp_replace(F.col("_metadata.file_path"), r"\+", "%2B"))


def split_line(line: F.Column) -> F.Column:
    """The cells of one line of any width; an unquoted empty cell is null."""
    cells = F.regexp_extract_all(F.concat(F.lit(","), line), F.lit(r'(?s),("[^"]*+(?:""[^"]*+)*+"|[^,]*)'), F.lit(1))

    def value(cell: F.Column) -> F.Column:
        inside = F.replace(cell.substr(F.lit(2), F.length(cell) - 2), F.lit('""'), F.lit('"'))
        return F.when(cell.startswith('"'), inside).when(cell != "", cell)

    return F.transform(cells, value)


def _cells(reader, path: str | list[str]) -> DataFrame:
    """(src_file, cells): every line, header included, as an array of text."""
    usual = [f"c{i}" for i in range(USUAL_COLUMNS)]
    schema = T.StructType([T.StructField(c, T.StringType()) for c in [*usual, _RAW]])
    raw = reader.options(**CSV_OPTIONS).option("columnNameOfCorruptRecord", _RAW).schema(schema).csv(path)
    # The reader keeps the text of every line that doesn't have exactly the usual columns.
    wide = F.length(_RAW) - F.length(F.replace(F.col(_RAW), F.lit(","), F.lit(""))) >= USUAL_COLUMNS
    cells = F.when(wide, split_line(F.col(_RAW))).otherwise(F.array(*usual))
    return raw.select(decoded_file_path().alias("src_file"), cells.alias("cells"))


def name_columns(lines: DataFrame, columns: Sequence[str] = EXPORT_HEADER, required: Sequence[str] = REQUIRED) -> DataFrame:
    """Lines of a static frame as (src_file, line_no, columns), found by each file's own header.

    Columns may come in any order among others; of two that match, the leftmost counts.  A
    file without a required column stops the job, naming file and column.
    """
    placed = lines.select("src_file", F.monotonically_increasing_id().alias("line_no"), "cells")
    in_file = Window.partitionBy("src_file").orderBy("line_no")
    placed = placed.withColumn("is_header", F.row_number().over(in_file) == 1)
    placed = placed.withColumn("places", F.when(F.col("is_header"), header_places(F.col("cells"), columns, required)))
    return _by_header(placed.withColumn("places", F.first("places").over(in_file)), columns, required)


def header_places(header: F.Column, columns: Sequence[str], required: Sequence[str]) -> F.Column:
    """Where the header has each of the ``columns``, then each of the ``required`` ones; 0 if it lacks one.

    Costly, so it is worked out once per file and not for every line.
    """

    def place(column: str) -> F.Column:
        hits = F.transform(header, lambda h: F.coalesce(F.trim(h).isin(header_names(column)), F.lit(False)))
        return F.array_position(hits, F.lit(True)).cast("int")

    return F.array(*[place(c) for c in [*columns, *required]])


def _by_header(placed: DataFrame, columns: Sequence[str], required: Sequence[str]) -> DataFrame:
    """(src_file, line_no, columns) of rows that carry their ``cells`` and the ``places`` of their file's header."""
    at = {c: F.get("places", F.lit(i)) for i, c in enumerate([*columns, *required])}
    lacking = F.array_compact(F.array(*[F.when(at[c] == 0, F.lit(c)) for c in required]))
    message = F.concat(F.col("src_file"), F.lit(" is missing required column(s): "), F.array_join(lacking, ", "))
    complete = F.when(F.size(lacking) > 0, F.raise_error(message).cast("boolean")).otherwise(F.lit(True))
    cells = [
        F.when(at[c] == 0, F.lit(ABSENT.get(c)).cast("string")).otherwise(F.get("cells", at[c] - 1)).alias(c) for c in columns
    ]
    return placed.where(complete).where("not is_header").select("src_file", "line_no", *cells)


def _line_no() -> F.Column:
    """A number that grows along a file, also where several tasks read it.

    The upper bits say where the task's block begins, in KiB, the lower 33 count the task's rows.
    """
    block = F.shiftright(F.col("_metadata.file_block_start"), 10)
    return block * F.lit(1 << 33) + F.monotonically_increasing_id().bitwiseAND(F.lit((1 << 33) - 1))


def _text_lines(spark: SparkSession, path: str) -> DataFrame:
    """(src_file, line_no, line) of every line that is not blank."""
    text = spark.read.options(**FILE_OPTIONS).text(path)
    lines = text.select(decoded_file_path().alias("src_file"), _line_no().alias("line_no"), F.col("value").alias("line"))
    return lines.where(F.trim("line") != "")


def _file_layouts(lines: DataFrame, columns: Sequence[str], required: Sequence[str]) -> DataFrame:
    """(src_file, header_line, whole, places) per file: ``whole`` if a quoted cell holds a line break.

    Such a cell leaves a line with an odd number of quotes.  The table is stored, so that the
    planner knows its size when it joins it to the lines.
    """
    quotes = F.length("line") - F.length(F.replace(F.col("line"), F.lit('"'), F.lit("")))
    found = lines.groupBy("src_file").agg(F.min_by("line", "line_no").alias("header_line"), F.bool_or(quotes % 2 == 1).alias("whole"))
    found = found.withColumn("places", header_places(split_line(F.col("header_line")), columns, required))
    path = scratch_path(lines.sparkSession, "csv-layouts")
    found.write.parquet(path)
    return lines.sparkSession.read.schema(found.schema).parquet(path)


def read_order_csv(
    spark: SparkSession, path: str, columns: Sequence[str] = EXPORT_HEADER, required: Sequence[str] = REQUIRED
) -> DataFrame:
    """Batch read of a folder (or glob) of export files as text plus (src_file, line_no).

    Columns are found as in ``name_columns``.  Where no cell holds a line break, lines that
    repeat their file's header are no rows.
    """
    lines = _text_lines(spark, path)
    layouts = _file_layouts(lines, columns, required)
    known = lines.join(layouts.where("not whole"), "src_file")
    placed = known.select(
        "src_file", "line_no", split_line(F.col("line")).alias("cells"), "places",
        (F.col("line") == F.col("header_line")).alias("is_header"),
    )
    rows = _by_header(placed, columns, required)
    # The names of files, which the driver lists anyway; signs that have a meaning in globs are escaped.
    escaped = F.regexp_replace("src_file", r"([\\\[\]{}*?])", r"\\$1")
    whole = [r["path"] for r in layouts.where("whole").select(escaped.alias("path")).collect()]
    return rows.unionByName(name_columns(_cells(spark.read, whole), columns, required)) if whole else rows


def stream_order_csv(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Streaming read of export files as they land in ``path``, as (src_file, cells).

    Name the columns per micro-batch with ``name_columns``.
    """
    reader = spark.readStream
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return _cells(reader, path)
