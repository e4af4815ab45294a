"""Order objects in a bucket (workbooks and CSV files) and exported spreadsheet files.

Objects are read with the ``binaryFile`` source, one object per record, and parsed by a
``mapInPandas`` function on the executors: each task parses the objects it holds, so a
folder of thousands of workbooks loads in parallel and no object passes through the
driver.  The format comes from the lower-cased extension: ``.csv`` is parsed as text,
``.xlsx`` by reading the first worksheet of the Office Open XML package; any other
extension (including legacy ``.xls``, which needs a binary codec) fails the job naming
the object.

Output rows follow the object-store source profile: ``bucket``, ``object_key``,
``row_no`` (0-based data row), text cells, ``order_date`` as a UTC timestamp and the
measures as doubles, with ``unit_price`` null where an object has no such column.  Dates given
as text are parsed cell by cell, in the formats of every other source or as ISO timestamps.
"""

from __future__ import annotations

import datetime as dt
import io
import re
import zipfile
from urllib.parse import unquote
from xml.etree import ElementTree

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillcast.functions.parse import parse_date
from tillcast.functions.text import strip_ws
from tillcast.session import ship_with_functions
from tillcast.sources.csv_files import read_order_csv

DATE_TEXT = "order_date_text"
TEXT_FIELDS = ("order_id", "product_name", "category", "sub_category", "customer_name", "city", "country", "region", "segment")
NUMBER_FIELDS = ("quantity", "revenue", "unit_price", "discount", "profit")
OBJECT_SCHEMA = T.StructType(
    [T.StructField("bucket", T.StringType()), T.StructField("object_key", T.StringType()), T.StructField("row_no", T.LongType())]
    + [T.StructField(c, T.StringType()) for c in TEXT_FIELDS[:1]]
    + [T.StructField("order_date", T.TimestampType())]
    + [T.StructField(c, T.StringType()) for c in TEXT_FIELDS[1:]]
    + [T.StructField(c, T.DoubleType()) for c in NUMBER_FIELDS]
)
# Values of columns that an object lacks; other columns are null then.
ABSENT = {"revenue": 0.0, "discount": 0.0, "profit": 0.0}
# Header names accepted for each output column.
HEADER_ALIASES = {
    "order_id": ("order_id", "Order ID"),
    "order_date": ("order_date", "Order Date"),
    "product_name": ("product_name", "Product Name"),
    "category": ("category", "Category"),
    "sub_category": ("sub_category", "Sub-Category"),
    "customer_name": ("customer_name", "Customer Name"),
    "city": ("city", "City"),
    "country": ("country", "Country"),
    "region": ("region", "Region"),
    "segment": ("segment", "Segment"),
    "quantity": ("quantity", "Quantity"),
    "revenue": ("revenue", "Sales", "sales"),
    "unit_price": ("unit_price",),
    "discount": ("discount", "Discount"),
    "profit": ("profit", "Profit"),
}
_NS = {"m": "http://schemas.openxmlformats.org/spreadsheetml/2006/main"}
_REL_NS = "{http://schemas.openxmlformats.org/officeDocument/2006/relationships}id"
# Built-in number formats that display dates (ECMA-376 part 1, 18.8.30).
_DATE_FORMAT_IDS = set(range(14, 23)) | {45, 46, 47}
_EXCEL_EPOCH = dt.datetime(1899, 12, 30)


class UnsupportedObjectError(ValueError):
    pass


def _column_index(ref: str) -> int:
    letters = re.match(r"[A-Z]+", ref).group(0)
    n = 0
    for ch in letters:
        n = n * 26 + (ord(ch) - 64)
    return n - 1


def _is_date_format(code: str) -> bool:
    code = re.sub(r'"[^"]*"|\[[^\]]*\]', "", code).lower()
    return bool(re.search(r"[dy]", code)) or bool(re.search(r"m.*[dy]|[dy].*m", code))


def first_sheet_rows(content: bytes) -> list[list]:
    """Cells of a workbook's first worksheet, header included, typed as stored; missing rows are empty."""
    with zipfile.ZipFile(io.BytesIO(content)) as z:
        names = set(z.namelist())
        shared = []
        if "xl/sharedStrings.xml" in names:
            root = ElementTree.fromstring(z.read("xl/sharedStrings.xml"))
            shared = ["".join(t.text or "" for t in si.iter(f"{{{_NS['m']}}}t")) for si in root.findall("m:si", _NS)]
        date_styles = set()
        if "xl/styles.xml" in names:
            styles = ElementTree.fromstring(z.read("xl/styles.xml"))
            custom = {int(f.get("numFmtId")): f.get("formatCode", "") for f in styles.iterfind("m:numFmts/m:numFmt", _NS)}
            for i, xf in enumerate(styles.iterfind("m:cellXfs/m:xf", _NS)):
                fid = int(xf.get("numFmtId", "0"))
                if fid in _DATE_FORMAT_IDS or (fid in custom and _is_date_format(custom[fid])):
                    date_styles.add(i)
        workbook = ElementTree.fromstring(z.read("xl/workbook.xml"))
        first = workbook.find("m:sheets/m:sheet", _NS)
        rels = ElementTree.fromstring(z.read("xl/_rels/workbook.xml.rels"))
        target = next(r.get("Target") for r in rels if r.get("Id") == first.get(_REL_NS))
        target = target.lstrip("/")
        sheet_path = target if target.startswith("xl/") else f"xl/{target}"
        sheet = ElementTree.fromstring(z.read(sheet_path))
    grid = []
    for row in sheet.iterfind("m:sheetData/m:row", _NS):
        cells = {}
        for c in row.iterfind("m:c", _NS):
            kind, style = c.get("t", "n"), int(c.get("s", "0"))
            v = c.find("m:v", _NS)
            if kind == "inlineStr":
                value = "".join(t.text or "" for t in c.iter(f"{{{_NS['m']}}}t"))
            elif v is None:
                value = None
            elif kind == "s":
                value = shared[int(v.text)]
            elif kind in ("str", "e"):
                value = v.text
            elif kind == "b":
                value = v.text == "1"
            else:
                number = float(v.text)
                value = _EXCEL_EPOCH + dt.timedelta(days=number) if style in date_styles else number
            cells[_column_index(c.get("r"))] = value
        number = int(row.get("r", len(grid) + 1))
        grid += [[] for _ in range(number - 1 - len(grid))]
        grid.append([cells.get(i) for i in range(max(cells, default=-1) + 1)])
    return grid


def read_xlsx_first_sheet(content: bytes) -> pd.DataFrame:
    """Records of the first worksheet under the names in its header."""
    header, *rows = first_sheet_rows(content) or [[]]
    names = [f"column_{i}" if name is None else str(name) for i, name in enumerate(header)]
    records = [(row + [None] * len(names))[: len(names)] for row in rows if any(v is not None for v in row)]
    return pd.DataFrame(records, columns=names, dtype=object)


def _conform(frame: pd.DataFrame, bucket: str, key: str) -> pd.DataFrame:
    out = pd.DataFrame(index=range(len(frame)))
    out["bucket"] = bucket
    out["object_key"] = key
    out["row_no"] = range(len(frame))

    def pick(name):
        """The leftmost column that goes by one of the names."""
        hits = [i for i, h in enumerate(frame.columns) if h in HEADER_ALIASES[name]]
        return frame.iloc[:, hits[0]].reset_index(drop=True) if hits else pd.Series([ABSENT.get(name)] * len(frame), dtype=object)

    for c in TEXT_FIELDS:
        col = pick(c)
        out[c] = col.map(lambda v: None if v is None or (isinstance(v, float) and pd.isna(v)) else str(v))
    dates = pick("order_date")
    text = dates.map(lambda v: isinstance(v, str)).astype(bool)
    iso = pd.to_datetime(dates.where(text), errors="coerce", utc=True, format="ISO8601")
    out["order_date"] = iso.where(text, pd.to_datetime(dates.mask(text), errors="coerce", utc=True))
    out[DATE_TEXT] = dates.where(text, None)
    for c in NUMBER_FIELDS:
        out[c] = pd.to_numeric(pick(c), errors="coerce").astype("float64")
    return out[[*OBJECT_SCHEMA.names, DATE_TEXT]]


def parse_objects(batches):
    """mapInPandas body: (path, content) records -> object rows."""
    for pdf in batches:
        for path, content in zip(pdf["path"], pdf["content"]):
            m = re.match(r"^[a-zA-Z0-9+.-]+://([^/]*)/(.*)$", path) or re.match(r"^file:/*()(.*)$", path)
            bucket, key = (m.group(1), unquote(m.group(2))) if m else ("", unquote(path))
            ext = key.lower().rsplit(".", 1)[-1] if "." in key else ""
            if ext == "csv":
                frame = pd.read_csv(io.BytesIO(content), dtype=str, keep_default_na=False, na_values=[""])
            elif ext == "xlsx":
                frame = read_xlsx_first_sheet(content)
            else:
                raise UnsupportedObjectError(f"unsupported object format '.{ext}': {path}")
            yield _conform(frame, bucket, key)


def read_bucket_objects(spark: SparkSession, path: str) -> DataFrame:
    """Rows of every object under ``path`` (a bucket URI, folder or glob)."""
    ship_with_functions()
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(path).select("path", "content")
    rows = files.mapInPandas(parse_objects, T.StructType([*OBJECT_SCHEMA.fields, T.StructField(DATE_TEXT, T.StringType())]))
    # Midnight in UTC, whatever the session's time zone.
    day = F.from_utc_timestamp(parse_date(strip_ws(F.col(DATE_TEXT))).cast("timestamp"), F.current_timezone())
    return rows.withColumn("order_date", F.coalesce("order_date", day)).drop(DATE_TEXT)


SHEET_HEADER = (
    "order_id", "order_date", "product_name", "category", "sub_category", "customer_name", "city", "country",
    "region", "segment", "units_sold", "total_revenue", "discount", "profit",
)


def read_sheet_exports(spark: SparkSession, path: str) -> DataFrame:
    """Exported worksheets saved as CSV, one file per sheet: text values keyed by header.

    ``sheet_name`` is the file name without extension; ``row_no`` keeps the row order.
    Blank cells arrive as empty strings, as a sheet export gives them.
    """
    raw = read_order_csv(spark, path, SHEET_HEADER, ("order_id", "order_date", "units_sold", "total_revenue"))
    name = F.regexp_extract(F.col("src_file"), r"([^/]*?)(\.[^./]*)?$", 1)
    return raw.select(name.alias("sheet_name"), F.col("line_no").alias("row_no"), *[F.coalesce(F.col(c), F.lit("")).alias(c) for c in SHEET_HEADER])
