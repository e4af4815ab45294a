"""Raw order files, CSV and workbooks, with their columns found by header name.

Each file is parsed in the task that holds it.  A file that cannot be loaded is reported and
adds no rows, while the others go on.  All cells come out as text, so that one set of rules
decides what is valid: workbook numbers in plain notation, dates as ISO days without their time.
"""

from __future__ import annotations

import csv
import datetime as dt
import io
import zipfile
from collections.abc import Iterator
from decimal import Decimal
from xml.etree import ElementTree

import pyarrow as pa
from pyspark.sql import DataFrame

from tillcast.session import ship_with_functions
from tillcast.sources.objects import first_sheet_rows

# Header names of each column; of two columns with one meaning, the leftmost counts.
HEADERS = {
    "order_id": ("Order ID", "order_id"),
    "order_date": ("Order Date", "order_date"),
    "product_name": ("Product Name", "product_name"),
    "category": ("Category", "category"),
    "subcategory": ("Sub-Category", "subcategory"),
    "customer_name": ("Customer Name", "customer_name"),
    "city": ("City", "city"),
    "country": ("Country", "country"),
    "region": ("Region", "region"),
    "segment": ("Segment", "segment"),
    "quantity": ("Quantity", "quantity"),
    "revenue": ("Sales", "revenue"),
    "discount": ("Discount", "discount"),
    "profit": ("Profit", "profit"),
}
# A file may lack these; its rows then have this value.
ABSENT = {"revenue": "0", "discount": "0", "profit": "0"}

LOADED, MISSING_COLUMNS, UNSUPPORTED = "loaded", "missing_columns", "unsupported"


def cell_text(value: object) -> str | None:
    """A cell as text; an empty one is null."""
    if isinstance(value, float):
        return format(Decimal(repr(value)), "f").removesuffix(".0")
    if isinstance(value, dt.datetime):
        return value.date().isoformat()
    return None if value is None or value == "" else str(value)


def file_rows(path: str, content: bytes) -> list[list] | None:
    """The rows of a file, header first; None if it is no readable CSV file or workbook."""
    kind = path.lower().rpartition(".")[2]
    if kind == "csv":
        return list(csv.reader(io.StringIO(content.decode("utf-8-sig", errors="replace"), newline="")))
    if kind == "xlsx":
        try:
            return first_sheet_rows(content)
        except (zipfile.BadZipFile, KeyError, AttributeError, StopIteration, ElementTree.ParseError):
            return None
    return None


def read_file(path: str, content: bytes) -> Iterator[tuple]:
    """(row number, status, missing columns, *cells): row 0 describes the file, the others are its orders."""
    rows, empty = file_rows(path, content), [None] * len(HEADERS)
    if rows is None:
        yield 0, UNSUPPORTED, None, *empty
        return
    header = [cell_text(c) for c in rows[0]] if rows else []
    places = [next((i for i, name in enumerate(header) if name in names), None) for names in HEADERS.values()]
    missing = [c for c, i in zip(HEADERS, places, strict=True) if i is None and c not in ABSENT]
    if missing:
        yield 0, MISSING_COLUMNS, ",".join(missing), *empty
        return
    yield 0, LOADED, None, *empty
    for number, row in enumerate(rows[1:], 1):
        cells = [cell_text(c) for c in row]
        if any(c is not None for c in cells):
            found = [ABSENT[c] if i is None else cells[i] if i < len(cells) else None for c, i in zip(HEADERS, places, strict=True)]
            yield number, None, None, *found


def read_order_files(files: DataFrame) -> DataFrame:
    """Parse files (path, content): (path, row_no, status, missing, columns), row 0 describing its file."""
    ship_with_functions()
    names = ["path", "row_no", "status", "missing", *HEADERS]
    schema = pa.schema([(n, pa.int64() if n == "row_no" else pa.string()) for n in names])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, content in zip(batch.column("path"), batch.column("content"), strict=True):
                rows = [(path.as_py(), *r) for r in read_file(path.as_py() or "", content.as_py() or b"")]
                yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), schema, strict=True)], schema=schema)

    kinds = ", ".join(f"{n} {'long' if n == 'row_no' else 'string'}" for n in names)
    return files.select("path", "content").mapInArrow(run, kinds)
