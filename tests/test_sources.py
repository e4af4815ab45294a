"""Source readers: CSV exports, bucket objects (CSV and workbook) and sheet exports."""

from __future__ import annotations

import os
import tempfile
import zipfile

import pytest
from pyspark.sql import functions as F

from tillcast.operators import cleaning
from tillcast.sources.csv_files import read_order_csv
from tillcast.sources.objects import read_bucket_objects, read_sheet_exports

# All rows below are made up for the tests.
HEADER = "order_id,order_date,ship_mode,product_name,category,sub_category,customer_name,city,country,region,segment,quantity,sales,discount,profit,email"


def write(path: str, text: str | bytes) -> None:
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "wb") as fh:
        fh.write(text.encode("utf-8") if isinstance(text, str) else text)


def test_csv_exports_keep_quotes_empties_and_order(spark):
    root = tempfile.mkdtemp(prefix="tillcast-csv-")
    write(
        f"{root}/exports/a.csv",
        HEADER + "\n"
        '"A-1","1/3/2016","x","Desk, ""Pro"" model","F","S","Ann","Oslo","Norway","EU","C","2","100","0","20",\n'
        '"A-2","1/4/2016","x","Pen","F","S","Ann","Oslo","Norway","EU","C","1","5","0","1",""\n',
    )
    df = read_order_csv(spark, f"{root}/exports")
    rows = df.orderBy("line_no").collect()
    assert [r["order_id"] for r in rows] == ["A-1", "A-2"]
    assert rows[0]["product_name"] == 'Desk, "Pro" model'
    assert rows[0]["email"] is None and rows[1]["email"] == ""
    assert rows[0]["src_file"].endswith("exports/a.csv")
    clean = cleaning.clean_batch(cleaning.tag_csv_lines(df)).collect()
    assert len(clean) == 2


def minimal_xlsx(rows) -> bytes:
    """A made-up one-sheet workbook with inline strings, numbers and a date-styled cell."""
    def col(i):
        return chr(65 + i)

    xml_rows = []
    for r, values in enumerate(rows, start=1):
        cells = []
        for i, v in enumerate(values):
            ref = f"{col(i)}{r}"
            if isinstance(v, str):
                cells.append(f'<c r="{ref}" t="inlineStr"><is><t>{v}</t></is></c>')
            elif isinstance(v, tuple):
                cells.append(f'<c r="{ref}" s="1"><v>{v[0]}</v></c>')
            elif v is not None:
                cells.append(f'<c r="{ref}"><v>{v}</v></c>')
        xml_rows.append(f'<row r="{r}">{"".join(cells)}</row>')
    ns = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
    rel_ns = 'xmlns:r="http://schemas.openxmlformats.org/officeDocument/2006/relationships"'
    buf = tempfile.SpooledTemporaryFile()
    with zipfile.ZipFile(buf, "w") as z:
        z.writestr("xl/workbook.xml", f'<workbook {ns} {rel_ns}><sheets><sheet name="Orders" sheetId="1" r:id="rId1"/></sheets></workbook>')
        z.writestr(
            "xl/_rels/workbook.xml.rels",
            '<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">'
            '<Relationship Id="rId1" Target="worksheets/sheet1.xml" Type="worksheet"/></Relationships>',
        )
        z.writestr("xl/styles.xml", f'<styleSheet {ns}><cellXfs count="2"><xf numFmtId="0"/><xf numFmtId="14"/></cellXfs></styleSheet>')
        z.writestr("xl/worksheets/sheet1.xml", f'<worksheet {ns}><sheetData>{"".join(xml_rows)}</sheetData></worksheet>')
    buf.seek(0)
    return buf.read()


def test_bucket_objects_by_extension(spark):
    root = tempfile.mkdtemp(prefix="tillcast-bucket-")
    header = ["order_id", "order_date", "product_name", "quantity", "revenue"]
    write(f"{root}/b/orders.XLSX", minimal_xlsx([header, [" O-1 ", (42370,), "Lamp", 2, 30.5], ["O-2", None, "Pen", 1.5, 2]]))
    write(f"{root}/b/more.csv", "order_id,order_date,product_name,quantity,revenue,unit_price\nO-3,2016-01-05,Desk,1,10,9.5\n")
    rows = {r["order_id"]: r for r in read_bucket_objects(spark, f"{root}/b").collect()}
    assert set(rows) == {" O-1 ", "O-2", "O-3"}
    assert rows[" O-1 "]["order_date"].date().isoformat() == "2016-01-01"
    assert rows[" O-1 "]["quantity"] == 2.0 and rows[" O-1 "]["row_no"] == 0 and rows["O-2"]["row_no"] == 1
    assert rows["O-3"]["unit_price"] == 9.5 and rows[" O-1 "]["unit_price"] is None
    tagged = cleaning.tag_bucket_rows(read_bucket_objects(spark, f"{root}/b"))
    reasons = {r["order_id"]: r["reject_reason"] for r in tagged.collect()}
    assert reasons == {"O-1": None, "O-2": "bad_date", "O-3": None}


def test_bucket_csv_with_mixed_date_formats(spark):
    root = tempfile.mkdtemp(prefix="tillcast-bucket-")
    dates = ["2024-01-05", "1/15/2024", "15.02.2024", "03.02.2024", "2024-03-01 10:30:00", "1/16/2024 9:05", "soon", ""]
    write(f"{root}/b/mixed.csv", "order_id,order_date,quantity,revenue\n" + "".join(f"{i},{d},1,10\n" for i, d in enumerate(dates)))
    tagged = cleaning.tag_bucket_rows(read_bucket_objects(spark, f"{root}/b")).collect()
    got = {int(r["order_id"]): str(r["order_date"]) for r in tagged if r["reject_reason"] is None}
    assert got == {0: "2024-01-05", 1: "2024-01-15", 2: "2024-02-15", 3: "2024-02-03", 4: "2024-03-01", 5: "2024-01-16"}


def test_unsupported_object_fails(spark):
    root = tempfile.mkdtemp(prefix="tillcast-bucket-")
    write(f"{root}/b/old.xls", b"\xd0\xcf\x11\xe0")
    with pytest.raises(Exception, match="unsupported object format"):
        read_bucket_objects(spark, f"{root}/b").collect()


def test_sheet_exports(spark):
    root = tempfile.mkdtemp(prefix="tillcast-sheets-")
    write(
        f"{root}/Orders 2024.csv",
        "order_id,order_date,product_name,category,sub_category,customer_name,city,country,region,segment,units_sold,total_revenue,discount,profit\n"
        'S-1,2024-01-02,Pen,Office,Paper,Bo,Rome,Italy,EU,C,3,9,0,1\nS-2,,Pen,Office,Paper,Bo,Rome,Italy,EU,C,,9,0,1\n',
    )
    df = read_sheet_exports(spark, root)
    rows = df.orderBy("row_no").collect()
    assert rows[0]["sheet_name"] == "Orders 2024" and rows[1]["units_sold"] == ""
    tagged = cleaning.tag_sheet_rows(df).orderBy("src_pos").collect()
    assert [r["reject_reason"] for r in tagged] == [None, "bad_date"]
    assert tagged[0]["source"] == "Google Sheets: Orders 2024" and tagged[0]["quantity"] == 3


def test_csv_columns_are_found_by_header(spark):
    root = tempfile.mkdtemp(prefix="tillcast-csv-")
    write(f"{root}/a.csv", "Sales,Row ID,Order Date,Order ID,Quantity,revenue\n10,1,1/3/2016,A-1,2,99\n")
    write(f"{root}/b.csv", "order_id,order_date,quantity,sales,profit\nB-1,1/4/2016,1,5,3\n")
    rows = {r["order_id"]: r for r in read_order_csv(spark, root).collect()}
    assert set(rows) == {"A-1", "B-1"}
    assert (rows["A-1"]["sales"], rows["A-1"]["order_date"], rows["A-1"]["quantity"]) == ("10", "1/3/2016", "2")
    assert (rows["A-1"]["profit"], rows["B-1"]["profit"], rows["A-1"]["city"]) == ("0.0", "3", None)


def test_csv_without_required_column_fails_by_name(spark):
    root = tempfile.mkdtemp(prefix="tillcast-csv-")
    write(f"{root}/a.csv", "order_id,order_date,quantity\nA-1,1/3/2016,2\n")
    with pytest.raises(Exception, match="missing required column.*sales"):
        read_order_csv(spark, root).collect()


def test_wide_exports_keep_every_column(spark):
    root = tempfile.mkdtemp(prefix="tillcast-wide-")
    more = [f"note {i}" for i in range(70)]
    line = ["A-1", "1/3/2016", "2", "100", "0.3", "4.5", '"Desk, ""Pro""\nmodel"', '""']
    header = ["order_id", "order_date", "quantity", "sales", "discount", "profit", "product_name", "email"]
    write(f"{root}/a.csv", ",".join(more + header) + "\n" + ",".join([""] * 70 + line) + "\n")
    row = read_order_csv(spark, root).first()
    assert (row["discount"], row["profit"], row["product_name"], row["email"]) == ("0.3", "4.5", 'Desk, "Pro"\nmodel', "")
    assert row["city"] is None


def test_leftmost_column_counts_in_objects(spark):
    root = tempfile.mkdtemp(prefix="tillcast-objects-")
    write(f"{root}/b/a.csv", "Sales,order_id,order_date,revenue,quantity\n7,O-1,2016-01-05,9,1\n")
    row = read_bucket_objects(spark, f"{root}/b").first()
    assert (row["revenue"], row["discount"], row["profit"], row["unit_price"]) == (7.0, 0.0, 0.0, None)


def test_many_tasks_read_one_file_in_order(spark):
    root = tempfile.mkdtemp(prefix="tillcast-csv-")
    lines = [f'A-{i},1/3/2016,1,{i},"Desk, no. {i}"' for i in range(3000)]
    write(f"{root}/large [1].csv", "Order ID,Order Date,Quantity,Sales,Product Name\r\n" + "\r\n".join(lines) + "\r\n")
    write(f"{root}/broken [2].csv", 'sales,order_id,order_date,quantity,product_name\n5,B-1,1/3/2016,1,"Pen\nblue"\n')
    size = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "8192")
    try:
        df = read_order_csv(spark, root)
        tasks = df.where("order_id like 'A%'").select(F.spark_partition_id()).distinct().count()
        rows = df.orderBy("src_file", "line_no").collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", size)
    assert tasks > 5
    assert [(r["order_id"], r["sales"], r["product_name"]) for r in rows[1:]] == [(f"A-{i}", str(i), f"Desk, no. {i}") for i in range(3000)]
    assert (rows[0]["order_id"], rows[0]["sales"], rows[0]["product_name"]) == ("B-1", "5", "Pen\nblue")
