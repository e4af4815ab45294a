"""Source profiles: how each raw source's headers map onto the canonical order columns.

A profile is plain configuration.  Cleaning reads it to build one ``select``; the
``source_profile_mapping`` report prints it.
"""

from __future__ import annotations

from dataclasses import dataclass, field

# The canonical clean-batch columns, in order.
CANONICAL_COLUMNS = (
    "order_id",
    "order_date",
    "product_name",
    "category",
    "subcategory",
    "customer_name",
    "city",
    "country",
    "region",
    "segment",
    "quantity",
    "unit_price",
    "revenue",
    "discount",
    "profit",
    "email",
)

# Placeholder e-mail for customers without one.
DEFAULT_EMAIL = "email@customer.com"


@dataclass(frozen=True)
class SourceProfile:
    """Maps canonical columns to source headers and names the source's row position.

    ``columns`` maps canonical name -> source header.  Canonical columns absent from it
    fall back: ``unit_price`` is derived as revenue / quantity, ``email`` takes the
    placeholder.  ``position`` lists the columns that give a row's place in its source
    (file and line), used for every "first row wins" decision.  ``rank`` orders sources
    when several feed one load.
    """

    name: str
    rank: int
    label_prefix: str
    position: tuple[str, ...]
    columns: dict[str, str] = field(default_factory=dict)

    def source_column(self, canonical: str) -> str | None:
        return self.columns.get(canonical)

    def fallback(self, canonical: str) -> str | None:
        if canonical in self.columns:
            return None
        if canonical == "unit_price":
            return "derived"
        if canonical == "email":
            return "default"
        return None


_COMMON = {
    "order_id": "order_id",
    "order_date": "order_date",
    "product_name": "product_name",
    "category": "category",
    "subcategory": "sub_category",
    "customer_name": "customer_name",
    "city": "city",
    "country": "country",
    "region": "region",
    "segment": "segment",
    "discount": "discount",
    "profit": "profit",
}

# Headered CSV exports: every cell is text; revenue arrives as 'sales'.
CSV_PROFILE = SourceProfile(
    name="order_lines",
    rank=1,
    label_prefix="CSV Local: ",
    position=("src_file", "line_no"),
    columns={**_COMMON, "quantity": "quantity", "revenue": "sales", "email": "email"},
)

# Workbook and CSV objects in a bucket: typed cells, revenue header 'revenue', optional unit_price.
OBJECT_STORE_PROFILE = SourceProfile(
    name="bucket_rows",
    rank=2,
    label_prefix="AWS S3: ",
    position=("bucket", "object_key", "row_no"),
    columns={**_COMMON, "quantity": "quantity", "revenue": "revenue", "unit_price": "unit_price"},
)

# Exported spreadsheet records: text values, blanks as empty strings.
SHEET_PROFILE = SourceProfile(
    name="sheet_rows",
    rank=3,
    label_prefix="Google Sheets: ",
    position=("sheet_name", "row_no"),
    columns={**_COMMON, "quantity": "units_sold", "revenue": "total_revenue"},
)

PROFILES = (CSV_PROFILE, OBJECT_STORE_PROFILE, SHEET_PROFILE)

# Raw order files as they lie in storage, read by ``order_files``.
FILE_PROFILE = SourceProfile(
    name="order_files",
    rank=4,
    label_prefix="AWS S3: ",
    position=("path", "row_no"),
    columns={**_COMMON, "subcategory": "subcategory", "quantity": "quantity", "revenue": "revenue"},
)
