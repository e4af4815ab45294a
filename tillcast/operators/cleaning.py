"""Cleaning raw order rows into the canonical batch (map, coerce, validate).

Each source gets one projection that maps its headers to canonical names, parses text
cells, and tags every row with the first reason it cannot be loaded.  The clean batch,
the reject quarantine and the load counters are all filters or aggregates of that one
tagged frame, so a load scans its input once.

Tagged-frame columns: the source's position columns, ``src_rank`` and ``src_pos`` (the
row's place for "first row wins": source rank, then file, then line), ``source`` (the
fact label), ``raw_order_id``, the 16 canonical columns and ``reject_reason``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillcast.functions.parse import (
    integral_double_to_int,
    finite_or_null,
    parse_date,
    parse_integral,
    parse_number,
)
from tillcast.functions.text import empty_to_null, strip_to_null
from tillcast.sources.profiles import (
    CANONICAL_COLUMNS,
    CSV_PROFILE,
    DEFAULT_EMAIL,
    FILE_PROFILE,
    OBJECT_STORE_PROFILE,
    SHEET_PROFILE,
    SourceProfile,
)

TEXT_COLUMNS = ("product_name", "category", "subcategory", "customer_name", "city", "country", "region", "segment")

REJECT_BAD_DATE = "bad_date"
REJECT_BAD_QUANTITY = "bad_quantity"
REJECT_BAD_REVENUE = "bad_revenue"
ERROR_MISSING_ORDER_ID = "missing_order_id"


class MissingColumnsError(ValueError):
    """A raw source lacks columns its profile requires."""


def require_columns(df: DataFrame, profile: SourceProfile, required: tuple[str, ...]) -> None:
    missing = [profile.columns[c] for c in required if profile.columns.get(c) not in df.columns]
    missing += [c for c in profile.position if c not in df.columns]
    if missing:
        raise MissingColumnsError(f"{profile.name}: missing required column(s): {', '.join(missing)}")


_REQUIRED = ("order_id", "order_date", "quantity", "revenue")


def _reason(date: Column, quantity: Column, revenue: Column) -> Column:
    return (
        F.when(date.isNull(), F.lit(REJECT_BAD_DATE))
        .when(quantity.isNull(), F.lit(REJECT_BAD_QUANTITY))
        .when(revenue.isNull(), F.lit(REJECT_BAD_REVENUE))
    )


def _src(df: DataFrame, profile: SourceProfile, canonical: str) -> Column:
    header = profile.columns.get(canonical)
    return F.col(header) if header in df.columns else F.lit(None).cast("string")


def _finish(tagged: DataFrame, profile: SourceProfile, pos: Column, label: Column) -> DataFrame:
    """Attach position, label and the final column order."""
    position_cols = [F.col(c) for c in profile.position]
    return tagged.select(
        *position_cols,
        F.lit(profile.rank).alias("src_rank"),
        pos.alias("src_pos"),
        label.alias("source"),
        "raw_order_id",
        *CANONICAL_COLUMNS,
        F.when(F.col("reject_reason").isNotNull(), F.col("reject_reason"))
        .when(F.col("order_id").isNull(), F.lit(ERROR_MISSING_ORDER_ID))
        .alias("reject_reason"),
    )


def tag_csv_lines(raw: DataFrame, profile: SourceProfile = CSV_PROFILE) -> DataFrame:
    """Tag headered CSV lines (all text): parsed canonical columns plus a reject reason.

    order_id: Unicode-trimmed, empty is null.  order_date: first listed format that is a
    real day.  quantity: integral plain number.  revenue/discount/profit: plain numbers.
    unit_price = revenue / quantity (null for 0).  A null email takes the placeholder;
    other text passes unchanged.
    """
    require_columns(raw, profile, _REQUIRED)

    def s(c: str) -> Column:
        return _src(raw, profile, c)

    quantity = parse_integral(s("quantity"))
    revenue = parse_number(s("revenue"))
    date = parse_date(s("order_date"))
    email = s("email") if profile.columns.get("email") in raw.columns else F.lit(None).cast("string")
    tagged = raw.select(
        *[F.col(c) for c in profile.position],
        s("order_id").alias("raw_order_id"),
        strip_to_null(s("order_id")).alias("order_id"),
        date.alias("order_date"),
        *[s(c).alias(c) for c in TEXT_COLUMNS],
        quantity.alias("quantity"),
        F.try_divide(revenue, quantity).alias("unit_price"),
        revenue.alias("revenue"),
        parse_number(s("discount")).alias("discount"),
        parse_number(s("profit")).alias("profit"),
        F.coalesce(email, F.lit(DEFAULT_EMAIL)).alias("email"),
        _reason(date, quantity, revenue).alias("reject_reason"),
    )
    file_name = F.regexp_extract(F.col(profile.position[0]), r"([^/]*)$", 1)
    pos = F.struct(F.col(profile.position[0]).alias("p1"), F.lit(None).cast("string").alias("p2"), F.col(profile.position[1]).cast("bigint").alias("p3"))
    return _finish(tagged, profile, pos, F.concat(F.lit(profile.label_prefix), file_name))


def tag_file_rows(raw: DataFrame) -> DataFrame:
    """Tag the rows of raw order files by the rules of CSV lines; the label names the whole path."""
    return tag_csv_lines(raw, FILE_PROFILE).withColumn("source", F.concat(F.lit(FILE_PROFILE.label_prefix), "path"))


def tag_bucket_rows(raw: DataFrame, profile: SourceProfile = OBJECT_STORE_PROFILE) -> DataFrame:
    """Tag typed workbook/CSV object rows.

    Only objects whose lower-cased key ends in .csv, .xlsx or .xls are rows of the load.
    The order date is the UTC calendar day of the timestamp; an integral quantity becomes
    an int, a fractional one rejects the row; a given unit_price is kept, else derived.
    NaN and infinite measures count as missing.  E-mail is always the placeholder.
    """
    require_columns(raw, profile, _REQUIRED)

    def s(c: str) -> Column:
        return _src(raw, profile, c)

    raw = raw.where(F.lower(F.col("object_key")).rlike(r"\.(csv|xlsx|xls)$"))
    quantity = integral_double_to_int(s("quantity"))
    revenue = finite_or_null(s("revenue").cast("double"))
    ts = s("order_date")
    date = F.to_date(F.to_utc_timestamp(ts, F.current_timezone())) if dict(raw.dtypes).get(
        profile.columns["order_date"], "string"
    ).startswith("timestamp") else parse_date(ts)
    given_price = finite_or_null(s("unit_price").cast("double"))
    tagged = raw.select(
        *[F.col(c) for c in profile.position],
        s("order_id").alias("raw_order_id"),
        strip_to_null(s("order_id")).alias("order_id"),
        date.alias("order_date"),
        *[s(c).alias(c) for c in TEXT_COLUMNS],
        quantity.alias("quantity"),
        F.coalesce(given_price, F.try_divide(revenue, quantity)).alias("unit_price"),
        revenue.alias("revenue"),
        finite_or_null(s("discount").cast("double")).alias("discount"),
        finite_or_null(s("profit").cast("double")).alias("profit"),
        F.lit(DEFAULT_EMAIL).alias("email"),
        _reason(date, quantity, revenue).alias("reject_reason"),
    )
    pos = F.struct(F.col("bucket").alias("p1"), F.col("object_key").alias("p2"), F.col("row_no").cast("bigint").alias("p3"))
    label = F.concat(F.lit(profile.label_prefix), F.col("bucket"), F.lit("/"), F.col("object_key"))
    return _finish(tagged, profile, pos, label)


def tag_sheet_rows(raw: DataFrame, profile: SourceProfile = SHEET_PROFILE) -> DataFrame:
    """Tag exported spreadsheet records (text values, blanks as empty strings).

    Empty strings are null everywhere; quantity and revenue come from units_sold and
    total_revenue under the CSV number rules; dates under the CSV formats.
    """
    require_columns(raw, profile, _REQUIRED)

    def s(c: str) -> Column:
        return empty_to_null(_src(raw, profile, c))

    quantity = parse_integral(s("quantity"))
    revenue = parse_number(s("revenue"))
    date = parse_date(s("order_date"))
    tagged = raw.select(
        *[F.col(c) for c in profile.position],
        _src(raw, profile, "order_id").alias("raw_order_id"),
        strip_to_null(s("order_id")).alias("order_id"),
        date.alias("order_date"),
        *[s(c).alias(c) for c in TEXT_COLUMNS],
        quantity.alias("quantity"),
        F.try_divide(revenue, quantity).alias("unit_price"),
        revenue.alias("revenue"),
        parse_number(s("discount")).alias("discount"),
        parse_number(s("profit")).alias("profit"),
        F.lit(DEFAULT_EMAIL).alias("email"),
        _reason(date, quantity, revenue).alias("reject_reason"),
    )
    pos = F.struct(F.col("sheet_name").alias("p1"), F.lit(None).cast("string").alias("p2"), F.col("row_no").cast("bigint").alias("p3"))
    return _finish(tagged, profile, pos, F.concat(F.lit(profile.label_prefix), F.col("sheet_name")))


def valid_rows(tagged: DataFrame) -> DataFrame:
    """Rows that pass validation (date, quantity and revenue parsed), null ids included."""
    return tagged.where(F.col("reject_reason").isNull() | (F.col("reject_reason") == ERROR_MISSING_ORDER_ID))


def loadable_rows(tagged: DataFrame) -> DataFrame:
    """Valid rows with a usable order id: candidates for facts."""
    return tagged.where(F.col("reject_reason").isNull())


def rejected_rows(tagged: DataFrame) -> DataFrame:
    """Rows not loaded for a data reason (unparseable cells or a missing order id)."""
    return tagged.where(F.col("reject_reason").isNotNull())


def clean_batch(tagged: DataFrame, profile: SourceProfile = CSV_PROFILE) -> DataFrame:
    """The canonical clean batch: position columns then the 16 canonical columns."""
    return valid_rows(tagged).select(*profile.position, *CANONICAL_COLUMNS)
