"""Text column expressions: Unicode white-space trimming and the brand rule.

Everything here is a built-in Spark expression (JVM side, inside whole-stage codegen);
no Python runs per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# White space as Python's str.isspace() defines it: Unicode White_Space plus the
# information separators U+001C..U+001F.  Java's (?U)\s lacks the latter.
WS_CLASS = r"[\s\x{1c}-\x{1f}]"
_EDGE_WS = rf"(?U)^{WS_CLASS}+|{WS_CLASS}+$"

# Labels of the brand rule.
UNKNOWN_BRAND = "Necunoscut"
NO_BRAND_TOKEN = "Brand Necunoscut"
# The three-character mis-decoded replacement character found in exported names.
MOJIBAKE = "ï¿½"


def strip_ws(col: Column) -> Column:
    """Remove leading and trailing Unicode white space (tabs and no-break spaces too)."""
    return F.regexp_replace(col, _EDGE_WS, "")


def empty_to_null(col: Column) -> Column:
    return F.when(col != "", col)


def strip_to_null(col: Column) -> Column:
    """Trim white space; an empty result becomes null."""
    return empty_to_null(strip_ws(col))


def capitalize(col: Column) -> Column:
    """First character upper case, the rest lower case (for a token without spaces)."""
    return F.concat(F.upper(F.substring(col, 1, 1)), F.lower(F.substring(col, 2, 1 << 30)))


def _strip_outer(col: Column) -> Column:
    """Drop characters outside [A-Za-z0-9&] from both ends of a token."""
    return F.regexp_replace(col, r"^[^A-Za-z0-9&]+|[^A-Za-z0-9&]+$", "")


def brand_of(name: Column) -> Column:
    """Brand label derived from a product name.

    Rules, first that returns wins:
    null name -> 'Necunoscut'; the mojibake sequence becomes a space; a word 'by' (any case,
    at a word boundary) followed by white space and a run of [A-Za-z0-9&] gives that run;
    otherwise the first white-space token holding an ASCII letter, stripped of other
    characters at both ends, joined as 'First & Third' when the next token is exactly '&'
    and a third follows; no such token gives 'Brand Necunoscut'.  Labels are capitalised.
    """
    text = F.replace(name, F.lit(MOJIBAKE), F.lit(" "))
    by_run = F.regexp_extract(text, rf"(?iU)\bby{WS_CLASS}+([A-Za-z0-9&]+)", 1)
    tokens = F.filter(F.split(text, rf"(?U){WS_CLASS}+"), lambda t: t != "")
    # 1-based position of the first token with an ASCII letter, 0 when none.
    pos = F.array_position(F.transform(tokens, lambda t: t.rlike("[A-Za-z]")), True)
    first = _strip_outer(F.get(tokens, pos - 1))
    nxt = F.get(tokens, pos)
    third = _strip_outer(F.get(tokens, pos + 1))
    word_brand = (
        F.when(pos == 0, F.lit(NO_BRAND_TOKEN))
        .when((nxt == "&") & (F.size(tokens) > pos + 1), F.concat(capitalize(first), F.lit(" & "), capitalize(third)))
        .otherwise(capitalize(first))
    )
    return (
        F.when(name.isNull(), F.lit(UNKNOWN_BRAND))
        .when(by_run != "", capitalize(by_run))
        .otherwise(word_brand)
    )
