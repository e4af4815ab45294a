"""Reference SQL (DuckDB dialect) stating what the deterministic queries return.

Each ``<query>.sql`` beside this module reads the tables as views named after them.
Shared row sets are written once as fragments (``clean_lines.sql``, ``sales_rows.sql``,
``series_rows.sql``) and substituted where a query names them in braces.
"""

from __future__ import annotations

from importlib import resources

FRAGMENTS = ("clean_lines", "sales_rows", "series_rows")
# Queries that others build on; they are substituted first, since they name fragments themselves.
SHARED = ("daily_series_slices",)


def _text(name: str) -> str:
    return resources.files(__package__).joinpath(f"{name}.sql").read_text(encoding="utf-8")


def reference_sql(name: str) -> str:
    sql = _text(name)
    for frag in (*SHARED, *FRAGMENTS):
        token = "{" + frag + "}"
        if token in sql:
            sql = sql.replace(token, _text(frag))
    return sql


def reference_queries() -> dict[str, str]:
    names = sorted(
        p.name[:-4]
        for p in resources.files(__package__).iterdir()
        if p.name.endswith(".sql") and p.name[:-4] not in FRAGMENTS
    )
    return {n: reference_sql(n) for n in names}
