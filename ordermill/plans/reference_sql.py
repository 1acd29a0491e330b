"""Reference SQL (DuckDB dialect) stating what each job returns, for testing the jobs.

Each ``sql/<name>.sql`` is one statement over the landed tables, registered as views
named ``order_feed``, ``product_catalog``, ``customer_roster`` and ``customer_workbooks``.
Statements may use the layer definitions in ``sql/layer_views.sql`` (raw_orders,
raw_products, raw_customers, customers, products, prepared, enriched, master), which are
prefixed as common table expressions.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")
LAYER_VIEWS = "layer_views"


def _strip_comments(text: str) -> str:
    lines = [ln for ln in text.splitlines() if not ln.lstrip().startswith("--")]
    return "\n".join(lines).strip()


def reference_sql_names() -> list[str]:
    return sorted(p.stem for p in SQL_DIR.glob("*.sql") if p.stem != LAYER_VIEWS)


def reference_sql(name: str) -> str:
    """The full statement for one job, with the layer definitions in front."""
    layers = _strip_comments((SQL_DIR / f"{LAYER_VIEWS}.sql").read_text())
    body = _strip_comments((SQL_DIR / f"{name}.sql").read_text())
    if body[:4].upper() == "WITH":
        return f"WITH {layers},\n{body[4:].lstrip()}"
    return f"WITH {layers}\n{body}"
