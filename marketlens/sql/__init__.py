"""Reference SQL (DuckDB dialect) stating what each query returns.

Each ``<query>.sql`` file is the final SELECT of one query; it may use the
named stages of ``sales_stages.sql`` (translated products through the
43-column fact), which are prepended as a WITH clause. The views are the raw
tables under their own names. Tests run these against the same tables and
compare with the Spark queries.
"""

from __future__ import annotations

from importlib import resources

_PACKAGE = __name__


def _read(name: str) -> str:
    return resources.files(_PACKAGE).joinpath(name).read_text()


def available() -> list[str]:
    return sorted(p.name[:-4] for p in resources.files(_PACKAGE).iterdir()
                  if p.name.endswith(".sql") and p.name != "sales_stages.sql")


def reference_sql(name: str) -> str:
    """Complete DuckDB SQL for query ``name``."""
    return with_sales_stages(_read(f"{name}.sql"))


def with_sales_stages(body: str) -> str:
    """Prepend the named sales stages to a final SELECT (or WITH) body."""
    stages = _read("sales_stages.sql").strip()
    body = body.strip()
    if body.upper().startswith("WITH "):
        return f"WITH {stages},\n{body[5:]}"
    return f"WITH {stages}\n{body}"
