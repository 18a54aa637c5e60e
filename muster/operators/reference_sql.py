"""Reference SQL for the queries whose result plain SQL can state.

Each file in ``sql/`` is a DuckDB query over views named after the stored
tables, written from the rules of its job rather than from the Spark plan;
the tests run both and compare the rows.  Files starting with ``_`` are shared
CTE prefixes.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).parent / "sql"


def _prefix(name: str) -> str:
    return (SQL_DIR / f"_{name}.sql").read_text()


def reference_sql(name: str) -> str:
    text = (SQL_DIR / f"{name}.sql").read_text()
    for part in ("list_params", "seat_allocation"):
        marker = "{" + part + "}"
        if marker in text:
            body = "\n".join(line for line in _prefix(part).splitlines() if not line.startswith("--"))
            text = text.replace(marker, body)
    return text


def reference_sql_names() -> list[str]:
    return sorted(p.stem for p in SQL_DIR.glob("*.sql") if not p.stem.startswith("_"))
