"""Reference SQL (DuckDB dialect) stating what each report returns, used to test the plans.

Each ``<name>.sql`` beside the plan and streaming modules is one query over the base tables; the views
in ``shared_views.sql`` (prepared incidents, code table, cleaned vehicles, rates) are
put in front of it.
"""

from __future__ import annotations

from pathlib import Path

HERE = Path(__file__).parent
FOLDERS = (HERE, HERE.parent / "streaming")


def available() -> list[str]:
    return sorted(p.stem for d in FOLDERS for p in d.glob("*.sql") if p.stem != "shared_views")


def reference_sql(name: str) -> str:
    path = next(d / f"{name}.sql" for d in FOLDERS if (d / f"{name}.sql").exists())
    body = path.read_text().strip().rstrip(";")
    shared = (HERE / "shared_views.sql").read_text().strip()
    return f"WITH\n{shared}\nSELECT * FROM (\n{body}\n) AS q"
