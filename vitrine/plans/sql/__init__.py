"""Reference SQL (DuckDB dialect) stating what each exactly-defined query returns.

``warehouse.sql`` defines the load as common table expressions over the raw
tables; each ``<query>.sql`` is appended to it. Tests compare the Spark jobs
with these statements.
"""

from __future__ import annotations

from importlib import resources


def _text(name: str) -> str:
    return resources.files(__package__).joinpath(name).read_text(encoding="utf-8")


def compose(query: str) -> str:
    """The full statement for one query: warehouse definitions plus its own SQL."""
    return compose_text(_text(f"{query}.sql"))


def compose_text(sql: str) -> str:
    """Append a query's SQL (optionally starting with its own WITH list) to the warehouse definitions."""
    lines = sql.strip().rstrip(";").splitlines()
    while lines and lines[0].lstrip().startswith("--"):
        lines.pop(0)
    body = "\n".join(lines).strip()
    head = _text("warehouse.sql").strip()
    if body.upper().startswith("WITH"):
        return f"{head},\n{body[4:].lstrip()}"
    return f"{head}\n{body}"


def reference_queries() -> dict[str, str]:
    """Every query that has reference SQL, by name."""
    names = sorted(p.name[:-4] for p in resources.files(__package__).iterdir()
                   if p.name.endswith(".sql") and p.name != "warehouse.sql")
    return {n: compose(n) for n in names}
