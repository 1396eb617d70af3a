"""DuckDB SQL stating what some queries return, used to test them.

Each file holds one query over the source tables (registered as views under their
names). A first line ``-- uses: a, b`` makes other files available as named
subqueries. Files starting with ``_`` are shared parts, not queries of their own.
"""

from __future__ import annotations

from pathlib import Path

FOLDER = Path(__file__).parent


def names() -> list[str]:
    """Queries that have SQL here."""
    return sorted(p.stem for p in FOLDER.glob("*.sql") if not p.stem.startswith("_"))


def load(name: str) -> str:
    """The SQL of a query, with the queries it uses inlined as common table expressions."""
    text = (FOLDER / f"{name}.sql").read_text()
    first = text.splitlines()[0] if text else ""
    if not first.startswith("-- uses:"):
        return text
    uses = [u.strip() for u in first[len("-- uses:"):].split(",") if u.strip()]
    body = "\n".join(text.splitlines()[1:])
    ctes = ",\n".join(f"{u} AS (\n{load(u)}\n)" for u in uses)
    stripped = body.lstrip()
    while stripped.startswith("--"):
        stripped = stripped.split("\n", 1)[1].lstrip()
    if stripped.upper().startswith("WITH "):
        return f"WITH {ctes},\n{stripped[5:]}"
    return f"WITH {ctes}\n{stripped}"
