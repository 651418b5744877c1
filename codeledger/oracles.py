"""DuckDB SQL that states what some queries return, used to test them.

Each query's statement is ``codeledger/sql/<query>.sql``: a final ``SELECT``
over the shared definitions in ``codeledger/sql/common`` (the quarterly and ASC
lists rebuilt in plain SQL), which are prepended as common table expressions.
All of it runs over views named like the input tables.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).parent / "sql"


def _common() -> str:
    parts = [p.read_text().strip() for p in sorted((SQL_DIR / "common").glob("*.sql"))]
    return "WITH " + ",\n".join(parts) + "\n"


def oracle(name: str) -> str:
    """The complete DuckDB statement for query ``name``."""
    body = (SQL_DIR / f"{name}.sql").read_text().strip()
    if body.upper().startswith("WITH"):
        body = f"SELECT * FROM (\n{body}\n) q"
    return _common() + body


def all_oracles() -> dict[str, str]:
    return {p.stem: oracle(p.stem) for p in sorted(SQL_DIR.glob("*.sql"))}
