"""SQL statements, for DuckDB, that state what the collection queries return.

Each query with an exact definition has a ``<name>.sql`` file holding its final
``SELECT``; the definitions it builds on (sales base, ledgers, receivables) are
shared in ``_shared_ctes.sql`` and prepended as a ``WITH`` clause.  The tests run
these statements over the same Parquet tables and compare them with the Spark
queries.
"""

from __future__ import annotations

import os

_HERE = os.path.dirname(os.path.abspath(__file__))
SQL_FOLDERS = (os.path.join(_HERE, "operators", "sql"), os.path.join(_HERE, "plans", "sql"))
SHARED = "_shared_ctes"


def _read(folder: str, name: str) -> str:
    with open(os.path.join(folder, f"{name}.sql"), encoding="utf-8") as f:
        return f.read()


def _strip_comments(text: str) -> str:
    return "\n".join(line for line in text.splitlines() if not line.lstrip().startswith("--"))


def available() -> list[str]:
    names = []
    for folder in SQL_FOLDERS:
        if os.path.isdir(folder):
            names += [f[:-4] for f in sorted(os.listdir(folder)) if f.endswith(".sql") and not f.startswith("_")]
    return names


def with_shared(body: str) -> str:
    """A statement on the shared definitions; further ones may follow after a comma."""
    return f"WITH {_strip_comments(_read(SQL_FOLDERS[0], SHARED)).strip()}\n{body.strip()}"


def duckdb_sql(name: str) -> str:
    """The complete DuckDB statement for one query."""
    for folder in SQL_FOLDERS:
        if os.path.exists(os.path.join(folder, f"{name}.sql")):
            body = _strip_comments(_read(folder, name)).strip()
            return with_shared(body)
    raise KeyError(name)
