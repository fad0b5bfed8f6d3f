"""Independent SQL statements of what some queries return.

Each ``*.sql`` file in ``roomledger/plans/sql`` is written for DuckDB over
the source tables registered as views under their own names, and is named
after the query it checks.  Tests run both and compare the rows.
"""

from __future__ import annotations

from importlib import resources


def oracle_queries() -> dict[str, str]:
    folder = resources.files("roomledger.plans") / "sql"
    out = {}
    if folder.is_dir():
        for item in sorted(folder.iterdir(), key=lambda p: p.name):
            if item.name.endswith(".sql"):
                out[item.name[:-4]] = item.read_text(encoding="utf-8")
    return out
