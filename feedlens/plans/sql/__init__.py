"""Reference SQL (DuckDB dialect) stating what some jobs return, used to test them.

Each ``<job>.sql`` reads the raw tables as views named after them (``sales_feed``,
``access_feed``, ``feed_files``, ``client_labels``). Shared parsing steps live in
``_<fragment>.sql`` files and are spliced in where a query names them as ``@fragment@``.
"""

from __future__ import annotations

import re
from importlib import resources


def _text(name: str) -> str:
    return resources.files(__name__).joinpath(f"{name}.sql").read_text(encoding="utf-8")


def reference_sql(job: str) -> str:
    """The SQL of ``job`` with its fragments spliced in."""
    sql = _text(job)
    while "@" in sql:
        sql = re.sub(r"@(\w+)@", lambda m: "(" + _text("_" + m.group(1)).strip().rstrip(";") + ")", sql)
    return sql.strip().rstrip(";")


def available() -> list[str]:
    return sorted(
        p.name[:-4]
        for p in resources.files(__name__).iterdir()
        if p.name.endswith(".sql") and not p.name.startswith("_")
    )
