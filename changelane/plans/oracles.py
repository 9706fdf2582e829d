"""Reference SQL (DuckDB dialect) stating what some queries return.

Each ``sql/<name>.sql`` file computes one query over the raw tables,
registered as views under their own names.  A file may include another
query's SQL as a common table expression by writing ``{{name}}``; the
included text is inlined.  Tests compare the Spark jobs with these.
"""

from __future__ import annotations

import re
from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")
_INCLUDE = re.compile(r"\{\{(\w+)\}\}")


def load_sql(name: str) -> str:
    text = (SQL_DIR / f"{name}.sql").read_text()
    return _INCLUDE.sub(lambda m: "(" + load_sql(m.group(1)).rstrip().rstrip(";") + ")", text)


def oracle_queries() -> dict[str, str]:
    if not SQL_DIR.exists():
        return {}
    return {p.stem: load_sql(p.stem) for p in sorted(SQL_DIR.glob("*.sql")) if not p.stem.startswith("_")}
