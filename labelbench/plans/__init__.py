"""Complete jobs: each takes ``(spark, data_dir)``, reads the audit tables
from ``data_dir`` and returns its result as a DataFrame.

``sql/`` holds reference SQL (DuckDB dialect, tables as views under their
names) stating what several jobs return; the tests compare the jobs with it.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).parent / "sql"


def sql_text(name: str) -> str:
    """The reference SQL named ``name`` (file ``sql/<name>.sql``)."""
    return (SQL_DIR / f"{name}.sql").read_text()
