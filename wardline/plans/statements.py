"""Reference SQL queries for the reports, written for DuckDB in a UTC session.

The queries define the expected results and favour clarity over scalability. The tests validate the
Spark reports against them. `{{name}}` in a query is replaced with the contents of `sql/shared/<name>.sql`.
"""

import re
from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")


def expand_includes(sql: str) -> str:
    """Recursively replace `{{name}}` placeholders with the shared SQL fragments they reference."""
    return re.sub(
        r"\{\{(\w+)\}\}",
        lambda match: expand_includes(
            (SQL_DIR / "shared" / f"{match[1]}.sql").read_text()
        ),
        sql,
    )


def load(folder: Path = SQL_DIR) -> dict[str, str]:
    """Load the SQL queries in `folder` with includes expanded, keyed by report name."""
    return {
        path.stem: expand_includes(path.read_text())
        for path in sorted(folder.glob("*.sql"))
    }
