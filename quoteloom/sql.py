"""Load the DuckDB reference queries that are stored alongside the jobs and define their expected output.

They are executable specifications: the tests compare every job with its reference query.
"""

import re
from pathlib import Path

_INCLUDE = re.compile(r"\{\{(\w+)\}\}")


def statement_files() -> dict[str, Path]:
    """Return the path of every `.sql` file in the package, keyed by file stem."""
    return {path.stem: path for path in Path(__file__).parent.rglob("*.sql")}


def load_statement(name: str) -> str:
    """Load the named statement, recursively inlining each `{{other}}` reference as a subquery."""
    sql = statement_files()[name].read_text(encoding="utf-8")
    return _INCLUDE.sub(lambda match: f"(\n{load_statement(match[1])})", sql)
