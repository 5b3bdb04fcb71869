"""Load the reference SQL used to verify query results.

Each query has a `<name>.sql` file next to its code with an equivalent, unoptimised DuckDB query.
The tests compare the two results. A `{{other}}` placeholder expands to the contents of `other.sql`.
"""

import re
from functools import cache
from pathlib import Path

import barograph


@cache
def _find_sql_files() -> dict[str, Path]:
    return {path.stem: path for path in Path(barograph.__file__).parent.rglob("*.sql")}


def load_reference_sql(name: str) -> str:
    """Return the named SQL with placeholders expanded. It reads views named after the dataset's tables."""
    sql = _find_sql_files()[name].read_text(encoding="utf-8")
    return re.sub(r"\{\{(\w+)\}\}", lambda match: load_reference_sql(match[1]), sql)
