"""Reference SQL statements, in DuckDB's dialect, that define the expected query results.

Each is stored in the ``sql`` directory next to its job. Tests compare job output against them.
"""

from functools import cache
from pathlib import Path
from string import Template


@cache
def statement_files() -> dict[str, Path]:
    """Return a mapping from statement name to SQL file path."""
    return {path.stem: path for path in Path(__file__).parent.glob("*/sql/*.sql")}


def statement(name: str) -> str:
    """Load the named statement, inlining each ``$placeholder`` as a subquery from the statement of that name."""
    template = Template(statement_files()[name].read_text(encoding="utf-8"))
    return template.substitute(
        {
            subquery_name: f"(\n{statement(subquery_name)})"
            for subquery_name in template.get_identifiers()
        }
    )
