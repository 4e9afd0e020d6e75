"""Reference SQL statements that define each job's expected output.

A job whose result can be specified exactly has a file ``sql/<job>.sql`` in its package, in DuckDB's
dialect. The statements favour clarity over performance: they use naive joins where the jobs use
counts or sweep-line algorithms. The tests compare each job with its statement. Within a file, ``$name``
expands to another statement as a parenthesized subquery.
"""

from pathlib import Path
from string import Template


def statement_files() -> dict[str, Path]:
    """Map each statement name to its SQL file."""
    return {
        path.stem: path for path in sorted(Path(__file__).parent.rglob("sql/*.sql"))
    }


def load_statement(name: str) -> str:
    """Load a statement and recursively inline its dependencies, so that it references only input tables."""
    template = Template(statement_files()[name].read_text(encoding="utf-8"))
    return template.substitute(
        {dep: f"(\n{load_statement(dep)})" for dep in template.get_identifiers()}
    )
