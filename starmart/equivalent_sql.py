"""Reference SQL queries for validating job output against a second engine.

Each query is written in the DuckDB dialect and stored in a ``sql`` directory next to its job.
It references input tables by name, and ``$other`` expands to the query ``other`` as a subquery.
"""

from functools import cache
from pathlib import Path
from string import Template


def load_statements(*extra_dirs: Path) -> dict[str, str]:
    """Load and expand all SQL statements in the package and ``extra_dirs``, keyed by name."""
    search_dirs = (Path(__file__).parent, *extra_dirs)
    files = {
        file.stem: file
        for directory in search_dirs
        for file in directory.rglob("*.sql")
    }

    @cache
    def expand(name: str) -> str:
        template = Template(files[name].read_text(encoding="utf-8"))
        subqueries = {ref: f"(\n{expand(ref)})" for ref in template.get_identifiers()}
        return template.substitute(subqueries)

    return {name: expand(name) for name in sorted(files)}
