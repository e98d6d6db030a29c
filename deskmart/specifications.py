"""Reference SQL queries that specify each job's expected output, for documentation and tests.

Each query lives in a `sql` directory next to its job and runs in DuckDB, with the input tables
as views. The queries favour clarity over speed. A `$name` placeholder expands to the query of that name.
"""

from pathlib import Path
from string import Template

_SQL_FILES = {
    file.stem: file for file in sorted(Path(__file__).parent.glob("**/sql/*.sql"))
}


def has_specification(name: str) -> bool:
    """Return whether the job has a reference query. Estimation and prediction jobs do not."""
    return name in _SQL_FILES


def load_specification(name: str) -> str:
    """Load a job's reference query, recursively inlining its dependencies as subqueries."""
    template = Template(_SQL_FILES[name].read_text(encoding="utf-8").strip())
    return template.substitute(
        {
            dependency: f"(\n{load_specification(dependency)}\n)"
            for dependency in template.get_identifiers()
        }
    )
