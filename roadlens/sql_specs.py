"""Reference SQL queries for DuckDB that specify each job's expected output.

Each package keeps them in its `sql` directory, one file per job or shared step. They are
brute-force queries written for clarity, and the tests compare the Spark jobs' output against them.
A file declares its dependencies with a `-- uses: a, b` line.
"""

import re
from functools import cache
from pathlib import Path

_USES_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)


@cache
def _load_statements() -> dict[str, str]:
    files = Path(__file__).parent.glob("*/sql/*.sql")
    return {file.stem: file.read_text(encoding="utf-8") for file in files}


def has_spec(name: str) -> bool:
    return name in _load_statements()


def spec_steps(name: str) -> dict[str, str]:
    """Return the named statement and its transitive dependencies in topological order."""
    statement = _load_statements()[name]
    steps: dict[str, str] = {}
    for dependencies in _USES_PATTERN.findall(statement):
        for dependency in dependencies.split(", "):
            steps |= spec_steps(dependency)
    return steps | {name: statement}


def spec_sql(name: str) -> str:
    """Build a self-contained query over the input tables, with one CTE per step."""
    ctes = (f"{step} AS (\n{sql})" for step, sql in spec_steps(name).items())
    return "WITH " + ",\n".join(ctes) + f"\nSELECT * FROM {name}"
