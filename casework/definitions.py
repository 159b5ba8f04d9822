"""Reference SQL definitions of job results.

A job with an exact result has a ``<job>.sql`` file next to its module. The query is written in
DuckDB SQL for clarity rather than scale, and the tests check the job's output against it.
An optional first line ``-- uses: a, b`` lists the shared definitions it depends on, which are
stored next to the corresponding code. Result timestamps are UTC.
"""

import inspect
from collections.abc import Callable
from pathlib import Path

_PACKAGE_DIR = Path(__file__).parent
_USES_DIRECTIVE = "-- uses:"


def build_sql_definition(job: Callable) -> str | None:
    """Build a self-contained reference query for a job, or return None if it has no SQL file."""
    path = Path(inspect.getfile(job)).with_name(f"{job.__name__}.sql")
    if not path.exists():
        return None
    definitions: dict[str, str] = {}
    _collect_definitions(path, definitions)
    ctes = ",\n".join(f"{name} AS (\n{sql})" for name, sql in definitions.items())
    return f"WITH {ctes}\nSELECT * FROM {path.stem}"


def _collect_definitions(path: Path, definitions: dict[str, str]) -> None:
    """Recursively add a SQL file and its dependencies to ``definitions``, dependencies first."""
    sql = path.read_text(encoding="utf-8")
    if sql.startswith(_USES_DIRECTIVE):
        dependencies, _, sql = sql.removeprefix(_USES_DIRECTIVE).partition("\n")
        for name in dependencies.split(","):
            (dependency_path,) = _PACKAGE_DIR.rglob(f"{name.strip()}.sql")
            _collect_definitions(dependency_path, definitions)
    definitions.setdefault(path.stem, sql)
