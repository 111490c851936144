"""Reference implementations of the queries in DuckDB SQL, used to cross-check their results.

Each ``<query>.sql`` file is stored next to the query's code and reads exported tables as views. A
``-- uses: a, b`` directive on the first line lists dependencies, such as ``operators/silver``,
which are prepended as common table expressions.
"""

import inspect
from collections.abc import Callable
from pathlib import Path

_PACKAGE_DIR = Path(__file__).parent
_USES_DIRECTIVE = "-- uses:"


def sql_for(query: Callable) -> str | None:
    """Return the complete SQL statement for a query function, or None if it has no SQL file."""
    sql_path = Path(inspect.getfile(query)).with_name(f"{query.__name__}.sql")
    if not sql_path.exists():
        return None
    ctes = ",\n".join(
        f"{path.stem} AS (\n{path.read_text()})"
        for path in _resolve_dependencies(sql_path)
    )
    return f"WITH {ctes}\nSELECT * FROM {sql_path.stem}"


def _resolve_dependencies(sql_path: Path) -> list[Path]:
    """Return a file's deduplicated transitive dependencies, followed by the file itself."""
    header = sql_path.read_text().partition("\n")[0]
    names = (
        header.removeprefix(_USES_DIRECTIVE).split(",")
        if header.startswith(_USES_DIRECTIVE)
        else []
    )
    deps = [
        path
        for name in names
        for path in _resolve_dependencies(_PACKAGE_DIR / f"{name.strip()}.sql")
    ]
    return [*dict.fromkeys(deps), sql_path]
