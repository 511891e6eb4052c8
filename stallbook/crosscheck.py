"""Reference implementations of the jobs in DuckDB SQL, used to validate the Spark code on small inputs.

The `.sql` files are stored alongside the jobs. A file that starts with `-- uses: a, b` can query
`a.sql` and `b.sql` as if they were views; all files can query the input tables.
"""

from functools import cache
from pathlib import Path

_USES_DIRECTIVE = "-- uses:"


def has_crosscheck(name: str) -> bool:
    """Return whether a job has a reference SQL query."""
    return name in _read_sql_files()


def build_crosscheck_sql(name: str) -> str:
    """Build a self-contained query over the input table views, with its dependencies inlined as CTEs."""
    ctes = ",\n".join(
        f"{view} AS (\n{_read_sql_files()[view].strip()}\n)"
        for view in _resolve_dependencies(name)
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"


@cache
def _read_sql_files() -> dict[str, str]:
    return {
        path.stem: path.read_text(encoding="utf-8")
        for path in Path(__file__).parent.rglob("*.sql")
    }


def _resolve_dependencies(name: str) -> list[str]:
    first_line = _read_sql_files()[name].partition("\n")[0]
    dependencies = (
        first_line.removeprefix(_USES_DIRECTIVE).replace(",", " ").split()
        if first_line.startswith(_USES_DIRECTIVE)
        else []
    )
    return list(
        dict.fromkeys(
            [view for dep in dependencies for view in _resolve_dependencies(dep)]
            + [name]
        )
    )
