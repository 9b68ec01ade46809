"""Reference queries for each job's output, written in plain DuckDB SQL and not tuned for scale.

`<job>.sql` reads the input tables by name. A first line `-- uses: a, b` lets it also read
the results of `a.sql` and `b.sql`. The tests compare every job against its reference query.
"""

from importlib.resources import files

_USES_DIRECTIVE = "-- uses:"


def has_sql(name: str) -> bool:
    """Return whether a reference query exists for `name`."""
    return files(__name__).joinpath(f"{name}.sql").is_file()


def build_sql(name: str) -> str:
    """Build a self-contained query, with its dependencies as common table expressions."""
    statements: dict[str, str] = {}
    _collect_statements(name, statements)
    ctes = ",\n".join(
        f"{cte_name} AS (\n{sql})" for cte_name, sql in statements.items()
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"


def _collect_statements(name: str, statements: dict[str, str]) -> None:
    sql = files(__name__).joinpath(f"{name}.sql").read_text(encoding="utf-8")
    if sql.startswith(_USES_DIRECTIVE):
        dependencies, sql = sql.removeprefix(_USES_DIRECTIVE).split("\n", 1)
        for dependency in dependencies.split(","):
            _collect_statements(dependency.strip(), statements)
    statements.setdefault(name, sql)
