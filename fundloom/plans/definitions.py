"""Reference definitions of the job and report outputs, in plain DuckDB SQL over the input tables.

The statements are in the ``sql`` directories next to the jobs, one file per result. They are
written for clarity rather than scale, and the tests validate the Spark code against them. A first
line of the form ``-- uses: a, b`` declares the results that a statement depends on. A ``$name``
placeholder expands to the text of another file, so one formula can be reused for several inputs.
"""

from functools import cache
from importlib.resources import files
from string import Template

_SQL_PACKAGES = ("fundloom.plans", "fundloom.streaming")
_USES_PREFIX = "-- uses:"


def list_definition_names() -> set[str]:
    """Return the names of all results that have a SQL definition."""
    return set(_load_statements())


def build_definition_sql(name: str) -> str:
    """Build a self-contained query for one result, with its dependencies as CTEs."""
    ctes = ",\n".join(
        f"{cte_name} AS (\n{_expand_statement(cte_name)})"
        for cte_name in _resolve_dependencies(name)
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"


def _expand_statement(name: str) -> str:
    template = Template(_load_statements()[name])
    return template.substitute(
        {
            placeholder: _expand_statement(placeholder)
            for placeholder in template.get_identifiers()
        }
    )


def _resolve_dependencies(name: str) -> list[str]:
    first_line = _load_statements()[name].partition("\n")[0]
    direct_deps = (
        first_line.removeprefix(_USES_PREFIX).split(",")
        if first_line.startswith(_USES_PREFIX)
        else []
    )
    all_deps = (
        dep
        for direct_dep in direct_deps
        for dep in _resolve_dependencies(direct_dep.strip())
    )
    return [*dict.fromkeys(all_deps), name]


@cache
def _load_statements() -> dict[str, str]:
    return {
        file.name.removesuffix(".sql"): file.read_text(encoding="utf-8")
        for package in _SQL_PACKAGES
        for file in (files(package) / "sql").iterdir()
    }
