"""Reference SQL for the jobs, as DuckDB statements over the named tables.

Each ``<name>.sql`` file beside the jobs states what one job returns, written
independently of the Spark plan. A file may begin with ``-- needs: a, b``;
those files become common table expressions ahead of it, so every statement
reads only the landed tables. The statements are used to test the jobs.
"""

from __future__ import annotations

import re
from importlib import resources

_NEEDS = re.compile(r"^--\s*needs:\s*(.+)$", re.MULTILINE)

# Typing rules for raw bar strings, shared by the statements:
# @measure(x) types a measure string, @datetime(x) a datetime string.
_TRIMMED = r"regexp_replace({x}, '^\s+|\s+$', '', 'g')"
_MEASURE = (
    r"CASE WHEN regexp_full_match({t}, '[+-]?(([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?|(?i:inf|infinity))')"
    r" THEN TRY_CAST({t} AS DOUBLE) END"
)
_DATETIME = (
    r"CASE WHEN regexp_full_match({t}, '([0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}})([ T]([0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}})(\.([0-9]+))?Z?)?')"
    r" THEN try_strptime(substr({t}, 1, 10) || ' ' || coalesce(nullif(substr({t}, 12, 8), ''), '00:00:00'), '%Y-%m-%d %H:%M:%S')"
    r" + to_microseconds(CAST(rpad(substr(regexp_extract({t}, '\.([0-9]+)', 1), 1, 6), 6, '0') AS BIGINT)) END"
)
_TOKEN = re.compile(r"@(measure|datetime)\(([^()]*)\)")


def _expand(text: str) -> str:
    def one(m: re.Match) -> str:
        t = _TRIMMED.format(x=m.group(2))
        template = _MEASURE if m.group(1) == "measure" else _DATETIME
        return template.replace("{t}", t).replace("{{", "{").replace("}}", "}")

    return _TOKEN.sub(one, text)


def sql_text(name: str) -> str:
    return _expand(resources.files(__package__).joinpath(f"{name}.sql").read_text())


def _needs(text: str) -> list[str]:
    found = _NEEDS.search(text)
    if not found:
        return []
    return [n.strip() for n in found.group(1).split(",") if n.strip()]


def available() -> list[str]:
    """Names of all reference statements."""
    return sorted(
        p.name[: -len(".sql")]
        for p in resources.files(__package__).iterdir()
        if p.name.endswith(".sql")
    )


def reference_sql(name: str) -> str:
    """The full statement for ``name`` with its dependencies inlined as CTEs."""
    order: list[str] = []

    def visit(n: str, path: tuple[str, ...]) -> None:
        if n in path:
            raise ValueError(f"cyclic reference SQL: {' -> '.join((*path, n))}")
        for dep in _needs(sql_text(n)):
            visit(dep, (*path, n))
        if n not in order:
            order.append(n)

    visit(name, ())
    deps = order[:-1]
    body = sql_text(name)
    if not deps:
        return body
    ctes = ",\n".join(f"{d} AS (\n{sql_text(d)}\n)" for d in deps)
    statement = "\n".join(
        line for line in body.splitlines() if not line.lstrip().startswith("--")
    ).strip()
    if statement[:5].upper() == "WITH ":
        return f"WITH {ctes},\n{statement[5:]}"
    return f"WITH {ctes}\n{statement}"
