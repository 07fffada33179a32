"""Reference SQL queries for validating job results with DuckDB.

Each ``.sql`` file is stored next to its job and contains one query, which can reference input
tables and other files by name. ``<name>_before_cutoff`` refers to that file's query evaluated on
only the bars fetched before the default cutoff.
"""

import re
from functools import cache
from pathlib import Path

BEFORE_CUTOFF = "_before_cutoff"

_TABLE_REFERENCE_PATTERN = re.compile(r"(?<=FROM |JOIN )\w+")


def build_query(name: str) -> str:
    """Build a self-contained query for the named file, with its dependencies as CTEs."""
    ctes = ",\n".join(
        f"{cte_name} AS (\n{sql})"
        for cte_name, sql in resolve_query_dependencies(name).items()
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"


def resolve_query_dependencies(name: str) -> dict[str, str]:
    """Return the named query and its transitive dependencies in topological order."""
    sql = _load_sql(name)
    dependencies: dict[str, str] = {}
    for source in _TABLE_REFERENCE_PATTERN.findall(sql):
        if {source, source.removesuffix(BEFORE_CUTOFF)} & _files().keys():
            dependencies |= resolve_query_dependencies(source)
    return dependencies | {name: sql}


def _load_sql(name: str) -> str:
    if name in _files():
        return _files()[name].read_text(encoding="utf-8")

    def add_cutoff_suffix(match: re.Match) -> str:
        depends_on_bars = match[0] == "daily_bars" or (
            match[0] in _files()
            and "bar_versions" in resolve_query_dependencies(match[0])
        )
        return match[0] + BEFORE_CUTOFF if depends_on_bars else match[0]

    return _TABLE_REFERENCE_PATTERN.sub(
        add_cutoff_suffix, _load_sql(name.removesuffix(BEFORE_CUTOFF))
    )


@cache
def _files() -> dict[str, Path]:
    return {path.stem: path for path in Path(__file__).parents[1].rglob("*.sql")}
