"""Reference queries in DuckDB SQL, used to validate job results.

The queries live in the `sql` directories next to the jobs, one file per result, and are not
designed to scale. A first line of `-- uses: a, b` declares dependencies on other files, whose
results can then be queried as tables. `$features` expands to the list of model features, and `$a`
expands to the SQL in file `a` so that query can be reused on other inputs.
"""

from __future__ import annotations

from graphlib import TopologicalSorter
from pathlib import Path
from string import Template

from spinweave.molecules.features import MODEL_FEATURES

_USES_PREFIX = "-- uses:"


def load_sql_definitions() -> dict[str, str]:
    """Load each reference query by name, as a single statement that reads only the input tables."""
    paths = sorted(Path(__file__).parent.glob("*/sql/*.sql"))
    sql_by_name = {path.stem: path.read_text(encoding="utf-8") for path in paths}

    def build_dependency_graph(name: str) -> dict[str, list[str]]:
        first_line = sql_by_name[name].splitlines()[0]
        deps = (
            first_line.removeprefix(_USES_PREFIX)
            if first_line.startswith(_USES_PREFIX)
            else ""
        )
        graph = {name: deps.replace(",", " ").split()}
        for dep in graph[name]:
            graph |= build_dependency_graph(dep)
        return graph

    def build_query(name: str) -> str:
        cte_names = TopologicalSorter(build_dependency_graph(name)).static_order()
        ctes = ",\n".join(
            f"{cte} AS MATERIALIZED (\n{sql_by_name[cte]})" for cte in cte_names
        )
        query = Template(f"WITH {ctes}\nSELECT * FROM {name}").safe_substitute(
            sql_by_name
        )
        return Template(query).safe_substitute(features=", ".join(MODEL_FEATURES))

    return {name: build_query(name) for name in sql_by_name}
