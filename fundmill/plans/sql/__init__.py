"""Reference DuckDB SQL for each query, used to validate the results of the Spark jobs.

``<name>.sql`` contains one statement over the input tables. A first line ``-- uses: a, b`` declares
dependencies on other statements, which are made available to it as CTEs.
"""

import re
from importlib.resources import files

_USES_DIRECTIVE = re.compile(r"\A-- uses: (.*)")


def has_statement(name: str) -> bool:
    """Return whether ``<name>.sql`` exists."""
    return files(__name__).joinpath(f"{name}.sql").is_file()


def load_statement(name: str) -> str:
    """Load ``<name>.sql`` as a self-contained statement, with its dependencies included as CTEs."""
    ctes: dict[str, str] = {}

    def add_cte(cte_name: str) -> None:
        sql = files(__name__).joinpath(f"{cte_name}.sql").read_text(encoding="utf-8")
        if uses_match := _USES_DIRECTIVE.match(sql):
            for dependency in uses_match[1].split(", "):
                add_cte(dependency)
        ctes.setdefault(cte_name, sql)

    add_cte(name)
    cte_definitions = ",\n".join(
        f"{cte_name} AS MATERIALIZED (\n{sql})" for cte_name, sql in ctes.items()
    )
    return f"WITH {cte_definitions}\nSELECT * FROM {name}"
