"""DuckDB reference queries that define each plan's expected output over the dataset's tables.

The queries favour clarity over performance, and the tests compare the plans against them. They
may reference the views in ``views/``, each named after its file.
"""

import re
from importlib.resources import files

_SQL_DIR = files(__name__)


def list_sql_plans() -> list[str]:
    """Return the sorted names of the plans that have a reference query."""
    return sorted(_read_statements(_SQL_DIR))


def get_plan_sql(plan: str) -> str:
    """Return a plan's reference query, including the views needed to run it."""
    return prepend_views((_SQL_DIR / f"{plan}.sql").read_text(encoding="utf-8"))


def prepend_views(statement: str) -> str:
    """Prepend the views that a statement depends on as CTEs, in dependency order."""
    views = _read_statements(_SQL_DIR / "views")
    ctes = {}

    def add_cte(name: str, sql: str) -> None:
        for dependency in re.findall(r"(?:FROM|JOIN)\s+(\w+)", sql):
            if dependency in views and dependency not in ctes:
                add_cte(dependency, views[dependency])
        ctes[name] = f"{name} AS (\n{sql})"

    add_cte("result", statement)
    return "WITH " + ",\n".join(ctes.values()) + "\nSELECT * FROM result"


def _read_statements(folder) -> dict[str, str]:
    sql_files = (file for file in folder.iterdir() if file.name.endswith(".sql"))
    return {
        file.name.removesuffix(".sql"): file.read_text(encoding="utf-8")
        for file in sql_files
    }
