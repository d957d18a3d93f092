"""Registry of jobs and the reference SQL that defines their expected results."""

import inspect
import re
from collections.abc import Callable
from functools import cache
from importlib import import_module, resources
from pkgutil import iter_modules

from pyspark.sql import DataFrame

Job = Callable[..., DataFrame]

_JOB_PACKAGES = ("tagloom.jobs", "tagloom.streaming")
_USES_PATTERN = re.compile(r"^-- uses: (.*)$", re.MULTILINE)


@cache
def jobs() -> dict[str, Job]:
    """Discover public functions in the job packages that take ``(spark, source)`` first."""
    registry = {}
    for package in map(import_module, _JOB_PACKAGES):
        for module_info in iter_modules(package.__path__, f"{package.__name__}."):
            for name, member in vars(import_module(module_info.name)).items():
                if inspect.isfunction(member) and member.__module__ == module_info.name:
                    leading_params = list(inspect.signature(member).parameters)[:2]
                    if leading_params == ["spark", "source"] and not name.startswith(
                        "_"
                    ):
                        registry[name] = member
    return registry


@cache
def _load_sql_statements() -> dict[str, str]:
    return {
        path.name.removesuffix(".sql"): path.read_text(encoding="utf-8").strip()
        for package in _JOB_PACKAGES
        for path in (resources.files(package) / "sql").iterdir()
    }


def has_sql(name: str) -> bool:
    """Return whether the job has reference SQL. Approximate and ML-based jobs do not."""
    return name in _load_sql_statements()


def get_job_sql(name: str) -> str:
    """Build a DuckDB query over the input tables, equivalent to the job with default options.

    Each SQL file declares its dependencies in a ``-- uses:`` line; these are included as CTEs.
    """
    ctes: dict[str, str] = {}

    def add_cte(cte_name: str) -> None:
        statement = _load_sql_statements()[cte_name]
        for dependency in re.findall(
            r"\w+", " ".join(_USES_PATTERN.findall(statement))
        ):
            add_cte(dependency)
        ctes.setdefault(cte_name, f"{cte_name} AS MATERIALIZED (\n{statement}\n)")

    add_cte(name)
    return "WITH " + ",\n".join(ctes.values()) + f"\nSELECT * FROM {name}"
