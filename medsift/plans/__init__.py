"""Predefined queries over a data folder, each a function of ``(spark, data_dir)``.

Each topic's ``queries`` module wires tables, jobs and operators together. Queries expressible in
plain SQL have a DuckDB SQL file of the same name in their package; the tests compare the two
results. Queries that need a store or a watched folder create one in the shared work folder.
"""

import inspect
import pkgutil
import re
from collections.abc import Callable
from importlib import import_module, resources

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]


def all_queries() -> dict[str, Query]:
    """Return all query functions, keyed by name."""
    modules = (import_module(f"{topic}.queries") for topic in _list_topic_packages())
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def sql_statements() -> dict[str, str]:
    """Return all SQL statements keyed by name, expanding ``${name}`` to the named statement."""
    templates = {
        file.name.removesuffix(".sql"): file.read_text(encoding="utf-8")
        for topic in _list_topic_packages()
        for file in resources.files(topic).iterdir()
        if file.name.endswith(".sql")
    }

    def expand_template(name: str) -> str:
        return re.sub(
            r"\$\{(\w+)\}", lambda match: expand_template(match[1]), templates[name]
        )

    return {name: expand_template(name) for name in sorted(templates)}


def _list_topic_packages() -> list[str]:
    return [
        info.name
        for info in pkgutil.iter_modules(__path__, f"{__name__}.")
        if info.ispkg
    ]
