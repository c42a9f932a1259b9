"""Discovery and lookup of the built-in queries."""

from __future__ import annotations

import importlib
import inspect
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame

PACKAGES = (
    "plans",
    "quality",
    "uploads",
    "features",
    "scoring",
    "analytics",
    "modelling",
    "evaluation",
    "monitoring",
    "privacy",
    "streaming",
)


def find_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions of all ``queries`` modules; each takes (spark, data_dir)."""
    modules = (
        importlib.import_module(f"shiftgauge.{package}.queries") for package in PACKAGES
    )
    return {
        name: query_fn
        for module in modules
        for name, query_fn in inspect.getmembers(module, inspect.isfunction)
        if query_fn.__module__ == module.__name__ and not name.startswith("_")
    }


def find_query(name: str) -> Callable[..., DataFrame]:
    """Look up a query by name, raising ``ValueError`` if it does not exist."""
    if (query_fn := find_queries().get(name)) is None:
        raise ValueError(f"there is no query named {name}")
    return query_fn


def describe_queries(names: Sequence[str] = ()) -> str:
    """Return full help for the named queries, or by default a one-line summary of every query."""

    def format_help(name: str) -> str:
        query_fn = find_query(name)
        _, _, *param_names = inspect.signature(query_fn).parameters
        return f"{name}({', '.join(param_names)})\n{inspect.getdoc(query_fn)}"

    if names:
        return "\n\n".join(map(format_help, names))
    return "\n".join(
        f"{name}: {inspect.getdoc(query_fn).splitlines()[0]}"
        for name, query_fn in find_queries().items()
    )
