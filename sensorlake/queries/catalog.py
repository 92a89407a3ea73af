"""Look up the predefined queries by name."""

import inspect
import pkgutil
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame

from sensorlake import queries

_HELPER_MODULES = {"catalog", "common"}


def all_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions of every query module, ordered by module and function name."""
    names = {module.name for module in pkgutil.iter_modules(queries.__path__)}
    modules = [
        import_module(f"{queries.__name__}.{n}")
        for n in sorted(names - _HELPER_MODULES)
    ]
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
