"""Batch job discovery."""

import inspect
import pkgutil
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame

from starmart import plans

Job = Callable[..., DataFrame]


def all_jobs() -> dict[str, Job]:
    """Return public ``plans`` functions taking ``(spark, data_dir)`` by name, except readers."""
    modules = (
        import_module(module_info.name)
        for module_info in pkgutil.walk_packages(plans.__path__, f"{plans.__name__}.")
    )
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if not name.startswith(("_", "read_"))
        and list(inspect.signature(function).parameters)[:2] == ["spark", "data_dir"]
    }
