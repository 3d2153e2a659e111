"""Discover the available jobs and index them by name."""

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame

from formwide import plans


def list_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return every public function in this package whose first parameters are ``spark`` and ``source``."""
    jobs = {}
    for module in pkgutil.walk_packages(plans.__path__, f"{plans.__name__}."):
        for name, function in inspect.getmembers(
            importlib.import_module(module.name), inspect.isfunction
        ):
            if not name.startswith("_") and list(
                inspect.signature(function).parameters
            )[:2] == ["spark", "source"]:
                jobs[name] = function
    return jobs
