"""Serialization support for running functions on Python workers without installing the package."""

from __future__ import annotations

import sys

from pyspark import cloudpickle


def register_module_by_value(module_name: str) -> None:
    """Pickle a module's functions and classes by value so workers do not need to import it."""
    cloudpickle.register_pickle_by_value(sys.modules[module_name])
