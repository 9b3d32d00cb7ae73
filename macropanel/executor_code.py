"""Shipping the package's Python functions to executors.

Functions that run inside Arrow-batched pandas tasks are pickled by value,
so executors need no installed copy of this package; on a cluster that does
install it, nothing changes.
"""

from __future__ import annotations

import sys

from pyspark import cloudpickle


def ship_by_value(module_name: str) -> None:
    """Pickles the functions and classes of ``module_name`` by value."""
    module = sys.modules[module_name]
    try:
        cloudpickle.register_pickle_by_value(module)
    except ValueError:
        pass
