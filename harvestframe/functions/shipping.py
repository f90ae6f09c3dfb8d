"""Make executor-side Python code travel with the task.

Functions that run on executors (pandas UDFs, ``mapInPandas`` and state functions) are
pickled by value, so executors need no installed copy of this package. Deployments that ship
the package (``--py-files``) work the same way.
"""

from __future__ import annotations

import sys

from pyspark import cloudpickle


def ship_by_value(module_name: str) -> None:
    """Pickle the functions of ``module_name`` by value when tasks are serialised."""
    module = sys.modules[module_name]
    try:
        cloudpickle.register_pickle_by_value(module)
    except ValueError:
        pass
