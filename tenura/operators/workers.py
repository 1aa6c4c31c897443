"""Garbage collection tuning to reduce the overhead of short Python tasks."""

import gc
import sys

from pyspark import cloudpickle

# Well above the number of objects a task leaves behind, and well below that of the imported libraries.
GC_FREEZE_THRESHOLD = 20_000


def freeze_worker_gc() -> None:
    """Exempt the libraries that this Python worker has loaded from garbage collection.

    A worker collects garbage after every task, and traversing library objects can take longer than
    the task itself. Objects created by later tasks are collected as usual.
    """
    if len(gc.get_objects()) > GC_FREEZE_THRESHOLD:
        gc.collect()
        gc.freeze()


# Pickle this module by value so executors do not need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
