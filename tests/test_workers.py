"""Tests for the worker GC freeze, which avoids rescanning library objects after every task."""

import gc
import weakref

from tenura.operators.workers import GC_FREEZE_THRESHOLD, freeze_worker_gc


class ReferenceCycle:
    def __init__(self):
        self.itself = self


def test_gc_freezes_existing_objects_and_still_collects_new_garbage():
    try:
        freeze_worker_gc()
        assert len(gc.get_objects()) < GC_FREEZE_THRESHOLD < gc.get_freeze_count()
        cycle = ReferenceCycle()
        cycle_ref = weakref.ref(cycle)
        freeze_worker_gc()
        del cycle
        gc.collect()
        assert cycle_ref() is None
    finally:
        gc.unfreeze()
