"""Tests for state cached on Python workers across jobs."""

from __future__ import annotations

import gc
import weakref

import pyarrow.compute as pc

from refinery.llm.batches import cache_per_worker
from refinery.llm.words import WordCache


def test_previous_job_cache_is_freed_before_next_job_initializes(spark):
    gc.disable()
    try:
        cache = WordCache(pc.utf8_length)
        cache.owner, cache_ref = cache, weakref.ref(cache)
        del cache
        assert cache_per_worker(spark, lambda: cache_ref() is None)()
    finally:
        gc.enable()
