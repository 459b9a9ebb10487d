"""Registry of named queries: every public `(spark, folder)` function in the packages' query modules."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from refinery.gold import queries as gold
from refinery.identity import queries as identity
from refinery.incremental import queries as incremental
from refinery.learning import queries as learning
from refinery.plans import queries as loads
from refinery.profiling import queries as profiling
from refinery.quality import queries as quality
from refinery.quality import rule_queries as rules
from refinery.streaming import queries as streaming

Query = Callable[[SparkSession, str], DataFrame]


def named_queries() -> dict[str, Query]:
    return {
        name: function
        for module in (
            loads,
            quality,
            rules,
            profiling,
            gold,
            incremental,
            streaming,
            identity,
            learning,
        )
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }
