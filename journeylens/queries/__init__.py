"""Predefined queries. Each takes a Spark session and the directory containing the input tables.

Batch queries that write tables also accept an ``output_dir``, which defaults to a scratch directory under
``spark.checkpoint.dir`` scoped to the application's lifetime. Stream replays always use a scratch directory.
"""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from journeylens.queries import (
    clean,
    executive,
    insights,
    marts,
    nightly,
    predictions,
    quality,
    streams,
    upkeep,
)


def discover_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return this package's public functions whose first parameters are ``spark`` and ``data_dir``, keyed by name."""
    return {
        name: function
        for module in (
            nightly,
            clean,
            marts,
            executive,
            quality,
            upkeep,
            insights,
            predictions,
            streams,
        )
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
        and list(inspect.signature(function).parameters)[:2] == ["spark", "data_dir"]
    }
