"""Registry of the functions that run a job or report on an export, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from coldlake.analytics import queries as analytics
from coldlake.plans import queries as plans
from coldlake.quality import queries as quality
from coldlake.sources import queries as sources
from coldlake.streaming import queries as streaming

QUERIES: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    name: function
    for module in (plans, sources, streaming, quality, analytics)
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
}
