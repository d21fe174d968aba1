"""Named queries: each takes `(spark, data_dir)`, runs a job on the input tables and returns its result.

Queries write only to scratch space. To persist a job's output or change its parameters, call the job directly.
"""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from venuerec.plans import locations, models, preparation, searches, streams, upkeep

Query = Callable[[SparkSession, str], DataFrame]


def discover_queries() -> dict[str, Query]:
    """Return the public functions of this package's query modules, keyed by name."""
    return {
        name: function
        for module in (preparation, searches, locations, upkeep, models, streams)
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
