"""Named queries over a directory of exported tables. Each is a function of ``(spark, data_dir)``.

Analytical queries apply a plan to the tables. The others run a job end to end on scratch storage,
with the exported tables as input, and return the job's persisted output.
"""

from collections.abc import Callable
from inspect import getmembers, isfunction

from pyspark.sql import DataFrame, SparkSession

from erario.queries import (
    audits,
    extraction,
    gold,
    members,
    models,
    quality,
    silver,
    streams,
    suppliers,
)

Query = Callable[[SparkSession, str], DataFrame]

QUERY_MODULES = (
    extraction,
    silver,
    quality,
    gold,
    members,
    suppliers,
    audits,
    models,
    streams,
)


def catalog() -> dict[str, Query]:
    """Return all queries by name, discovered from the public functions defined in :data:`QUERY_MODULES`."""
    return {
        name: function
        for module in QUERY_MODULES
        for name, function in getmembers(module, isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
