"""Let bindings for column expressions."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import array, transform


def let(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once even if referenced repeatedly or in a loop over an array."""
    return transform(array(value), lambda bound: func(bound))[0]
