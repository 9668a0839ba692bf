"""Registry for looking up the built-in queries by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from airshed.plans import (
    cities,
    history,
    lake,
    live,
    monitoring,
    operations,
    predictions,
    stations,
)

Query = Callable[[SparkSession, str], DataFrame]

_QUERY_MODULES = (
    lake,
    stations,
    operations,
    monitoring,
    cities,
    history,
    live,
    predictions,
)


def all_queries() -> dict[str, Query]:
    """Return the public functions of the query modules by name, in definition order."""
    return {
        name: member
        for module in _QUERY_MODULES
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and inspect.getmodule(member) is module
        and name[0] != "_"
    }
