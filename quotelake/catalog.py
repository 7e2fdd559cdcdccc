"""Registry of queries by name: all public `(spark, folder)` functions in the `queries` modules."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from quotelake.analytics import queries as reports
from quotelake.models import queries as models
from quotelake.plans import queries as jobs
from quotelake.quality import queries as audits
from quotelake.streaming import queries as streams

Query = Callable[[SparkSession, str], DataFrame]

QUERIES: dict[str, Query] = {
    name: member
    for module in (jobs, audits, reports, streams, models)
    for name, member in vars(module).items()
    if inspect.isfunction(member)
    and member.__module__ == module.__name__
    and name[0] != "_"
}


def summary(func: Callable) -> str:
    """Return the first line of a function's docstring."""
    return inspect.getdoc(func).splitlines()[0]
