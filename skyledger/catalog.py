"""Registry of the jobs that run on a data lake, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from skyledger.plans.collection import queries as collection
from skyledger.plans.delays import queries as delays
from skyledger.plans.flights import queries as flights
from skyledger.plans.models import queries as models
from skyledger.plans.network import queries as network
from skyledger.plans.positions import queries as positions
from skyledger.plans.segments import queries as segments
from skyledger.plans.steps import queries as steps
from skyledger.plans.tracks import queries as tracks
from skyledger.plans.weather import queries as weather
from skyledger.streaming import queries as streaming

Query = Callable[[SparkSession, str], DataFrame]

_QUERY_MODULES = (
    segments,
    flights,
    weather,
    collection,
    positions,
    tracks,
    delays,
    network,
    models,
    streaming,
    steps,
)

QUERIES: dict[str, Query] = {
    name: function
    for module in _QUERY_MODULES
    for name, function in vars(module).items()
    if inspect.isfunction(function)
    and function.__module__ == module.__name__
    and not name.startswith("_")
}
