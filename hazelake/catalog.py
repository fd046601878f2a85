"""Query registry. Each query takes a session and a dataset directory and returns a DataFrame."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from hazelake.analytics import queries as analytics
from hazelake.collectors import queries as collectors
from hazelake.dashboard import queries as dashboard
from hazelake.lake import queries as lake
from hazelake.models import queries as models
from hazelake.plans import queries as plans
from hazelake.quality import queries as quality
from hazelake.serving import queries as serving
from hazelake.streaming import queries as streaming

_MODULES = (
    collectors,
    lake,
    serving,
    dashboard,
    streaming,
    plans,
    quality,
    analytics,
    models,
)

QUERIES: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    name: function
    for module in _MODULES
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
}
