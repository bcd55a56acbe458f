"""Registry of all plans, keyed by name."""

import inspect
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from eventlens.plans import (
    ads,
    feeds,
    items,
    logins,
    marketing,
    models,
    orders,
    payments,
    traffic,
    web,
)


@dataclass(frozen=True)
class Plan:
    """A predefined query and its DuckDB reference SQL, if any."""

    run: Callable[[SparkSession, str], DataFrame]
    sql: str | None


PLANS = {
    name: Plan(function, getattr(module, f"{name.upper()}_SQL", None))
    for module in (
        feeds,
        items,
        traffic,
        web,
        marketing,
        ads,
        logins,
        orders,
        payments,
        models,
    )
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if not name.startswith("_")
    and list(inspect.signature(function).parameters) == ["spark", "data_dir"]
}
