"""Registry of built-in queries, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tickframe.plans import (
    audits,
    backfill,
    bars,
    feed,
    indicators,
    lake,
    liquidity,
    models,
    panels,
    store,
    streams,
)

Plan = Callable[[SparkSession, str], DataFrame]

PLANS: dict[str, Plan] = {
    name: function
    for module in (
        feed,
        streams,
        backfill,
        lake,
        store,
        panels,
        bars,
        audits,
        liquidity,
        indicators,
        models,
    )
    for name, function in vars(module).items()
    if inspect.isfunction(function)
    and not name.startswith("_")
    and list(inspect.signature(function).parameters) == ["spark", "data_dir"]
}
