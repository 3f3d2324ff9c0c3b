"""Job discovery and lookup by name."""

from collections.abc import Callable
from inspect import getmembers, isfunction, signature

from pyspark.sql import DataFrame, SparkSession

from tierworks.jobs import (
    estimates,
    gold,
    inspection,
    loading,
    medallion,
    reports,
    silver,
    streams,
    upkeep,
)


def get_available_jobs() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the job modules' functions whose required parameters are ``(spark, data_dir)``, keyed by name."""
    return {
        name: function
        for module in (
            medallion,
            upkeep,
            loading,
            inspection,
            silver,
            gold,
            reports,
            streams,
            estimates,
        )
        for name, function in getmembers(module, isfunction)
        if function.__module__ == module.__name__
        and _get_required_parameters(function) == ["spark", "data_dir"]
    }


def _get_required_parameters(function: Callable) -> list[str]:
    return [
        name
        for name, param in signature(function).parameters.items()
        if param.default is param.empty
    ]
