"""Registry of jobs that require only a Spark session and an input directory, keyed by name."""

import inspect
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame

JOB_MODULES = (
    "meterproof.plans.auditing.jobs",
    "meterproof.plans.auditing.publishing",
    "meterproof.plans.metering.jobs",
    "meterproof.plans.reporting.jobs",
    "meterproof.plans.review.jobs",
    "meterproof.plans.quality.jobs",
    "meterproof.plans.diagnostics.jobs",
    "meterproof.plans.remapping.jobs",
    "meterproof.plans.learning.jobs",
    "meterproof.streaming.jobs",
    "meterproof.plans.steps.metering",
    "meterproof.plans.steps.reporting",
    "meterproof.plans.steps.scoring",
    "meterproof.plans.steps.review",
)


def _required_parameters(function: Callable) -> list[str]:
    parameters = inspect.signature(function).parameters.values()
    return [
        p.name
        for p in parameters
        if p.default is p.empty and p.kind is not p.VAR_KEYWORD
    ]


def jobs() -> dict[str, Callable[..., DataFrame]]:
    return {
        name: function
        for module in JOB_MODULES
        for name, function in inspect.getmembers(
            import_module(module), inspect.isfunction
        )
        if function.__module__ == module
        and _required_parameters(function) == ["spark", "data_dir"]
    }
