"""Registry of all jobs, keyed by name."""

import inspect
from collections.abc import Callable
from types import ModuleType

from pyspark.sql import DataFrame

from loanlens.plans import (
    cohorts,
    default_models,
    default_studies,
    estimation,
    extracts,
    features,
    ingestion,
    loss_models,
    networks,
    profiles,
    provisions,
    score_checks,
    screening,
    segmentation,
    states,
)
from loanlens.streaming import monitors

Job = Callable[..., DataFrame]

JOB_MODULES = (
    ingestion,
    extracts,
    profiles,
    features,
    screening,
    states,
    default_models,
    default_studies,
    cohorts,
    loss_models,
    provisions,
    estimation,
    networks,
    score_checks,
    segmentation,
    monitors,
)


def discover_jobs(module: ModuleType) -> dict[str, Job]:
    """Return the module's public functions whose first parameters are ``spark`` and ``data_dir``."""
    return {
        name: function
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
        and list(inspect.signature(function).parameters)[:2] == ["spark", "data_dir"]
    }


JOBS = {
    name: job for module in JOB_MODULES for name, job in discover_jobs(module).items()
}
