"""Registry of batch and streaming jobs, keyed by name."""

from __future__ import annotations

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame

from rollbook import plans
from rollbook.streaming.bands import BandCounts
from rollbook.streaming.base import StreamJob
from rollbook.streaming.enrolment import EnrolmentRollup
from rollbook.streaming.stories import (
    FacilityConsensus,
    MonthlyVisits,
    StoryCounts,
    StoryIngest,
)


def discover_batch_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return the `jobs` modules' public functions by name. Each takes a session, a data folder and its own options."""
    subpackages = pkgutil.iter_modules(plans.__path__, f"{plans.__name__}.")
    modules = (
        importlib.import_module(f"{subpackage.name}.jobs") for subpackage in subpackages
    )
    return {
        name: job
        for module in modules
        for name, job in vars(module).items()
        if inspect.isfunction(job)
        and job.__module__ == module.__name__
        and not name.startswith("_")
    }


def discover_stream_jobs() -> dict[str, type[StreamJob]]:
    """Return the streaming job classes by name."""
    jobs = (
        StoryIngest,
        StoryCounts,
        MonthlyVisits,
        FacilityConsensus,
        EnrolmentRollup,
        BandCounts,
    )
    return {job.name: job for job in jobs}
