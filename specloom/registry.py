"""Registry of job entry points, keyed by name."""

import inspect
from collections.abc import Callable
from types import ModuleType

from pyspark.sql import DataFrame

from specloom.jobs import (
    analysis,
    audits,
    ingest,
    linking,
    maintenance,
    search,
    serving,
    stages,
    storage,
)
from specloom.streaming import responses, rows

BATCH_MODULES = (
    stages,
    ingest,
    search,
    linking,
    maintenance,
    storage,
    serving,
    analysis,
    audits,
)
STREAM_MODULES = (rows, responses)

Job = Callable[..., DataFrame]


def discover_jobs(*modules: ModuleType) -> dict[str, Job]:
    """Return the public functions defined in ``modules``, keyed by name."""
    return {
        name: member
        for module in modules
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }


JOBS = discover_jobs(*BATCH_MODULES, *STREAM_MODULES)
