"""Registry of all jobs, keyed by name."""

import inspect
from collections.abc import Callable, Mapping
from types import ModuleType

from pyspark.sql import DataFrame

from ledgerlace.jobs import (
    chain,
    clustering,
    end_to_end,
    estimates,
    explorer,
    flat_table,
    forensics,
    ingest,
    learning,
    ledger,
    streams,
)

Jobs = Mapping[str, Callable[..., DataFrame]]

MODULES = (
    end_to_end,
    ingest,
    chain,
    flat_table,
    ledger,
    clustering,
    explorer,
    forensics,
    learning,
    estimates,
    streams,
)


def discover_jobs(*modules: ModuleType) -> Jobs:
    """Return the public functions defined in ``modules``, keyed by name."""
    return {
        name: job
        for module in modules
        for name, job in vars(module).items()
        if inspect.isfunction(job)
        and job.__module__ == module.__name__
        and not name.startswith("_")
    }


JOBS = discover_jobs(*MODULES)
