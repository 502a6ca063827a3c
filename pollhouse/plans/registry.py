"""Registry of named jobs, built from the public functions of the modules in this package."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from pollhouse.plans import (
    auditing,
    landing,
    loads,
    maintenance,
    operations,
    reporting,
    staging,
    streams,
)

JOBS: dict[str, Callable[..., DataFrame]] = {
    name: job
    for module in (
        loads,
        streams,
        landing,
        reporting,
        staging,
        auditing,
        maintenance,
        operations,
    )
    for name, job in vars(module).items()
    if inspect.isfunction(job)
    and job.__module__ == module.__name__
    and not name.startswith("_")
}
