"""Job registry that the CLI uses to look up jobs by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from plumbline.plans import (
    audits,
    evaluation,
    explanations,
    exploration,
    features,
    ingestion,
    layers,
    lifecycle,
    monitoring,
    quality,
    replays,
    serving,
    studies,
    training,
)

JOB_MODULES = (
    ingestion,
    layers,
    quality,
    exploration,
    features,
    training,
    studies,
    evaluation,
    audits,
    explanations,
    serving,
    lifecycle,
    monitoring,
    replays,
)


def all_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions defined in the job modules, keyed by name."""
    return {
        name: member
        for module in JOB_MODULES
        for name, member in vars(module).items()
        if inspect.isfunction(member) and member.__module__ == module.__name__
        if not name.startswith("_")
    }
