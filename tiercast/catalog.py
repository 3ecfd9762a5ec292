"""Job registry used by the CLI to look up jobs by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from tiercast.plans import (
    evaluation,
    exploration,
    ingest,
    leaf_models,
    main_run,
    model_inputs,
    preparation,
    reconciliation,
    restatements,
    smoothing,
    store_models,
    structure,
)
from tiercast.streaming import jobs as streaming_jobs

JOB_MODULES = (
    main_run,
    ingest,
    preparation,
    restatements,
    structure,
    exploration,
    model_inputs,
    store_models,
    leaf_models,
    smoothing,
    reconciliation,
    evaluation,
    streaming_jobs,
)


def discover_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return all jobs, keyed by name.

    A job is a public function defined in a job module whose first two parameters are ``spark`` and ``data_dir``.
    """
    return {
        name: member
        for module in JOB_MODULES
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
        and list(inspect.signature(member).parameters)[:2] == ["spark", "data_dir"]
    }
