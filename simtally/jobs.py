"""Registry of all jobs exposed by the CLI, keyed by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from simtally.history import cube, estimates, facts, lifecycle, merge, refresh, trends
from simtally.models import predictions, profiles, sampling, volumes
from simtally.plans import (
    cleaning,
    comparisons,
    dashboard,
    export,
    ingest,
    primary,
    publish,
    secondary,
)
from simtally.quality import feeds, identity, masters, outlets, reconciliation
from simtally.streaming import cards, counts, uploads

_MODULES = (
    *(publish, export, ingest, primary, secondary, dashboard, comparisons, cleaning),
    *(feeds, outlets, reconciliation, masters, identity),
    *(facts, refresh, merge, trends, cube, lifecycle, estimates),
    *(volumes, predictions, profiles, sampling),
    *(uploads, counts, cards),
)

# A job is any function whose first two parameters are named ``spark`` and ``source``.
JOBS: dict[str, Callable[..., DataFrame]] = {
    name: member
    for module in _MODULES
    for name, member in vars(module).items()
    if inspect.isfunction(member)
    and member.__module__ == module.__name__
    and list(inspect.signature(member).parameters)[:2] == ["spark", "source"]
}
