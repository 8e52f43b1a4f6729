"""Registry of all built-in jobs, keyed by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from ledgerlake.plans.loans import jobs as loans
from ledgerlake.plans.marts import jobs as marts
from ledgerlake.plans.payments import jobs as payments
from ledgerlake.plans.rates import jobs as rates
from ledgerlake.plans.servicing import jobs as servicing
from ledgerlake.plans.streams import jobs as streams

JOBS: dict[str, Callable[..., DataFrame]] = {
    name: job
    for module in (
        rates,
        loans,
        payments,
        servicing,
        marts,
        streams,
    )
    for name, job in vars(module).items()
    if inspect.isfunction(job)
    and job.__module__ == module.__name__
    and not name.startswith("_")
}
