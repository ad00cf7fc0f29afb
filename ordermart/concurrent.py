"""Spark jobs that do not depend on each other, started together."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from typing import TypeVar

V = TypeVar("V")

#: Jobs that run at once; the cluster's scheduler shares its executors among them.
AT_ONCE = 6


def together(jobs: Mapping[str, Callable[[], V]]) -> dict[str, V]:
    """The result of every job by name.  Small jobs fill the gaps that others leave; the first error is raised."""
    with ThreadPoolExecutor(AT_ONCE) as pool:
        started = {name: pool.submit(copy_context().run, job) for name, job in jobs.items()}
        return {name: future.result() for name, future in started.items()}
