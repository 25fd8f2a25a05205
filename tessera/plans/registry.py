"""Marks the functions of the plan modules that are runnable jobs."""

from __future__ import annotations

from typing import Callable, TypeVar

F = TypeVar("F", bound=Callable)


def job(fn: F) -> F:
    """Mark ``fn(spark, tables_dir) -> DataFrame`` as a job; the function is returned unchanged."""
    fn.is_job = True
    return fn
