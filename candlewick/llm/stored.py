"""Cutting lineage with written tables."""

from __future__ import annotations

from collections.abc import Callable
from contextvars import ContextVar

from pyspark.sql import DataFrame

from candlewick.session import remove_folder, scratch_path

_PASSING: ContextVar[list[str] | None] = ContextVar("passing", default=None)


def stored(table: DataFrame, purpose: str) -> DataFrame:
    """Write a table below the checkpoint root and return it as read back.

    Lost executors then cost a read of the shared folder, not the work before it.
    """
    path = scratch_path(table.sparkSession, purpose)
    table.write.option("compression", "zstd").parquet(path)
    if (passing := _PASSING.get()) is not None:
        passing.append(path)
    return table.sparkSession.read.schema(table.schema).parquet(path)


def stored_result(build: Callable[[], DataFrame], purpose: str) -> DataFrame:
    """Store the table that ``build`` returns, then remove the tables that were stored on the way to it."""
    passing: list[str] = []
    outer = _PASSING.set(passing)
    try:
        result = build()
    finally:
        _PASSING.reset(outer)
    kept = stored(result, purpose)
    for path in passing:
        remove_folder(kept.sparkSession, path)
    return kept
