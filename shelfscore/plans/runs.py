"""Resumable execution of jobs that share a result directory."""

from __future__ import annotations

import logging
from collections.abc import Callable, Iterable, Mapping
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame

from shelfscore.session import run_concurrently
from shelfscore.sources.results import ResultFolder
from shelfscore.sources.review_export import EXPORT_TABLE, read_export
from shelfscore.sources.tables import Inputs, validate_schema

_log = logging.getLogger(__name__)


class Step(NamedTuple):
    """A job and its input tables. The job must finish by writing a result record under its name."""

    job: Callable[..., DataFrame]
    tables: tuple[str, ...]


def run_steps(
    steps: Mapping[str, Step],
    names: Iterable[str] | None,
    inputs: Inputs,
    results: ResultFolder,
    at_once: int,
) -> DataFrame:
    """Run the named steps (all if ``names`` is None), skipping those completed in ``results``.

    Step names and input schemas are validated before any step starts. Steps are submitted in order
    and share no state, so up to ``at_once`` run concurrently. Returns the ``name`` and JSON
    ``record`` of each requested step.
    """
    requested = list(steps if names is None else dict.fromkeys(names))
    unknown = [name for name in requested if name not in steps]
    if unknown or not requested:
        raise ValueError(
            f"cannot run {unknown or 'nothing'}; choose from {', '.join(steps)}"
        )
    pending = [name for name in requested if not results.is_finished(name)]
    for table in dict.fromkeys(
        table for name in pending for table in steps[name].tables
    ):
        if table == EXPORT_TABLE:
            read_export(results.spark, inputs)
        else:
            validate_schema(results.spark, inputs, table)

    def run_step(name: str) -> None:
        _log.info("running %s into %s", name, results.root)
        steps[name].job(results.spark, inputs, result_dir=results.root)

    run_concurrently(
        results.spark, *[partial(run_step, name) for name in pending], at_once=at_once
    )
    return results.records(requested)
