"""Run the steps of a pipeline stage concurrently, so that one failure does not stop independent steps."""

import logging
import time
from collections.abc import Callable, Collection, Mapping, Sequence
from concurrent.futures import Future, ThreadPoolExecutor
from dataclasses import dataclass, field
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from journeylens.sources.frames import create_small_df

log = logging.getLogger(__name__)

SUCCESS, FAILED = "SUCCESS", "FAILED"

Item = TypeVar("Item")
Result = TypeVar("Result")


@dataclass(frozen=True)
class StepOutcome:
    """Result of one step: the ``counts`` it returned or the ``error`` it raised."""

    name: str
    counts: Mapping[str, int] = field(default_factory=dict)
    error: BaseException | None = None

    @property
    def status(self) -> str:
        return SUCCESS if self.error is None else FAILED


class StageFailedError(RuntimeError):
    """Raised when any step of a stage fails. ``outcomes`` also includes the successful steps."""

    def __init__(self, outcomes: Sequence[StepOutcome]):
        super().__init__(
            "failed: "
            + ", ".join(outcome.name for outcome in outcomes if outcome.error)
        )
        self.outcomes = list(outcomes)


def run_concurrently(
    spark: SparkSession,
    func: Callable[[Item], Result],
    items: Collection[Item],
    at_once: int | None = None,
) -> list[Result]:
    """Map ``func`` over ``items`` in a thread pool so their Spark jobs share the cluster. Exceptions propagate."""
    with ThreadPoolExecutor(at_once or max(len(items), 1)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(func), item) for item in items
        ]
    return [future.result() for future in futures]


def run_steps(
    spark: SparkSession,
    steps: Mapping[str, Callable[[], Mapping[str, int] | None]],
    needs: Mapping[str, Sequence[str]] | None = None,
) -> list[StepOutcome]:
    """Run each step on its own thread.

    A step waits for its dependencies in ``needs``, which must precede it in ``steps``, and fails if any of them fails.
    """
    futures: dict[str, Future] = {}

    def run_step(name: str) -> Mapping[str, int]:
        for dependency in (needs or {}).get(name, ()):
            futures[dependency].result()
        start_time = time.monotonic()
        counts = steps[name]() or {}
        log.info("%s took %.1f s %s", name, time.monotonic() - start_time, counts or "")
        return counts

    with ThreadPoolExecutor(max(len(steps), 1)) as pool:
        for name in steps:
            futures[name] = pool.submit(
                inheritable_thread_target(spark)(run_step), name
            )

    outcomes = []
    for name, future in futures.items():
        if error := future.exception():
            log.error("%s failed", name, exc_info=error)
        outcomes.append(
            StepOutcome(name, error=error)
            if error
            else StepOutcome(name, future.result())
        )
    return outcomes


def require_success(outcomes: list[StepOutcome]) -> list[StepOutcome]:
    """Return ``outcomes``, or raise ``StageFailedError`` if any step failed."""
    for outcome in outcomes:
        if outcome.error:
            raise StageFailedError(outcomes) from outcome.error
    return outcomes


def build_status_report(
    spark: SparkSession,
    outcomes: Sequence[StepOutcome],
    name_col: str,
    count_cols: Sequence[str],
) -> DataFrame:
    """Return one row per step with its status and ``count_cols``. Counts are null for failed steps."""
    schema = ", ".join(
        [
            f"{name_col} string",
            "status string",
            *[f"{column} bigint" for column in count_cols],
        ]
    )
    rows = [
        (outcome.name, outcome.status, *map(outcome.counts.get, count_cols))
        for outcome in outcomes
    ]
    return create_small_df(spark, rows, schema)
