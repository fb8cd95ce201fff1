"""Fault injection: fail a stream between its write and its checkpoint commit to verify recovery."""

from collections.abc import Callable
from dataclasses import replace

from pyspark.errors import StreamingQueryException

from vitalake.streaming.runner import ONE_LOAD, Pace
from vitalake.tables.loads import Load


class PlannedStop(Exception):
    """Raised to stop a stream intentionally. Spark logs it like any other failure."""


def stop_and_restart(job: Callable[[Pace], object], pace: Pace = ONE_LOAD) -> None:
    """Fail a job after its first batch is written but before the checkpoint commit, then restart it."""
    interrupted_loads = []

    def inject_failure(load: Load) -> None:
        interrupted_loads.append(load)
        raise PlannedStop(f"recovery drill: stopping after batch {load.number}")

    try:
        job(replace(pace, after_batch=inject_failure))
    except StreamingQueryException:
        if not interrupted_loads:
            raise
    job(pace)
