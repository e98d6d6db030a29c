"""Run stages in order, with one retry each, and checkpoint progress so that an interrupted run can resume."""

import logging
import time
from collections.abc import Callable, Sequence
from itertools import takewhile
from typing import NamedTuple

from deskmart.sources.warehouse import Warehouse

RETRY_DELAY_SECONDS = 10.0
PROGRESS_METADATA_KEY = "refresh_progress"

log = logging.getLogger(__name__)


class Stage(NamedTuple):
    """An idempotent pipeline step, with the tables and other files it writes to the warehouse."""

    name: str
    run: Callable[[], object]
    tables: Sequence[str]
    files: Sequence[str] = ()


def run_stages(
    warehouse: Warehouse,
    run_id: str,
    stages: Sequence[Stage],
    stop_after: str | None = None,
    retry_delay: float = RETRY_DELAY_SECONDS,
) -> list[str]:
    """Run the stages, up to and including `stop_after` if given, and return the names of those executed.

    An unfinished run with the same `run_id` resumes at the first stage that is not marked complete
    or has missing outputs. If the previous run completed, execution starts from the first stage.
    """
    if stop_after is not None and stop_after not in (stage.name for stage in stages):
        raise ValueError(f"there is no stage {stop_after!r}")
    completed = _get_completed_stages(warehouse, run_id, stages)
    executed = []
    warehouse.notes.save(PROGRESS_METADATA_KEY, {"run": run_id, "finished": completed})
    for stage in stages[len(completed) :]:
        if stop_after in (*completed, *executed):
            break
        _run_with_one_retry(stage, retry_delay)
        executed.append(stage.name)
        warehouse.notes.save(
            PROGRESS_METADATA_KEY, {"run": run_id, "finished": [*completed, *executed]}
        )
    return executed


def _get_completed_stages(
    warehouse: Warehouse, run_id: str, stages: Sequence[Stage]
) -> list[str]:
    progress = warehouse.notes.load(PROGRESS_METADATA_KEY)
    if (
        not progress
        or progress["run"] != run_id
        or stages[-1].name in progress["finished"]
    ):
        return []

    def is_complete(stage: Stage) -> bool:
        has_outputs = all(map(warehouse.has, stage.tables)) and all(
            map(warehouse.folder.holds, stage.files)
        )
        return stage.name in progress["finished"] and has_outputs

    return [stage.name for stage in takewhile(is_complete, stages)]


def _run_with_one_retry(stage: Stage, delay: float) -> None:
    log.info("starting stage %s", stage.name)
    try:
        stage.run()
    except Exception:
        log.exception(
            "stage %s failed; trying once more in %g seconds", stage.name, delay
        )
        time.sleep(delay)
        stage.run()
