"""Write one audit log row per job attempt, regardless of the outcome."""

from __future__ import annotations

import logging
import time
from collections.abc import Callable
from datetime import timedelta
from functools import wraps
from typing import Concatenate, ParamSpec

from pyspark.sql.functions import lit

from strongroom.run import Run
from strongroom.schema import AUDIT_LOG, FAILED
from strongroom.sources.archive import Archive

logger = logging.getLogger(__name__)

Options = ParamSpec("Options")
Job = Callable[Concatenate[Archive, Run, Options], str]


def audited(job_id: str) -> Callable[[Job[Options]], Job[Options]]:
    """Decorate a job to create missing tables first and log its returned status, or FAILED if it raises."""

    def decorator(job: Job[Options]) -> Job[Options]:
        @wraps(job)
        def audited_job(
            archive: Archive, run: Run, *args: Options.args, **kwargs: Options.kwargs
        ) -> str:
            status, start_time = FAILED, time.monotonic()
            try:
                archive.create_tables()
                status = job(archive, run, *args, **kwargs)
                return status
            finally:
                log_attempt(
                    archive,
                    run,
                    job_id,
                    status,
                    timedelta(seconds=time.monotonic() - start_time),
                )

        return audited_job

    return decorator


def log_attempt(
    archive: Archive,
    run: Run,
    job_id: str,
    status: str,
    duration: timedelta = timedelta(0),
) -> None:
    """Append the audit row for a finished attempt, using ``run.clock`` as its start time."""
    logger.info("%s run %s ended as %s after %s", job_id, run.run_id, status, duration)
    row = {
        "run_id": run.run_id,
        "job_id": job_id,
        "task_id": "audit_log",
        "status": status,
        "started_at": run.clock,
        "ended_at": run.clock + duration,
        "execution_date": run.run_date,
    }
    columns = [lit(value).alias(name) for name, value in row.items()]
    archive.table(AUDIT_LOG).append(
        archive.spark.range(1, numPartitions=1).select(*columns)
    )
