"""Job run metadata: run id, logical date and timestamp."""

from __future__ import annotations

from dataclasses import dataclass, field
from datetime import date, datetime, timezone

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from strongroom.errors import SettingsError


@dataclass(frozen=True)
class Run:
    """Metadata for a single job run.

    ``run_id`` identifies the run; restarting a job with the same id resumes it. ``run_date`` is the
    logical date being processed. ``clock`` is captured once so all rows in a run share a timestamp.
    """

    run_id: str
    run_date: date
    clock: datetime = field(default_factory=lambda: datetime.now(timezone.utc))

    def __post_init__(self) -> None:
        if not self.run_id:
            raise SettingsError("the run id is missing")
        if not isinstance(self.run_date, date) or isinstance(self.run_date, datetime):
            raise SettingsError("the run date must be a date")
        if not isinstance(self.clock, datetime) or self.clock.tzinfo is None:
            raise SettingsError("the clock must be a time with a zone")

    @classmethod
    def starting_now(cls, run_id: str) -> Run:
        """Create a run for the current UTC date."""
        now = datetime.now(timezone.utc)
        return cls(run_id, now.date(), now)

    def stamp(self, df: DataFrame, time_column: str) -> DataFrame:
        """Add a ``run_id`` column and set ``time_column`` to the run timestamp."""
        return df.withColumns(
            {"run_id": lit(self.run_id), time_column: lit(self.clock)}
        )
