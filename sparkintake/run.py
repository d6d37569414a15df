"""Metadata for a job run: when it started and what triggered it."""

from __future__ import annotations

from dataclasses import dataclass, field
from datetime import date, datetime, timedelta, timezone


@dataclass(frozen=True)
class Run:
    """Run metadata. All timestamps a job writes derive from ``started_at``, so a retried task writes the same values.

    A naive ``started_at`` is treated as UTC. ``utc_offset`` converts UTC to the local time used in the tables.
    """

    started_at: datetime = field(default_factory=lambda: datetime.now(timezone.utc))
    job_name: str = "intake"
    trigger_name: str = "manual"
    workspace: str = "default"
    utc_offset: timedelta = timedelta(hours=-3)

    @property
    def utc_time(self) -> datetime:
        """The start time in UTC, truncated to seconds."""
        return self.started_at.replace(tzinfo=None, microsecond=0) - (
            self.started_at.utcoffset() or timedelta()
        )

    @property
    def local_time(self) -> datetime:
        """The start time in the tables' local time, used for row load times and status changes."""
        return self.utc_time + self.utc_offset

    @property
    def day(self) -> date:
        return self.local_time.date()

    @property
    def stamp(self) -> str:
        """The UTC timestamp string under which this run's reports are saved."""
        return self.utc_time.strftime("%Y%m%d_%H%M%S")
