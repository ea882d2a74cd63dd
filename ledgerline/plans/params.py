"""Run parameters: the business day a run is "as of" and its build timestamp.

Both are fixed once per run and passed down, so every row of a run shares one timestamp and a
rerun on a later day reproduces the same tables.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

DATA_ORIGIN = "bronze.raw_customers"


@dataclass(frozen=True)
class RunParams:
    as_of: dt.date
    run_ts: dt.datetime

    @staticmethod
    def of(as_of: dt.date | str, run_ts: dt.datetime | str | None = None) -> "RunParams":
        """Parameters for ``as_of``; the run timestamp defaults to that day's midnight UTC."""
        day = dt.date.fromisoformat(as_of) if isinstance(as_of, str) else as_of
        if run_ts is None:
            ts = dt.datetime(day.year, day.month, day.day, tzinfo=dt.timezone.utc)
        elif isinstance(run_ts, str):
            ts = dt.datetime.fromisoformat(run_ts)
        else:
            ts = run_ts
        if ts.tzinfo is None:
            ts = ts.replace(tzinfo=dt.timezone.utc)
        return RunParams(day, ts)

    @staticmethod
    def now() -> "RunParams":
        """Parameters for a run happening now (UTC)."""
        ts = dt.datetime.now(dt.timezone.utc)
        return RunParams(ts.date(), ts)
