"""Run calendar and the business parameters shared by the jobs.

A scoring *run* is identified by ``run_seq`` and carries the time it ran and
the analysis window it covers. The defaults reproduce the monthly schedule
of the data set: run k ran at 08:00 on the first day of month k+1 of the
base year and analyses the 12 calendar months ending with month k.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

# Loan limit: the average salary, capped at this amount.
LIMIT_CAP = 100000
# Confidence thresholds reported by the KPI and disbursement jobs.
CP_THRESHOLDS = (20, 30, 40, 50)
# Depth of the KPI history (this run plus two earlier runs).
KPI_DEPTH = 3
# Depth of the score history (this run plus four earlier runs).
SCORE_DEPTH = 5


@dataclass(frozen=True)
class RunSpec:
    """One scoring run: its sequence number, run time and analysis window."""

    run_seq: int
    run_ts: dt.datetime
    start: dt.date | None
    end: dt.date | None


def _add_months(year: int, month: int, delta: int) -> tuple[int, int]:
    index = year * 12 + (month - 1) + delta
    return index // 12, index % 12 + 1


def month_end(year: int, month: int) -> dt.date:
    ny, nm = _add_months(year, month, 1)
    return dt.date(ny, nm, 1) - dt.timedelta(days=1)


def monthly_run(run_seq: int, year: int = 2024, window_months: int = 12,
                hour: int = 8) -> RunSpec:
    """Run ``run_seq`` of a monthly schedule in ``year``.

    It runs at ``hour``:00 on the first day of month ``run_seq + 1`` and
    analyses the ``window_months`` calendar months ending with month
    ``run_seq``.
    """
    ry, rm = _add_months(year, run_seq, 1)
    run_ts = dt.datetime(ry, rm, 1, hour, 0, 0)
    ey, em = _add_months(year, run_seq, 0)
    sy, sm = _add_months(ey, em, -(window_months - 1))
    return RunSpec(run_seq, run_ts, dt.date(sy, sm, 1), month_end(ey, em))


def monthly_runs(count: int = 12, year: int = 2024, window_months: int = 12) -> list[RunSpec]:
    """Runs 1..count of the monthly schedule."""
    return [monthly_run(k, year, window_months) for k in range(1, count + 1)]
