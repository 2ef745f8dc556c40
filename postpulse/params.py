"""Report parameters.

The defaults are the project's standard reporting window and subjects: the two-week window
2017-12-05 to 2017-12-18, platform 1, the account 'Lumen & Fig' and the chart label day
2017-12-15.  Later copies of the analysis used the window 2017-12-10 to 2017-12-24.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, replace

# The analysis windows, platform, account and label day used by the standard reports.
FIRST_WINDOW = (dt.date(2017, 12, 5), dt.date(2017, 12, 18))
SECOND_WINDOW = (dt.date(2017, 12, 10), dt.date(2017, 12, 24))
DEFAULT_PLATFORM = 1
DEFAULT_ACCOUNT = "Lumen & Fig"
DEFAULT_LABEL_DAY = dt.date(2017, 12, 15)


@dataclass(frozen=True)
class ReportParams:
    """Parameters shared by the daily, account and single-account reports."""

    start: dt.date = FIRST_WINDOW[0]
    end: dt.date = FIRST_WINDOW[1]
    platform_id: int = DEFAULT_PLATFORM
    account: str = DEFAULT_ACCOUNT
    label_day: dt.date = DEFAULT_LABEL_DAY

    def with_window(self, start: dt.date, end: dt.date) -> "ReportParams":
        return replace(self, start=start, end=end)


DEFAULT_PARAMS = ReportParams()


def parse_date(text: str) -> dt.date:
    return dt.date.fromisoformat(text)
