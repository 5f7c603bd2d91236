"""Run parameters shared by the detection, case and outcome layers."""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass


@dataclass(frozen=True)
class RunParams:
    """Dates and windows the rules depend on.

    as_of: detection date; a shipment needs an invoice within ``grace_days``
        of shipping once that window has passed this date.
    payment_as_of: the day the payment extract was cut; an unpaid invoice is
        overdue when its due date lies before it.
    grace_days: invoicing window after shipment.
    recurrence_days: look-back of the recurrence count (inclusive).
    opened_at: timestamp stamped on newly built cases.
    """

    as_of: dt.date = dt.date(2026, 8, 31)
    payment_as_of: dt.date = dt.date(2026, 9, 12)
    grace_days: int = 7
    recurrence_days: int = 30
    opened_at: dt.datetime = dt.datetime(2026, 9, 1, 0, 0, 0)

    def token(self) -> str:
        return (
            f"{self.as_of.isoformat()}_{self.payment_as_of.isoformat()}_"
            f"{self.grace_days}_{self.recurrence_days}_{self.opened_at.strftime('%Y%m%dT%H%M%S')}"
        )
