"""Default parameters of the credit-label workflow.

These are the settings the label store is built with unless a caller passes others:
the backfill range of monthly snapshots, the days-past-due threshold and month on book
of the standard label, the origination cutoff of the analysis cohort and the installment
that marks the end of a ten-installment loan.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

# Monthly backfill range: first-of-month snapshots from January 2023 to December 2024 inclusive.
BACKFILL_START = "2023-01-01"
BACKFILL_END = "2024-12-01"

# Standard label: bad when 30 or more days past due, observed at month on book 6.
DEFAULT_DPD = 30
DEFAULT_MOB = 6

# Analysis cohort: loans that started before this date.
COHORT_CUTOFF = "2024-01-01"

# Installment number of the final-installment view of the cohort.
FINAL_INSTALLMENT = 10

# Thresholds of the multi-threshold bad-rate grid.
THRESHOLD_GRID = (1, 30, 60, 90)

# Buckets of days past due, in report order.
DPD_BUCKETS = ("current", "1-29", "30-59", "60-89", "90+", "unknown")


@dataclass(frozen=True)
class LabelDefinition:
    """A credit-default label: bad when days past due >= ``dpd`` at month on book ``mob``."""

    dpd: int
    mob: int

    @property
    def name(self) -> str:
        """The text stored in ``label_def``, for example ``30dpd_6mob``."""
        return f"{self.dpd}dpd_{self.mob}mob"

    @classmethod
    def named(cls, name: str) -> LabelDefinition:
        """The definition whose ``label_def`` text is ``name``."""
        dpd, mob = name.removesuffix("mob").split("dpd_")
        return cls(int(dpd), int(mob))


STANDARD_LABEL = LabelDefinition(DEFAULT_DPD, DEFAULT_MOB)


def parse_day(text: str) -> dt.date:
    """Parse a ``YYYY-MM-DD`` argument; malformed text raises ``ValueError``."""
    return dt.datetime.strptime(text, "%Y-%m-%d").date()
