"""Run parameters and their defaults.

The detector has no configuration file: every value that changes a result is a
function argument.  ``RunParams`` bundles the ones a daily run shares so jobs
can pass them around as one value.
"""

from __future__ import annotations

from dataclasses import dataclass, replace
from datetime import datetime

# Settings key that holds the threshold percentage, and the seeded default row.
THRESHOLD_KEY = "percentage Anomalias"
THRESHOLD_DEFAULT_VALUE = "50"
THRESHOLD_DEFAULT_DESCRIPTION = "Threshold percentage for anomaly detection"

# Default company stamped on findings and named in alerts.
DEFAULT_COMPANY = "Alderbank Holdings"

# Lookback of the detector in days, and of the posting rollup in calendar years.
DEFAULT_LOOKBACK_DAYS = 365
ROLLUP_LOOKBACK_YEARS = 1

# Number of anomalies shown in an alert body, and rows listed by review queries.
ALERT_PREVIEW_ROWS = 50
LATEST_FINDINGS_ROWS = 100
LATEST_ROLLUP_ROWS = 10
SMOKE_ROLLUP_ROWS = 5

# Rows per insert batch for relational-database sinks.
JDBC_BATCH_ROWS = 1000

# Storage limits of the findings history: text lengths and decimal types.
MAX_ACCOUNT_NUMBER_CHARS = 50
MAX_ACCOUNT_NAME_CHARS = 255
MAX_COMPANY_CHARS = 100
MONEY_STORAGE_TYPE = "decimal(18,2)"
PERCENT_STORAGE_TYPE = "decimal(10,2)"

# Name the posting rollup is published under.
ROLLUP_VIEW_NAME = "posting_rollup"

# Candidate thresholds and lookbacks for the tuning reports.
SWEEP_THRESHOLDS = tuple(float(t) for t in range(0, 201, 10))
SWEEP_LOOKBACK_DAYS = (30, 90, 180, 365, 730)

# Advice printed in every alert body: which report answers which question.
REVIEW_ADVICE = (
    "The review list shows which of these postings a later credit already cancels",
    "Amounts that stand twice in the double entries were probably keyed in again",
    "An account whose level shifted for good, as its business changes show, needs a new normal and no correction",
    "Where the median report does not list a posting, a single huge amount has moved the mean",
)


@dataclass(frozen=True)
class RunParams:
    """Parameters of one detection run.

    ``as_of`` is the run's clock: the lookback ends there.  ``detected_at`` and
    ``created_at`` stamp the findings; both default to ``as_of`` so a rerun of
    the same day gives the same rows.  A ``strict`` run fails on findings that the
    history cannot hold; otherwise these are quarantined.
    """

    as_of: datetime = datetime(2024, 6, 30, 9, 0, 0)
    days: int = DEFAULT_LOOKBACK_DAYS
    company: str = DEFAULT_COMPANY
    detected_at: datetime | None = None
    created_at: datetime | None = None
    setting_key: str = THRESHOLD_KEY
    alerts_enabled: bool = True
    strict: bool = False
    preview_rows: int = ALERT_PREVIEW_ROWS

    @property
    def detected(self) -> datetime:
        return self.detected_at or self.as_of

    @property
    def created(self) -> datetime:
        return self.created_at or self.as_of

    def with_(self, **changes) -> "RunParams":
        return replace(self, **changes)


DEFAULTS = RunParams()
