"""Report parameters.

Every report takes one explicit ``as_of`` date (UTC): the reporting day, which
is excluded from all windows.  Nothing reads the wall clock, so a refresh is
reproducible and every section of one snapshot uses the same date.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field

# Default reporting day used by the scheduled refresh and by the tests.
DEFAULT_AS_OF = dt.date(2026, 8, 19)

# Transaction types that the reports screen (matched exactly, case and spaces count).
IN_SCOPE_TYPES = ("DEPOSIT", "PAYMENT", "DIRECT_DEBIT")

# Segments of the SME tiers.
T1_SEGMENT = "T1 SME"
T24_SEGMENTS = ("T2 SME", "T3 SME", "T4 SME")
# Substring that marks an enterprise segment (case-sensitive).
ENTERPRISE_MARK = "Enterprise"

# Reporting tiers.
TIER_ENT_T1 = "ENT_T1"
TIER_T24 = "T24"
TIER_OTHER = "OTH"
SEGMENT_ALL = "ALL"

# Fine tiers used by the amount band funnel.
FINE_ENT = "ENT"
FINE_T1 = "T1"

# Amount band edges in USD; an edge belongs to the higher band.
BAND_EDGES = (10_000, 100_000, 1_000_000)
BAND_LABELS = ("0-10k", "10k-100k", "100k-1m", "1m+")
BAND_ALL = "ALL"

# Overlapping customer groups of the funnel, in display order, with the fine
# tiers each one covers (None means every tier).
FUNNEL_LABELS = (
    ("Enterprise", (FINE_ENT,)),
    ("Enterprise + T1 SME", (FINE_ENT, FINE_T1)),
    ("T2-T4 SME", (TIER_T24,)),
    ("TOTAL", None),
)

# Verification rules: where they run, which status is active, which action
# they must accept with, and which action disqualifies them.
RULE_CHECKPOINT = "transaction"
RULE_ACTIVE_STATUS = 1
ACCEPT_ACTION = "ACCEPT"
THREE_FACTOR_ACTION = "THREE_FACTOR_AUTH_ACTION"
# Action types are read from compact JSON text: "type":"VALUE" with VALUE in A-Z and _.
ACTION_TYPE_PATTERN = r'"type":"([A-Z_]+)"'

# Trend anchors.
PERIOD_ANCHOR = dt.date(2025, 12, 1)   # a Monday; periods are 28 days long
PERIOD_DAYS = 28
FRAUD_TREND_START = dt.date(2026, 1, 1)

# Trailing window: 12 whole weeks before the as_of week, plus that week up to as_of.
TRAILING_WEEKS = 12
TOP_RULES_K = 25

# Snapshot sections kept from the previous publication instead of recomputed.
CURATED_SECTIONS = ("weekly_fraud", "fraud_recall", "targets", "takeaways", "next_initiatives")
STAMP_SECTION = "last_updated"


@dataclass(frozen=True)
class ReportConfig:
    """Parameters shared by all reports of one refresh."""

    as_of: dt.date = DEFAULT_AS_OF
    weeks: int = TRAILING_WEEKS
    top_k: int = TOP_RULES_K
    period_anchor: dt.date = PERIOD_ANCHOR
    period_days: int = PERIOD_DAYS
    fraud_trend_start: dt.date = FRAUD_TREND_START
    band_edges: tuple = field(default=BAND_EDGES)

    @property
    def trailing_start(self) -> dt.date:
        """Monday of the as_of week minus ``weeks`` weeks."""
        return week_monday(self.as_of) - dt.timedelta(days=7 * self.weeks)

    @property
    def quarter_start(self) -> dt.date:
        return dt.date(self.as_of.year, 3 * ((self.as_of.month - 1) // 3) + 1, 1)


def week_monday(day: dt.date) -> dt.date:
    """Monday on or before ``day``."""
    return day - dt.timedelta(days=day.weekday())


def as_date(value) -> dt.date:
    """Accept a date, a datetime or ISO text."""
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(str(value))
