"""Service desk domain constants: priorities, states, categories, thresholds and report labels."""

from typing import NamedTuple


class Priority(NamedTuple):
    code: str
    level: str
    rank: int
    target_hours: int


# Priorities as they appear in the source ticket system, with their SLA targets.
PRIORITIES = (
    Priority("1 - Critical", "Critical", 1, 4),
    Priority("2 - High", "High", 2, 24),
    Priority("3 - Moderate", "Moderate", 3, 72),
    Priority("4 - Low", "Low", 4, 168),
)
PRIORITY_CODES = tuple(priority.code for priority in PRIORITIES)
URGENT_CODES = PRIORITY_CODES[:2]
URGENT_LEVELS = tuple(priority.level for priority in PRIORITIES[:2])
UNKNOWN = "Unknown"
UNKNOWN_RANK = 999
PRIORITY_LEVELS = (*(priority.level for priority in PRIORITIES), UNKNOWN)

# Name of the active SLA policy; all others in the policy table are proposals.
CURRENT_POLICY = "current"

# Ticket states. A canceled ticket is neither open nor closed.
ON_HOLD = "On Hold"
OPEN_STATES = ("New", "In Progress", ON_HOLD)
CLOSED = "Closed"
STATES = (*OPEN_STATES, CLOSED, "Canceled")

# Accepted ticket categories.
CATEGORIES = (
    "Software",
    "Hardware-Infrastructure",
    "Workstation",
    "Finance",
    "Network",
    "Business Service",
    "Collaboration",
    "Facilities",
    "Hardware",
)

# Categories counted separately in the marts, keyed by report label. Earlier entries win ties.
MAIN_CATEGORIES = {
    "Software": "Software",
    "Hardware": "Hardware-Infrastructure",
    "Workstation": "Workstation",
    "Network": "Network",
}

# Close codes counted separately in the group mart, keyed by column name.
OTHER_CLOSE_CODE = "Other not on list"
MAIN_CLOSE_CODES = {
    "other_close_code": OTHER_CLOSE_CODE,
    "training_close_code": "User Education and Training",
    "config_change_close_code": "Configuration Change",
    "no_fault_close_code": "No Fault Found",
}

# Business rule thresholds.
FIRST_CONTACT_HOURS = 1
MAX_PLAUSIBLE_HOURS = 720
WORKDAY_START_HOUR = 9
WORKDAY_END_HOUR = 17
WORKDAY_HOURS = WORKDAY_END_HOUR - WORKDAY_START_HOUR
WORKDAYS_PER_WEEK = 5
MIN_GROUP_TICKETS = 5

# Labels used in the staging view and the incident summary.
MET, MISSED = "Met", "Missed"
SLA_STATUSES = (MET, MISSED, UNKNOWN)
SAME_DAY = "Same Day"
MULTI_DAY = "Multi-Day"
UNRESOLVED = "Unresolved"
FCR, NON_FCR = "FCR", "Non-FCR"
BUSINESS_HOURS = "Business Hours"
OFF_HOURS = "Off Hours"
WEEKEND, WEEKDAY = "Weekend", "Weekday"

# Buckets as (inclusive upper bound, label) pairs; None marks the final, unbounded bucket.
RESOLUTION_HOURS_BUCKETS = (
    (1, "≤ 1 hour"),
    (4, "1-4 hours"),
    (24, "4-24 hours"),
    (72, "1-3 days"),
    (168, "3-7 days"),
    (None, "> 1 week"),
)
AGE_DAYS_BUCKETS = (
    (1, "New (≤ 1 day)"),
    (7, "Recent (1-7 days)"),
    (30, "Aging (1-4 weeks)"),
    (None, "Critical Age (> 30 days)"),
)
HOUR_OF_DAY_BUCKETS = (
    (5, "Night"),
    (12, "Morning"),
    (18, "Afternoon"),
    (None, "Evening"),
)


class PerformanceTier(NamedTuple):
    label: str
    min_sla_pct: int = 0
    min_fcr_pct: int = 0
    max_mean_hours: int | None = None


# Assignment group performance tiers and their thresholds, ordered from best to worst.
PERFORMANCE_TIERS = (
    PerformanceTier(
        "High Performer", min_sla_pct=90, min_fcr_pct=20, max_mean_hours=48
    ),
    PerformanceTier("Good Performer", min_sla_pct=80, max_mean_hours=72),
    PerformanceTier("Average Performer", min_sla_pct=70),
    PerformanceTier("Needs Improvement"),
)
