"""Service desk business rules. All string comparisons are case- and whitespace-sensitive."""

from collections.abc import Collection

from deskmart import vocabulary
from deskmart.functions.expressions import Constant, case_when, literal, is_in


def priority_level(code: str) -> str:
    """Map a priority code to Critical, High, Moderate or Low; Unknown if unrecognised."""
    return _priority_field(code, "level", vocabulary.UNKNOWN)


def priority_rank(code: str) -> str:
    """Map a priority code to its sort rank: 1 is the most urgent, and unrecognised codes sort last."""
    return _priority_field(code, "rank", vocabulary.UNKNOWN_RANK)


def target_hours(code: str) -> str:
    """Return the SLA resolution target in hours for a priority code; null if unrecognised."""
    return _priority_field(code, "target_hours")


def level_target_hours(level: str) -> str:
    """Return the SLA resolution target in hours for a priority level, as stored in the marts."""
    return case_when(
        {
            f"{level} = {literal(priority.level)}": priority.target_hours
            for priority in vocabulary.PRIORITIES
        }
    )


def due_time(code: str, created_at: str) -> str:
    """Return the SLA deadline; null if the target or creation time is missing."""
    return f"({created_at} + make_dt_interval(0, {target_hours(code)}))"


def sla_status(hours: str, target: str) -> str:
    """Return Unknown if `hours` is null, Met if within `target`, otherwise Missed (even if `target` is null)."""
    cases = {
        f"{hours} IS NULL": vocabulary.UNKNOWN,
        f"{hours} <= {target}": vocabulary.MET,
    }
    return case_when(cases, vocabulary.MISSED)


def is_open(state: str) -> str:
    """Check whether the ticket is in an open state."""
    return is_in(state, vocabulary.OPEN_STATES)


def is_closed(state: str) -> str:
    """Check whether the state exactly matches the ticket system's canonical closed value."""
    return f"({state} = {literal(vocabulary.CLOSED)})"


def is_first_contact(hours: str) -> str:
    """Check whether a resolution time is within the first-contact resolution threshold."""
    return f"({hours} <= {vocabulary.FIRST_CONTACT_HOURS})"


def is_outlier(hours: str) -> str:
    """Check whether a resolution time is negative or exceeds the plausible maximum."""
    return f"({hours} < 0 OR {hours} > {vocabulary.MAX_PLAUSIBLE_HOURS})"


def is_invalid_value(value: str, accepted_values: Collection[str]) -> str:
    """Check whether a value is null or not in `accepted_values`."""
    return f"({is_in(value, accepted_values)} IS NOT TRUE)"


def is_weekend(date: str) -> str:
    """Check whether a date is a Saturday or a Sunday."""
    return f"(weekday({date}) >= {vocabulary.WORKDAYS_PER_WEEK})"


def in_business_hours(date: str, hour: str) -> str:
    """Check whether a date and hour fall within business hours. The entire end hour is included."""
    within_hours = f"{hour} >= {vocabulary.WORKDAY_START_HOUR} AND {hour} <= {vocabulary.WORKDAY_END_HOUR}"
    return f"({within_hours} AND NOT {is_weekend(date)})"


def weekend_flag(date: str) -> str:
    """Return Weekend for Saturday and Sunday, otherwise Weekday."""
    return case_when({is_weekend(date): vocabulary.WEEKEND}, vocabulary.WEEKDAY)


def check_status(violation_count: str, failure_status: str) -> str:
    """Return `failure_status` if a check found any violations, otherwise 'pass'."""
    return case_when({f"{violation_count} > 0": failure_status}, "pass")


def _priority_field(code: str, field: str, default: Constant = None) -> str:
    cases = {
        f"{code} = {literal(priority.code)}": getattr(priority, field)
        for priority in vocabulary.PRIORITIES
    }
    return case_when(cases, default)
