"""Percentages and means computed with integer arithmetic, so results are independent of row order."""

from deskmart.functions.times import HOUR, SECOND, to_hours

MEAN_DECIMAL_TYPE = "decimal(38,12)"


def percentage(numerator: str, denominator: str) -> str:
    """Return a ratio of counts as a percentage, rounded half up to two decimals; 0 if `denominator` is 0."""
    return _from_hundredths(
        f"if({denominator} > 0, div(20000L * ({numerator}) + {denominator}, 2L * ({denominator})), 0)"
    )


def rounded_hours(micros: str, divisor: str) -> str:
    """Return `micros / divisor` in hours, rounded half away from zero to two decimals; null if `divisor` is 0."""
    rounding_offset = f"cast({divisor} AS decimal(19,0)) * {HOUR // 200}"
    adjusted_micros = f"{micros} + if({micros} < 0, -1, 1) * {rounding_offset}"
    return _from_hundredths(
        f"if({divisor} > 0, div({adjusted_micros}, 2 * {rounding_offset}), NULL)"
    )


def total(counts: str, where: str | None = None) -> str:
    """Sum `counts`, optionally only over rows matching `where`; 0 if there are no such rows."""
    return (
        f"coalesce(sum(if({where}, {counts}, 0)), 0)"
        if where
        else f"coalesce(sum({counts}), 0)"
    )


def total_micros(micros: str) -> str:
    """Aggregate durations into an exact sum in microseconds.

    A 64-bit sum of microseconds overflows at roughly ten million tickets, and decimal sums are
    slow, so whole seconds and remainders are summed separately and then combined.
    """
    return f"(cast(sum(div({micros}, {SECOND})) AS decimal(19,0)) * {SECOND} + sum({micros} % {SECOND}))"


def mean_micros(micros: str) -> str:
    """Aggregate durations into a decimal mean, so that equal means compare equal."""
    return f"cast(try_divide(cast({total_micros(micros)} AS {MEAN_DECIMAL_TYPE}), count({micros})) AS {MEAN_DECIMAL_TYPE})"


def mean_hours(micros: str) -> str:
    """Aggregate durations into a mean in fractional hours; null if there are no durations."""
    return to_hours(mean_micros(micros))


def rounded_mean_hours(micros: str) -> str:
    """Aggregate durations into a mean in hours, rounded half away from zero to two decimals."""
    return rounded_hours(total_micros(micros), f"count({micros})")


def _from_hundredths(hundredths: str) -> str:
    return f"cast(cast({hundredths} AS decimal(18,0)) * 0.01BD AS decimal(18,2))"
