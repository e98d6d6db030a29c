"""Tests for the shared SQL expressions against hand-calculated values."""

from datetime import date, datetime
from decimal import Decimal

import pytest

from deskmart.functions import text
from deskmart.functions.expressions import literal
from deskmart.functions.ratios import mean_hours, percentage, rounded_hours
from deskmart.functions.times import (
    HOUR,
    clock_micros,
    days_between,
    parse_time,
    time_bucket,
    business_micros,
)
from deskmart.operators.combine import constant_rows
from tests.awkward import INVALID_TIMESTAMPS
from tests.support import records


@pytest.fixture
def evaluate(spark):
    return lambda expression: records(constant_rows(spark, f"{expression} AS value"))[
        0
    ]["value"]


@pytest.mark.parametrize(
    "value",
    [
        "it's",
        "back\\slash\\",
        "≤ 1 hour",
        -3,
        date(2024, 2, 29),
        datetime(2024, 3, 10, 2),
    ],
)
def test_literal_round_trips(evaluate, value):
    assert evaluate(literal(value)) == value


@pytest.mark.parametrize(
    ("part", "whole", "expected"),
    [
        (1, 800, "0.13"),
        (1, 3, "33.33"),
        (1, 32, "3.13"),
        (5, 2, "250"),
        (3, 0, "0"),
        (10**13, 8 * 10**13, "12.5"),
    ],
)
def test_percentage_rounds_half_up_and_handles_zero_denominator(
    evaluate, part, whole, expected
):
    assert evaluate(percentage(str(part), str(whole))) == Decimal(expected)


@pytest.mark.parametrize(
    ("micros", "expected"),
    [(HOUR // 100, "0.01"), (-HOUR // 100, "-0.01"), (HOUR // 100 - 1, "0")],
)
def test_hours_round_half_away_from_zero(evaluate, micros, expected):
    assert evaluate(rounded_hours(str(micros), "2")) == Decimal(expected)


def test_mean_hours_avoids_int64_overflow(spark):
    durations_df = spark.range(5000).selectExpr(f"{10**6 * HOUR} AS took")
    assert durations_df.selectExpr(mean_hours("took")).first()[0] == 10**6


@pytest.mark.parametrize(
    "cell",
    [*INVALID_TIMESTAMPS, "2023-05-01", "2023-05-01T10:00:00", "2023-05-01 10:00:00\n"],
)
def test_parse_time_returns_null_unless_format_matches_exactly(evaluate, cell):
    assert evaluate(parse_time(literal(cell))) is None


@pytest.mark.parametrize(
    ("end", "days"),
    [("2024-01-03 11:59:59", 1), ("2024-01-03 12:00", 2), ("2023-12-30 12:01", -1)],
)
def test_days_between_truncates_toward_zero(evaluate, end, days):
    assert (
        evaluate(
            days_between(
                literal(datetime(2024, 1, 1, 12)), literal(datetime.fromisoformat(end))
            )
        )
        == days
    )


def test_time_bucket_uses_floor_division_for_negative_values(evaluate):
    assert [
        evaluate(time_bucket(str(value), 10)) for value in (-11, -10, -1, 0, 9)
    ] == [-2, -1, -1, 0, 0]


@pytest.mark.parametrize(
    ("start", "end", "hours"),
    [
        ("2024-01-08 08:00", "2024-01-08 18:00", 8),
        ("2024-01-12 16:30", "2024-01-15 09:30", 1),
        ("2024-01-13 10:00", "2024-01-14 15:00", 0),
        ("1999-12-29 12:00", "2000-01-12 12:00", 80),
    ],
)
def test_business_hours_exclude_nights_and_weekends(evaluate, start, end, hours):
    start_micros, end_micros = (
        business_micros(clock_micros(literal(datetime.fromisoformat(ts))))
        for ts in (start, end)
    )
    assert evaluate(f"{end_micros} - {start_micros}") == hours * HOUR


def test_fingerprint_hashes_full_text_and_does_not_collide_with_digest_as_input(
    evaluate,
):
    digest = evaluate(text.fingerprint(literal("x" * 5000 + "a")))
    assert digest != evaluate(text.fingerprint(literal("x" * 5000 + "b")))
    assert digest != evaluate(text.fingerprint(literal(digest)))


def test_tokenization_folds_case_and_drops_codes(evaluate):
    tokens = evaluate(
        text.words(text.fold_case(literal(" Größe GRÖSSE, error E649 on 東京 ")))
    )
    assert tokens == ["grösse", "grösse", "error", "on", "東京"]


def test_ngrams_overlap_and_short_input_yields_single_ngram(evaluate):
    assert evaluate(text.word_ngrams("array('a', 'b', 'c')", 2)) == ["a b", "b c"]
    assert evaluate(text.word_ngrams("array('a', 'b')", 3)) == ["a b"]
