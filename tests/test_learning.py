"""Evaluate the ML models on a time-based holdout set, using metrics computed without Spark."""

import math
from collections import Counter
from datetime import datetime, timedelta
from statistics import mean, median

import numpy
import pytest

from deskmart.defaults import TRAIN_UNTIL
from deskmart.learning.categories import ticket_category_classifier
from deskmart.learning.forecast import daily_volume_forecast
from deskmart.learning.incidents import load_evaluation
from deskmart.learning.outcomes import resolution_time_estimate, sla_miss_risk
from deskmart.learning.peers import assign_peer_clusters, group_peer_clusters
from deskmart.learning.routing import assignment_group_router
from deskmart.learning.themes import close_note_themes
from deskmart.specifications import load_specification
from deskmart.vocabulary import CATEGORIES, OTHER_CLOSE_CODE
from tests.awkward import generate_edge_case_tables
from tests.support import (
    run_duckdb_query,
    assert_same_rows,
    collect_by_key,
    append_input_tables,
    create_df,
    records,
    make_ticket,
)


def incidents(data_dir, label_expr):
    """Return the train and test labels keyed by incident number, split at TRAIN_UNTIL."""
    query = f"""
        SELECT inc_number, min(inc_sys_created_on) AS dated, {label_expr} AS label
        FROM ({load_specification("staged_tickets")}) GROUP BY inc_number
    """
    train_labels, test_labels = {}, {}
    for row in run_duckdb_query(data_dir, query):
        (train_labels if row["dated"] < TRAIN_UNTIL else test_labels)[
            row["inc_number"]
        ] = row["label"]
    return train_labels, test_labels


def labelled(labels):
    return {number: label for number, label in labels.items() if label is not None}


def test_sla_miss_risk_meets_auc_threshold(spark, sample_dir, warehouse):
    _, test_labels = incidents(sample_dir, "bool_or(NOT met)")
    scores = collect_by_key(
        sla_miss_risk(spark, sample_dir, warehouse.location),
        "incident_number",
        "miss_probability",
    )
    assert scores.keys() == test_labels.keys()

    missed_scores, met_scores = (
        [scores[number] for number in test_labels if test_labels[number] is outcome]
        for outcome in (True, False)
    )
    auc = (numpy.sign(numpy.subtract.outer(missed_scores, met_scores)).mean() + 1) / 2
    assert auc >= 0.72
    assert load_evaluation(warehouse, "sla_miss_risk").value == pytest.approx(auc)


def test_resolution_time_estimate_beats_median_baseline(spark, sample_dir, warehouse):
    train_labels, test_labels = map(
        labelled, incidents(sample_dir, "max(closed_hours) FILTER (closed_hours >= 0)")
    )
    predictions_df = resolution_time_estimate(spark, sample_dir, warehouse.location)
    predicted = collect_by_key(predictions_df, "incident_number", "predicted_hours")
    median_hours = median(train_labels.values())

    log_mae = mean(
        abs(math.log1p(predicted[number]) - math.log1p(hours))
        for number, hours in test_labels.items()
    )
    baseline = mean(
        abs(math.log1p(median_hours) - math.log1p(hours))
        for hours in test_labels.values()
    )
    assert log_mae <= 0.9 * baseline
    assert load_evaluation(warehouse, "resolution_time_estimate")[1:] == pytest.approx(
        (len(test_labels), log_mae, baseline)
    )


def test_category_classifier_beats_majority_class_baseline(
    spark, sample_dir, warehouse
):
    categories_expr = (
        f"list(DISTINCT inc_category) FILTER (inc_category IN {CATEGORIES})"
    )
    train_labels, test_labels = map(
        labelled,
        incidents(
            sample_dir, f"if(len({categories_expr}) = 1, ({categories_expr})[1], NULL)"
        ),
    )
    predictions_df = ticket_category_classifier(spark, sample_dir, warehouse.location)
    predicted = collect_by_key(predictions_df, "incident_number", "predicted_category")

    [(majority_class, _)] = Counter(train_labels.values()).most_common(1)
    accuracy = mean(
        predicted[number] == category for number, category in test_labels.items()
    )
    baseline = mean(category == majority_class for category in test_labels.values())
    assert accuracy >= baseline + 0.25
    assert load_evaluation(warehouse, "ticket_category_classifier")[
        2:
    ] == pytest.approx((accuracy, baseline))


def test_group_router_beats_most_frequent_groups_baseline(spark, sample_dir, warehouse):
    groups_expr = (
        "list(DISTINCT inc_assignment_group) FILTER (inc_assignment_group IS NOT NULL)"
    )
    train_labels, test_labels = incidents(sample_dir, groups_expr)
    group_counts = Counter(
        group
        for assigned_groups in labelled(train_labels).values()
        for group in assigned_groups
    )
    suggested = {number: set() for number in test_labels}
    for row in records(assignment_group_router(spark, sample_dir, warehouse.location)):
        suggested[row["incident_number"]].add(row["suggested_group"])
    assert all(
        len(groups) == 3 and groups <= group_counts.keys()
        for groups in suggested.values()
    )

    top_groups = {group for group, _ in group_counts.most_common(3)}
    hit_rate = mean(
        not suggested[number].isdisjoint(assigned_groups)
        for number, assigned_groups in labelled(test_labels).items()
    )
    baseline = mean(
        not top_groups.isdisjoint(assigned_groups)
        for assigned_groups in labelled(test_labels).values()
    )
    assert hit_rate >= baseline + 0.4
    assert load_evaluation(warehouse, "assignment_group_router")[2:] == pytest.approx(
        (hit_rate, baseline)
    )


@pytest.mark.parametrize(
    "job",
    [
        sla_miss_risk,
        resolution_time_estimate,
        ticket_category_classifier,
        assignment_group_router,
    ],
)
def test_predictions_cover_holdout_set_and_ignore_outcomes_and_row_order(
    spark, tmp_path, job
):
    tickets = generate_edge_case_tables()["raw_tickets"]
    data_dir = append_input_tables(tmp_path / "known", raw_tickets=tickets)
    _, test_labels = incidents(data_dir, "true")
    predictions = records(job(spark, data_dir))
    assert {row["incident_number"] for row in predictions} == test_labels.keys()
    assert all(None not in row.values() for row in predictions)

    outcome_mask = {
        "inc_resolved_at": None,
        "inc_state": "New",
        "inc_close_code": None,
        "inc_close_notes": None,
    }
    masked_tickets = [
        row | outcome_mask if row["inc_number"] in test_labels else row
        for row in reversed(tickets)
    ]
    assert_same_rows(
        records(
            job(
                spark,
                append_input_tables(tmp_path / "hidden", raw_tickets=masked_tickets),
            )
        ),
        predictions,
    )


def test_saved_model_classifies_new_tickets_case_insensitively(
    spark, tmp_path, warehouse
):
    descriptions = {"Network": "tunnel is down", "Finance": "invoice is wrong"}
    train_tickets = [
        make_ticket(name, datetime(2023, 1, 2), category=name, short_description=text)
        for name, text in descriptions.items()
    ]
    ticket_category_classifier(
        spark,
        append_input_tables(tmp_path / "past", raw_tickets=train_tickets),
        warehouse.location,
    )

    new_tickets = [
        make_ticket(name, category=None, short_description=f" {text.upper()} ")
        for name, text in descriptions.items()
    ]
    data_dir = append_input_tables(tmp_path / "new", raw_tickets=new_tickets)
    predictions_df = ticket_category_classifier(
        spark, data_dir, warehouse.location, retrain=False
    )
    assert collect_by_key(predictions_df, "incident_number", "predicted_category") == {
        name: name for name in descriptions
    }


def test_forecast_captures_weekly_seasonality_and_ignores_outage_spike(spark, tmp_path):
    days = [datetime(2023, 10, 2) + timedelta(days=day) for day in range(91)]
    regular_tickets = [
        make_ticket(created=day, category=None)
        for day in days
        for _ in range(5 if day.weekday() < 5 else 1)
    ]
    outage_tickets = [make_ticket(created=days[-4], category=None)] * 90
    holdout_tickets = [make_ticket(category=None)] * 70
    rare_tickets = [
        make_ticket(created=datetime(2020, 1, 1), category="Retired"),
        make_ticket(category="Brand new"),
    ]

    forecast = records(
        daily_volume_forecast(
            spark,
            append_input_tables(
                tmp_path,
                raw_tickets=regular_tickets
                + outage_tickets
                + holdout_tickets
                + rare_tickets,
            ),
        )
    )
    assert Counter(row["category"] for row in forecast) == {None: 31, "Retired": 31}
    assert sum(row["actual_incidents"] for row in forecast) == 70
    for row in forecast:
        expected = (
            0 if row["category"] else 5 if row["forecast_date"].weekday() < 5 else 1
        )
        assert row["forecast_incidents"] == expected


def test_forecast_beats_recent_mean_baseline_on_high_volume_data(
    spark, large_sample_dir, warehouse
):
    forecast = records(
        daily_volume_forecast(spark, large_sample_dir, warehouse.location)
    )
    assert sum(row["actual_incidents"] for row in forecast) >= 10_000
    evaluation = load_evaluation(warehouse, "daily_volume_forecast")
    assert evaluation.value <= 0.9 * evaluation.baseline


def test_peer_clusters_are_compact_converged_and_independent_of_spark_config(
    spark, strained_spark, sample_dir
):
    groups = records(group_peer_clusters(spark, sample_dir))
    features = numpy.array(
        [
            [value for name, value in row.items() if name.endswith("_share")]
            for row in groups
        ]
    )
    cluster_ids = numpy.array([row["peer_set"] for row in groups])
    assert set(cluster_ids) == {1, 2, 3, 4, 5}

    centroids = numpy.array(
        [features[cluster_ids == cluster_id].mean(axis=0) for cluster_id in range(1, 6)]
    )
    distances = numpy.linalg.norm(features[:, None] - centroids, axis=2)
    assigned_distances = distances[numpy.arange(len(cluster_ids)), cluster_ids - 1]
    assert (assigned_distances <= distances.min(axis=1) + 0.001).all()
    assert (assigned_distances**2).sum() <= 0.35 * (
        (features - features.mean(axis=0)) ** 2
    ).sum()
    assert_same_rows(records(group_peer_clusters(strained_spark, sample_dir)), groups)


def test_few_distinct_profiles_get_one_cluster_each(spark):
    profiles_df = create_df(spark, team=["a", "b", "c"], share=[0.5, 0.0, 0.5])
    assert collect_by_key(
        assign_peer_clusters(profiles_df, "team"), "team", "peer_set"
    ) == {"a": 2, "b": 1, "c": 2}


def test_extracts_theme_from_end_of_long_notes_and_ignores_boilerplate(spark, tmp_path):
    # The close notes are synthetic test data.
    preamble = "Hello, thanks for calling. " + "trace line 7f3a\n" * 2000
    themed_tickets = [
        make_ticket(
            f"A{n}",
            close_code=OTHER_CLOSE_CODE,
            close_notes=f"{preamble}Badge was REISSUED {n}.",
        )
        for n in range(8)
    ]
    regular_tickets = [
        make_ticket(
            f"B{n}", close_code="Rebooted", close_notes=f"{preamble}Restarted it."
        )
        for n in range(30)
    ]
    blank_note_tickets = [
        make_ticket("C", close_code=OTHER_CLOSE_CODE, close_notes=note)
        for note in (None, "", "...")
    ]
    themes_df = close_note_themes(
        spark,
        append_input_tables(
            tmp_path,
            raw_tickets=themed_tickets * 3 + regular_tickets + blank_note_tickets,
        ),
    )
    assert collect_by_key(themes_df, "theme", "mentions", "other_mentions") == {
        "badge was reissued": (8, 0)
    }
