"""Check the generic operators against brute-force results, on both their default and large-data code paths."""

import random
from collections import defaultdict
from datetime import timedelta
from itertools import accumulate, pairwise

import numpy
import pytest
from pyspark.sql.functions import desc

from deskmart.functions.times import MINUTE
from deskmart.operators import percentiles
from deskmart.operators.combine import derive, max_row_per_group, null_safe_join
from deskmart.operators.components import connected_components
from deskmart.operators.histogram import equal_width_histogram
from deskmart.operators.linear import solve_fixed_point
from deskmart.operators.ordering import (
    SPAN,
    in_spans,
    with_lag_and_lead,
    with_row_number,
    with_ranks,
)
from deskmart.operators.percentiles import exact_percentiles
from deskmart.operators.sessions import with_session_start
from deskmart.operators.skew import (
    BROADCAST_BYTES_SETTING,
    BUSY_ROWS_SETTING,
    transform_by_skew,
    lookup_join,
    semi_join,
    anti_join,
)
from deskmart.session import materialize, clone_session
from tests.support import (
    MONDAY,
    assert_same_rows,
    collect_by_key,
    find_connected_components,
    create_df,
    get_query_plan,
    records,
)


def generate_skewed_keys(count: int) -> list[str | None]:
    return random.Random(1).choices(
        ["hot", None, "", *"abcdefgh"], [10, 3, 1, *[1] * 8], k=count
    ) + ["single"]


def test_exact_percentiles_match_numpy(any_spark):
    rng = random.Random(2)
    keys = generate_skewed_keys(3000)
    values = [
        rng.choice([None, 0, 7, rng.randint(-99, 99), 10**12 + rng.randrange(10**9)])
        for _ in keys
    ]
    quantiles = {"least": 0.0, "median": 0.5, "p90": 0.9, "greatest": 1.0}
    values_by_key = defaultdict(list)
    for key, value in zip(keys, values):
        if value is not None:
            values_by_key[key].append(value)

    df = create_df(any_spark, key=[*keys, "only nulls"], took=[*values, None])
    expected = [
        {"key": key}
        | {
            name: float(numpy.quantile(group, quantile))
            for name, quantile in quantiles.items()
        }
        for key, group in values_by_key.items()
    ]
    assert_same_rows(
        records(exact_percentiles(df, ["key"], "took", quantiles)), expected
    )


def test_exact_percentiles_split_high_cardinality_bucket_across_tasks(
    strained_spark, monkeypatch
):
    def in_spans_spy(*args):
        captured_dfs.append(in_spans(*args))
        return captured_dfs[-1]

    captured_dfs = []
    monkeypatch.setattr(percentiles, "in_spans", in_spans_spy)
    result_df = exact_percentiles(
        strained_spark.range(10**12, 10**12 + 8001),
        [],
        "id",
        {"median": 0.5, "p90": 0.9},
    )
    assert records(result_df) == [{"median": 10**12 + 4000, "p90": 10**12 + 7200}]
    span_sizes = collect_by_key(
        captured_dfs[0].groupBy(SPAN).count(), SPAN, "count"
    ).values()
    assert sum(span_sizes) == 8001 and max(span_sizes) < 3000


def test_lag_and_lead_cross_span_boundaries(strained_spark):
    keys = generate_skewed_keys(300)
    df = in_spans(
        create_df(strained_spark, key=keys, step=range(len(keys))), ["key"], ["step"]
    )
    assert df.filter("key = 'hot'").select(SPAN).distinct().count() > 1

    actual = with_lag_and_lead(df, ["key"], ["step"], ["step"])
    actual = collect_by_key(
        derive(actual, before="previous.step", after="next.step"),
        "step",
        "before",
        "after",
    )
    for key in set(keys):
        steps = [step for step, row_key in enumerate(keys) if row_key == key]
        assert [actual[step] for step in steps] == list(
            zip([None, *steps], [*steps[1:], None])
        )


def test_row_numbers_and_running_totals_with_tied_scores(any_spark):
    keys = generate_skewed_keys(300)
    df = create_df(
        any_spark,
        key=keys,
        name=range(len(keys)),
        score=[row_id % 3 for row_id in range(len(keys))],
    )
    numbered_df = with_row_number(df, ["key"], [desc("score"), "name"], so_far="score")
    actual = collect_by_key(numbered_df, "name", "position", "so_far")
    for key in set(keys):
        row_ids = sorted(
            (row_id for row_id, row_key in enumerate(keys) if row_key == key),
            key=lambda row_id: (-(row_id % 3), row_id),
        )
        assert [actual[row_id] for row_id in row_ids] == list(
            enumerate(accumulate(row_id % 3 for row_id in row_ids), 1)
        )


def test_ranks_put_nulls_last_and_break_ties_by_key(any_spark):
    df = create_df(any_spark, team=["d", "c", "b", "a"], score=[1, 2, 1, None])
    ranked_df = with_ranks(df, "team", {"up": "score", "down": "-score"})
    assert collect_by_key(ranked_df, "team", "up", "down") == {
        "b": (1, 2),
        "d": (2, 3),
        "c": (3, 1),
        "a": (4, 4),
    }


def test_sessionization_matches_sequential_scan(any_spark):
    rng = random.Random(3)
    keys = generate_skewed_keys(120)
    timestamps = [
        MONDAY
        + timedelta(minutes=15 * rng.randrange(90), microseconds=rng.randrange(2))
        for _ in keys
    ]
    expected = {}
    for key in set(keys):
        sorted_events = sorted(
            (timestamps[row_id], row_id)
            for row_id, row_key in enumerate(keys)
            if row_key == key
        )
        for (prev_ts, prev_id), (curr_ts, curr_id) in pairwise(sorted_events):
            if curr_ts - prev_ts <= timedelta(minutes=30):
                expected[curr_id] = expected.setdefault(prev_id, prev_id)

    df = create_df(
        any_spark, key=keys * 2, seen_at=timestamps * 2, name=[*range(len(keys))] * 2
    )
    sessions_df = with_session_start(df, ["key"], "seen_at", 30 * MINUTE, ["name"])
    assert (
        collect_by_key(
            derive(sessions_df, opened_by="opener.name"), "name", "opened_by"
        )
        == expected
    )


def test_connected_components_on_chain_star_and_random_graphs(any_spark):
    rng = random.Random(4)
    chain_edges = list(pairwise(range(300)))
    star_edges = [(1000, leaf) for leaf in range(1001, 1200)]
    random_edges = [
        (rng.randrange(2000, 2200), rng.randrange(2200, 2400)) for _ in range(200)
    ]
    edges = chain_edges + star_edges + random_edges + chain_edges[:9]

    src, dst = zip(*edges, (9999, 9999))
    nodes_by_component = defaultdict(set)
    for node, component in collect_by_key(
        connected_components(create_df(any_spark, a=src, b=dst)), "node", "component"
    ).items():
        nodes_by_component[component].add(node)
    assert sorted(
        map(sorted, nodes_by_component.values())
    ) == find_connected_components(edges)


def test_fixed_point_solver_handles_near_singular_system(spark):
    rng = numpy.random.default_rng(5)
    names = [f"n{index:02}" for index in range(12)]
    weights = rng.random((12, 12)) / 100 * (1 - numpy.identity(12))
    constants = rng.random(12)
    # Two unknowns coupled by weights close to 1 would make naive fixed-point iteration converge very slowly.
    weights[:2] = 0
    weights[0, 1] = weights[1, 0] = 0.999999
    rows, columns = numpy.nonzero(weights)

    unknowns_df = create_df(
        spark, name=names, constant=constants, visits=[10**6] * 2 + [1] * 10
    )
    terms_df = create_df(
        spark,
        name=[*(names[row] for row in rows), names[3]],
        other=[*(names[column] for column in columns), "no unknown"],
        weight=[*weights[rows, columns], 0.5],
    )
    expected = dict(
        zip(names, numpy.linalg.solve(numpy.identity(12) - weights, constants))
    )
    assert collect_by_key(
        solve_fixed_point(unknowns_df, terms_df), "name", "value"
    ) == pytest.approx(expected, rel=1e-9)


@pytest.mark.parametrize(
    ("values", "bins"),
    [
        ([-10, 0, 9, 20, None], {1: (-10, 0, 1), 2: (0, 10, 2), 3: (10, 20, 1)}),
        ([0, 3], {1: (0, 1, 1), 2: (1, 2, 0), 3: (2, 3, 1)}),
        ([4, 4], {1: (4, 4, 2)}),
    ],
)
def test_histogram_handles_bin_edges_empty_bins_and_constant_values(
    spark, values, bins
):
    histogram_df = equal_width_histogram(create_df(spark, took=values), "took", 3)
    assert collect_by_key(histogram_df, "bin", "low", "high", "size") == bins


def test_each_row_is_routed_once_and_only_hot_keys_take_skew_path(spark):
    df = create_df(
        clone_session(spark, {BUSY_ROWS_SETTING: "3"}),
        key=["hot"] * 4 + [None] * 5 + ["mild"] * 3,
    )
    routed_df = transform_by_skew(
        df,
        ["key"],
        lambda regular_df: derive(regular_df, busy="false"),
        lambda skewed_df: derive(skewed_df, busy="true"),
    )
    counts = collect_by_key(
        routed_df.groupBy("key", "busy").count(), "key", "busy", "count"
    )
    assert counts == {"hot": (True, 4), None: (True, 5), "mild": (False, 3)}


@pytest.mark.parametrize(
    ("note", "is_broadcast"), [("short", True), ("long" * 300, False)]
)
def test_lookup_join_broadcasts_based_on_measured_size(spark, note, is_broadcast):
    session = clone_session(
        spark,
        {BROADCAST_BYTES_SETTING: "1000", "spark.sql.autoBroadcastJoinThreshold": "-1"},
    )
    joined_df = lookup_join(
        session.range(9), create_df(session, id=[1], notes=[[note]]), ["id"]
    )
    assert ("BroadcastHashJoin" in get_query_plan(joined_df)) == is_broadcast


@pytest.mark.parametrize(
    ("how", "expected"),
    [
        ("inner", {"hot": 399, "mild": 1}),
        ("left", {"hot": 399, "mild": 1, None: 400}),
        ("left_semi", {"hot": 399, "mild": 1}),
        ("left_anti", {None: 400}),
    ],
)
def test_non_broadcast_lookup_join_keeps_duplicates_and_spreads_them_across_partitions(
    strained_spark, how, expected
):
    ids_df = strained_spark.range(0, 800, numPartitions=20)
    df = ids_df.selectExpr(
        "CASE WHEN id = 0 THEN 'mild' WHEN id % 2 = 0 THEN 'hot' END AS key"
    )
    joined_df = lookup_join(
        df, create_df(strained_spark, key=["hot", "mild", "unused"]), ["key"], how
    )

    partition_counts = (
        derive(joined_df, task="spark_partition_id()")
        .groupBy("key", "task")
        .count()
        .collect()
    )
    assert max(row["count"] for row in partition_counts) < 300
    assert collect_by_key(joined_df.groupBy("key").count(), "key", "count") == expected


@pytest.mark.parametrize("broadcast_bytes", ["-1", "500", "1000000"])
def test_semi_and_anti_joins_are_exact_at_any_broadcast_threshold(
    spark, broadcast_bytes
):
    session = clone_session(spark, {BROADCAST_BYTES_SETTING: broadcast_bytes})
    keys = [None, None, "", *["hot"] * 50, *(f"k{number}" for number in range(1000))]
    lookup_keys = [
        None,
        "hot",
        "unused",
        *(f"k{number}" for number in range(0, 1000, 3)),
    ]
    df = create_df(session, place=range(len(keys)), key=keys)
    lookup_df = create_df(session, key=lookup_keys)

    matched = {index: key for index, key in enumerate(keys) if key in lookup_keys}
    unmatched = {index: key for index, key in enumerate(keys) if key not in lookup_keys}
    assert collect_by_key(semi_join(df, lookup_df), "place", "key") == matched
    assert collect_by_key(anti_join(df, lookup_df), "place", "key") == unmatched


def test_anti_join_matches_keys_of_different_types(strained_spark):
    df = strained_spark.range(3)
    lookup_df = strained_spark.range(2).selectExpr("int(id) AS id")
    assert records(anti_join(df, lookup_df)) == [{"id": 2}]


def test_materialize_keeps_planning_fast_for_iterative_joins(spark):
    df = spark.range(3)
    for _ in range(25):
        df = materialize(df.join(df, "id").join(df, "id"))
    assert df.count() == 3


def test_null_safe_join_matches_nulls_separately_from_empty_strings(spark):
    joined_df = null_safe_join(
        create_df(spark, key=[None, ""], a=[1, 2]),
        create_df(spark, key=["", None], b=[20, 10]),
        ["key"],
    )
    assert collect_by_key(joined_df, "a", "b") == {1: 10, 2: 20}


def test_max_row_per_group_returns_all_columns_from_same_row(spark):
    df = create_df(spark, key=["k"] * 3, version=[None, 2, 1], note=["z", None, "y"])
    assert records(max_row_per_group(df, ["key"], ["version"])) == [
        {"key": "k", "version": 2, "note": None}
    ]
