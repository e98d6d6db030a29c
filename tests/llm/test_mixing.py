"""Test that the mixing exponent reaches the target entropy and sampled blocks match the weights within the budget."""

import math
import random
import re
from collections import Counter
from itertools import groupby

import pytest
from pyspark.sql.functions import col

from deskmart.llm.mixing import MIX_COLUMNS, MixConfig, mix_sources, source_quotas
from tests.llm.support import (
    create_documents_df,
    document,
    make_documents,
    make_edge_case_documents,
    generate_text,
    add_conflicting_columns,
    words,
)
from tests.support import (
    assert_same_rows,
    collect_by_key,
    create_df,
    get_query_plan,
    records,
)

SOURCE_TOKEN_COUNTS = {"web": 900_000, "books": 90_000, "code": 9_000, None: 1_000}
MAX_DOCUMENT_TOKENS = 30
ROWS = [
    document(
        doc_id,
        generate_text(random.Random(doc_id).randint(1, MAX_DOCUMENT_TOKENS), doc_id),
        source=source,
    )
    for doc_id, source in enumerate(["web"] * 600 + ["books"] * 120 + [None] * 60)
]
RECIPE = MixConfig(block_tokens=100)


def compute_quotas(spark, token_counts: dict, config: MixConfig) -> list[dict]:
    return records(
        source_quotas(
            create_df(
                spark,
                source=list(token_counts),
                source_tokens=list(token_counts.values()),
            ),
            config,
        )
    )


def count_tokens_by_source(rows: list[dict]) -> Counter:
    return Counter(row["source"] for row in rows for _ in words(row["text"]))


@pytest.fixture(scope="module")
def mixed(spark) -> list[dict]:
    return records(
        mix_sources(create_documents_df(spark, ROWS), RECIPE).orderBy(
            "progress", "draw"
        )
    )


def test_weights_are_power_scaled_shares_with_target_entropy(spark):
    quotas = compute_quotas(
        spark, SOURCE_TOKEN_COUNTS, MixConfig(target_entropy=0.7, max_epochs=1000)
    )
    weights, powers = zip(
        *(
            (row["source_weight"], row["source_tokens"] ** row["exponent"])
            for row in quotas
        )
    )
    assert weights == pytest.approx([power / sum(powers) for power in powers])
    assert -sum(weight * math.log(weight) for weight in weights) == pytest.approx(
        0.7 * math.log(4)
    )


def test_max_epochs_takes_precedence_over_target_entropy(spark):
    quotas = compute_quotas(
        spark, SOURCE_TOKEN_COUNTS, MixConfig(target_entropy=1, max_epochs=3)
    )
    assert 2.99 < max(row["quota"] / row["source_tokens"] for row in quotas) <= 3


def test_mix_above_target_entropy_is_unchanged(spark):
    assert {
        row["source"]: row["quota"]
        for row in compute_quotas(
            spark, SOURCE_TOKEN_COUNTS, MixConfig(target_entropy=0.1)
        )
    } == SOURCE_TOKEN_COUNTS


def test_rejects_token_budget_exceeding_max_epochs(spark):
    with pytest.raises(ValueError, match="cannot fill"):
        compute_quotas(
            spark, SOURCE_TOKEN_COUNTS, MixConfig(max_epochs=2, token_budget=2_000_001)
        )


def test_each_source_fills_quota_within_one_document_and_samples_evenly(spark, mixed):
    sampled_tokens = count_tokens_by_source(mixed)
    sample_counts = Counter(row["doc_id"] for row in mixed)
    for source in compute_quotas(spark, count_tokens_by_source(ROWS), RECIPE):
        assert (
            source["quota"] - MAX_DOCUMENT_TOKENS
            < sampled_tokens[source["source"]]
            <= source["quota"]
        )
        epochs = source["quota"] // source["source_tokens"]
        assert {
            sample_counts[row["doc_id"]]
            for row in ROWS
            if row["source"] == source["source"]
        } == {epochs, epochs + 1}


def test_blocks_are_contiguous_reshuffled_each_epoch_and_interleaved(mixed):
    blocks = [
        block
        for block, _ in groupby(
            (row["source"], row["epoch"], row["block"]) for row in mixed
        )
    ]
    assert len(blocks) == len(set(blocks))
    first_epoch, second_epoch = (
        [block for *source_epoch, block in blocks if source_epoch == [None, epoch]]
        for epoch in (0, 1)
    )
    assert first_epoch != second_epoch and sorted(first_epoch) == sorted(second_epoch)

    first_half_tokens = count_tokens_by_source(
        [row for row in mixed if row["progress"] < 0.5]
    )
    total_tokens = count_tokens_by_source(mixed)
    assert all(
        0.25 < first_half_tokens[source] / total_tokens[source] < 0.75
        for source in total_tokens
    )


def test_mix_is_independent_of_row_order_and_plan_and_avoids_python_udfs(
    strained_spark, mixed
):
    result_df = mix_sources(create_documents_df(strained_spark, ROWS[::-1]), RECIPE)
    assert_same_rows(records(result_df), mixed)
    assert not re.search("Python|Cartesian|NestedLoop", get_query_plan(result_df))


def test_full_epoch_preserves_edge_case_rows_and_extra_columns(spark):
    docs = add_conflicting_columns(
        create_documents_df(
            spark, [*make_edge_case_documents(), document(1, "", source="no tokens")]
        )
    )
    result_df = mix_sources(docs, MixConfig(target_entropy=0))
    assert_same_rows(
        records(result_df.drop(*MIX_COLUMNS)), records(docs.drop(*MIX_COLUMNS))[:-1]
    )


def test_accepts_token_count_column_and_empty_texts_start_no_extra_epoch(spark):
    docs = create_documents_df(spark, make_documents(["12345", "123", *[None] * 20]))
    result_df = mix_sources(docs, MixConfig(token_budget=24), tokens=col("n_chars"))
    assert collect_by_key(
        result_df.groupBy("doc_id").count(), "doc_id", "count"
    ) == dict.fromkeys(range(22), 3)


def test_handles_empty_input(spark):
    assert mix_sources(create_documents_df(spark, [])).count() == 0
