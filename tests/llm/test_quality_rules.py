"""Test the quality rules: metrics against a pure-Python reference, threshold boundaries and the query plan."""

import random
import re
from collections import Counter

from deskmart.llm.quality_rules import QualityRule, drop_low_quality, evaluate_quality
from deskmart.llm.queries import quality_verdicts
from tests.llm.support import (
    create_documents_df,
    append_documents,
    make_documents,
    make_edge_case_documents,
    generate_text,
    read_table_rows,
    add_conflicting_columns,
    words,
)
from tests.support import assert_same_rows, collect_by_key, get_query_plan, records


def counted(row: dict) -> dict:
    tokens = words(row["text"])
    lines = [line for line in (row["text"] or "").split("\n") if words(line)]
    ngrams = [tuple(tokens[start : start + 5]) for start in range(len(tokens) - 4)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        start + offset
        for start, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for offset in range(5)
    }
    return {
        "doc_id": row["doc_id"],
        "n_words": len(tokens),
        "word_chars": sum(map(len, tokens)),
        "n_symbols": len(re.findall("[#*$%&|<>]", row["text"] or "")),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": len(repeated_positions),
        "base_failed": len(tokens) < 10
        or 100 * len(repeated_positions) > 20 * len(tokens),
    }


def test_metrics_match_python_reference(spark, sample_dir, tmp_path):
    rng = random.Random(1)
    repetitive_texts = [
        "".join(rng.choices(["a ", "a ", "a\n", "b\t", "<\r\n"], k=length))
        for length in range(80)
    ]
    rows = [
        *read_table_rows(sample_dir),
        *make_edge_case_documents(),
        *make_documents(repetitive_texts),
    ]
    expected = list(map(counted, rows))
    assert_same_rows(
        records(
            quality_verdicts(spark, append_documents(tmp_path, rows)).select(
                *expected[0]
            )
        ),
        expected,
    )


def test_reports_each_violated_rule_by_name(spark):
    # The low-quality texts are synthetic test data.
    clean_text = generate_text(100, 1)
    lines = [generate_text(10, seed) for seed in range(10)]
    texts_by_rule = {
        "length": generate_text(9, 1),
        "repeated_passages": f"{clean_text} {generate_text(20, 1)}",
        "word_length": clean_text.replace("a", "a" * 20),
        "symbols": clean_text.replace(" ", "# ", 11),
        "capitals": clean_text.upper().replace("THE", "the"),
        "stop_words": clean_text.replace("the", "thy"),
        "repeated_lines": clean_text + "\nagain" * 4,
        "bullet_lines": "\n".join(f"• {line}" for line in lines),
        "cut_off_lines": "... \n".join(lines),
    }
    actual = collect_by_key(
        evaluate_quality(
            create_documents_df(
                spark, make_documents([*texts_by_rule.values(), clean_text])
            )
        ),
        "doc_id",
        "broken_rules",
        "kept",
    )
    assert actual == dict(
        enumerate([*(([name], False) for name in texts_by_rule), ([], True)])
    )


def test_ratio_thresholds_are_inclusive(spark):
    docs = create_documents_df(
        spark,
        make_documents(
            "#" * num_symbols + generate_text(100, 1) for num_symbols in (28, 29, 30)
        ),
    )
    rules = [QualityRule("exactly", "n_symbols", per="n_words", least=0.29, most=0.29)]
    assert collect_by_key(evaluate_quality(docs, rules), "doc_id", "kept") == {
        0: False,
        1: True,
        2: False,
    }


def test_non_base_rules_keep_high_quality_and_drop_most_low_quality_documents(
    spark, sample_dir
):
    results = collect_by_key(
        quality_verdicts(spark, sample_dir), "doc_id", "base_failed", "kept"
    )
    outcome_counts = Counter(
        (label["quality"], *results[label["doc_id"]])
        for label in read_table_rows(sample_dir, "labels")
    )
    assert outcome_counts[1, False, False] == 0
    assert outcome_counts[0, False, True] < 0.1 * outcome_counts[0, False, False]


def test_filter_keeps_full_rows_without_shuffle_explode_or_python_udfs(spark):
    docs = add_conflicting_columns(
        create_documents_df(spark, make_edge_case_documents())
    ).coalesce(2)
    filtered_df = drop_low_quality(docs)
    assert_same_rows(
        records(filtered_df),
        [row for row in records(docs) if len(words(row["text"])) >= 60],
    )
    assert not re.search(
        "Exchange|Generate|Python",
        get_query_plan(filtered_df) + get_query_plan(evaluate_quality(docs)),
    )


def test_handles_empty_input(spark):
    assert (
        evaluate_quality(create_documents_df(spark, [])).count()
        == drop_low_quality(create_documents_df(spark, [])).count()
        == 0
    )
