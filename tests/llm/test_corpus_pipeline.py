"""Tests that each corpus pipeline stage processes the output of the previous stage."""

from collections import Counter

import corpus_pipeline
from deskmart.llm.corpus import materialize_to_scratch
from tests.llm.support import (
    create_documents_df,
    append_documents,
    document,
    make_edge_case_documents,
    generate_text,
    add_conflicting_columns,
)
from tests.support import records


def test_each_stage_produces_expected_documents(spark):
    clean_docs = [
        document(n, generate_text(200, n), source="small" if n < 5 else "web")
        for n in range(40)
    ]
    # Synthetic spam, exact-duplicate and near-duplicate documents.
    spam = document(50, "buy now " * 50)
    exact_duplicate = document(51, generate_text(200, 1).replace(" ", "\t "))
    near_duplicate = document(52, f"{generate_text(200, 2)} and a little more")
    docs = add_conflicting_columns(
        create_documents_df(spark, [*clean_docs, spam, exact_duplicate, near_duplicate])
    )
    expected_dtypes, doc_counts = docs.dtypes, {}
    for name, stage in corpus_pipeline.STAGES:
        assert docs.dtypes == expected_dtypes
        docs = materialize_to_scratch(stage(spark, docs, "unused"))
        doc_counts[name] = Counter(row["doc_id"] for row in records(docs))

    assert doc_counts["quality_rules"] == Counter([*range(40), 51, 52])
    assert doc_counts["exact_dedup"] == Counter([*range(40), 52])
    assert doc_counts["near_dedup"] == Counter(range(40))
    assert all(doc_counts["source_mixing"][doc_id] > 1 for doc_id in range(5))
    assert {doc_counts["source_mixing"][doc_id] for doc_id in range(5, 40)} == {0, 1}
    assert doc_counts["piece_encoding"] == doc_counts["source_mixing"]
    assert all(len(row["ids"]) == row["n_tokens"] > 200 for row in records(docs))


def test_handles_edge_case_documents(spark, tmp_path):
    rows = [row | {"source": None} for row in make_edge_case_documents()]
    encoded = corpus_pipeline.run(spark, append_documents(tmp_path, rows))
    assert Counter(row["doc_id"] for row in records(encoded)) == {
        1004: 1,
        1007: 1,
        1008: 2,
        None: 1,
    }


def test_empty_input_returns_no_rows(spark, tmp_path):
    assert corpus_pipeline.run(spark, append_documents(tmp_path, [])).count() == 0
