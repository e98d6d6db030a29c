"""Test that the attention network learns from bag-level labels alone and the classifier generalizes to unseen data."""

import random
import shutil
import zlib

import numpy
import pyarrow
import pyarrow.parquet
import pytest

from deskmart.llm.attention import GatedAttention
from deskmart.llm.passages import PASSAGE_WORDS, passage_features
from deskmart.llm.quality_classifier import fit_quality_model, score_quality
from deskmart.llm.queries import quality_scores
from tests.llm.support import (
    create_documents_df,
    make_documents,
    make_edge_case_documents,
    generate_text,
    read_table_rows,
    add_conflicting_columns,
    words,
)
from tests.support import collect_by_key, create_df, records


def is_held_out(doc_id: int) -> bool:
    return zlib.crc32(str(doc_id).encode()) % 5 == 0


def generate_text_with_corrupted_passage(
    num_passages: int, corrupted_index: int | None, seed: int
) -> str:
    """Generate synthetic text, deliberately corrupting the passage at `corrupted_index` if one is given."""
    tokens = words(generate_text(num_passages * PASSAGE_WORDS, seed))
    return " ".join(
        f"{word}$$" if index // PASSAGE_WORDS == corrupted_index else word
        for index, word in enumerate(tokens)
    )


def test_gradients_equal_finite_differences():
    def compute_loss():
        scores = network.apply(features, offsets).scores
        return -numpy.mean(numpy.log(numpy.where(labels, scores, 1 - scores)))

    rng = numpy.random.default_rng(1)
    features = rng.normal(size=(9, 5))
    offsets = numpy.array([0, 1, 5, 9])
    labels = numpy.array([1, 0, 1])
    network = GatedAttention.untrained(numpy.zeros(5))
    network.weights = {
        name: rng.normal(0, 0.5, weights.shape)
        for name, weights in network.weights.items()
    }
    for name, gradient in network.gradients(features, offsets, labels).items():
        step = 1e-8 * rng.normal(size=gradient.shape)
        loss_before = compute_loss()
        network.weights[name] += step
        assert compute_loss() - loss_before == pytest.approx(
            numpy.sum(gradient * step), rel=1e-3, abs=0
        )


def test_attention_detects_corrupted_passage_at_end_of_long_document():
    rng = random.Random(1)
    labels = numpy.arange(200) % 2
    texts = [
        generate_text_with_corrupted_passage(
            6, None if is_clean else rng.randrange(6), seed
        )
        for seed, is_clean in enumerate(labels)
    ]
    network = GatedAttention.fit(*passage_features(pyarrow.array(texts)), labels)

    held_out_texts = [
        generate_text_with_corrupted_passage(30, 29, 1000),
        generate_text_with_corrupted_passage(30, None, 1001),
    ]
    result = network.apply(*passage_features(pyarrow.array(held_out_texts)))
    assert result.scores[0] < 0.3 < result.scores[1]
    assert result.attention[29] > 0.5


def test_features_are_independent_of_other_texts_in_batch():
    texts = ["a a", "a b a b a", "", generate_text(200, 1), "a"]
    batch_features, _ = passage_features(pyarrow.array(texts))
    assert numpy.array_equal(
        batch_features,
        numpy.vstack([passage_features(pyarrow.array([text]))[0] for text in texts]),
    )


def test_classifies_held_out_documents_without_label_leakage(
    spark, sample_dir, tmp_path
):
    predictions = collect_by_key(
        quality_scores(spark, sample_dir), "doc_id", "held_out", "predicted", "score"
    )
    assert all(
        row[:2] == (is_held_out(doc_id), row[2] >= 0.3)
        for doc_id, row in predictions.items()
    )
    labels = read_table_rows(sample_dir, "labels")
    for quality in (0, 1):
        held_out_ids = [
            row["doc_id"]
            for row in labels
            if row["quality"] == quality and is_held_out(row["doc_id"])
        ]
        assert (
            numpy.mean([predictions[doc_id][1] == quality for doc_id in held_out_ids])
            >= 0.9
        )

    flipped_labels = [
        row | {"quality": row["quality"] ^ is_held_out(row["doc_id"])} for row in labels
    ]
    pyarrow.parquet.write_table(
        pyarrow.Table.from_pylist(flipped_labels), tmp_path / "labels.parquet"
    )
    shutil.copy(f"{sample_dir}/documents.parquet", tmp_path)
    assert (
        collect_by_key(
            quality_scores(spark, str(tmp_path)),
            "doc_id",
            "held_out",
            "predicted",
            "score",
        )
        == predictions
    )


@pytest.mark.parametrize(
    ("limits", "passages"), [({"max_documents": 7}, 14), ({"max_passages": 9}, 8)]
)
def test_training_sample_respects_size_limits(spark, monkeypatch, limits, passages):
    monkeypatch.setattr(GatedAttention, "fit", lambda features, *_: len(features))
    docs = create_documents_df(
        spark,
        make_documents(generate_text(2 * PASSAGE_WORDS, seed) for seed in range(30)),
    )
    assert (
        fit_quality_model(
            docs, create_df(spark, doc_id=range(100), label=[1] * 100), **limits
        )
        == passages
    )


def test_handles_edge_case_rows_and_labels(spark):
    docs = add_conflicting_columns(
        create_documents_df(spark, make_edge_case_documents())
    )
    labels = create_df(
        spark,
        doc_id=[1001, 1002, 1007, 1007, 1008, None, 5],
        label=[0, None, 0, 1, 1, 1, 1],
    )
    scored_rows = records(score_quality(docs, fit_quality_model(docs, labels)))
    assert [row["doc_id"] for row in scored_rows] == [
        row["doc_id"] for row in make_edge_case_documents()
    ]
    assert all(
        0 <= row["score"] <= 1 and sum(row["attention"]) == pytest.approx(1)
        for row in scored_rows
    )
    assert (
        scored_rows[0]["score"] == pytest.approx(scored_rows[1]["score"])
        and scored_rows[0]["score"] < 0.3
    )


def test_scores_are_one_half_without_training_examples(spark):
    model = fit_quality_model(
        create_documents_df(spark, []), create_df(spark, doc_id=[1], label=[1])
    )
    assert collect_by_key(
        score_quality(
            create_documents_df(spark, make_documents(["text", None])), model
        ),
        "doc_id",
        "score",
    ) == {0: 0.5, 1: 0.5}
    assert score_quality(create_documents_df(spark, []), model).count() == 0
