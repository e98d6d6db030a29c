"""Test language identification on unseen texts, unknown languages and two-script languages, using synthetic text."""

import zlib

import numpy
import pytest

from deskmart.llm.language_id import fit_language_model, identify_languages
from deskmart.llm.queries import document_languages
from tests.llm.support import (
    create_documents_df,
    append_documents,
    document,
    make_documents,
    make_edge_case_documents,
    generate_text,
    read_table_rows,
    add_conflicting_columns,
)
from tests.support import collect_by_key, records

LATIN = "etaoinshrdlu"
CYRILLIC = "етаоинсхрдлу"
GREEK = "εταοινσχρδλυ"
HEBREW = "אבגדהוזחטיכל"


def generate_text_in_alphabet(alphabet: str, seed: int, length: int = 60) -> str:
    return generate_text(length, seed).translate(str.maketrans(LATIN, alphabet))


@pytest.fixture(scope="module")
def examples(spark):
    scripts = [("two", LATIN), ("two", CYRILLIC), ("one", GREEK)] * 20
    return create_documents_df(
        spark,
        [
            document(n, generate_text_in_alphabet(alphabet, n), lang)
            for n, (lang, alphabet) in enumerate(scripts)
        ],
    )


@pytest.fixture(scope="module")
def model(examples):
    return fit_language_model(examples)


def test_two_script_language_has_centroid_near_each_script(examples, model):
    single_centroid_model = fit_language_model(examples, centroids_per_language=1)
    for alphabet in (LATIN, CYRILLIC):
        prediction, baseline = (
            classifier.predict(generate_text_in_alphabet(alphabet, 100))
            for classifier in (model, single_centroid_model)
        )
        assert (
            prediction["language"] == "two"
            and prediction["similarity"] > baseline["similarity"] + 0.1
        )


def test_rejects_unknown_language_but_reports_nearest(model):
    prediction = model.predict(generate_text_in_alphabet(HEBREW, 100))
    assert (
        prediction["rejected"]
        and prediction["language"] == "und"
        and prediction["nearest"] in ("one", "two")
    )


def test_prediction_uses_full_text_not_just_prefix(model):
    assert (
        model.predict(
            f"{generate_text_in_alphabet(LATIN, 1, 300)} {generate_text_in_alphabet(GREEK, 2, 5000)}"
        )["nearest"]
        == "one"
    )


def test_training_sample_respects_max_examples_per_language(examples):
    assert (
        fit_language_model(examples, 10, max_examples_per_language=3).languages
        == ["one"] * 3 + ["two"] * 3
    )


def test_classifies_held_out_documents_without_label_leakage(
    spark, sample_dir, tmp_path
):
    rows = read_table_rows(sample_dir)
    held_out_rows = [
        row for row in rows if zlib.crc32(str(row["doc_id"]).encode()) % 3 == 1
    ]
    predictions = collect_by_key(
        document_languages(spark, sample_dir).filter("held_out"),
        "doc_id",
        "lang_pred",
        "score",
    )
    assert len(predictions) == len(held_out_rows)
    assert (
        numpy.mean(
            [predictions[row["doc_id"]][0] == row["lang"] for row in held_out_rows]
        )
        > 0.98
    )

    data_dir = append_documents(
        tmp_path,
        [row | {"lang": "xx"} if row["doc_id"] in predictions else row for row in rows],
    )
    assert (
        collect_by_key(
            document_languages(spark, data_dir).filter("held_out"),
            "doc_id",
            "lang_pred",
            "score",
        )
        == predictions
    )


def test_only_texts_without_letters_have_no_nearest_language(strained_spark):
    rows = [
        *make_edge_case_documents(),
        *make_documents(["12 ½ _ 😀", "a", "語"]),
        document(5, "123", lang="digits"),
    ]
    docs = add_conflicting_columns(create_documents_df(strained_spark, rows))
    for row, prediction in zip(
        rows, records(identify_languages(docs, fit_language_model(docs))), strict=True
    ):
        has_letter = any(map(str.isalpha, row["text"] or ""))
        assert (prediction["doc_id"], prediction["nearest"]) == (
            row["doc_id"],
            "en" if has_letter else "und",
        )
        assert 0 <= prediction["similarity"] <= has_letter


def test_handles_empty_training_set_and_empty_input(spark):
    empty_model = fit_language_model(create_documents_df(spark, []))
    assert empty_model.predict("some text")["nearest"] == "und"
    assert identify_languages(create_documents_df(spark, []), empty_model).count() == 0
