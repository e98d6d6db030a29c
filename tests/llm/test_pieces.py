"""Test token IDs, spans and decoded text against the sentencepiece library under several normalizer settings."""

import hashlib
import os
from pathlib import Path

import pyarrow
import pytest
import sentencepiece
from hypothesis import given, settings, strategies
from pyspark.sql.functions import col, when

from deskmart.llm.pieces import DEFAULT_MODEL, PieceCodec, decode_pieces, encode_pieces
from deskmart.llm.queries import piece_digests
from tests.llm.support import (
    create_documents_df,
    append_documents,
    make_documents,
    make_edge_case_documents,
    read_table_rows,
    add_conflicting_columns,
)
from tests.support import assert_same_rows, collect_by_key, records

MODEL = (Path(os.environ["TOKENIZER_DIR"]) / DEFAULT_MODEL).read_bytes()

# Ordinary characters mixed with ones that normalization expands, composes, deletes or replaces with spaces.
FRAGMENTS = [*"aeE  \t\n\r\0\x01\xa0̣́​　▁ﬁ½㍿Ａｶﾞ각¨😀日�", "the", "<s>", "가"]
TEXT_STRATEGY = strategies.lists(strategies.sampled_from(FRAGMENTS), max_size=25).map(
    "".join
)


def encode_protobuf_field(field_number: int, payload: bytes) -> bytes:
    size = len(payload)
    return (
        bytes(
            [
                field_number << 3 | 2,
                size & 0x7F | 0x80,
                size >> 7 & 0x7F | 0x80,
                size >> 14,
            ]
        )
        + payload
    )


def build_model_with_normalizer(
    rule_name: str | None, add_dummy_prefix: bool, remove_extra_whitespaces: bool
) -> bytes:
    """Build a model with the default vocabulary and, optionally, one of the library's precompiled character maps."""
    charsmap = (
        (
            Path(sentencepiece.__file__).parent / "package_data" / f"{rule_name}.bin"
        ).read_bytes()
        if rule_name
        else b""
    )
    return MODEL + encode_protobuf_field(
        3,
        encode_protobuf_field(2, charsmap)
        + bytes([3 << 3, add_dummy_prefix, 4 << 3, remove_extra_whitespaces]),
    )


@pytest.fixture(
    scope="module",
    params=[
        (None, True, False),
        (None, True, True),
        ("nmt_nfkc", True, True),
        ("nmt_nfkc_cf", False, False),
    ],
    ids=str,
)
def rivals(request):
    model = build_model_with_normalizer(*request.param)
    return PieceCodec(model), sentencepiece.SentencePieceProcessor(model_proto=model)


@settings(deadline=None, max_examples=300)
@given(
    texts=strategies.lists(
        TEXT_STRATEGY | strategies.text(max_size=10), min_size=1, max_size=4
    )
)
def test_ids_spans_and_decoding_match_sentencepiece(rivals, texts):
    codec, reference = rivals
    encoded = codec.encode(pyarrow.array(texts))
    for text, actual in zip(texts, pyarrow.table(encoded).to_pylist()):
        expected = reference.encode_as_offset_mapping(text.encode())
        assert actual["ids"] == expected["ids"]
        assert list(zip(actual["starts"], actual["ends"])) == expected["offsets"]
    assert codec.decode(encoded["ids"]).to_pylist() == [
        reference.decode(reference.encode(text)) for text in texts
    ]


def test_spans_are_byte_offsets_into_original_text(spark, tmp_path):
    (tmp_path / "folding.model").write_bytes(
        build_model_with_normalizer("nmt_nfkc_cf", True, True)
    )
    text = "  ＴＨＥ \t ﬁrst  "
    row = encode_pieces(
        create_documents_df(spark, make_documents([text])),
        str(tmp_path / "folding.model"),
    ).first()
    assert [
        text.encode()[start:end].decode() for start, end in zip(row.starts, row.ends)
    ] == ["ＴＨＥ", " \t ﬁrst"]


def test_digests_match_reference_on_sample_data_and_edge_cases(
    spark, sample_dir, tmp_path
):
    def compute_expected_digests(row):
        ids = reference.encode(row["text"] or "")
        return {
            "doc_id": row["doc_id"],
            "n_tokens": len(ids),
            "ids_sha256": hashlib.sha256(",".join(map(str, ids)).encode()).hexdigest(),
            "decoded_sha256": hashlib.sha256(
                reference.decode(ids).encode()
            ).hexdigest(),
            "spanned_bytes": len((row["text"] or "").encode()),
        }

    reference = sentencepiece.SentencePieceProcessor(model_proto=MODEL)
    rows = [*read_table_rows(sample_dir), *make_edge_case_documents()]
    assert_same_rows(
        records(piece_digests(spark, append_documents(tmp_path, rows))),
        map(compute_expected_digests, rows),
    )


def test_stored_ids_decode_to_original_text(spark):
    texts = ["Two  spaces,\na line 😀", "", "lost"]
    encoded = encode_pieces(
        add_conflicting_columns(create_documents_df(spark, make_documents(texts)))
    )
    decoded = decode_pieces(
        encoded.withColumn("ids", when(col("doc_id") < 2, col("ids")))
    )
    assert collect_by_key(decoded, "doc_id", "decoded") == {0: texts[0], 1: "", 2: None}


def test_handles_empty_input_and_raises_on_missing_model(spark, tmp_path):
    assert decode_pieces(encode_pieces(create_documents_df(spark, []))).count() == 0
    with pytest.raises(FileNotFoundError):
        encode_pieces(create_documents_df(spark, []), str(tmp_path / "absent.model"))
