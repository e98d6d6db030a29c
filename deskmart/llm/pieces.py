"""SentencePiece encoding with byte offsets that map each piece back to the original text.

Text is normalised with the model's compiled character map while tracking its alignment to the source.
The model then tokenises the result with its own normalisation disabled, and the alignment maps piece
boundaries back to source offsets. Partitions are processed independently, without a shuffle.
"""

import os
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from sentencepiece import SentencePieceProcessor

from deskmart.llm.arrays import (
    to_list_array,
    sizes_to_offsets,
    owners,
    slice_text_batches,
)
from deskmart.llm.corpus import id_field_ddl, text_or_empty
from deskmart.llm.piece_normalizer import NO_NORMALIZATION, WORD_MARK, Normalizer
from deskmart.sources.folders import Folder

DEFAULT_MODEL = "piece_bpe_32k.model"


class PieceCodec:
    """Encodes and decodes Arrow text arrays with a SentencePiece model."""

    def __init__(self, model: bytes):
        self._normalizer = Normalizer(model)
        self._decoder = SentencePieceProcessor(model_proto=model)
        self._cutter = SentencePieceProcessor(model_proto=model + NO_NORMALIZATION)
        ids = list(range(self._cutter.vocab_size()))
        surfaces = [_piece_to_bytes(piece) for piece in self._cutter.id_to_piece(ids)]
        self._lengths = np.where(
            self._cutter.is_byte(ids), 1, list(map(len, surfaces))
        ).astype(np.int32)
        self._pieces_span_words = any(
            b" " in surface.lstrip(b" ") for surface in surfaces
        )

    def encode(self, texts: pa.Array) -> dict[str, pa.ListArray]:
        """Encode non-null texts into piece `ids` and their UTF-8 byte offsets, `starts` and `ends`."""
        normalised, alignments = zip(
            *map(self._normalizer.normalize, texts.cast(pa.large_binary()).to_pylist())
        )
        text_offsets = sizes_to_offsets(np.array(list(map(len, normalised))))
        ids, lengths = self._cut(b"".join(normalised), text_offsets)
        piece_offsets = sizes_to_offsets(lengths)
        list_offsets = np.searchsorted(piece_offsets, text_offsets)

        # Shift by the text index, because each alignment has one extra entry for its end offset.
        source_offsets = np.concatenate(alignments)
        starts = piece_offsets[:-1] + owners(list_offsets)
        columns = {
            "ids": ids,
            "starts": source_offsets[starts],
            "ends": source_offsets[starts + lengths],
        }
        return {
            name: to_list_array(values, list_offsets)
            for name, values in columns.items()
        }

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """Decode each list of piece IDs into text, preserving nulls."""
        texts = (
            (
                self._decoder.decode(row.values.to_numpy().tolist())
                if row.is_valid
                else None
            )
            for row in ids
        )
        return pa.array(texts, pa.string())

    def _cut(
        self, text: bytes, text_offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each piece's ID and byte length. Each distinct word is tokenised once, unless pieces can span words."""
        is_boundary = np.zeros(len(text) + 1, bool)
        if not self._pieces_span_words:
            is_space = np.frombuffer(text, np.uint8) == ord(" ")
            is_boundary[1:-1] = is_space[1:] & ~is_space[:-1]
        is_boundary[text_offsets] = True
        offsets = np.flatnonzero(is_boundary)
        words = pa.LargeStringArray.from_buffers(
            len(offsets) - 1, pa.py_buffer(offsets), pa.py_buffer(text)
        )
        dict_encoded = words.dictionary_encode()
        distinct_words = dict_encoded.dictionary.to_pylist()

        def expand_to_text_order(per_word: list[list[int]]) -> np.ndarray:
            return (
                pa.array(per_word, pa.list_(pa.int32()))
                .take(dict_encoded.indices)
                .flatten()
                .to_numpy()
            )

        ids = expand_to_text_order(self._cutter.encode(distinct_words, num_threads=1))
        if self._cutter.unk_id() not in ids:
            return ids, self._lengths[ids]
        # Models without byte fallback emit the unknown piece, which can cover text of any length.
        pieces = self._cutter.encode(distinct_words, out_type=str, num_threads=1)
        return ids, expand_to_text_order(
            [[len(_piece_to_bytes(piece)) for piece in word] for word in pieces]
        )


def encode_pieces(
    docs: DataFrame, model_path: str | None = None, round_trip: bool = False
) -> DataFrame:
    """Tokenise each row's full text, returning `doc_id`, piece `ids`, and byte offsets `starts` and `ends`.

    IDs match the sentencepiece library's output, without BOS or EOS tokens. If one character produces
    several pieces, the last gets its span and the others get empty spans. If `round_trip` is set,
    the IDs are also decoded into a `decoded` column. The model defaults to `DEFAULT_MODEL` in the
    directory given by the TOKENIZER_DIR environment variable.

    Null or empty text produces no pieces. Duplicate rows and null document IDs are preserved, other
    columns are ignored, and empty input returns no rows.
    """
    model = _broadcast_model(docs.sparkSession, model_path)
    fields = [
        id_field_ddl(docs),
        "ids array<int>",
        "starts array<int>",
        "ends array<int>",
    ]
    schema = ", ".join([*fields, "decoded string"] if round_trip else fields)
    texts = docs.select("doc_id", text_or_empty().alias("text"))
    return texts.mapInArrow(
        partial(_encode, model=model, round_trip=round_trip), schema
    )


def decode_pieces(encoded: DataFrame, model_path: str | None = None) -> DataFrame:
    """Decode each row's `ids`, returning `doc_id` and the `decoded` text (null if `ids` is null)."""
    model = _broadcast_model(encoded.sparkSession, model_path)
    schema = f"{id_field_ddl(encoded)}, decoded string"
    return encoded.select("doc_id", "ids").mapInArrow(
        partial(_decode, model=model), schema
    )


def _broadcast_model(spark: SparkSession, model_path: str | None) -> Broadcast:
    folder, filename = os.path.split(
        model_path
        or f"file:{os.path.abspath(os.environ['TOKENIZER_DIR'])}/{DEFAULT_MODEL}"
    )
    model = Folder(spark, folder or ".").read(filename)
    if not model:
        raise FileNotFoundError(f"{folder} has no model {filename}")
    return spark.sparkContext.broadcast(model)


def _encode(
    batches: Iterator[pa.RecordBatch], model: Broadcast, round_trip: bool
) -> Iterator[pa.RecordBatch]:
    codec = PieceCodec(model.value)
    for batch in slice_text_batches(batches):
        columns = {"doc_id": batch["doc_id"]} | codec.encode(batch["text"])
        if round_trip:
            columns["decoded"] = codec.decode(columns["ids"])
        yield pa.record_batch(columns)


def _decode(
    batches: Iterator[pa.RecordBatch], model: Broadcast
) -> Iterator[pa.RecordBatch]:
    codec = PieceCodec(model.value)
    for batch in batches:
        yield pa.record_batch(
            {"doc_id": batch["doc_id"], "decoded": codec.decode(batch["ids"])}
        )


def _piece_to_bytes(piece: str) -> bytes:
    return piece.replace(WORD_MARK, " ").encode()
