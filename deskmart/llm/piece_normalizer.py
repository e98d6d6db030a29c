"""SentencePiece text normalisation that tracks the source offset of each output byte."""

from collections.abc import Iterator

import numpy as np

WORD_MARK = "▁"

# Protobuf field numbers in the model file: two submessages, followed by their fields.
_TRAINER_SPEC, _NORMALIZER_SPEC = 2, 3
_SPACE_AS_SUFFIX = 24
_CHARACTER_MAP, _DUMMY_PREFIX, _SQUEEZE_SPACES = 2, 3, 4

# Append to a serialised model to disable normalisation: protobuf keeps the last value of a duplicated field.
NO_NORMALIZATION = bytes(
    [
        _NORMALIZER_SPEC << 3 | 2,
        6,
        _CHARACTER_MAP << 3 | 2,
        0,
        _DUMMY_PREFIX << 3,
        0,
        _SQUEEZE_SPACES << 3,
        0,
    ]
)

_SPACE = ord(" ")
_WORD_MARK_BYTES = WORD_MARK.encode()


class CharacterMap:
    """A compiled character map: a double-array trie over UTF-8 whose leaves point into a list of replacements."""

    def __init__(self, compiled: bytes):
        trie_bytes = int.from_bytes(compiled[:4], "little")
        units = np.frombuffer(compiled, "<u4", trie_bytes // 4, 4).astype(np.int64)
        self._labels = units & 0x800000FF
        self._jumps = (units >> 10) << ((units & 0x200) >> 6)
        self._ends_a_key = (units & 0x100) > 0
        self._values = units & 0x7FFFFFFF
        self._replacements = compiled[4 + trie_bytes :]

    def rewrite(self, source: bytes) -> tuple[np.ndarray, np.ndarray, int]:
        """Apply longest-match replacements from left to right.

        Returns the output bytes, their source offsets, and the offset of the first match with an
        empty replacement (`len(source)` if there is none).
        """
        data = np.frombuffer(source, np.uint8)
        lengths, values = self._longest_keys(data)
        char_starts = _character_starts(data)
        parts = []
        offsets = []
        cursor = 0
        first_deletion = len(source)
        for start in np.flatnonzero(lengths).tolist():
            if start >= cursor:
                replacement = self._replacements[
                    values[start] : self._replacements.index(0, values[start])
                ]
                parts += [source[cursor:start], replacement]
                offsets += [
                    char_starts[cursor:start],
                    np.full(len(replacement), start, np.int32),
                ]
                cursor = start + lengths[start]
                first_deletion = (
                    first_deletion if replacement else min(first_deletion, start)
                )
        rewritten = np.frombuffer(b"".join([*parts, source[cursor:]]), np.uint8)
        return (
            rewritten,
            np.concatenate([*offsets, char_starts[cursor:]]),
            first_deletion,
        )

    def _longest_keys(self, data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the length and value of the longest match at each offset, using a vectorised trie traversal."""
        lengths, values = np.zeros((2, len(data)), np.int64)
        starts = np.arange(len(data))
        nodes = np.full(len(data), self._jumps[0])
        depth = 0
        while len(starts):
            next_bytes = data.take(starts + depth, mode="clip")
            children = nodes ^ next_bytes
            is_match = (self._labels[children] == next_bytes) & (
                starts + depth < len(data)
            )
            starts = starts[is_match]
            children = children[is_match]
            depth = depth + 1
            nodes = children ^ self._jumps[children]
            is_key = self._ends_a_key[children]
            lengths[starts[is_key]], values[starts[is_key]] = (
                depth,
                self._values[nodes[is_key]],
            )
        return lengths, values


class Normalizer:
    """Normalises text using a model's normaliser spec. Word boundary markers are emitted as plain spaces."""

    def __init__(self, model: bytes):
        if _parse_submessage(model, _TRAINER_SPEC).get(_SPACE_AS_SUFFIX):
            raise ValueError(
                "models that put the word mark after the word are not supported"
            )
        spec = _parse_submessage(model, _NORMALIZER_SPEC)
        self._map = (
            CharacterMap(spec[_CHARACTER_MAP]) if spec.get(_CHARACTER_MAP) else None
        )
        self._adds_prefix = spec.get(_DUMMY_PREFIX, True)
        self._squeezes = spec.get(_SQUEEZE_SPACES, True)

    def normalize(self, source: bytes) -> tuple[bytes, np.ndarray]:
        """Return the normalised text and each byte's offset in `source`, plus a final end offset."""
        if self._map:
            data, offsets, first_deletion = self._map.rewrite(source)
        else:
            data = np.frombuffer(source, np.uint8)
            offsets = _character_starts(data)
            first_deletion = len(source)
        if self._squeezes:
            is_space = data == _SPACE
            data, offsets = _delete_bytes(
                data, offsets, is_space & np.r_[True, is_space][:-1]
            )
        if _WORD_MARK_BYTES in data.tobytes():
            data, offsets = _replace_marks_with_spaces(data, offsets)

        text = data.tobytes()
        offsets = np.append(offsets, np.int32(len(source)))
        if self._adds_prefix and source:
            # The dummy prefix has an empty source span unless text was deleted before the first word.
            text = b" " + text
            offsets = np.concatenate([offsets[:1].clip(max=first_deletion), offsets])
        if self._squeezes:
            text = text.rstrip(b" ")
        return text, offsets[: len(text) + 1]


def _character_starts(data: np.ndarray) -> np.ndarray:
    """Return the start offset of the UTF-8 character that contains each byte."""
    return np.maximum.accumulate(
        np.arange(len(data), dtype=np.int32) * ((data & 0xC0) != 0x80)
    )


def _delete_bytes(
    data: np.ndarray, offsets: np.ndarray, to_delete: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    return np.delete(data, to_delete), np.delete(offsets, to_delete)


def _replace_marks_with_spaces(
    data: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    mark_starts = np.flatnonzero(
        (data[:-2] == _WORD_MARK_BYTES[0])
        & (data[1:-1] == _WORD_MARK_BYTES[1])
        & (data[2:] == _WORD_MARK_BYTES[2])
    )
    replaced = data.copy()
    replaced[mark_starts] = _SPACE
    return _delete_bytes(replaced, offsets, np.r_[mark_starts + 1, mark_starts + 2])


def _parse_submessage(model: bytes, field_number: int) -> dict[int, int | bytes]:
    return dict(
        _iter_proto_fields(
            b"".join(
                value
                for field, value in _iter_proto_fields(model)
                if field == field_number
            )
        )
    )


def _iter_proto_fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Yield (field number, value) pairs from a serialised protobuf message."""
    cursor = 0

    def read_varint() -> int:
        nonlocal cursor
        value = shift = 0
        while True:
            byte, cursor = message[cursor], cursor + 1
            value, shift = value | (byte & 0x7F) << shift, shift + 7
            if byte < 0x80:
                return value

    while cursor < len(message):
        field_number, wire_type = divmod(read_varint(), 8)
        if wire_type == 0:
            yield field_number, read_varint()
        else:
            size = read_varint() if wire_type == 2 else {1: 8, 5: 4}[wire_type]
            cursor += size
            yield field_number, message[cursor - size : cursor]
