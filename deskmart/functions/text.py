"""Unicode-aware expressions for free text. Each processes the full string in linear time."""

from deskmart.functions.expressions import literal

_LONG_TEXT_BYTES = 256

_LETTER = r"\p{L}\p{M}"
_WORD = rf"(?<![{_LETTER}\p{{N}}])[{_LETTER}]++(?!\p{{N}})"
_SENTENCE_END = r"[.!?;]\s|[\r\n。！？]"
_DOT_ABOVE = "\N{COMBINING DOT ABOVE}"


def fingerprint(text: str) -> str:
    """Return a compact equality key for a string, to avoid shuffling long values.

    Long strings are hashed in full with SHA-256. Short strings are kept, with a prefix that
    prevents collisions with a digest.
    """
    return f"if(octet_length({text}) < {_LONG_TEXT_BYTES}, concat('=', {text}), sha2({text}, 256))"


def fold_case(text: str) -> str:
    """Case-fold text to lowercase for case-insensitive comparison."""
    # The round trip through uppercase also matches ß with SS; removing the combining dot matches İ with i.
    return f"replace(lower(upper(lower({text}))), {literal(_DOT_ABOVE)})"


def words(text: str) -> str:
    """Tokenize text into words; an empty array for null.

    Alphanumeric codes and numbers are excluded: each is rare, but together they would dominate the vocabulary.
    """
    return f"regexp_extract_all(coalesce({text}, ''), {literal(_WORD)}, 0)"


def split_sentences(text: str) -> str:
    """Split text on sentence boundaries and line breaks."""
    return f"split({text}, {literal(_SENTENCE_END)})"


def word_ngrams(tokens: str, n: int) -> str:
    """Return space-separated word n-grams. Fewer than `n` tokens produce a single shorter n-gram."""
    start_positions = f"sequence(1, greatest(size({tokens}) - {n - 1}, 1))"
    return f"transform({start_positions}, place -> array_join(slice({tokens}, place, {n}), ' '))"
