"""Rule-based quality filtering, with threshold rules compiled into a single Spark projection.

Every metric is a built-in expression over a single document's text, so filtering needs no shuffle
or Python UDF. The rule types follow Rae et al., "Scaling language models" (2021).
"""

from collections.abc import Sequence
from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    col,
    concat_ws,
    flatten,
    get,
    length,
    lit,
    regexp_count,
    rtrim,
    sequence,
    shiftleft,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from deskmart.llm.corpus import WORD, let, text_or_empty, split_on_whitespace

REPEAT_WINDOW = 5

# The most common function words in English, German, French and Spanish, one language per line.
DEFAULT_STOP_WORDS = """
    the of and to a in is that it for on was with as be by this are at from have not or an
    der die und den von zu das mit sich für des auf ist im nicht dem ein eine als auch
    de la le et les en un du que une est pour qui dans au par sur pas avec il
    el y los se del las por con una no para su es al lo como
""".split()


@dataclass(frozen=True)
class QualityRule:
    """A document passes if `least <= measure / per <= most`, or if it has fewer than `from_words` words."""

    name: str
    measure: str
    per: str | None = None
    least: float | None = None
    most: float | None = None
    from_words: int = 0

    def is_broken(self, metrics: Column) -> Column:
        """Return whether the rule fails. Uses integer arithmetic so that 0/0 and ratios exactly at a threshold pass."""

        def compare_to_threshold(threshold: float) -> Column:
            fraction = Fraction(str(threshold))
            return (
                metrics[self.measure] * fraction.denominator
                - fraction.numerator * divisor
            )

        divisor = metrics[self.per] if self.per else lit(1)
        too_low = (
            lit(False) if self.least is None else compare_to_threshold(self.least) < 0
        )
        too_high = (
            lit(False) if self.most is None else compare_to_threshold(self.most) > 0
        )
        return (metrics["n_words"] >= self.from_words) & (too_low | too_high)


# Language-independent rules that apply to all documents.
BASE_RULES = (
    QualityRule("length", "n_words", least=10),
    QualityRule("repeated_passages", "n_repeat_words", per="n_words", most=0.2),
)

# Some rules require a minimum word count, because one long URL or list can dominate a ratio in a short text.
RULES = (
    *BASE_RULES,
    QualityRule(
        "word_length", "word_chars", per="n_words", least=3, most=10, from_words=30
    ),
    QualityRule("symbols", "n_symbols", per="n_words", most=0.1),
    QualityRule("capitals", "n_capitals", per="word_chars", most=0.5),
    QualityRule("stop_words", "n_stop_words", per="n_words", least=0.02, from_words=50),
    QualityRule("repeated_lines", "n_dup_lines", per="n_lines", most=0.5),
    QualityRule(
        "bullet_lines", "n_bullet_lines", per="n_lines", most=0.9, from_words=50
    ),
    QualityRule(
        "cut_off_lines", "n_cut_off_lines", per="n_lines", most=0.3, from_words=50
    ),
)


def evaluate_quality(
    docs: DataFrame,
    rules: Sequence[QualityRule] = RULES,
    stop_words: Sequence[str] = DEFAULT_STOP_WORDS,
) -> DataFrame:
    """Return each row's `doc_id`, metrics, failed rule names (`broken_rules`), and `kept` (true if no rule failed).

    Null text has zero words. Rows are evaluated independently on their full text, so duplicate rows
    and null IDs are preserved. Other columns are ignored, and empty input returns no rows.
    """
    with_metrics = docs.select(
        "doc_id", _compute_metrics(text_or_empty(), stop_words).alias("measures")
    )
    evaluated = with_metrics.select(
        "doc_id",
        "measures.*",
        _failed_rules(col("measures"), rules).alias("broken_rules"),
    )
    return evaluated.withColumn("kept", size("broken_rules") == 0)


def drop_low_quality(
    docs: DataFrame,
    rules: Sequence[QualityRule] = RULES,
    stop_words: Sequence[str] = DEFAULT_STOP_WORDS,
) -> DataFrame:
    """Return the rows that `evaluate_quality` marks as `kept`, preserving all input columns."""
    failed_rules = let(
        _compute_metrics(text_or_empty(), stop_words),
        lambda metrics: _failed_rules(metrics, rules),
    )
    return docs.filter(size(failed_rules) == 0)


def _failed_rules(metrics: Column, rules: Sequence[QualityRule]) -> Column:
    names = array(*(when(rule.is_broken(metrics), rule.name) for rule in rules))
    return array_compact(names.cast("array<string>"))


def _compute_metrics(text: Column, stop_words: Sequence[str]) -> Column:
    stop_word_forms = sorted(
        {form for word in stop_words for form in (word, word.capitalize())}
    )

    def build_metrics(words: Column, lines: Column) -> Column:
        counts = {
            "n_words": size(words),
            "word_chars": length(concat_ws("", words)),
            "n_symbols": regexp_count(text, lit("[#*$%&|<>]")),
            "n_capitals": regexp_count(text, lit(r"\p{Lu}")),
            "n_stop_words": size(
                F.filter(words, lambda word: word.isin(stop_word_forms))
            ),
            "n_repeat_words": _count_repeated_words(words),
            "n_lines": size(lines),
            "n_dup_lines": size(lines) - size(array_distinct(lines)),
            "n_bullet_lines": size(
                F.filter(lines, lambda line: line.rlike(r"^\s*[-*•‣◦]\s"))
            ),
            "n_cut_off_lines": size(F.filter(lines, _ends_in_ellipsis)),
        }
        return struct(
            *(count.cast("long").alias(name) for name, count in counts.items())
        )

    non_blank_lines = F.filter(split(text, "\n"), lambda line: line.rlike(WORD))
    return let(
        split_on_whitespace(text),
        lambda words: let(non_blank_lines, lambda lines: build_metrics(words, lines)),
    )


def _ends_in_ellipsis(line: Column) -> Column:
    trimmed = rtrim(line, lit(" \t\r"))
    return trimmed.endswith("...") | trimmed.endswith("…")


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by duplicate n-grams of length `REPEAT_WINDOW`.

    Hashing rules out most n-grams. Only those with matching hashes are built and compared as strings.
    """

    def build_ngram_entry(at: Column) -> Column:
        return _entry(concat_ws(" ", F.slice(words, at + 1, REPEAT_WINDOW)), at)

    def count_covered_words(hashes: Column) -> Column:
        candidates = _duplicate_key_positions(transform(hashes, _entry))
        starts = _duplicate_key_positions(transform(candidates, build_ngram_entry))
        covered_positions = flatten(
            transform(starts, lambda at: sequence(at, at + REPEAT_WINDOW - 1))
        )
        all_distinct = size(array_distinct(hashes)) == size(hashes)
        return when(all_distinct, 0).otherwise(size(array_distinct(covered_positions)))

    word_hashes = transform(words, lambda word: xxhash64(word))
    return when(
        size(words) > REPEAT_WINDOW,
        let(let(word_hashes, _window_hashes), count_covered_words),
    ).otherwise(0)


def _window_hashes(word_hashes: Column) -> Column:
    def hash_window(acc: Column, at: Column) -> Column:
        for offset in range(1, REPEAT_WINDOW):
            acc = shiftleft(acc, 7).bitwiseXOR(get(word_hashes, at + offset))
        return acc

    return transform(
        F.slice(word_hashes, 1, size(word_hashes) - REPEAT_WINDOW + 1), hash_window
    )


def _entry(key: Column, at: Column) -> Column:
    return struct(key.alias("key"), at.alias("at"))


def _duplicate_key_positions(entries: Column) -> Column:
    """Return the positions of all entries with duplicate keys, found by sorting and comparing adjacent keys."""

    def find_positions(sorted_entries: Column) -> Column:
        def has_duplicate_key(entry: Column, index: Column) -> Column:
            return entry.key.isin(
                get(sorted_entries, index - 1).key, get(sorted_entries, index + 1).key
            )

        return F.filter(sorted_entries, has_duplicate_key).at

    return let(sort_array(entries), find_positions)
