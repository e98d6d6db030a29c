"""Extract themes from the close notes of tickets that fit no close code, as candidates for new codes."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, desc

from deskmart.functions.text import fold_case, word_ngrams, split_sentences, words
from deskmart.marts.measures import IS_CLOSED
from deskmart.marts.staging import read_staged
from deskmart.operators.combine import (
    aggregate,
    derive,
    max_row_per_group,
    with_global_aggregates,
)
from deskmart.vocabulary import OTHER_CLOSE_CODE

NGRAM_SIZE = 3
MIN_MENTIONS = 5
MIN_SHARE = 0.005
MIN_LIFT = 3.0


def close_note_themes(
    spark: SparkSession, data_dir: str, close_code: str = OTHER_CLOSE_CODE
) -> DataFrame:
    """Find phrases that are common in close notes for `close_code` and rare for other codes.

    Greetings, sign-offs and pasted logs are equally common across codes, so they are filtered out.
    Distinctive phrases are grouped by their most frequent sentence, which becomes the
    `theme`. Each row has the theme's most frequent `key_phrase`, its `mentions` for this code and
    `other_mentions` for the others, the mentions per 100 notes with this code, and the
    `lift`: the ratio of the phrase's rate for this code to its rate for other codes.
    """
    closed_df = read_staged(spark, data_dir).filter(
        f"{IS_CLOSED} AND close_code IS NOT NULL AND close_notes IS NOT NULL"
    )
    is_target = (col("close_code") == close_code).alias("is_target")
    notes_df = closed_df.select("incident_number", is_target, "close_notes").distinct()
    target_count = "count_if(is_target)"
    other_count = "count_if(NOT is_target)"

    # Sentences repeat across notes, so extract n-grams only once per distinct sentence.
    sentences_df = notes_df.selectExpr(
        "is_target",
        f"explode(array_distinct({split_sentences('close_notes')})) AS sentence",
    )
    sentence_counts_df = aggregate(
        sentences_df, ["sentence"], mentions=target_count, other_mentions=other_count
    )
    ngram_expr = f"explode(array_distinct({word_ngrams('words', NGRAM_SIZE)}))"
    phrase_counts_df = aggregate(
        derive(
            derive(sentence_counts_df, words=words(fold_case("sentence"))),
            key_phrase=ngram_expr,
        ).filter("key_phrase != ''"),
        ["key_phrase"],
        theme="array_join(max(struct(mentions, words)).words, ' ')",
        mentions="sum(mentions)",
        other_mentions="sum(other_mentions)",
    )
    scored_df = with_global_aggregates(
        phrase_counts_df,
        notes_df,
        notes=f"struct({target_count} AS here, {other_count} AS elsewhere)",
    ).selectExpr(
        "theme",
        "key_phrase",
        "mentions",
        "other_mentions",
        "100 * try_divide(mentions, notes.here) AS per_100_notes",
        "per_100_notes / 100 * (notes.elsewhere + 1) / (other_mentions + 1) AS lift",
    )
    distinctive_df = scored_df.filter(
        f"mentions >= {MIN_MENTIONS} AND per_100_notes >= {100 * MIN_SHARE} AND lift >= {MIN_LIFT}"
    )
    return max_row_per_group(distinctive_df, ["theme"], ["mentions"]).orderBy(
        desc("mentions"), "theme"
    )
