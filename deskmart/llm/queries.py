"""Queries that run each operator on the full corpus tables with its production settings.

`data_dir` contains the Parquet tables `documents` (doc_id, text, lang, source), `labels` (doc_id,
quality) and `pages` (page_id, url, html).
"""

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    array_max,
    arrays_overlap,
    col,
    crc32,
    lit,
    size,
)

from deskmart.llm.corpus import read_repartitioned
from deskmart.llm.exact_dedup import deduplicate_table
from deskmart.llm.jaccard_join import JaccardJoin
from deskmart.llm.language_id import fit_language_model, identify_languages
from deskmart.llm.licenses import scan_licenses
from deskmart.llm.mixing import MIX_COLUMNS, mix_sources
from deskmart.llm.pieces import encode_pieces
from deskmart.llm.quality_classifier import fit_quality_model, score_quality
from deskmart.llm.quality_rules import BASE_RULES, evaluate_quality
from deskmart.llm.site_templates import extract_main_text
from deskmart.llm.surrogates import pseudonymize
from deskmart.sources.inputs import input_path

# Spark redacts settings with "secret" in their name from its logs. The trial key is public and insecure.
SURROGATE_KEY_SETTING = "spark.deskmart.surrogateSecret"
TRIAL_KEY = "trial"

MIN_QUALITY_SCORE = 0.3

log = logging.getLogger(__name__)


def read_table(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    """Read a corpus table with all of its columns."""
    return read_repartitioned(spark, input_path(spark, data_dir, name))


def pseudonymized_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace the PII in each document with surrogates, using the key in `SURROGATE_KEY_SETTING`."""
    key = spark.conf.get(SURROGATE_KEY_SETTING, TRIAL_KEY)
    if key == TRIAL_KEY:
        log.warning(
            "%s is not set, so anyone can work out these surrogates",
            SURROGATE_KEY_SETTING,
        )
    return pseudonymize(read_table(spark, data_dir).select("doc_id", "text"), key)


def exact_copy_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the canonical document and the size of each document's exact-duplicate group."""
    groups = deduplicate_table(spark, input_path(spark, data_dir, "documents")).groups()
    return groups.withColumnRenamed("digest", "text_sha256")


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect each document's license, if it is a license text or declares one."""
    return scan_licenses(read_table(spark, data_dir)).withColumn(
        "licenses", array_join("licenses", ",")
    )


def near_copy_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents, using a Jaccard threshold of 85% on four-word shingles."""
    return JaccardJoin(read_table(spark, data_dir), width=4, percent=85).components()


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each web page's article text, with the site template removed."""
    return extract_main_text(read_table(spark, data_dir, "pages"))


def piece_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and digests of its token ids and decoded text."""
    return summarize_encodings(
        encode_pieces(read_table(spark, data_dir), round_trip=True)
    )


def summarize_encodings(encoded: DataFrame, *extra_exprs: str) -> DataFrame:
    """Summarize round-trip tokenization results. `spanned_bytes` covers the first token through the last."""
    return encoded.selectExpr(
        "doc_id",
        "bigint(size(ids)) AS n_tokens",
        "sha2(concat_ws(',', cast(ids AS array<string>)), 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
        "bigint(coalesce(try_element_at(ends, -1) - try_element_at(starts, 1), 0)) AS spanned_bytes",
        *extra_exprs,
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics, whether it fails a base rule, and whether it passes all rules."""
    evaluated = evaluate_quality(read_table(spark, data_dir))
    base_failed = arrays_overlap(
        "broken_rules", lit([rule.name for rule in BASE_RULES])
    )
    metric_columns = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    reasons = array_join("broken_rules", ",").alias("broken_rules")
    return evaluated.select(
        "doc_id", *metric_columns, base_failed.alias("base_failed"), "kept", reasons
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document with a quality model trained with one of five folds of labels held out."""
    docs = read_table(spark, data_dir)
    held_out = _in_fold(0, of=5)
    labels = (
        read_table(spark, data_dir, "labels")
        .filter(~held_out)
        .select("doc_id", col("quality").alias("label"))
    )
    predicted = (col("score") >= MIN_QUALITY_SCORE).cast("int").alias("predicted")
    passage_stats = size("attention").alias("n_passages"), array_max("attention").alias(
        "top_attention"
    )
    scored = score_quality(docs, fit_quality_model(docs, labels))
    return scored.select(
        "doc_id", held_out.alias("held_out"), "score", predicted, *passage_stats
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample the corpus to the same size with nearly balanced sources, one row per document occurrence."""
    return mix_sources(read_table(spark, data_dir)).select(
        "doc_id", "source", *MIX_COLUMNS
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's nearest language with a model trained with one of three folds held out."""
    docs = read_table(spark, data_dir)
    held_out = _in_fold(1, of=3)
    identified = identify_languages(docs, fit_language_model(docs.filter(~held_out)))
    predictions = (
        col("nearest").alias("lang_pred"),
        col("similarity").alias("score"),
        "rejected",
    )
    return identified.select("doc_id", held_out.alias("held_out"), *predictions)


def _in_fold(fold: int, of: int) -> Column:
    """Return whether the CRC32 of `doc_id` assigns a row to `fold`. Null ids belong to no fold."""
    return (crc32(col("doc_id").cast("string")) % of).eqNullSafe(fold)
