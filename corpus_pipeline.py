"""Pipeline that turns raw documents into training tokens: filter, deduplicate, mix and encode.

Each stage consumes the full output of the previous one. Stage outputs are materialized to shared
storage, so losing an executor requires recomputing at most part of one stage.
"""

from pyspark.sql import DataFrame, SparkSession

from deskmart.llm.cli import run_as_command
from deskmart.llm.corpus import pack_columns, materialize_to_scratch
from deskmart.llm.exact_dedup import drop_exact_duplicates
from deskmart.llm.jaccard_join import JaccardJoin
from deskmart.llm.mixing import mix_sources
from deskmart.llm.pieces import encode_pieces
from deskmart.llm.quality_rules import drop_low_quality
from deskmart.llm.queries import summarize_encodings, read_table


def filter_by_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the documents that pass every quality rule."""
    return drop_low_quality(docs)


def remove_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents by text, ignoring whitespace differences and keeping the first of each group."""
    return drop_exact_duplicates(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document of each near-duplicate cluster (80% Jaccard similarity on five-word shingles)."""
    return JaccardJoin(docs).representatives()


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents to the target mix, downsampling large sources and upsampling small ones."""
    return mix_sources(
        docs.select("doc_id", "text", "source", pack_columns(docs))
    ).select("document.*")


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode each row as piece ids, with the token count and digests of the ids and the decoded text."""
    return summarize_encodings(encode_pieces(docs, round_trip=True), "ids")


STAGES = [
    ("quality_rules", filter_by_rules),
    ("exact_dedup", remove_exact_copies),
    ("near_dedup", remove_near_copies),
    ("source_mixing", mix),
    ("piece_encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the `documents` table in `sf_dir`."""
    docs = read_table(spark, sf_dir)
    for _, stage in STAGES:
        docs = materialize_to_scratch(stage(spark, docs, sf_dir))
    return docs


if __name__ == "__main__":
    run_as_command(run)
