"""Document quality classification using multiple-instance learning, with each document as a bag of passages."""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from deskmart.llm.arrays import to_list_array, slice_text_batches
from deskmart.llm.attention import GatedAttention
from deskmart.llm.corpus import id_field_ddl, text_or_empty
from deskmart.llm.passages import NUM_FEATURES, passage_features
from deskmart.operators.combine import aggregate, derive
from deskmart.session import materialize

# Keep slices small: feature extraction uses about 40 times as much memory as the input text.
_SLICE_BYTES = 2**20


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    max_documents: int = 10_000,
    max_passages: int = 100_000,
    seed: int = 0,
) -> GatedAttention:
    """Train a quality model on a sample of labelled documents.

    `labels` has columns `doc_id` and `label` (1 for good, 0 for bad). Whole documents are sampled by
    a hash of their ID, up to the `max_documents` and `max_passages` limits. Null IDs and null labels
    are ignored. Multiple labels for an ID are averaged, and multiple texts are reduced to the
    lexicographically smallest. With no training examples, the model scores every document 0.5.
    """
    targets = aggregate(
        labels.filter("label IS NOT NULL"), ["doc_id"], target="avg(double(label))"
    )
    matched_targets = derive(
        targets.join(docs.select("doc_id").distinct(), "doc_id"),
        turn=f"xxhash64({seed}, doc_id)",
    )
    sampled_targets = broadcast(
        materialize(matched_targets.orderBy("turn").limit(max_documents))
    )
    texts = docs.select("doc_id", text_or_empty().alias("text")).join(
        sampled_targets, "doc_id"
    )
    examples = aggregate(texts, ["turn", "target"], text="min(text)")
    bags = materialize(
        examples.mapInArrow(
            _describe, "turn bigint, target double, features array<float>"
        )
    )

    bag_sizes = bags.selectExpr(
        "turn", f"size(features) div {NUM_FEATURES} AS passages"
    ).filter(f"passages <= {max_passages}")
    within_budget = derive(
        bag_sizes, so_far="sum(passages) OVER (ORDER BY turn)"
    ).filter(f"so_far <= {max_passages}")
    sample = (
        bags.join(broadcast(within_budget), "turn", "semi").toArrow().sort_by("turn")
    )
    if not sample.num_rows:
        return GatedAttention.untrained(np.zeros(NUM_FEATURES), seed)
    features = sample["features"].combine_chunks()
    passages = features.values.to_numpy().reshape(-1, NUM_FEATURES)
    offsets = features.offsets.to_numpy() // NUM_FEATURES
    return GatedAttention.fit(passages, offsets, sample["target"].to_numpy(), seed)


def score_quality(docs: DataFrame, model: GatedAttention) -> DataFrame:
    """Return each row's `doc_id`, quality `score` in [0, 1], and per-passage `attention` weights.

    Scoring uses only the text, without truncation. Null or empty text is scored as one empty passage.
    Duplicate rows and null IDs are preserved, other columns are ignored, and empty input returns no rows.
    """
    texts = docs.select("doc_id", text_or_empty().alias("text"))
    return texts.mapInArrow(
        partial(_score, model=model),
        f"{id_field_ddl(docs)}, score double, attention array<double>",
    )


def _describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slice_text_batches(batches, _SLICE_BYTES):
        features, offsets = passage_features(batch["text"])
        yield batch.select(["turn", "target"]).append_column(
            "features", to_list_array(features.ravel(), offsets * NUM_FEATURES)
        )


def _score(
    batches: Iterator[pa.RecordBatch], model: GatedAttention
) -> Iterator[pa.RecordBatch]:
    for batch in slice_text_batches(batches, _SLICE_BYTES):
        features, offsets = passage_features(batch["text"])
        result = model.apply(features, offsets)
        score_columns = {
            "score": result.scores,
            "attention": to_list_array(result.attention, offsets),
        }
        yield pa.record_batch({"doc_id": batch["doc_id"]} | score_columns)
