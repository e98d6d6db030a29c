"""Language identification with a nearest-centroid classifier, using multiple centroids per language.

Each text is represented as a unit vector of TF-IDF weights over hashed character n-grams. Training
examples are clustered per language with spherical k-means to support multiple scripts or styles.
A text is assigned the language of the centroid with the highest cosine similarity. The prediction
is rejected if that similarity is far below that of the language's training examples.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from deskmart.llm.arrays import (
    to_list_array,
    sizes_to_offsets,
    owners,
    slice_text_batches,
)
from deskmart.llm.corpus import id_field_ddl, text_or_empty
from deskmart.operators.combine import aggregate, derive
from deskmart.operators.skew import lookup_join
from deskmart.session import materialize

UNDETERMINED = "und"

_MAX_NGRAM_SIZE = 4
_FEATURE_BITS = 16
_NUM_FEATURES = 2**_FEATURE_BITS
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
_KMEANS_ITERATIONS = 8

# Reject predictions below this fraction of the cosine similarity reached by 95% of the language's examples.
_REJECTION_FRACTION = 0.5
_REJECTION_QUANTILE = 0.05

_PREDICTION_SCHEMA = pa.schema(
    [
        ("language", pa.string()),
        ("nearest", pa.string()),
        ("similarity", pa.float64()),
        ("rejected", pa.bool_()),
    ]
)


@dataclass(frozen=True)
class LanguageModel:
    """A fitted nearest-centroid language classifier.

    `idf` has one weight per feature. Each column of `centroids` has a corresponding label in
    `languages` and rejection threshold in `floors`.
    """

    idf: np.ndarray
    centroids: np.ndarray
    languages: list[str]
    floors: list[float]

    def predict(self, text: str) -> dict:
        """Return the `_PREDICTION_SCHEMA` fields for one text. Ties go to the alphabetically first language."""
        ngrams, counts = gram_counts(text)
        if not len(ngrams) or not self.languages:
            return {
                "language": UNDETERMINED,
                "nearest": UNDETERMINED,
                "similarity": 0.0,
                "rejected": True,
            }
        weights = _tf_idf(ngrams, counts, self.idf)
        cosines = (
            weights @ self.centroids.take(ngrams, axis=0) / np.linalg.norm(weights)
        )
        best = cosines.argmax()
        nearest = self.languages[best]
        similarity = min(float(cosines[best]), 1.0)
        rejected = similarity < self.floors[best]
        language = UNDETERMINED if rejected else nearest
        return {
            "language": language,
            "nearest": nearest,
            "similarity": similarity,
            "rejected": rejected,
        }


def fit_language_model(
    examples: DataFrame,
    centroids_per_language: int = 4,
    max_examples_per_language: int = 2000,
    seed: int = 0,
) -> LanguageModel:
    """Fit a model on `text` and `lang`, sampling up to `max_examples_per_language` full texts per language.

    Rows with a null language or no letters are ignored, and duplicate texts count once. A model
    fitted on no examples predicts `UNDETERMINED` for every text.
    """
    keyed = examples.filter("lang IS NOT NULL").selectExpr(
        "lang", "text", f"xxhash64({seed}, text) AS turn"
    )
    sample_keys = materialize(
        keyed.filter(col("text").rlike(r"\p{L}")).select("lang", "turn").distinct()
    )
    selected_keys = materialize(
        _lowest_sample_keys(sample_keys, max_examples_per_language)
    )
    texts = lookup_join(keyed, selected_keys, ["lang", "turn"], "semi").distinct()
    features = texts.mapInArrow(
        _count_ngrams, "lang string, turn bigint, grams array<int>, counts array<int>"
    )
    features = materialize(features.filter("size(grams) > 0"))

    doc_freq = np.zeros(_NUM_FEATURES)
    frequencies = (
        features.selectExpr("explode(grams) AS gram").groupBy("gram").count().toArrow()
    )
    doc_freq[frequencies["gram"].to_numpy()] = frequencies["count"].to_numpy()
    idf = (1 + np.log((1 + features.count()) / (1 + doc_freq))).astype(np.float32)

    clustered = features.groupBy("lang").applyInArrow(
        lambda table: _fit_centroids(table, idf, centroids_per_language),
        "lang string, floor double, centroid array<float>",
    )
    fitted = clustered.toArrow().sort_by("lang")
    centroids = (
        fitted["centroid"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(-1, _NUM_FEATURES)
    )
    return LanguageModel(
        idf, centroids.T.copy(), fitted["lang"].to_pylist(), fitted["floor"].to_pylist()
    )


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return each input row's `doc_id`, `language`, `nearest` language, cosine `similarity` and `rejected` flag.

    `language` equals `nearest`, or "und" if the prediction is rejected. Predictions use the full text
    and nothing else. For null texts and texts without letters, `nearest` is also "und" and similarity is 0.
    Duplicate rows and null ids are preserved, other columns are ignored, and empty input yields no rows.
    """
    schema = f"{id_field_ddl(docs)}, language string, nearest string, similarity double, rejected boolean"
    return docs.select("doc_id", text_or_empty().alias("text")).mapInArrow(
        partial(_predict, model=model), schema
    )


def gram_counts(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashed character n-grams of a text and their counts.

    The text is first normalized to lowercase letters, with a single space around each word.
    """
    characters = np.frombuffer(f" {text.lower()} ".encode("utf-32-le"), "<U1")
    is_letter = np.strings.isalpha(characters)
    if not is_letter.any():
        return np.zeros(0, np.int32), np.zeros(0, np.int32)
    keep_mask = is_letter | np.concatenate([[True], is_letter[:-1]])
    code_points = np.where(is_letter, characters.view(np.uint32), ord(" "))[keep_mask]
    hashes = [code_points * _HASH_MULTIPLIER]
    for length in range(1, _MAX_NGRAM_SIZE):
        prefix_hashes = hashes[-1][:-1]
        hashes.append(
            (prefix_hashes ^ (prefix_hashes >> 15) ^ code_points[length:])
            * _HASH_MULTIPLIER
        )
    ngrams, counts = np.unique(
        np.concatenate(hashes) >> (32 - _FEATURE_BITS), return_counts=True
    )
    return ngrams.astype(np.int32), counts.astype(np.int32)


def _lowest_sample_keys(sample_keys: DataFrame, limit: int) -> DataFrame:
    """Return the `limit` smallest sample keys (`turn`) per language.

    The keys are uniformly distributed hashes, so a range filter can discard most of them before ranking.
    """
    sizes = materialize(aggregate(sample_keys, ["lang"], texts="count(*)"))
    candidates = lookup_join(sample_keys, sizes, ["lang"]).filter(
        f"turn / pow(2, 64) + 0.5 <= {2 * limit + 100} / texts"
    )
    ranked = derive(
        candidates, place="row_number() OVER (PARTITION BY lang ORDER BY turn)"
    )
    return ranked.filter(f"place <= {limit}").select("lang", "turn")


def _tf_idf(ngrams: np.ndarray, counts: np.ndarray, idf: np.ndarray) -> np.ndarray:
    return (1 + np.log(counts, dtype=np.float32)) * idf[ngrams]


def _count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slice_text_batches(batches):
        ngrams, counts = zip(*map(gram_counts, batch["text"].to_pylist()))
        offsets = sizes_to_offsets(np.array(list(map(len, ngrams))))
        columns = {
            "grams": to_list_array(np.concatenate(ngrams), offsets),
            "counts": to_list_array(np.concatenate(counts), offsets),
        }
        yield pa.record_batch({"lang": batch["lang"], "turn": batch["turn"]} | columns)


def _fit_centroids(examples: pa.Table, idf: np.ndarray, num_clusters: int) -> pa.Table:
    """Run spherical k-means on one language's examples, initializing centroids from the first sampled examples."""
    examples = examples.sort_by("turn")
    ngram_lists = examples["grams"].combine_chunks()
    ngrams = ngram_lists.values.to_numpy()
    offsets = ngram_lists.offsets.to_numpy()
    row_indices = owners(offsets)
    weights = _tf_idf(
        ngrams, examples["counts"].combine_chunks().values.to_numpy(), idf
    )
    weights /= np.sqrt(np.add.reduceat(weights**2, offsets[:-1]))[row_indices]

    def compute_centroid(is_member: np.ndarray) -> np.ndarray:
        total = np.bincount(ngrams, weights * is_member[row_indices], _NUM_FEATURES)
        return (total / np.linalg.norm(total)).astype(np.float32)

    assignments = np.arange(len(examples))
    for _ in range(_KMEANS_ITERATIONS):
        centroids = [
            compute_centroid(assignments == cluster)
            for cluster in np.unique(assignments)[:num_clusters]
        ]
        cosines = np.array(
            [
                np.add.reduceat(weights * centroid[ngrams], offsets[:-1])
                for centroid in centroids
            ]
        )
        assignments = cosines.argmax(axis=0)
    threshold = _REJECTION_FRACTION * float(
        np.quantile(cosines.max(axis=0), _REJECTION_QUANTILE)
    )
    language = examples["lang"][0].as_py()
    return pa.table(
        {
            "lang": [language] * len(centroids),
            "floor": [threshold] * len(centroids),
            "centroid": centroids,
        }
    )


def _predict(
    batches: Iterator[pa.RecordBatch], model: LanguageModel
) -> Iterator[pa.RecordBatch]:
    for batch in slice_text_batches(batches):
        predictions = pa.RecordBatch.from_pylist(
            list(map(model.predict, batch["text"].to_pylist())), _PREDICTION_SCHEMA
        )
        yield predictions.add_column(0, "doc_id", batch["doc_id"])
