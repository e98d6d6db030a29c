"""Predict a ticket's category from its short description."""

from datetime import datetime

from pyspark.ml.classification import NaiveBayes, NaiveBayesModel
from pyspark.sql import DataFrame, SparkSession

from deskmart.defaults import TRAIN_UNTIL
from deskmart.functions.expressions import ROWS, array_of
from deskmart.functions.text import fold_case, word_ngrams, words
from deskmart.learning.incidents import (
    NUMBER,
    Evaluation,
    log_evaluation,
    split_incidents,
)
from deskmart.learning.term_models import NUM_FEATURES, TermModel
from deskmart.marts.staging import read_staged
from deskmart.operators.combine import aggregate, derive, with_global_aggregates
from deskmart.session import materialize
from deskmart.sources.warehouse import Warehouse
from deskmart.vocabulary import CATEGORIES

# Most hash buckets are empty, so the default smoothing of 1 would over-smooth the minority classes.
CLASSIFIER = TermModel(
    "ticket_category_classifier",
    NaiveBayesModel,
    lambda _: NaiveBayes(smoothing=0.1),
    range(len(CATEGORIES)),
)


def ticket_category_classifier(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    learn_until: datetime = TRAIN_UNTIL,
    retrain: bool = True,
    num_features: int = NUM_FEATURES,
) -> DataFrame:
    """Predict a valid category for each test-set incident, even if its own is missing or invalid.

    Trains Naive Bayes on unigrams and bigrams in a single pass, using incidents before
    `learn_until` whose rows agree on one valid category.
    """
    warehouse = Warehouse(spark, output_dir)
    index_expr = f"nullif(array_position({array_of(CATEGORIES)}, category), 0) - 1"
    train, test = split_incidents(
        derive(read_staged(spark, data_dir), category_index=index_expr),
        learn_until,
        [],
        description=f"max(trim({fold_case('short_description')}))",
        label="if(min(category_index) = max(category_index), min(category_index), NULL)",
    )
    if retrain:
        examples = aggregate(train, ["description", "label"], weight=ROWS)
        CLASSIFIER.train(_add_terms(examples), warehouse, num_features)
    scored = materialize(
        CLASSIFIER.predict(_add_terms(test), warehouse).select(
            NUMBER, "prediction", "label"
        )
    )

    with_baseline = with_global_aggregates(scored, train, commonest="mode(label, true)")
    metrics = with_baseline.selectExpr(
        "count(label)", "avg(int(prediction = label))", "avg(int(commonest = label))"
    )
    log_evaluation(warehouse, CLASSIFIER.name, Evaluation("accuracy", *metrics.first()))
    return scored.selectExpr(
        NUMBER, f"{array_of(CATEGORIES)}[int(prediction)] AS predicted_category"
    )


def _add_terms(incidents: DataFrame) -> DataFrame:
    return derive(
        derive(incidents, words=words("description")),
        terms=f"concat(words, {word_ngrams('words', 2)})",
    )
