"""Train/test splits of incidents with creation-time features, and model evaluation logging."""

import logging
from collections.abc import Sequence
from datetime import datetime
from typing import NamedTuple

from pyspark.sql import DataFrame

from deskmart.functions.expressions import literal, struct_of
from deskmart.operators.combine import aggregate
from deskmart.session import materialize
from deskmart.sources.warehouse import Warehouse

NUMBER = "incident_number"

log = logging.getLogger(__name__)


class TrainTestSplit(NamedTuple):
    """A time-based split, so that a model is evaluated only on incidents newer than its training data."""

    earlier: DataFrame
    later: DataFrame


class Evaluation(NamedTuple):
    """A model's metric on labelled examples, alongside the same metric for a naive baseline."""

    measure: str
    cases: int
    value: float | None
    baseline: float | None


def split_incidents(
    staged: DataFrame,
    learn_until: datetime,
    feature_columns: Sequence[str],
    /,
    **aggregations: str,
) -> TrainTestSplit:
    """Deduplicate to one row per incident number and split into train and test sets at `learn_until`.

    `created_at` and `feature_columns` come from an incident's earliest row; `aggregations` cover all its rows.
    """
    incidents = aggregate(
        staged,
        [NUMBER],
        first_row=f"min({struct_of('created_at', *feature_columns)})",
        **aggregations,
    )
    incidents = materialize(incidents.select(NUMBER, "first_row.*", *aggregations))
    is_train = f"created_at < {literal(learn_until)}"
    return TrainTestSplit(
        incidents.filter(is_train), incidents.filter(f"NOT {is_train}")
    )


def log_evaluation(warehouse: Warehouse, model: str, evaluation: Evaluation) -> None:
    """Log an evaluation and save it alongside the model."""
    log.info(
        "%s: %s over %d cases is %s, against %s for the baseline", model, *evaluation
    )
    warehouse.notes.save(f"models/{model}.evaluation", evaluation._asdict())


def load_evaluation(warehouse: Warehouse, model: str) -> Evaluation:
    """Load the latest evaluation saved for a model by `log_evaluation`."""
    return Evaluation(**warehouse.notes.load(f"models/{model}.evaluation"))
