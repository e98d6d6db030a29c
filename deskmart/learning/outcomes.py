"""Predict SLA miss risk and resolution time for new incidents.

To avoid target leakage, both models use only features known at creation, never state or resolution.
Predictions are rounded so that results do not depend on task completion order.
"""

from datetime import datetime

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from deskmart import vocabulary
from deskmart.defaults import TRAIN_UNTIL
from deskmart.functions.expressions import case_when, literal
from deskmart.functions.rules import in_business_hours
from deskmart.functions.text import fold_case, words
from deskmart.functions.times import to_hours
from deskmart.learning.incidents import (
    NUMBER,
    Evaluation,
    log_evaluation,
    split_incidents,
)
from deskmart.learning.term_models import NUM_FEATURES, TermModel
from deskmart.marts.measures import CLOSED_DURATION
from deskmart.marts.staging import read_staged
from deskmart.operators.combine import derive, with_global_aggregates
from deskmart.operators.percentiles import exact_percentiles
from deskmart.session import materialize
from deskmart.sources.warehouse import Warehouse

_CATEGORICAL_FEATURES = (
    "priority_level",
    "category",
    "business_service",
    "assignment_group",
)
_KNOWN_AT_CREATION = (*_CATEGORICAL_FEATURES, "short_description")

# Feature terms combine the categorical values, a business-hours flag and the description tokens.
_CATEGORICAL_TERMS = ", ".join(
    f"concat_ws('=', {literal(name)}, {name})" for name in _CATEGORICAL_FEATURES
)
_BUSINESS_HOURS_TERM = case_when(
    {in_business_hours("created_at", "hour(created_at)"): "staffed=yes"}, "staffed=no"
)
_TERMS = f"concat(array({_CATEGORICAL_TERMS}, {_BUSINESS_HOURS_TERM}), {words(fold_case('short_description'))})"

# L2 (ridge) penalty on the summed loss, which shrinks the coefficients of rare terms.
_REG_STRENGTH = 5.0
_FIT_PARAMS = {"standardization": False, "maxIter": 25, "tol": 1e-4}

SLA_RISK_MODEL = TermModel(
    "sla_miss_risk",
    LogisticRegressionModel,
    lambda num_examples: LogisticRegression(
        regParam=_REG_STRENGTH / num_examples, **_FIT_PARAMS
    ),
    prior_labels=[0, 1],
)
RESOLUTION_TIME_MODEL = TermModel(
    "resolution_time_estimate",
    LinearRegressionModel,
    lambda num_examples: LinearRegression(
        regParam=_REG_STRENGTH / num_examples, solver="l-bfgs", **_FIT_PARAMS
    ),
    prior_labels=[0],
)


def sla_miss_risk(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    learn_until: datetime = TRAIN_UNTIL,
    retrain: bool = True,
    num_features: int = NUM_FEATURES,
) -> DataFrame:
    """Predict each test-set incident's probability of missing its SLA, so that groups can act early."""
    warehouse = Warehouse(spark, output_dir)
    label_expr = f"double(bool_or(if(resolved_at IS NULL, NULL, sla_status = {literal(vocabulary.MISSED)})))"
    train, test = split_incidents(
        read_staged(spark, data_dir), learn_until, _KNOWN_AT_CREATION, label=label_expr
    )
    if retrain:
        SLA_RISK_MODEL.train(
            derive(train, terms=_TERMS, weight="1"), warehouse, num_features
        )
    predictions = SLA_RISK_MODEL.predict(derive(test, terms=_TERMS), warehouse)
    probability = F.round(vector_to_array("probability")[1], 4).alias(
        "miss_probability"
    )
    scored = materialize(predictions.select(NUMBER, probability, "label"))

    labelled = scored.dropna(subset="label")
    num_examples, num_classes = labelled.selectExpr(
        "count(label)", "size(collect_set(label))"
    ).first()
    evaluator = BinaryClassificationEvaluator(
        rawPredictionCol="miss_probability", numBins=0
    )
    auc = evaluator.evaluate(labelled) if num_classes == 2 else None
    log_evaluation(
        warehouse,
        SLA_RISK_MODEL.name,
        Evaluation("area under the ROC curve", num_examples, auc, baseline=0.5),
    )
    return scored.drop("label")


def resolution_time_estimate(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    learn_until: datetime = TRAIN_UNTIL,
    retrain: bool = True,
    num_features: int = NUM_FEATURES,
) -> DataFrame:
    """Predict each test-set incident's resolution time in hours, to give requesters a realistic estimate.

    Resolution times range from minutes to months, so the model is trained and evaluated on ln(1 + hours).
    """
    warehouse = Warehouse(spark, output_dir)
    with_duration = derive(
        read_staged(spark, data_dir),
        took=f"if(resolved_at >= created_at, {CLOSED_DURATION}, NULL)",
    )
    label_expr = f"log1p({to_hours('max(took)')})"
    train, test = split_incidents(
        with_duration,
        learn_until,
        _KNOWN_AT_CREATION,
        took="max(took)",
        label=label_expr,
    )
    if retrain:
        RESOLUTION_TIME_MODEL.train(
            derive(train, terms=_TERMS, weight="1"), warehouse, num_features
        )
    predictions = RESOLUTION_TIME_MODEL.predict(derive(test, terms=_TERMS), warehouse)
    hours_expr = "round(expm1(greatest(prediction, 0)), 2) AS predicted_hours"
    scored = materialize(predictions.selectExpr(NUMBER, hours_expr, "label"))

    median = exact_percentiles(train, [], "took", {"median": 0.5})
    with_baseline = with_global_aggregates(
        scored, median, usual_hours=to_hours("max(median)")
    )
    error_exprs = (
        f"avg(abs(log1p({column}) - label))"
        for column in ("predicted_hours", "usual_hours")
    )
    metrics = with_baseline.selectExpr("count(label)", *error_exprs).first()
    log_evaluation(
        warehouse,
        RESOLUTION_TIME_MODEL.name,
        Evaluation("mean absolute error of ln(1 + hours)", *metrics),
    )
    return scored.drop("label")
