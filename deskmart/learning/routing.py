"""Recommend assignment groups based on how often they handled similar past incidents."""

from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import desc, row_number

from deskmart.defaults import TRAIN_UNTIL
from deskmart.functions.expressions import ROWS
from deskmart.learning.incidents import (
    NUMBER,
    Evaluation,
    log_evaluation,
    split_incidents,
)
from deskmart.marts.measures import HAS_GROUP
from deskmart.marts.staging import read_staged
from deskmart.operators.combine import aggregate, derive, with_global_aggregates
from deskmart.operators.skew import lookup_join
from deskmart.session import materialize, run_concurrently
from deskmart.sources.warehouse import Warehouse

MODEL = "assignment_group_router"
NUM_SUGGESTIONS = 3

_GROUP = "assignment_group"

# Join keys for matching similar incidents, most specific first. The model stores one table per entry.
_MATCH_KEYS = {
    "by_item": ("configuration_item",),
    "by_service_and_category": ("business_service", "category"),
    "by_category": ("category",),
}
_OVERALL = "overall"


def train_router(incident_counts_df: DataFrame, warehouse: Warehouse) -> None:
    """Save the top groups per match key and overall, given `incidents` counts by match keys and group."""
    models = {
        name: _top_groups(incident_counts_df, keys)
        for name, keys in {**_MATCH_KEYS, _OVERALL: ()}.items()
    }
    writes = (
        partial(warehouse.replace, f"models/{MODEL}/{name}", df)
        for name, df in models.items()
    )
    run_concurrently(warehouse.spark, writes)


def suggest_groups(incidents_df: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Return each incident's `suggestions` from the saved model, along with the `overall` top groups.

    The most specific match takes priority; broader matches fill any remaining slots.
    """
    for name, keys in _MATCH_KEYS.items():
        top_groups_df = warehouse.read(f"models/{MODEL}/{name}").withColumnRenamed(
            "groups", name
        )
        incidents_df = lookup_join(incidents_df, top_groups_df, keys, "left")
    incidents_df = with_global_aggregates(
        incidents_df,
        warehouse.read(f"models/{MODEL}/{_OVERALL}"),
        overall="max(groups)",
    )
    candidates_expr = (
        f"flatten(array_compact(array({', '.join(_MATCH_KEYS)}, overall)))"
    )
    return incidents_df.selectExpr(
        NUMBER,
        f"slice(array_distinct({candidates_expr}), 1, {NUM_SUGGESTIONS}) AS suggestions",
        "overall",
    )


def assignment_group_router(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    learn_until: datetime = TRAIN_UNTIL,
    retrain: bool = True,
) -> DataFrame:
    """Rank the three most likely groups for each incident after the training cutoff, to reduce misrouting."""
    warehouse = Warehouse(spark, output_dir)
    staged_df = read_staged(spark, data_dir)
    feature_cols = sorted({key for keys in _MATCH_KEYS.values() for key in keys})
    train_df, test_df = split_incidents(staged_df, learn_until, feature_cols)
    assignments_df = materialize(
        staged_df.filter(HAS_GROUP).select(NUMBER, _GROUP).distinct()
    )
    if retrain:
        incident_counts_df = aggregate(
            assignments_df.join(train_df, NUMBER),
            [*feature_cols, _GROUP],
            incidents=ROWS,
        )
        train_router(materialize(incident_counts_df), warehouse)
    suggestions_df = materialize(suggest_groups(test_df, warehouse))

    hit_exprs = {
        name: f"max(int(array_contains({name}, {_GROUP})))"
        for name in ("suggestions", "overall")
    }
    hits_df = aggregate(
        assignments_df.join(suggestions_df, NUMBER), [NUMBER], **hit_exprs
    )
    metrics_df = hits_df.selectExpr(ROWS, "avg(suggestions)", "avg(overall)")
    log_evaluation(
        warehouse, MODEL, Evaluation("share of incidents hit", *metrics_df.first())
    )

    choices_df = suggestions_df.selectExpr(
        NUMBER, "posexplode(suggestions) AS (choice_no, suggested_group)"
    )
    return derive(choices_df, choice_no="choice_no + 1")


def _top_groups(incident_counts_df: DataFrame, keys: tuple[str, ...]) -> DataFrame:
    counts_df = aggregate(
        incident_counts_df, [*keys, _GROUP], incidents="sum(incidents)"
    ).dropna()
    # Spark applies the rank limit within each task before the shuffle.
    rank = row_number().over(
        Window.partitionBy(*keys).orderBy(desc("incidents"), _GROUP)
    )
    top_groups_df = counts_df.withColumn("place", rank).filter(
        f"place <= {NUM_SUGGESTIONS}"
    )
    return aggregate(
        top_groups_df,
        keys,
        groups=f"sort_array(collect_list(struct(place, {_GROUP}))).{_GROUP}",
    )
