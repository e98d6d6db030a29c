"""Train, save and apply MLlib models that use lists of terms as features.

Feature hashing avoids building a vocabulary, handles unseen terms, and bounds the size of
the model that Spark sends to the executors.
"""

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.ml import Estimator, Model
from pyspark.ml.feature import HashingTF
from pyspark.sql import DataFrame

from deskmart.functions.expressions import array_of
from deskmart.functions.ratios import total
from deskmart.operators.combine import constant_rows
from deskmart.session import materialize
from deskmart.sources.warehouse import Warehouse

# Number of hash buckets per model, regardless of data size. Increase for vocabularies well above 10,000 terms.
NUM_FEATURES = 2**16


class TermModel(NamedTuple):
    """Specification of a model saved in the warehouse under `name`.

    `estimator` receives the number of examples. Each of `prior_labels` adds one example with no
    terms, so the model can be fitted and covers every label even with little or no training data.
    """

    name: str
    model_type: type[Model]
    estimator: Callable[[int], Estimator]
    prior_labels: Sequence[float]

    def train(
        self,
        examples_df: DataFrame,
        warehouse: Warehouse,
        num_features: int = NUM_FEATURES,
    ) -> None:
        """Fit on the `terms` of examples with a non-null `label`, and overwrite the saved model.

        Each row represents `weight` identical examples.
        """
        prior_df = constant_rows(
            warehouse.spark, f"explode({array_of(self.prior_labels)})", "array()", "1"
        )
        labelled_df = examples_df.filter("label IS NOT NULL").selectExpr(
            "double(label) AS label", "terms", "weight"
        )
        train_df = materialize(labelled_df.union(prior_df))

        [(num_examples,)] = train_df.selectExpr(total("weight")).collect()
        model = (
            self.estimator(num_examples)
            .setWeightCol("weight")
            .fit(_hash_terms(train_df, num_features))
        )
        model.write().overwrite().save(warehouse.claim(f"models/{self.name}"))

    def predict(self, df: DataFrame, warehouse: Warehouse) -> DataFrame:
        """Load the saved model and add its predictions for each row's `terms`."""
        model = self.model_type.load(warehouse.path(f"models/{self.name}"))
        return model.transform(_hash_terms(df, model.numFeatures))


def _hash_terms(df: DataFrame, buckets: int) -> DataFrame:
    return HashingTF(
        inputCol="terms", outputCol="features", numFeatures=buckets, binary=True
    ).transform(df)
