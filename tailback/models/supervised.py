"""Train a model, save it, and score with the saved copy."""

import math
import uuid
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from datetime import UTC, datetime

from pyspark.ml import Estimator, Pipeline, PipelineModel
from pyspark.ml.feature import HashingTF, SQLTransformer, VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tailback.workspace import cached

ROWS_PER_TRAINING_TASK = 250_000


@dataclass(frozen=True)
class ModelSpec:
    """The label, features and estimator for one supervised model.

    ``label`` and ``numbers`` are SQL expressions over the input columns; null numeric features
    become -1. ``categories`` lists categorical columns whose values, however rare, are hashed into
    ``indicators`` features. If the training set is empty, the model predicts ``fallback``. The
    saved pipeline includes all preprocessing, so it can score raw rows.
    """

    label: str
    numbers: Mapping[str, str]
    categories: Sequence[str]
    estimator: Callable[[], Estimator]
    fallback: float
    classes: int | None = None
    indicators: int = 256

    def train(self, df: DataFrame, models_dir: str) -> str:
        """Fit a model on rows with a unique ``id``, save it to a new path and return the path."""
        path = f"{models_dir}/{datetime.now(UTC):%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:8]}"
        self._fit(df).save(path)
        return path

    def _fit(self, df: DataFrame) -> PipelineModel:
        row_count = df.count()
        if not row_count:
            return PipelineModel(
                [
                    _add_columns_transformer(
                        f"CAST({self.fallback} AS double) AS prediction"
                    )
                ]
            )

        label_metadata = (
            {"ml_attr": {"type": "nominal", "num_vals": self.classes}}
            if self.classes
            else {}
        )
        label = (
            F.expr(self.label).cast("double").alias("label", metadata=label_metadata)
        )
        # Repartition and sort by id so the model does not depend on input partitioning or order.
        num_partitions = math.ceil(row_count / ROWS_PER_TRAINING_TASK)
        training_df = (
            df.select("*", label)
            .repartition(num_partitions, "id")
            .sortWithinPartitions("id")
        )
        with cached(training_df):
            return Pipeline(stages=self._stages()).fit(training_df)

    def _stages(self) -> list:
        numeric_exprs = [
            f"coalesce(CAST({sql} AS double), -1) AS {name}"
            for name, sql in self.numbers.items()
        ]
        tokens = ", ".join(
            f"concat_ws('=', '{name}', {name})" for name in self.categories
        )
        return [
            _add_columns_transformer(*numeric_exprs, f"array({tokens}) AS tokens"),
            HashingTF(
                inputCol="tokens", outputCol="indicators", numFeatures=self.indicators
            ),
            VectorAssembler(
                inputCols=[*self.numbers, "indicators"], outputCol="features"
            ),
            self.estimator(),
        ]


def _add_columns_transformer(*columns: str) -> SQLTransformer:
    return SQLTransformer(statement=f"SELECT *, {', '.join(columns)} FROM __THIS__")


def score(df: DataFrame, model_path: str) -> DataFrame:
    """Load a saved model and add its ``prediction`` column, on the same scale as its label."""
    return PipelineModel.load(model_path).transform(df)
