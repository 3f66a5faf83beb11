"""A binary classifier that handles arbitrary input and can be persisted to score new rows."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from bankstrata.functions.sql import named_columns
from bankstrata.storage.files import FileSystem

NUM_HASH_FEATURES = 4096
REGULARISATION = 0.005
MAX_ITERATIONS = 40
TOLERANCE = 1e-4


@dataclass(frozen=True)
class Features:
    """Named row-level SQL expressions. Numeric nulls are imputed as 0, so centre numeric features on a typical value."""

    numbers: Mapping[str, str]
    categories: Mapping[str, str]

    def vectorised(self, df: DataFrame) -> DataFrame:
        """Add a `features` vector. Feature hashing needs no fitting pass and handles unseen categories."""
        feature_exprs = {
            **{
                f"_{name}": f"coalesce(CAST({expression} AS double), 0)"
                for name, expression in self.numbers.items()
            },
            **{
                f"_{name}": f"CAST({expression} AS string)"
                for name, expression in self.categories.items()
            },
        }
        hasher = FeatureHasher(
            inputCols=list(feature_exprs),
            outputCol="features",
            numFeatures=NUM_HASH_FEATURES,
        )
        return hasher.transform(df.select("*", *named_columns(**feature_exprs))).drop(
            *feature_exprs
        )


@dataclass(frozen=True)
class Classifier:
    """A logistic regression classifier that falls back to `base_rate` if a class is missing from the training data."""

    features: Features
    base_rate: float
    model: LogisticRegressionModel | None

    @classmethod
    def train(
        cls, df: DataFrame, features: Features, label_column: str, model_dir: str
    ) -> Classifier:
        """Train on rows with a non-null boolean `label_column`, and save the model and features to a new `model_dir`.

        The returned classifier is reloaded from storage. A freshly fitted model would serialise its training summary,
        and with it the Spark session, into every scoring task.
        """
        spark = df.sparkSession
        labelled_df = df.filter(f"{label_column} IS NOT NULL").selectExpr(
            "*", f"CAST({label_column} AS double) AS label"
        )
        ((base_rate,),) = labelled_df.selectExpr("coalesce(avg(label), 0)").collect()
        has_both_classes = 0 < base_rate < 1
        if has_both_classes:
            estimator = LogisticRegression(
                regParam=REGULARISATION, maxIter=MAX_ITERATIONS, tol=TOLERANCE
            )
            estimator.fit(features.vectorised(labelled_df)).save(f"{model_dir}/model")
        metadata = {
            **vars(features),
            "base_rate": base_rate,
            "has_model": has_both_classes,
        }
        FileSystem(spark, model_dir).write_records(
            f"{model_dir}/classifier.json", [metadata]
        )
        return cls.load(spark, model_dir)

    @classmethod
    def load(cls, spark: SparkSession, model_dir: str) -> Classifier:
        (metadata,) = FileSystem(spark, model_dir).read_records(
            f"{model_dir}/classifier.json"
        )
        model = (
            LogisticRegressionModel.load(f"{model_dir}/model")
            if metadata["has_model"]
            else None
        )
        return cls(
            Features(metadata["numbers"], metadata["categories"]),
            metadata["base_rate"],
            model,
        )

    def score(self, df: DataFrame, output_column: str) -> DataFrame:
        """Add the positive-class probability as `output_column`."""
        if self.model is None:
            return df.withColumn(output_column, lit(self.base_rate))
        scored_df = self.model.transform(self.features.vectorised(df))
        return scored_df.select(
            *df.columns, vector_to_array(col("probability"))[1].alias(output_column)
        )
