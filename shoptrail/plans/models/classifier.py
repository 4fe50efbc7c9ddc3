"""Train, save and apply a logistic regression model with numeric and string features."""

from collections.abc import Sequence

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from shoptrail.sources.tables import create_small_df

HASHED_FEATURES = 2**12


def fit_classifier(
    examples: DataFrame, feature_cols: Sequence[str], label_col: str, model_path: str
) -> None:
    """Fit and save a classifier for a boolean label. String features are categorical, and null features are ignored.

    One all-null example per class is added as a prior, so that fitting succeeds even when the training data
    is empty or has only one class.
    """
    prior_df = create_small_df(examples.sparkSession, [(0.0,), (1.0,)], "label double")
    train_df = examples.select(
        *feature_cols, col(label_col).cast("double").alias("label")
    )
    stages = [
        FeatureHasher(
            inputCols=list(feature_cols),
            outputCol="features",
            numFeatures=HASHED_FEATURES,
        ),
        LogisticRegression(regParam=0.05, maxIter=30, tol=1e-4),
    ]
    model = Pipeline(stages=stages).fit(
        train_df.unionByName(prior_df, allowMissingColumns=True)
    )
    model.write().overwrite().save(model_path)


def with_probability(df: DataFrame, model_path: str, output_col: str) -> DataFrame:
    """Add the saved model's positive-class probability as ``output_col``."""
    scored = PipelineModel.load(model_path).transform(df)
    return scored.select(
        *df.columns, vector_to_array(col("probability"))[1].alias(output_col)
    )
