"""Shared training utilities: the time-based holdout split and a binary classifier."""

from collections.abc import Sequence

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import unix_date

from shoptrail.functions.clock import parse_date
from shoptrail.sources import files
from shoptrail.sources.tables import create_local_dataframe

HELD_OUT_DAYS = 7


def find_holdout_cutoff(actions: DataFrame) -> tuple[DataFrame, int]:
    """Return the usable actions and the first holdout day, in days since the Unix epoch.

    A log with no valid dates can't be split, so the returned DataFrame is empty.
    """
    dates = actions.select("date").distinct()
    last_day = dates.agg(unix_date(F.max(parse_date("date")))).first()[0]
    if last_day is None:
        return actions.limit(0), 0
    return actions, last_day - HELD_OUT_DAYS + 1


def fit_classifier(
    examples: DataFrame, features: Sequence[str], label_col: str
) -> PipelineModel:
    """Fit a logistic regression on hashed features, treating string columns as categorical.

    Feature hashing fixes the model's size and handles unseen and null values. One featureless
    example per class acts as a prior, which keeps the fit defined for single-class training data.
    """
    prior = create_local_dataframe(
        examples.sparkSession, [(0.0,), (1.0,)], "label double"
    ).coalesce(1)
    training_data = examples.selectExpr(
        *features, f"double({label_col}) AS label"
    ).unionByName(prior, allowMissingColumns=True)
    hasher = FeatureHasher(
        inputCols=list(features), outputCol="features", numFeatures=1 << 13
    )
    regression = LogisticRegression(
        regParam=5 / training_data.count(), standardization=False, maxIter=40, tol=1e-4
    )
    return Pipeline(stages=[hasher, regression]).fit(training_data)


def save_version(spark: SparkSession, model: PipelineModel, path: str) -> None:
    """Save a model under the next version number, starting at ``<path>/v0001``."""
    latest = max(
        (int(name.removeprefix("v")) for name in files.list_names(spark, path)),
        default=0,
    )
    model.save(f"{path}/v{latest + 1:04d}")


def with_probability(model: PipelineModel, df: DataFrame, output_col: str) -> DataFrame:
    """Add the positive-class probability from a :func:`fit_classifier` model as ``output_col``."""
    probability = vector_to_array("probability")[1]
    return model.transform(df).select(*df.columns, probability.alias(output_col))
