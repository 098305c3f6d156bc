"""Logistic regression over categorical features, trained on pre-aggregated counts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from rollbook.operators.joins import union_by_name
from rollbook.storage.scratch import materialize

NUM_HASHED_FEATURES = 2**12
REGULARISATION = 0.002


def predict_probability(
    train_df: DataFrame,
    scoring_df: DataFrame,
    features: Sequence[str],
    label_col: str,
    output_col: str,
) -> DataFrame:
    """Fit a model on ``train_df`` and add its predictions to ``scoring_df`` as ``output_col``.

    Each prediction is the probability that the boolean ``label_col`` is true. Training rows are
    first aggregated by features and label, so the optimiser iterates over weighted rows whose
    number does not grow with data volume. Null or unseen feature values contribute nothing to the
    prediction.
    """
    hasher = FeatureHasher(
        numFeatures=NUM_HASHED_FEATURES,
        inputCols=list(features),
        categoricalCols=list(features),
        outputCol="features",
    )
    label = col(label_col).cast("double").alias("label")
    # Add one featureless example per class so the fit is defined even if a class is missing.
    prior_df = train_df.sparkSession.range(2, numPartitions=1).select(
        col("id").alias("label")
    )
    counts_df = (
        union_by_name(train_df.select(*features, label), prior_df)
        .groupBy(*features, "label")
        .count()
    )
    estimator = LogisticRegression(weightCol="count", regParam=REGULARISATION, tol=1e-4)
    model = estimator.fit(hasher.transform(materialize(counts_df)))
    probability = vector_to_array(col("probability"))[1].alias(output_col)
    return model.transform(hasher.transform(scoring_df)).select(
        *scoring_df.columns, probability
    )
