"""Cluster students by lesson volume, number of subjects and mix of teaching modes."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    avg,
    col,
    count_distinct,
    lit,
    log1p,
    stddev_pop,
    struct,
    when,
)

from rollbook.config import DEFAULT_CONFIG, DUAL_TEACHER, ONLINE, ReportConfig
from rollbook.plans.attendance import student_attendance
from rollbook.session import run_concurrently
from rollbook.sources.warehouse import Source
from rollbook.storage.scratch import materialize

# k-means can converge to a poor local optimum, so fit with several seeds and keep the best model.
NUM_INITIALISATIONS = 4
MAX_ITERATIONS = 60


def _standardise_features(df: DataFrame, features: Sequence[Column]) -> list[Column]:
    """Scale ``features`` to zero mean and unit variance over ``df``; constant features become 0."""
    moments = df.agg(
        *(struct(avg(feature), stddev_pop(feature)) for feature in features)
    ).first()
    return [
        (feature - mean) / stddev if stddev else lit(0.0)
        for feature, (mean, stddev) in zip(features, moments, strict=True)
    ]


def _fit_centroids(
    df: DataFrame, features: Sequence[Column], num_clusters: int
) -> list[list[float]]:
    """Fit k-means to the distinct points, weighted by row count, and return the sorted centroids."""
    points = materialize(df.groupBy(array(*features).alias("point")).count())
    sample_rows = points.take(num_clusters + 1)
    if len(sample_rows) <= num_clusters:
        return sorted(row.point for row in sample_rows) or [[0.0] * len(features)]
    train_df = points.withColumn("features", array_to_vector(col("point")))
    estimators = (
        KMeans(
            k=num_clusters,
            weightCol="count",
            maxIter=MAX_ITERATIONS,
            tol=1e-3,
            seed=seed,
        )
        for seed in range(NUM_INITIALISATIONS)
    )
    models = run_concurrently(
        df.sparkSession, *(partial(kmeans.fit, train_df) for kmeans in estimators)
    )
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    return sorted(centroid.tolist() for centroid in best_model.clusterCenters())


def student_clusters(
    spark: SparkSession,
    source: Source,
    config: ReportConfig = DEFAULT_CONFIG,
    *,
    clusters: int = 5,
) -> DataFrame:
    """Return each student's features and k-means cluster, numbered by ascending lesson volume."""

    def mode_share(mode: str) -> Column:
        mode_lessons = when(col("class_type") == mode, col("lessons")).otherwise(0)
        return F.sum(mode_lessons) / F.sum("lessons")

    students = materialize(
        student_attendance(spark, source, config)
        .per_booking("subj_id", "class_type")
        .groupBy("city_id", "stu_id")
        .agg(
            F.sum("lessons").alias("lessons"),
            count_distinct("subj_id").alias("subjects"),
            mode_share(ONLINE).alias("online_share"),
            mode_share(DUAL_TEACHER).alias("dual_share"),
        )
    )
    features = [
        log1p("lessons"),
        col("subjects"),
        col("online_share"),
        col("dual_share"),
    ]
    scaled_features = _standardise_features(students, features)
    distances = (
        struct(
            sum(
                (value - coord) ** 2
                for value, coord in zip(scaled_features, centroid, strict=True)
            ),
            lit(cluster_no).alias("cluster_no"),
        )
        for cluster_no, centroid in enumerate(
            _fit_centroids(students, scaled_features, clusters)
        )
    )
    return students.withColumn("cluster_no", array_min(array(*distances))["cluster_no"])
