"""Spark MLlib models trained on the stored tables."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pollhouse.errors import ModelError
from pollhouse.reports.earnings import CRIME_KEYS
from pollhouse.reports.standard import IS_SUCCESSFUL, MEMBER_KEYS
from pollhouse.session import materialize, materialized

SCORE_FROM = date(2025, 5, 15)

# Features aggregated over a crime's distinct slots. All are known before execution, avoiding target leakage.
# is_unrated flags missing pass rates, which would otherwise be treated as 0% and weaken the fit.
_CREW_FEATURES = {
    "mean_pass_rate": "avg(pass_rate)",
    "is_unrated": "int(count(pass_rate) = 0)",
    "share_lacking_item": "avg(int(lacks_item))",
}

_MEMBER_FEATURES = ["level", "days_in_faction", "successes"]
_MAX_CLUSTERING_ATTEMPTS = 10


def predict_success_probabilities(
    crimes: DataFrame, score_from: date = SCORE_FROM
) -> DataFrame:
    """Predict the success probability of crimes created on or after ``score_from``.

    The model is a lightly regularized logistic regression trained on completed crimes created before that date.
    """
    features = materialize(_build_crew_features(crimes), "crews")
    is_before_cutoff = F.expr(f"date(created_at) < DATE'{score_from.isoformat()}'")
    probability = _fit_success_model(
        features.filter(is_before_cutoff).filter("outcome IS NOT NULL")
    )
    return features.filter(~is_before_cutoff).selectExpr(
        *CRIME_KEYS, "outcome", f"{probability} AS success_probability"
    )


def _build_crew_features(crimes: DataFrame) -> DataFrame:
    """Build one feature row per crime. Pass rates are clipped to [0, 100] so outliers cannot distort the fit."""
    slots = crimes.filter("id != 0").selectExpr(
        "faction_id",
        "id AS crime_id",
        "slots_position",
        "if(slots_crime_pass_rate IS NULL, NULL, least(greatest(slots_crime_pass_rate, 0), 100)) AS pass_rate",
        "slots_item_requirement_id IS NOT NULL AND slots_item_requirement_is_available IS FALSE AS lacks_item",
        "created_at",
        f"{IS_SUCCESSFUL} AS succeeded",
        "status = 'Failure' AS failed",
    )
    crime_aggs = [
        F.min(name).alias(name) for name in ("created_at", "succeeded", "failed")
    ]
    feature_aggs = [
        F.expr(f"double(coalesce({expr}, 0)) AS {name}")
        for name, expr in _CREW_FEATURES.items()
    ]
    return (
        slots.groupBy(*CRIME_KEYS, "slots_position", "pass_rate", "lacks_item")
        .agg(*crime_aggs)
        .groupBy(*CRIME_KEYS)
        .agg(*crime_aggs, *feature_aggs)
        .selectExpr("*", "CASE WHEN succeeded THEN 1 WHEN failed THEN 0 END AS outcome")
    )


def _fit_success_model(training_data: DataFrame) -> str:
    """Fit the model and return it as a SQL expression. Fall back to the mean pass rate if a class is missing."""
    if training_data.select("outcome").distinct().count() < 2:
        return "mean_pass_rate / 100"
    assembled = VectorAssembler(
        inputCols=list(_CREW_FEATURES), outputCol="features"
    ).transform(training_data)
    model = LogisticRegression(labelCol="outcome", regParam=0.001, tol=1e-5).fit(
        assembled
    )
    terms = [
        f"{weight!r}D * {name}"
        for name, weight in zip(
            _CREW_FEATURES, model.coefficients.tolist(), strict=True
        )
    ]
    return f"1 / (1 + exp(-({model.intercept!r}D + {' + '.join(terms)})))"


def segment_members(
    members: DataFrame, crimes: DataFrame, num_segments: int = 5, seed: int = 0
) -> DataFrame:
    """Cluster members with k-means by their standardized level, tenure and number of successful crimes.

    Members with identical features are collapsed into one weighted point, which greatly reduces the
    rows per iteration. If there are at most ``num_segments`` points, each becomes its own segment.
    """
    success_counts = (
        crimes.filter(IS_SUCCESSFUL)
        .groupBy("faction_id", F.col("slots_user_id").alias("member_id"))
        .agg(F.count_distinct("id").alias("successes"))
    )
    features = materialize(
        members.groupBy("faction_id", F.col("id").alias("member_id"))
        .agg(
            F.max("level").alias("level"),
            F.max("days_in_faction").alias("days_in_faction"),
        )
        .join(success_counts, MEMBER_KEYS, "left")
        .fillna({"successes": 0}),
        "members",
    )
    with materialized(
        features.groupBy(*_MEMBER_FEATURES).agg(F.expr("count(*) AS weight")), "points"
    ) as points:
        sample_points = sorted(points.select(*_MEMBER_FEATURES).take(num_segments + 1))
        if len(sample_points) <= num_segments:
            centroids = F.lit([list(point) for point in sample_points]).cast(
                "array<array<bigint>>"
            )
            return features.withColumn(
                "segment",
                F.array_position(centroids, F.array(*_MEMBER_FEATURES)).cast("int") - 1,
            )
        stats = features.selectExpr(
            *(f"struct(avg({name}), stddev_pop({name}))" for name in _MEMBER_FEATURES)
        ).first()
        model = _fit_clusters(_standardize(points, stats), num_segments, seed)
    return model.transform(_standardize(features, stats)).select(
        *features.columns, "segment"
    )


def _standardize(
    features: DataFrame, stats: Sequence[tuple[float, float]]
) -> DataFrame:
    z_scores = {
        f"{name}_score": (F.col(name) - mean) / (stddev or 1.0)
        for name, (mean, stddev) in zip(_MEMBER_FEATURES, stats, strict=True)
    }
    return VectorAssembler(inputCols=list(z_scores), outputCol="features").transform(
        features.withColumns(z_scores)
    )


def _fit_clusters(points: DataFrame, num_clusters: int, seed: int) -> KMeansModel:
    """Fit k-means, retrying with the next seed if a poor initialization leaves a cluster empty."""
    k_means = KMeans(
        k=num_clusters,
        weightCol="weight",
        predictionCol="segment",
        maxIter=50,
        tol=0.02,
    )
    for attempt in range(_MAX_CLUSTERING_ATTEMPTS):
        model = k_means.setSeed(seed + attempt).fit(points)
        if sum(size > 0 for size in model.summary.clusterSizes) == num_clusters:
            return model
    raise ModelError(
        f"{_MAX_CLUSTERING_ATTEMPTS} starts each left one of the {num_clusters} segments empty; try another seed"
    )
