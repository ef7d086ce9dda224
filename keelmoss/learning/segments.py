"""Cluster the fleet by operating profile to inform the choice of coatings and cleaning intervals."""

from pyspark.ml import PipelineModel
from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.feature import SQLTransformer, VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keelmoss.learning.supervised import SEED, materialise_sorted
from keelmoss.sources.models import ModelStore

PROFILE_COLUMNS = (
    "total_days_at_sea",
    "total_loitering_hrs",
    "total_gap_hrs",
    "sst_weight",
    "chl_weight",
)
_SCALED_COLUMNS = [f"scaled_{name}" for name in PROFILE_COLUMNS]

# K-means can converge to a poor local optimum, so keep the best of several initialisations.
_NUM_KMEANS_RUNS = 2


def _fit_scaler(scores: DataFrame) -> PipelineModel:
    """Fit a scaler using each column's fleet mean and population standard deviation. Constant columns scale to 0."""
    stats = (
        F.struct(F.avg(name), F.when(F.min(name) < F.max(name), F.stddev_pop(name)))
        for name in PROFILE_COLUMNS
    )
    scaling_exprs = [
        (
            f"({name} - ({mean!r}D)) / {stddev!r}D AS {scaled_name}"
            if stddev
            else f"0D AS {scaled_name}"
        )
        for name, scaled_name, (mean, stddev) in zip(
            PROFILE_COLUMNS, _SCALED_COLUMNS, scores.agg(*stats).first()
        )
    ]
    scaler = SQLTransformer(
        statement=f"SELECT *, {', '.join(scaling_exprs)} FROM __THIS__"
    )
    return PipelineModel(
        [scaler, VectorAssembler(inputCols=_SCALED_COLUMNS, outputCol="features")]
    )


def _fit_best_kmeans(features: DataFrame, n_clusters: int) -> KMeansModel:
    kmeans = KMeans(
        k=n_clusters, predictionCol="segment", initSteps=5, maxIter=100, tol=0.01
    )
    models = (
        kmeans.fit(features, {kmeans.seed: SEED + run})
        for run in range(_NUM_KMEANS_RUNS)
    )
    return min(models, key=lambda model: model.summary.trainingCost)


def assign_exposure_segments(
    scores: DataFrame, store: ModelStore, n_segments: int = 4
) -> DataFrame:
    """Return each vessel's ``segment`` and its distance from the segment centroid in standard deviations.

    The saved model includes the scaler and the cluster centres, so it can assign a segment to any row of scores.
    """
    profiles = scores.select("vessel_id", *PROFILE_COLUMNS)
    if profiles.isEmpty():
        return profiles.select(
            "vessel_id", F.lit(0).alias("segment"), F.lit(0.0).alias("centre_distance")
        )
    scaler = _fit_scaler(profiles)
    features = materialise_sorted(scaler.transform(profiles), "vessel_id")
    model = _fit_best_kmeans(features, n_segments)
    store.save(
        PipelineModel([*scaler.stages, model]),
        {"squared_distances": model.summary.trainingCost},
    )

    assignments = model.transform(features)
    centroids = assignments.groupBy("segment").agg(
        *(F.avg(name).alias(f"mean_{name}") for name in _SCALED_COLUMNS)
    )
    distance = F.sqrt(
        sum((F.col(name) - F.col(f"mean_{name}")) ** 2 for name in _SCALED_COLUMNS)
    )
    return assignments.join(F.broadcast(centroids), "segment").select(
        "vessel_id", "segment", distance.alias("centre_distance")
    )
