"""Infer the vessel type from behaviour for vessels that have no type in the registry."""

from pyspark.ml import PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import StringIndexer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keelmoss.functions.times import elapsed_hours
from keelmoss.functions.values import has_text
from keelmoss.learning.supervised import (
    SEED,
    Learner,
    accuracy,
    materialise_sorted,
    with_features,
)
from keelmoss.schemas import EVENT_TYPES
from keelmoss.sources.models import ModelStore


def _decode_predicted_type(model: PipelineModel) -> Column:
    _, indexer, _ = model.stages
    return F.lit(list(indexer.labelsArray[0]))[F.col("prediction").cast("int")]


LEARNER = Learner(
    lambda: [
        StringIndexer(inputCol="label", outputCol="type_index"),
        RandomForestClassifier(
            labelCol="type_index", numTrees=40, maxDepth=7, seed=SEED
        ),
    ],
    "predicted_type",
    _decode_predicted_type,
    accuracy,
    "string",
)


def build_behaviour_features(events: DataFrame) -> DataFrame:
    """Build features for each vessel with events: frequency and duration by type, and distance from shore and port."""
    hours = elapsed_hours(F.col("start_time"), F.col("end_time"))
    feature_exprs = {
        "n_events": F.count("*"),
        "log_km_from_shore": F.avg(F.log1p("dist_from_shore_start_km")),
        "log_km_from_port": F.avg(F.log1p("dist_from_port_start_km")),
    }
    for event_type in EVENT_TYPES:
        matches_type = F.col("event_type") == event_type
        feature_exprs[f"{event_type}_share"] = F.count_if(matches_type) / F.count("*")
        feature_exprs[f"{event_type}_log_hrs"] = F.avg(
            F.when(matches_type & (hours > 0), F.log1p(hours))
        )
    valid_events = events.filter(F.isnotnull("vessel_id")).replace(float("nan"), None)
    behaviour = valid_events.groupBy("vessel_id").agg(
        *(expr.alias(name) for name, expr in feature_exprs.items())
    )
    return with_features(
        behaviour, **{name: F.col(name) for name in feature_exprs}
    ).drop(*feature_exprs)


def classify_vessel_type(
    vessels: DataFrame, events: DataFrame, store: ModelStore
) -> DataFrame:
    """Train on vessels with a registry type and classify the rest, evaluating against ``vessel_type_query``."""
    vessel_types = vessels.select(
        "vessel_id", "vessel_type_query", F.col("vessel_type_gfw").alias("label")
    )
    examples = materialise_sorted(
        build_behaviour_features(events).join(vessel_types, "vessel_id"), "vessel_id"
    )
    has_label = has_text(F.col("label"))
    training = examples.filter(has_label)
    majority_class = training.agg(F.mode("label", deterministic=True)).scalar()
    unlabelled = examples.filter(~has_label).drop("label")
    predictions = LEARNER.fit_and_predict(
        training, unlabelled, F.col("vessel_type_query"), majority_class, store
    )
    return predictions.select("vessel_id", "vessel_type_query", LEARNER.output)
