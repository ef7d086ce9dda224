"""Impute chlorophyll missing due to cloud cover or polar night, using temperature, location and season."""

from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keelmoss.functions.exposure import log_chl
from keelmoss.learning.supervised import (
    SEED,
    Learner,
    materialise_sorted,
    with_features,
)
from keelmoss.sources.models import ModelStore

# Every nth voyage is held out of training and also predicted, to evaluate the model.
HOLD_OUT_EVERY = 5


def root_mean_square_log_error(truth: Column, guess: Column) -> Column:
    """Return the RMSE in log10 space, the scale on which chlorophyll enters the score."""
    return F.sqrt(F.avg((log_chl(truth) - log_chl(guess)) ** 2))


def _build_random_forest() -> list[RandomForestRegressor]:
    """Build a forest with feature subsampling only, as bootstrapping a small dataset could leave a tree with no rows."""
    params = {
        "numTrees": 10,
        "maxDepth": 8,
        "maxBins": 64,
        "featureSubsetStrategy": "0.5",
    }
    return [RandomForestRegressor(bootstrap=False, seed=SEED, **params)]


LEARNER = Learner(
    _build_random_forest,
    "estimated_chl",
    lambda _: F.pow(10.0, "prediction"),
    root_mean_square_log_error,
)


def build_water_features(samples: DataFrame) -> DataFrame:
    """Build the model features for each sample with a non-null temperature."""
    return with_features(
        samples.filter(F.isnotnull("sst_celsius")),
        celsius=F.col("sst_celsius"),
        lat=F.col("mid_lat"),
        lon=F.col("mid_lon"),
        day_of_year=F.dayofyear("start_date"),
    )


def estimate_missing_chl(samples: DataFrame, store: ModelStore) -> DataFrame:
    """Train on samples with observed chlorophyll, and predict it for unlabelled and held-out samples."""
    examples_df = materialise_sorted(
        build_water_features(samples).withColumn("label", log_chl(F.col("chl_mg_m3"))),
        "voyage_id",
    )
    is_training = F.isnotnull("chl_mg_m3") & (F.col("voyage_id") % HOLD_OUT_EVERY != 0)
    train_df = examples_df.filter(is_training)
    geometric_mean = train_df.agg(F.pow(10.0, F.avg("label"))).scalar()
    predictions_df = LEARNER.fit_and_predict(
        train_df,
        examples_df.filter(~is_training),
        F.col("chl_mg_m3"),
        geometric_mean,
        store,
    )
    return predictions_df.select("voyage_id", "chl_mg_m3", LEARNER.output)
