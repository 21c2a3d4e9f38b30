"""Learning jobs on per-lap figures: lap kinds by clustering, and a lap-time model."""

from __future__ import annotations

import math

from pyspark.ml import Pipeline
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import FeatureHasher, StandardScaler, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stintlab.operators import forecast as fc
from stintlab.operators import ranges as R
from stintlab.schema import TYRES
from stintlab.session import chunk_rows, materialize
from stintlab.sources.tables import Tables

# Setup and track names are hashed to this many features, however many names the store holds.
NAME_FEATURES = 1 << 14
LAP_FEATURES = ["lap_span_s", "fuel_range", "tyre_range"]


def lap_features(ranges: DataFrame) -> DataFrame:
    """Per lap: time span, fuel range and the largest tyre range."""
    return ranges.select(
        "race_id", "lap", "lap_span_s", "fuel_range",
        F.greatest(*[F.col(f"{t}_range") for t in TYRES]).alias("tyre_range"),
    )


def cluster_laps(
    features: DataFrame, k: int = 4, seed: int = 7, pit_ratio: float = 3.0, slow_ratio: float = 1.15
) -> DataFrame:
    """Group laps into clean, pit and slow kinds with k-means on standardised per-lap features.

    Lap times, fuel burn and wear differ from car to car, so each lap's figures are
    divided by its race's median and log-compressed before clustering, which puts large
    and small refuels alike far from ordinary laps.  Clusters are named by their centres:
    a centre whose fuel or tyre range is ``pit_ratio`` times the race median or more is a
    pit kind (refuels and tyre changes often land in clusters of their own), a remaining
    centre whose lap span is ``slow_ratio`` times the median or more is slow, the rest clean.
    """
    medians = features.groupBy("race_id").agg(
        *[F.percentile_approx(c, 0.5).alias(f"_m_{c}") for c in LAP_FEATURES]
    )
    x = features.join(medians, "race_id")
    scaled = {
        f"rel_{c}": F.log1p(F.coalesce(F.try_divide(F.col(c), F.greatest(F.col(f"_m_{c}"), F.lit(1e-9))), F.lit(1.0)))
        for c in LAP_FEATURES
    }
    x = x.withColumns(scaled)
    cols = list(scaled)
    x = x.na.fill(0.0, cols)
    pipe = Pipeline(
        stages=[
            VectorAssembler(inputCols=cols, outputCol="_raw"),
            StandardScaler(inputCol="_raw", outputCol="_features", withMean=True, withStd=True),
            KMeans(featuresCol="_features", predictionCol="cluster", k=k, seed=seed),
        ]
    )
    labelled = pipe.fit(x).transform(x)
    # at most k rows, one per cluster centre
    kinds = labelled.groupBy("cluster").agg(
        F.when(
            F.greatest(F.avg("rel_fuel_range"), F.avg("rel_tyre_range")) >= math.log1p(pit_ratio), "pit"
        ).when(F.avg("rel_lap_span_s") >= math.log1p(slow_ratio), "slow").otherwise("clean").alias("kind")
    )
    out = labelled.join(F.broadcast(kinds), "cluster")
    return out.select("race_id", "lap", "lap_span_s", "fuel_range", "tyre_range", "cluster", "kind")


def lap_clusters(spark: SparkSession, folder: str) -> DataFrame:
    features = lap_features(R.lap_ranges(Tables(spark, folder).race_samples))
    # Scaling, clustering and naming each read the laps again.
    return cluster_laps(materialize(spark, features, "lap-features"))


def model_frame(samples: DataFrame, meta: DataFrame) -> DataFrame:
    """Per lap without refuelling: lap time span, fuel load and tyre wear at the lap's start, lap number, setup, track."""
    per_lap = samples.groupBy("race_id", "lap").agg(
        (F.max("time_s") - F.min("time_s")).alias("lap_span_s"),
        (F.max("fuel") - F.min("fuel")).alias("fuel_range"),
        F.max("fuel").alias("fuel_load"),
        (sum(F.min(t) for t in TYRES) / len(TYRES)).alias("tyre_wear"),
    )
    setups = meta.groupBy("race_id").agg(
        F.min("config_name").alias("config_name"), F.coalesce(F.min("track"), F.lit("")).alias("track")
    )
    return per_lap.filter(F.col("fuel_range") < 5).join(setups, "race_id", "inner")


def fit_lap_time_model(train: DataFrame):
    """Linear model of lap time on fuel load, tyre wear, lap number, setup and track (both hashed to NAME_FEATURES)."""
    stages = [
        FeatureHasher(inputCols=["config_name", "track"], outputCol="_names", numFeatures=NAME_FEATURES),
        VectorAssembler(inputCols=["fuel_load", "tyre_wear", "lap_d", "_names"], outputCol="_features"),
        LinearRegression(featuresCol="_features", labelCol="lap_span_s", predictionCol="predicted_s", regParam=0.01),
    ]
    return Pipeline(stages=stages).fit(train.withColumn("lap_d", F.col("lap").cast("double")))


def lap_time_model(spark: SparkSession, folder: str) -> DataFrame:
    """Fit on the stored races' clean laps and predict every clean lap: race_id, lap, lap_span_s, predicted_s."""
    t = Tables(spark, folder)
    frame = model_frame(t.race_samples, t.race_meta).withColumn("lap_d", F.col("lap").cast("double"))
    model = fit_lap_time_model(frame)
    return model.transform(frame).select("race_id", "lap", "config_name", "lap_span_s", "predicted_s")


def lap_time_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Each setup's expected clean lap time at every offered race length, driven there or not."""
    t = Tables(spark, folder)
    return fc.forecast(t.race_samples, t.race_meta, chunk_rows(spark))
