"""Customer segmentation by recency, frequency and monetary value (RFM)."""

import sys

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quaywork.catalog.tables import overwrite_table, read_table
from quaywork.functions.dates import load_date
from quaywork.functions.numbers import finite_or_null
from quaywork.session import create_small_df
from quaywork.storage.scratch import ScratchSpace

RFM_FEATURES = ("purchases", "mean_amount", "idle_days")

_MODEL_SCHEMA = (
    "segment int, centre array<double>, means array<double>, factors array<double>"
)
# Below this standard deviation, a feature is constant apart from floating-point noise.
_MIN_STDDEV = 1e-12


def segment_customers(
    history: DataFrame, model_table: str, segments: int = 6
) -> DataFrame:
    """Cluster customers with k-means, save the model, and return each customer's segment."""
    rfm_df = (
        ScratchSpace(history.sparkSession).store(compute_rfm_features(history)).rows
    )
    fit_segments(rfm_df, model_table, segments)
    return assign_segments(rfm_df, model_table)


def compute_rfm_features(history: DataFrame) -> DataFrame:
    """Compute ``purchases``, ``mean_amount`` and ``idle_days`` since last purchase per customer."""
    latest_day = F.max(F.unix_date(load_date()))
    reference_day = history.agg(latest_day).first()[0] or 0
    purchases = history.filter(F.isnotnull("custno") & (finite_or_null("amount") > 0))
    return purchases.groupBy("custno").agg(
        F.count("*").alias("purchases"),
        F.least(F.avg("amount"), F.lit(sys.float_info.max)).alias("mean_amount"),
        (reference_day - latest_day).alias("idle_days"),
    )


def fit_segments(rfm_df: DataFrame, model_table: str, segments: int = 6) -> None:
    """Fit k-means on the standardised log features, and save the scaling parameters and centroids.

    Produces fewer than ``segments`` clusters if there are not enough distinct feature vectors.
    """
    log_features = [F.log1p(name) for name in RFM_FEATURES]
    means, stddevs = rfm_df.agg(
        F.array(*(F.zeroifnull(F.avg(value)) for value in log_features)),
        F.array(*(F.zeroifnull(F.stddev_pop(value)) for value in log_features)),
    ).first()
    scale_factors = [1 / stddev if stddev > _MIN_STDDEV else 0.0 for stddev in stddevs]

    centroids = [[0.0] * len(RFM_FEATURES)]
    if any(scale_factors):
        feature_vector = array_to_vector(
            F.array(*_scale_features(means, scale_factors))
        )
        kmeans = KMeans(k=segments, seed=1, maxIter=100, tol=0.005)
        model = kmeans.fit(rfm_df.select(feature_vector.alias("features")))
        centroids = sorted(centroid.tolist() for centroid in model.clusterCenters())
    rows = [
        (segment_id, centroid, means, scale_factors)
        for segment_id, centroid in enumerate(centroids, start=1)
    ]
    overwrite_table(
        create_small_df(rfm_df.sparkSession, rows, _MODEL_SCHEMA).coalesce(1),
        model_table,
    )


def assign_segments(rfm_df: DataFrame, model_table: str) -> DataFrame:
    """Add the ``segment`` of the nearest saved centroid. Also works for unseen customers."""
    model = read_table(rfm_df.sparkSession, model_table).collect()
    scaled_features = _scale_features(model[0].means, model[0].factors)

    def build_distance_struct(row) -> Column:
        diffs = (
            value - coord
            for value, coord in zip(scaled_features, row.centre, strict=True)
        )
        squared_distance = sum(diff**2 for diff in diffs)
        return F.struct(
            squared_distance.alias("distance"), F.lit(row.segment).alias("segment")
        )

    return rfm_df.withColumn(
        "segment", F.array_min(F.array(*map(build_distance_struct, model))).segment
    )


def _scale_features(means: list[float], scale_factors: list[float]) -> list[Column]:
    scaling_params = zip(RFM_FEATURES, means, scale_factors, strict=True)
    return [(F.log1p(name) - mean) * factor for name, mean, factor in scaling_params]
