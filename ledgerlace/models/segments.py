"""Unsupervised segmentation of clusters by behaviour."""

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlace.errors import NotConvergedError
from ledgerlace.models.training import (
    SEED,
    feature_array,
    order_deterministically,
    with_vector,
)
from ledgerlace.plans.checkpoints import Checkpoint, checkpoint

FEATURE_COLUMNS = ("n_addresses", "n_txs", "n_received", "received_sat")

MAX_STARTS = 20
# The unexplained-variance threshold is not enforced with fewer clusters than this.
MIN_CLUSTERS_FOR_VALIDATION = 100


def segment_clusters(
    cluster_totals: DataFrame, n_segments: int = 8, max_unexplained: float = 0.3
) -> DataFrame:
    """Return ``(component, n_addresses, segment)`` using k-means on standardized log ``FEATURE_COLUMNS``.

    Raises ``NotConvergedError`` if every fit's within-segment variance ratio exceeds ``max_unexplained``.
    """
    moments = [
        F.expr(f"struct(avg(log1p({name})), stddev_pop(log1p({name}))) AS {name}")
        for name in FEATURE_COLUMNS
    ]
    raw_features = checkpoint(
        cluster_totals.select("component", *FEATURE_COLUMNS), *moments
    )
    scaled_exprs = [
        _standardize_sql(name, *raw_features.measured[name]) for name in FEATURE_COLUMNS
    ]
    sum_of_squares = F.expr(
        "sum(aggregate(features, 0D, (total, x) -> total + x * x)) AS squares"
    )
    features = checkpoint(
        raw_features.rows.select(
            "component", "n_addresses", feature_array(scaled_exprs)
        ),
        sum_of_squares,
    )
    if not any(raw_features.measured[name][1] for name in FEATURE_COLUMNS):
        return features.rows.selectExpr("component", "n_addresses", "0L AS segment")

    model = _fit_kmeans(features, n_segments, max_unexplained)
    predictions = model.transform(with_vector(features.rows))
    return predictions.selectExpr(
        "component", "n_addresses", "bigint(prediction) AS segment"
    )


def _fit_kmeans(
    features: Checkpoint, n_segments: int, max_unexplained: float
) -> KMeansModel:
    """Fit k-means, reseeding while unexplained variance is too high to escape poor local optima."""
    points = order_deterministically(features, "component")
    unexplained_ratios = []
    for attempt in range(MAX_STARTS):
        model = KMeans(
            k=n_segments,
            featuresCol="vector",
            initSteps=4,
            tol=0.02,
            seed=SEED + attempt,
        ).fit(points)
        unexplained_ratios.append(
            model.summary.trainingCost / features.measured["squares"]
        )
        if (
            unexplained_ratios[-1] <= max_unexplained
            or features.count < MIN_CLUSTERS_FOR_VALIDATION
        ):
            return model
    raise NotConvergedError(
        f"{n_segments} segments leave {min(unexplained_ratios):.0%} of the variance unexplained."
    )


def _standardize_sql(name: str, mean: float | None, stddev: float | None) -> str:
    return f"(log1p({name}) - {mean}D) / {stddev}D" if stddev else "0"
