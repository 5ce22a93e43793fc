"""Machine learning jobs on the ledger.

Supervised jobs hold out one in five labels and write their holdout metrics to the
``<job>_report`` table in the target.
"""

import logging

from pyspark.sql import DataFrame, SparkSession

from ledgerlace.models import addresses, anomalies, change, coinjoins, merges, segments
from ledgerlace.models.behaviour import Behaviour, EncodedOwnership
from ledgerlace.models.training import accuracy_report
from ledgerlace.operators.owners import cluster_totals
from ledgerlace.plans.checkpoints import materialize
from ledgerlace.sources.stores import Location, open_store, read_table
from ledgerlace.sources.tables import read_clusters, read_ledger, read_ownership

log = logging.getLogger(__name__)


def classify_addresses(
    spark: SparkSession, source: Location, target: Location | None = None
) -> DataFrame:
    """Classify addresses by behaviour (exchange, market, mixer, etc.), training on tagged addresses."""
    behaviour = Behaviour(read_ledger(spark, source))
    address_tags = read_table(spark, source, "address_tags")
    predictions = materialize(addresses.classify_addresses(behaviour, address_tags))
    _report(
        target, "classify_addresses", accuracy_report(predictions, "predicted = label")
    )
    return predictions.drop("label")


def classify_coinjoins(
    spark: SparkSession, source: Location, target: Location | None = None
) -> DataFrame:
    """Train on analyst labels to detect CoinJoin transactions that a fixed rule misclassifies."""
    behaviour = Behaviour(read_ledger(spark, source))
    reviews = read_table(spark, source, "tx_reviews")
    predictions = materialize(coinjoins.classify_coinjoins(behaviour, reviews))
    _report(target, "classify_coinjoins", coinjoins.precision_report(predictions))
    return predictions.drop("label")


def predict_change_output(
    spark: SparkSession, source: Location, target: Location | None = None
) -> DataFrame:
    """Train on analyst labels to predict the change output of each payment."""
    behaviour = Behaviour(read_ledger(spark, source))
    reviews = read_table(spark, source, "tx_reviews")
    predictions = materialize(change.predict_change(behaviour, reviews))
    _report(
        target,
        "predict_change_output",
        accuracy_report(predictions, "predicted_n = change_n"),
    )
    return predictions.drop("change_n")


def segment_clusters(
    spark: SparkSession,
    source: Location,
    n_segments: int = 8,
    clusters_from: Location | None = None,
    max_unexplained: float = 0.3,
) -> DataFrame:
    """Segment clusters by behaviour with unsupervised learning, as a starting point for attribution."""
    totals = cluster_totals(read_ownership(spark, source, clusters_from))
    return segments.segment_clusters(totals, n_segments, max_unexplained)


def score_unusual_transactions(
    spark: SparkSession, source: Location, clusters_from: Location | None = None
) -> DataFrame:
    """Rank transactions by how far their amounts, structure and timing deviate from the sender's baseline."""
    behaviour = Behaviour(read_ledger(spark, source))
    ownership = EncodedOwnership(behaviour, read_clusters(spark, clusters_from))
    return anomalies.score_transactions(behaviour, ownership)


def suggest_cluster_merges(
    spark: SparkSession,
    source: Location,
    min_score: float = 0.5,
    clusters_from: Location | None = None,
) -> DataFrame:
    """Suggest pairs of clusters that never co-spend but behave like a single owner."""
    behaviour = Behaviour(read_ledger(spark, source))
    address_tags = read_table(spark, source, "address_tags")
    ownership = EncodedOwnership(behaviour, read_clusters(spark, clusters_from))
    return merges.suggest_merges(behaviour, ownership, address_tags, min_score)


def _report(target: Location | None, job_name: str, metrics: DataFrame) -> None:
    report = open_store(metrics.sparkSession, target).write(
        f"{job_name}_report", metrics
    )
    log.info("%s on held-out labels: %s", job_name, report.first().asDict())
