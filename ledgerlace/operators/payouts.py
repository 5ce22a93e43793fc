"""Detection of recurring batch payouts with similar recipient sets."""

from pyspark.sql import DataFrame

from ledgerlace.graph.similarity import find_similar_pairs


def recurring_payouts(
    outputs: DataFrame, min_recipients: int = 5, min_similarity: float = 0.5
) -> DataFrame:
    """Return ``(txid_a, txid_b, n_shared, similarity)`` for all pairs with similar recipient sets."""
    recipients = outputs.selectExpr("txid AS id", "address AS item")
    pairs = find_similar_pairs(recipients, min_similarity, min_recipients)
    return pairs.toDF("txid_a", "txid_b", "n_shared", "similarity")
