"""Suggest merges of clusters that never co-spend but probably share an owner.

Two clusters are a candidate pair if one pays the other, if they are the only two payers of an
address, or if their payee sets are similar. Their common payees are then counted exactly, and a
logistic regression model scores the pair. The model starts from the prior weights below and is fit
on pairs with known entities; the more labelled pairs there are, the less the prior matters.
"""

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlace.errors import NotConvergedError
from ledgerlace.functions.dates import SECONDS_PER_DAY
from ledgerlace.graph.similarity import find_similar_pairs
from ledgerlace.models.behaviour import Behaviour, EncodedOwnership
from ledgerlace.models.training import feature_array
from ledgerlace.operators.owners import Ownership
from ledgerlace.operators.tags import get_latest_tags
from ledgerlace.plans.checkpoints import materialize
from ledgerlace.plans.skew import skew_join, union_all, with_group_totals

# Maps each feature's SQL expression to its prior weight (log-odds of a shared owner per unit).
# A change-like output is a non-round amount next to a deliberately chosen one. A sweep has a single
# output and goes to the sender's own wallet, unless the counterparty is large enough to be a service.
PRIOR_WEIGHTS = {
    "1": -2.5,
    "n_change_like > 0": 5.0,
    "n_sweeps > 0": 4.5,
    "sign(n_sweeps) * ln(greatest(a.n_coins, b.n_coins))": -0.6,
    "n_transfers > n_change_like + n_sweeps": -1.0,
    "least(payee_overlap, 1)": 1.5,
    "(a.scripts & b.scripts) <> 0": 1.0,
    "abs(a.amount - b.amount)": -0.3,
    "abs(a.rest - b.rest)": -0.1,
    f"log1p(greatest(a.since - b.until, b.since - a.until, 0) / {SECONDS_PER_DAY})": -0.3,
    "ln(least(a.n_coins, b.n_coins))": -0.3,
}
# Precision of the Gaussian prior, i.e. the strength of regularization towards PRIOR_WEIGHTS.
PRIOR_PRECISION = 2.0
MAX_NEWTON_STEPS = 50

# Minimum Jaccard similarity and size of payee sets. Single-payer addresses are excluded from the
# sets, and a set of one or two payees (e.g. only the busiest services) does not identify an owner.
MIN_PAYEE_SIMILARITY = 0.5
MIN_PAYEES = 3

_PAIR_COLUMNS = ("component_a", "component_b")


def suggest_merges(
    behaviour: Behaviour,
    ownership: Ownership,
    tag_history: DataFrame,
    min_score: float = 0.5,
) -> DataFrame:
    """Return suggested merges as ``(component_a, component_b, score)``, with evidence counts.

    ``score`` estimates the probability of a shared owner. Pairs tagged as different entities are excluded.
    """
    if not isinstance(ownership, EncodedOwnership):
        ownership = EncodedOwnership(behaviour, ownership.clusters)
    tags = behaviour.addresses.encode(get_latest_tags(tag_history), "address")
    profiles = _aggregate_cluster_features(behaviour, ownership).join(
        _get_majority_entities(ownership, tags), "component", "left"
    )
    profiles = materialize(profiles.selectExpr("component", "struct(*) AS habits"))
    pairs = _build_candidate_pairs(behaviour, ownership)
    for side in ("a", "b"):
        pairs = skew_join(
            pairs, profiles.toDF(f"component_{side}", side), f"component_{side}"
        )

    count_columns = ("n_transfers", "n_change_like", "n_sweeps", "n_shared_payees")
    same_entity = (
        "collate(a.entity, 'UNICODE_CI_AI') = collate(b.entity, 'UNICODE_CI_AI')"
    )
    examples = pairs.select(
        *_PAIR_COLUMNS,
        *count_columns,
        F.expr(f"double({same_entity}) AS label"),
        feature_array(list(PRIOR_WEIGHTS)),
    )
    examples = materialize(examples)
    scored = examples.withColumn(
        "score", _score(_fit_weights(materialize(examples.filter("label IS NOT NULL"))))
    )
    suggestions = scored.filter(F.col("score") >= min_score).filter(
        "label IS DISTINCT FROM 0"
    )
    for side in _PAIR_COLUMNS:
        suggestions = ownership.decode(suggestions, side)
    return suggestions.select(
        *_canonical_pair(*_PAIR_COLUMNS),
        F.round("score", 6).alias("score"),
        *count_columns,
    )


def _canonical_pair(left_column: str, right_column: str) -> tuple[Column, Column]:
    return F.least(left_column, right_column).alias(_PAIR_COLUMNS[0]), F.greatest(
        left_column, right_column
    ).alias(_PAIR_COLUMNS[1])


def _score(weights: np.ndarray) -> Column:
    log_odds = " + ".join(
        f"{weight}D * features[{i}]" for i, weight in enumerate(weights)
    )
    return F.expr(f"1 / (1 + exp(-({log_odds})))")


def _fit_weights(labelled_pairs: DataFrame) -> np.ndarray:
    """Fit maximum a posteriori (MAP) weights to ``labelled_pairs``, which may be empty.

    Each step of Newton's method computes the gradient and Hessian in a single aggregation.
    """
    weights = prior = np.array(list(PRIOR_WEIGHTS.values()))
    terms = [
        "label - score",
        *(f"score * (1 - score) * features[{i}]" for i in range(len(prior))),
    ]
    for _ in range(MAX_NEWTON_STEPS):
        exploded = labelled_pairs.withColumn("score", _score(weights)).selectExpr(
            "*", "posexplode(features) AS (i, x)"
        )
        sums = np.zeros((len(prior), len(terms)))
        for i, *row in (
            exploded.groupBy("i")
            .agg(*(F.expr(f"sum(x * ({term}))") for term in terms))
            .collect()
        ):
            sums[i] = row
        gradient = sums[:, 0] - PRIOR_PRECISION * (weights - prior)
        step = np.linalg.solve(
            sums[:, 1:] + PRIOR_PRECISION * np.eye(len(prior)), gradient
        )
        step_norm = np.linalg.norm(step)
        weights = weights + step / max(1.0, step_norm)
        if step_norm < 0.01:
            return weights
    raise NotConvergedError(
        f"The merge model has not settled after {MAX_NEWTON_STEPS} steps."
    )


def _build_candidate_pairs(behaviour: Behaviour, ownership: Ownership) -> DataFrame:
    """Build candidate cluster pairs, with their transfer counts and shared-payee features."""
    txs_with_sender = behaviour.transactions.join(ownership.senders(), "txid")
    payments = materialize(
        skew_join(ownership.with_owner(behaviour.outputs), txs_with_sender, "txid")
        .filter("sender <> owner")
        .selectExpr(
            "sender",
            "owner",
            "address",
            "n_outputs = 2 AND n_chosen = 1 AND zeros = fewest_zeros AS change_like",
            "n_outputs = 1 AS sweep",
        )
    )
    transfers = payments.select(
        *_canonical_pair("sender", "owner"),
        "change_like",
        "sweep",
        F.expr("true AS paid"),
    )
    payees = payments.selectExpr("sender AS id", "address AS item").distinct()
    payees = with_group_totals(payees, "item", F.count("*").alias("n_payers"))
    payees = materialize(payees.filter("n_payers > 1"))
    exclusive_pairs = (
        payees.filter("n_payers = 2")
        .groupBy("item")
        .agg(F.min("id"), F.max("id"))
        .drop("item")
    )
    similar_pairs = find_similar_pairs(payees, MIN_PAYEE_SIMILARITY, MIN_PAYEES).select(
        "a", "b"
    )
    candidates = union_all(
        [
            transfers,
            exclusive_pairs.toDF(*_PAIR_COLUMNS),
            similar_pairs.toDF(*_PAIR_COLUMNS),
        ]
    )
    pairs = materialize(
        candidates.groupBy(*_PAIR_COLUMNS).agg(
            F.expr("count_if(paid) AS n_transfers"),
            F.expr("count_if(change_like) AS n_change_like"),
            F.expr("count_if(sweep) AS n_sweeps"),
        )
    )
    return pairs.join(
        _count_common_payees(pairs, payees), [*_PAIR_COLUMNS], "left"
    ).fillna(0)


def _count_common_payees(pairs: DataFrame, payees: DataFrame) -> DataFrame:
    """Count each pair's common payees by looking up the smaller payee set in the larger one."""
    payee_counts = payees.groupBy("id").count()
    for side in _PAIR_COLUMNS:
        pairs = skew_join(pairs, payee_counts.toDF(side, f"size_{side}"), side)
    ordered_pairs = pairs.selectExpr(
        "if(size_component_a < size_component_b, component_a, component_b) AS id",
        "if(size_component_a < size_component_b, component_b, component_a) AS other",
    )
    other_payees = payees.selectExpr("id AS other", "item")
    common_payees = skew_join(
        skew_join(ordered_pairs, payees, "id"),
        other_payees,
        ["other", "item"],
        "left_semi",
    )
    return common_payees.groupBy(*_canonical_pair("id", "other")).agg(
        F.expr("count(*) AS n_shared_payees"),
        F.expr("sum(1 / (n_payers - 1)) AS payee_overlap"),
    )


def _aggregate_cluster_features(
    behaviour: Behaviour, ownership: Ownership
) -> DataFrame:
    cluster_inputs = skew_join(
        behaviour.inputs, ownership.clusters.toDF("address", "component"), "address"
    )
    return cluster_inputs.groupBy("component").agg(
        F.expr("count(*) AS n_coins"),
        F.expr("bit_or(script) AS scripts"),
        F.expr("avg(log1p(value_sat)) AS amount"),
        F.expr("avg(log_rest) AS rest"),
        F.expr("min(paid_at) AS since"),
        F.expr("max(time) AS until"),
    )


def _get_majority_entities(ownership: Ownership, tags: DataFrame) -> DataFrame:
    """Return the most frequent entity among each cluster's tagged addresses."""
    entities = tags.selectExpr("address AS id", "trim(entity) AS entity").dropna()
    entity_counts = (
        ownership.clusters.join(entities, "id").groupBy("component", "entity").count()
    )
    return entity_counts.groupBy("component").agg(
        F.expr("max(struct(count, entity)).entity AS entity")
    )
