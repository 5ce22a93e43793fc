"""Classify addresses by owner category."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlace.models.behaviour import Behaviour
from ledgerlace.models.training import feature_array, assign_split, with_class_chances
from ledgerlace.operators.clustering import cluster_spends
from ledgerlace.operators.tags import get_latest_tags
from ledgerlace.plans.checkpoints import materialize
from ledgerlace.plans.skew import skew_join, union_all

# Per-output features, averaged by address and then across the addresses in each wallet.
FEATURE_EXPRESSIONS = {
    "amount": "log1p(value_sat)",
    "zeros": "zeros",
    "minted": "int(mints)",
    "payer_inputs": "log1p(n_inputs)",
    "payer_outputs": "log1p(n_outputs)",
    "payer_equal": "log1p(n_equal)",
    "payer_rest": "input_rest",
    "share_paid": "try_divide(value_sat, out_sat)",
    "spent": "int(next_inputs IS NOT NULL)",
    "rest": "log_rest",
    "spent_with": "log1p(next_inputs)",
    "spent_to": "log1p(next_outputs)",
    "spent_equal": "log1p(next_equal)",
}
FEATURES = (
    "n_receipts",
    "wallet_size",
    "wallet_receipts",
    *FEATURE_EXPRESSIONS,
    *(f"wallet_{name}" for name in FEATURE_EXPRESSIONS),
)

# Maximum boost that a wallet's training labels can add to a category's random forest probability.
MAX_WALLET_SUPPORT = 1.5


def classify_addresses(behaviour: Behaviour, claims: DataFrame) -> DataFrame:
    """Return ``(address, role, predicted, label)`` for each address that has received a payment.

    A random forest scores address-level and wallet-level features. Support from the wallet's training
    labels is added after scoring to prevent target leakage.
    """
    tags = behaviour.addresses.encode(get_latest_tags(claims), "address")
    tagged = (
        _aggregate_address_features(behaviour)
        .join(_cluster_wallets(behaviour), "address", "left")
        .join(tags, "address", "left")
    )
    address_features = materialize(
        tagged.select(
            "address",
            F.coalesce("wallet", "address").alias("wallet"),
            F.isnull("wallet").alias("is_alone"),
            assign_split("category", "tag_id"),
            F.col("category").alias("label"),
            "n_receipts",
            *FEATURE_EXPRESSIONS,
        )
    )
    examples = _with_wallet_features(address_features).select(
        "address", "role", "label", "support", feature_array(FEATURES)
    )
    scored = with_class_chances(examples, ["address"], behaviour.addresses, max_depth=9)
    scores_expr = """transform(map_entries(chances), chance ->
                    struct(chance.value + coalesce(support[chance.key], 0), chance.key AS category))"""
    predictions = scored.selectExpr(
        "address", "role", f"array_max({scores_expr}).category AS predicted", "label"
    )
    return behaviour.addresses.decode(predictions, "address")


def _with_wallet_features(addresses: DataFrame) -> DataFrame:
    """Add the size, receipt count, feature means and ``support`` of each address's wallet.

    Most addresses are singleton wallets with no training label, so they can skip the shuffle.
    """
    is_non_training_singleton = F.expr("is_alone AND role <> 'train'")
    singletons = addresses.filter(is_non_training_singleton).selectExpr(
        "*",
        "1L AS wallet_size",
        "n_receipts AS wallet_receipts",
        *(f"{name} AS wallet_{name}" for name in FEATURE_EXPRESSIONS),
    )
    remaining = addresses.filter(~is_non_training_singleton)
    wallets = remaining.groupBy("wallet").agg(
        F.count("*").alias("wallet_size"),
        F.sum("n_receipts").alias("wallet_receipts"),
        *(F.avg(name).alias(f"wallet_{name}") for name in FEATURE_EXPRESSIONS),
    )
    remaining = skew_join(
        remaining, wallets.join(_wallet_support(addresses), "wallet", "left"), "wallet"
    )
    return union_all([remaining, singletons])


def _wallet_support(addresses: DataFrame) -> DataFrame:
    """Return ``(wallet, support)``, mapping each category in a wallet's training labels to a weight.

    The weight grows with the number of labels and with the square of the category's share, so a
    cluster that merges many owners gives little support to any category.
    """
    label_counts = addresses.filter("role = 'train'").groupBy("wallet", "label").count()
    weight_expr = f"{MAX_WALLET_SUPPORT} * pow(n / total, 2) * total / (total + 1)"
    return (
        label_counts.groupBy("wallet")
        .agg(
            F.expr("map_from_entries(collect_list(struct(label, count))) AS votes"),
            F.expr("sum(count) AS total"),
        )
        .selectExpr(
            "wallet",
            f"transform_values(votes, (category, n) -> {weight_expr}) AS support",
        )
    )


def _aggregate_address_features(behaviour: Behaviour) -> DataFrame:
    outputs = behaviour.outputs_with_fate().filter("address IS NOT NULL")
    outputs = skew_join(outputs, behaviour.transactions, "txid")
    return outputs.groupBy("address").agg(
        F.count("*").alias("n_receipts"),
        *(F.expr(f"avg({sql}) AS {name}") for name, sql in FEATURE_EXPRESSIONS.items()),
    )


def _cluster_wallets(behaviour: Behaviour) -> DataFrame:
    """Cluster addresses using only transactions with at most two outputs, to exclude CoinJoins."""
    simple_payments = behaviour.transactions.filter(
        "n_outputs <= 2 AND n_input_addresses > 1"
    )
    spends = skew_join(behaviour.spends(), simple_payments, "txid", "left_semi")
    return cluster_spends(spends).toDF("address", "wallet")
